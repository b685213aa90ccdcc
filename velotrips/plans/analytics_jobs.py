"""Jobs for the multi-month analytics, the approximate summaries and station identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrips.operators import analytics
from velotrips.operators.feed_changes import monthly_feed_changes
from velotrips.operators.identity import station_identity_groups
from velotrips.operators.quality import speed_outliers
from velotrips.operators.reports import station_popularity
from velotrips.plans.monthly_reports import BY_PERIOD, ENRICHED_TRIPS_SQL, STATION_POPULARITY_BY_MONTH_SQL, enriched_loaded
from velotrips.sources.landing import loaded_trips, ride_records


def run_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_summary(enriched_loaded(spark, tables_dir))


def run_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_trend(enriched_loaded(spark, tables_dir))


def run_top_stations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_stations(station_popularity(enriched_loaded(spark, tables_dir), by=BY_PERIOD))


def run_station_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.station_pair_flows(enriched_loaded(spark, tables_dir))


def run_rideable_type_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rideable_type_usage(enriched_loaded(spark, tables_dir))


def run_hourly_usage_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_usage_by_weekday(enriched_loaded(spark, tables_dir))


def run_station_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.station_daily_activity(enriched_loaded(spark, tables_dir))


def run_duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duration_distribution(enriched_loaded(spark, tables_dir))


def run_station_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.station_round_trips(enriched_loaded(spark, tables_dir))


def run_station_hourly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.station_hourly_net_flow(enriched_loaded(spark, tables_dir))


def run_station_bike_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.station_bike_mix(enriched_loaded(spark, tables_dir))


def run_monthly_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_feed_changes(loaded_trips(spark, tables_dir))


def run_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_outliers(enriched_loaded(spark, tables_dir))


def run_approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_duration_quantiles(enriched_loaded(spark, tables_dir))


def run_approx_distinct_stations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_stations(enriched_loaded(spark, tables_dir))


def run_approx_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_departure_stations(ride_records(spark, tables_dir))


def run_station_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_identity_groups(ride_records(spark, tables_dir))


# Check SQL (DuckDB dialect) stating the expected result over the view ``loaded_trips``, used to test the jobs above.

MONTHLY_SUMMARY_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL}),
names AS (SELECT year, month, start_station_name AS n FROM enriched WHERE start_station_name IS NOT NULL
          UNION SELECT year, month, end_station_name FROM enriched WHERE end_station_name IS NOT NULL),
st AS (SELECT year, month, count(*) AS c FROM names GROUP BY ALL)
SELECT e.year, e.month, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(*) FILTER (WHERE member_casual = 'Yes') AS BIGINT) AS member_rides,
       CAST(count(*) FILTER (WHERE member_casual = 'No') AS BIGINT) AS casual_rides,
       CAST(count(*) FILTER (WHERE member_casual = 'unknown') AS BIGINT) AS unknown_rides,
       CAST(count(*) FILTER (WHERE is_weekend_ride) AS BIGINT) AS weekend_rides,
       avg(ride_duration_minutes) AS avg_duration, avg(ride_distance_km) AS avg_distance,
       sum(ride_distance_km) AS total_distance_km, CAST(coalesce(any_value(st.c), 0) AS BIGINT) AS stations_used
FROM enriched e LEFT JOIN st ON e.year = st.year AND e.month = st.month
GROUP BY e.year, e.month
"""

MONTHLY_TREND_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL}),
r AS (SELECT year, month, member_casual AS user_type, count(*) AS rides, year * 12 + month AS idx
      FROM enriched GROUP BY ALL)
SELECT a.year, a.month, a.user_type, CAST(a.rides AS BIGINT) AS rides, CAST(b.rides AS BIGINT) AS prev_rides,
       CAST(round(CAST((a.rides - b.rides) * 100.0 / b.rides AS DECIMAL(38, 12)), 2) AS DOUBLE) AS change_pct
FROM r a LEFT JOIN r b ON a.user_type = b.user_type AND b.idx = a.idx - 1
"""

TOP_STATIONS_BY_MONTH_SQL = f"""
SELECT year, month, CAST(rank AS INTEGER) AS rank, station_name, total_rides_started, total_rides_ended,
       total_station_activity
FROM (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total_station_activity DESC, station_name)
                AS rank
      FROM ({STATION_POPULARITY_BY_MONTH_SQL}))
WHERE rank <= 10
"""

STATION_PAIR_FLOWS_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL})
SELECT start_station_name, end_station_name, CAST(count(*) AS BIGINT) AS trips,
       avg(ride_duration_minutes) AS avg_duration, avg(ride_distance_km) AS avg_distance,
       CAST(count(*) FILTER (WHERE member_casual = 'Yes') AS DOUBLE) * 100 / count(*) AS member_share
FROM enriched WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY start_station_name, end_station_name
"""

RIDEABLE_TYPE_USAGE_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL})
SELECT year, month, rideable_type, CAST(count(*) AS BIGINT) AS rides,
       avg(ride_duration_minutes) AS avg_duration, avg(ride_distance_km) AS avg_distance,
       avg(ride_distance_km / nullif(ride_duration_minutes, 0) * 60) AS avg_speed_kmh,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY year, month) AS share_of_month
FROM enriched GROUP BY year, month, rideable_type
"""

HOURLY_USAGE_BY_WEEKDAY_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL})
SELECT day_of_week, start_hour, CAST(count(*) AS BIGINT) AS rides, avg(ride_duration_minutes) AS avg_duration,
       day_of_week IN (1, 7) AS is_weekend_ride
FROM enriched GROUP BY day_of_week, start_hour
"""

STATION_DAILY_ACTIVITY_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL}),
sides AS (SELECT CAST(started_at AS DATE) AS ride_date, start_station_name AS station_name, 1 AS d, 0 AS a
          FROM enriched WHERE start_station_name IS NOT NULL
          UNION ALL
          SELECT CAST(ended_at AS DATE), end_station_name, 0, 1 FROM enriched WHERE end_station_name IS NOT NULL)
SELECT ride_date, station_name, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net_flow
FROM sides GROUP BY ride_date, station_name
"""

DURATION_DISTRIBUTION_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL}),
b AS (SELECT year, month, member_casual AS user_type,
             CAST(CASE WHEN ride_duration_minutes < 60 THEN floor(ride_duration_minutes / 5) * 5 ELSE 60 END
                  AS INTEGER) AS band_start_minutes
      FROM enriched)
SELECT year, month, user_type, band_start_minutes, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY year, month, user_type) AS share_of_type
FROM b GROUP BY year, month, user_type, band_start_minutes
"""

STATION_ROUND_TRIPS_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL})
SELECT year, month, start_station_name AS station_name, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE end_station_name = start_station_name) AS BIGINT) AS round_trips,
       CAST(count(*) FILTER (WHERE end_station_name = start_station_name) AS DOUBLE) * 100 / count(*)
         AS round_trip_share,
       avg(ride_duration_minutes) FILTER (WHERE end_station_name = start_station_name) AS avg_round_trip_duration
FROM enriched WHERE start_station_name IS NOT NULL
GROUP BY year, month, start_station_name
"""

STATION_HOURLY_NET_FLOW_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL}),
sides AS (SELECT start_station_name AS station_name, CAST(dayofweek(started_at) + 1 AS BIGINT) AS day_of_week,
                 CAST(hour(started_at) AS BIGINT) AS hour, 1 AS d, 0 AS a
          FROM enriched WHERE start_station_name IS NOT NULL
          UNION ALL
          SELECT end_station_name, CAST(dayofweek(ended_at) + 1 AS BIGINT), CAST(hour(ended_at) AS BIGINT), 0, 1
          FROM enriched WHERE end_station_name IS NOT NULL)
SELECT station_name, day_of_week, hour, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net_flow
FROM sides GROUP BY station_name, day_of_week, hour
"""

STATION_BIKE_MIX_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL})
SELECT year, month, start_station_name AS station_name, rideable_type, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY year, month, start_station_name)
         AS share_of_station
FROM enriched WHERE start_station_name IS NOT NULL
GROUP BY year, month, start_station_name, rideable_type
"""

# The top-stations job counts exactly, so its result can be stated.
APPROX_TOP_STATIONS_SQL = """
SELECT start_station_name, CAST(count(*) AS BIGINT) AS departures
FROM ride_records WHERE start_station_name IS NOT NULL
GROUP BY start_station_name ORDER BY departures DESC, start_station_name LIMIT 20
"""

# Station identity groups by reachability over the id-name pairs (a recursive closure; fine for
# the number of stations, not a way to compute it at scale).
STATION_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE pairs_all AS (
  SELECT start_station_id AS id, start_station_name AS name FROM ride_records
  WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name FROM ride_records
  WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL),
pairs AS (SELECT DISTINCT id, name FROM pairs_all),
reach(id, other) AS (
  SELECT id, id FROM pairs
  UNION
  SELECT r.id, p2.id FROM reach r JOIN pairs p1 ON p1.id = r.other JOIN pairs p2 ON p2.name = p1.name),
comp AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id)
SELECT c.group_id, list_sort(list(DISTINCT p.id)) AS station_ids, list_sort(list(DISTINCT p.name)) AS station_names,
       CAST(count(*) AS BIGINT) AS occurrences
FROM pairs_all p JOIN comp c ON p.id = c.id GROUP BY c.group_id
"""

SPEED_OUTLIERS_SQL = f"""
SELECT ride_id, rideable_type, start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng,
       started_at, ended_at, ride_duration_minutes, ride_distance_km,
       60 * ride_distance_km / ride_duration_minutes AS speed_kmh,
       if(rideable_type IN ('classic_bike', 'docked_bike'), 40, 50)::DOUBLE AS max_speed_kmh, year, month
FROM ({ENRICHED_TRIPS_SQL}) WHERE 60 * ride_distance_km / ride_duration_minutes > max_speed_kmh
"""
