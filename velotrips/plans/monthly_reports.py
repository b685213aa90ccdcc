"""Report jobs over the monthly trip tables: staged and enriched trips, and the three reports for
one period or for every period at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrips.functions.geo import great_circle_sql
from velotrips.functions.times import OFF_PEAK, TIME_BANDS
from velotrips.operators.enrichment import enrich_trips
from velotrips.operators.reports import peak_usage, rider_behaviour, rider_time_patterns, station_popularity
from velotrips.operators.staging import rebuild_timestamps, stage_trips
from velotrips.sources.landing import in_period, loaded_trips, resolve_period

BY_PERIOD = ("year", "month")


def enriched_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_trips(stage_trips(loaded_trips(spark, tables_dir)))


def _period_enriched(spark: SparkSession, tables_dir: str, period) -> DataFrame:
    loaded = loaded_trips(spark, tables_dir)
    year, month = resolve_period(loaded, period)
    return enrich_trips(stage_trips(in_period(loaded, year, month)))


def run_rebuild_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = rebuild_timestamps(loaded_trips(spark, tables_dir))
    return loaded.select("ride_id", "year", "month", "started_at", "ended_at")


def run_stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_trips(loaded_trips(spark, tables_dir))


def run_enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_loaded(spark, tables_dir)


def run_peak_usage(spark: SparkSession, tables_dir: str, period=None) -> DataFrame:
    """Peak usage of one monthly table (the latest period unless ``period`` is given)."""
    return peak_usage(_period_enriched(spark, tables_dir, period))


def run_station_popularity(spark: SparkSession, tables_dir: str, period=None) -> DataFrame:
    return station_popularity(_period_enriched(spark, tables_dir, period))


def run_rider_behaviour(spark: SparkSession, tables_dir: str, period=None) -> DataFrame:
    return rider_behaviour(_period_enriched(spark, tables_dir, period))


def run_peak_usage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_usage(enriched_loaded(spark, tables_dir), by=BY_PERIOD)


def run_station_popularity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_popularity(enriched_loaded(spark, tables_dir), by=BY_PERIOD)


def run_rider_behaviour_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rider_behaviour(enriched_loaded(spark, tables_dir), by=BY_PERIOD)


def run_rider_time_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rider_time_patterns(enriched_loaded(spark, tables_dir), by=BY_PERIOD)


# Check SQL (DuckDB dialect) stating the expected result over the view ``loaded_trips``, used to test the jobs above.

STAGED_TRIPS_SQL = """
SELECT ride_id, rideable_type, start_station_id, start_station_name, end_station_id, end_station_name,
       start_lat, start_lng, end_lat, end_lng,
       TRY_CAST(start_date || ' ' || start_time AS TIMESTAMP) AS started_at,
       TRY_CAST(end_date || ' ' || end_time AS TIMESTAMP) AS ended_at,
       membership AS member_casual, trip_duration_in_minutes AS duration_minutes,
       start_date, end_date, start_time, end_time, start_timestamp, end_timestamp, year, month
FROM loaded_trips
WHERE ride_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
"""

# Times come from the epoch seconds, which the jobs do not use, and bands from the library's constants.
ENRICHED_TRIPS_SQL = f"""
SELECT ride_id, rideable_type, start_station_id, start_station_name, end_station_id, end_station_name,
       start_lat, start_lng, end_lat, end_lng, begun AS started_at, make_timestamp(end_timestamp * 1000000) AS ended_at,
       membership AS member_casual, CAST(minutes AS DOUBLE) AS ride_duration_minutes, hour(begun) AS start_hour,
       isodow(begun) % 7 + 1 AS day_of_week,
       coalesce({", ".join(f"if(hour(begun) IN {tuple(range(low, high + 1))}, '{name}', NULL)" for low, high, name in TIME_BANDS)}, '{OFF_PEAK}') AS time_of_day,
       isodow(begun) > 5 AS is_weekend_ride, km AS ride_distance_km, year, month
FROM (SELECT *, make_timestamp(start_timestamp * 1000000) AS begun, (end_timestamp - start_timestamp) // 60 AS minutes,
             {great_circle_sql("start_lat", "start_lng", "end_lat", "end_lng")} AS km FROM loaded_trips)
WHERE minutes >= 1 AND km < 100 AND ride_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
"""

LATEST_PERIOD_FILTER = "year * 100 + month = (SELECT max(year * 100 + month) FROM loaded_trips)"

PEAK_USAGE_BY_MONTH_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL})
SELECT year, month, time_of_day, start_hour, CAST(count(*) AS BIGINT) AS rides_count,
       avg(ride_duration_minutes) AS avg_duration,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY year, month) AS percentage_of_total_rides
FROM enriched GROUP BY year, month, time_of_day, start_hour
"""

PEAK_USAGE_SQL = f"""
SELECT time_of_day, start_hour, rides_count, avg_duration, percentage_of_total_rides
FROM ({PEAK_USAGE_BY_MONTH_SQL}) p WHERE {LATEST_PERIOD_FILTER}
"""

STATION_POPULARITY_BY_MONTH_SQL = f"""
SELECT year, month, visit.name AS station_name,
       CAST(count_if(visit.departs) AS BIGINT) AS total_rides_started, CAST(count_if(NOT visit.departs) AS BIGINT) AS total_rides_ended,
       count(*) AS total_station_activity,
       coalesce(avg(ride_duration_minutes) FILTER (WHERE visit.departs), 0) AS avg_start_ride_duration,
       coalesce(avg(ride_duration_minutes) FILTER (WHERE NOT visit.departs), 0) AS avg_end_ride_duration,
       coalesce(avg(ride_distance_km) FILTER (WHERE visit.departs), 0) AS avg_start_ride_distance,
       coalesce(avg(ride_distance_km) FILTER (WHERE NOT visit.departs), 0) AS avg_end_ride_distance
FROM (SELECT *, unnest([{{'name': start_station_name, 'departs': true}},
                        {{'name': end_station_name, 'departs': false}}]) AS visit
      FROM ({ENRICHED_TRIPS_SQL}))
WHERE visit.name IS NOT NULL GROUP BY ALL
"""

STATION_POPULARITY_SQL = f"""
SELECT station_name, total_rides_started, total_rides_ended, total_station_activity,
       avg_start_ride_duration, avg_end_ride_duration, avg_start_ride_distance, avg_end_ride_distance
FROM ({STATION_POPULARITY_BY_MONTH_SQL}) p WHERE {LATEST_PERIOD_FILTER}
"""

# Sums per time band, rolled up to the rider type; the first band by size names the favourite.
RIDER_BEHAVIOUR_BY_MONTH_SQL = f"""
SELECT year, month, user_type, CAST(sum(n) AS BIGINT) AS total_rides, sum(minutes) / sum(n) AS avg_ride_duration,
       sum(km) / sum(n) AS avg_ride_distance, CAST(sum(free_days) AS BIGINT) AS weekend_rides,
       CAST(sum(n - free_days) AS BIGINT) AS weekday_rides,
       first(time_of_day ORDER BY n DESC, time_of_day) AS most_common_time_of_day,
       min(shortest) AS min_ride_distance, max(longest) AS max_ride_distance,
       round(60 * sum(pace) / sum(n), 2) AS avg_speed_kmh,
       round(CAST(100.0 * sum(free_days) / sum(n) AS DOUBLE), 2) AS weekend_ride_percentage
FROM (SELECT year, month, member_casual AS user_type, time_of_day, count(*) AS n,
             sum(ride_duration_minutes) AS minutes, sum(ride_distance_km) AS km,
             count_if(is_weekend_ride) AS free_days, min(ride_distance_km) AS shortest,
             max(ride_distance_km) AS longest, sum(ride_distance_km / ride_duration_minutes) AS pace
      FROM ({ENRICHED_TRIPS_SQL}) GROUP BY ALL)
GROUP BY year, month, user_type
"""

RIDER_BEHAVIOUR_SQL = f"""
SELECT user_type, total_rides, avg_ride_duration, avg_ride_distance, weekend_rides, weekday_rides,
       most_common_time_of_day, min_ride_distance, max_ride_distance, avg_speed_kmh, weekend_ride_percentage
FROM ({RIDER_BEHAVIOUR_BY_MONTH_SQL}) r WHERE {LATEST_PERIOD_FILTER}
"""

RIDER_TIME_PATTERNS_SQL = f"""
WITH enriched AS ({ENRICHED_TRIPS_SQL}),
bands AS (SELECT year, month, member_casual AS user_type, time_of_day, count(*) AS n FROM enriched GROUP BY ALL)
SELECT year, month, user_type, time_of_day, CAST(n AS BIGINT) AS rides_in_timeblock,
       CAST(n AS DOUBLE) * 100 / sum(n) OVER (PARTITION BY year, month, user_type) AS share_of_type,
       CAST(row_number() OVER (PARTITION BY year, month, user_type ORDER BY n DESC, time_of_day) AS INTEGER)
         AS rank_in_type
FROM bands
"""

STAGE_TRIPS_SQL = STAGED_TRIPS_SQL

ENRICH_TRIPS_SQL = ENRICHED_TRIPS_SQL

REBUILT_TIMESTAMPS_SQL = """
SELECT ride_id, year, month,
       TRY_CAST(start_date || ' ' || start_time AS TIMESTAMP) AS started_at,
       TRY_CAST(end_date || ' ' || end_time AS TIMESTAMP) AS ended_at
FROM loaded_trips
"""
