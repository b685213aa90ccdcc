"""Jobs over raw trip rows: the cleaning steps one by one, per-trip measures, and quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrips.operators import quality
from velotrips.operators.cleaning import clean_trips, drop_incomplete, fill_unknown
from velotrips.session import fresh_dir
from velotrips.sources.landing import loaded_trips, ride_records
from velotrips.sources.store import write_table


def run_drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(ride_records(spark, tables_dir))


def run_fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_unknown(drop_incomplete(ride_records(spark, tables_dir)))


def run_recode_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.membership_audit(ride_records(spark, tables_dir))


def run_trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_durations(ride_records(spark, tables_dir))


def run_trip_time_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_time_bands(ride_records(spark, tables_dir))


def run_trip_distance_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_distance_km(ride_records(spark, tables_dir))


def run_period_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_periods(ride_records(spark, tables_dir))


def run_check_not_null_ride_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_ride_ids(ride_records(spark, tables_dir))


def run_check_unique_ride_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = quality.repeated_ride_ids(loaded_trips(spark, tables_dir))
    return listing.select("year", "month", "ride_id", "copies")


def run_conflicting_ride_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_ride_versions(ride_records(spark, tables_dir))


def run_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_rows(ride_records(spark, tables_dir))


def run_station_id_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.station_id_name_conflicts(ride_records(spark, tables_dir))


def run_coordinate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.coordinate_anomalies(ride_records(spark, tables_dir))


def run_duration_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duration_anomalies(clean_trips(ride_records(spark, tables_dir)))


def run_missing_station_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_station_share(clean_trips(ride_records(spark, tables_dir)))


def run_quality_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage survival counts per source period, written to a quality table of this run."""
    out = out_dir or fresh_dir(spark, "quality_counts")
    return write_table(quality.quality_counts(ride_records(spark, tables_dir)), out)


def run_quarantine_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows the chain drops, with their first failed rule, written to a table of their own."""
    out = out_dir or fresh_dir(spark, "quarantine")
    return write_table(quality.quarantine_rows(ride_records(spark, tables_dir)), out, partition_by=("reason",))


# Check SQL (DuckDB dialect) stating the expected result over the view ``ride_records``, used to test the jobs above.
# Raw times are read as wall-clock timestamps (their UTC clock reading). NaN tests go through text
# so that no optimizer statistics of the Parquet files can decide them.

RAW_ROWS_SQL = """
SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at,
                  timezone('UTC', landed_at) AS landed_at)
FROM ride_records
"""

FILE_PERIODS_SQL = """
SELECT source_file,
       CAST(CASE WHEN ok THEN y ELSE 2020 END AS INTEGER) AS year,
       CAST(CASE WHEN ok THEN m ELSE 1 END AS INTEGER) AS month,
       ok AS valid
FROM (SELECT source_file, y, m, coalesce(tok IS NOT NULL AND m BETWEEN 1 AND 12, false) AS ok
      FROM (SELECT source_file, tok, TRY_CAST(substr(tok, 1, 4) AS INTEGER) AS y,
                   CASE WHEN length(tok) = 6 THEN TRY_CAST(substr(tok, 5, 2) AS INTEGER) ELSE 1 END AS m
            FROM (SELECT source_file,
                         list_filter(string_split(split_part(string_split(source_file, '/')[-1], '.', 1), '_'),
                                     lambda t: regexp_full_match(t, '[0-9]{6}|[0-9]{4}'))[1] AS tok
                  FROM (SELECT DISTINCT source_file FROM ride_records))))
"""

TIMED_ROWS_SQL = f"""
SELECT *, CAST(floor(epoch(started_at)) AS BIGINT) AS s, CAST(floor(epoch(ended_at)) AS BIGINT) AS e
FROM ({RAW_ROWS_SQL})
"""

CLEANED_TRIPS_SQL = f"""
SELECT r.ride_id, coalesce(r.rideable_type, 'unknown') AS rideable_type, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
       round(CAST(e - s AS DOUBLE) / 60) AS trip_duration_in_minutes,
       CAST(started_at AS DATE) AS start_date, strftime(started_at, '%H:%M:%S') AS start_time,
       CAST(ended_at AS DATE) AS end_date, strftime(ended_at, '%H:%M:%S') AS end_time,
       s AS start_timestamp, e AS end_timestamp,
       CASE WHEN member_casual = 'member' THEN 'Yes' WHEN member_casual = 'casual' THEN 'No'
            ELSE 'unknown' END AS membership,
       p.year, p.month
FROM ({TIMED_ROWS_SQL}) r JOIN ({FILE_PERIODS_SQL}) p USING (source_file)
WHERE r.ride_id IS NOT NULL AND r.started_at IS NOT NULL AND r.ended_at IS NOT NULL
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({RAW_ROWS_SQL}) WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
"""

FILL_UNKNOWN_SQL = f"""
SELECT * REPLACE (coalesce(rideable_type, 'unknown') AS rideable_type,
                  coalesce(member_casual, 'unknown') AS member_casual)
FROM ({DROP_INCOMPLETE_SQL})
"""

RECODE_MEMBERSHIP_SQL = """
SELECT member_casual, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN member_casual = 'member' THEN 'Yes' WHEN member_casual = 'casual' THEN 'No'
            ELSE 'unknown' END AS membership
FROM ride_records GROUP BY member_casual
"""

TRIP_DURATIONS_SQL = f"""
SELECT ride_id, source_file, s AS start_timestamp, e AS end_timestamp,
       round(CAST(e - s AS DOUBLE) / 60) AS trip_duration_in_minutes,
       CAST(trunc(CAST(e - s AS DOUBLE) / 60) AS BIGINT) AS elapsed_minutes
FROM ({TIMED_ROWS_SQL}) WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
"""

TRIP_TIME_BANDS_SQL = f"""
SELECT ride_id, started_at, CAST(hour(started_at) AS BIGINT) AS start_hour,
       CAST(dayofweek(started_at) + 1 AS BIGINT) AS day_of_week,
       CASE WHEN hour(started_at) BETWEEN 6 AND 10 THEN 'Morning Rush'
            WHEN hour(started_at) BETWEEN 11 AND 15 THEN 'Midday'
            WHEN hour(started_at) BETWEEN 16 AND 19 THEN 'Evening Rush' ELSE 'Off Peak' END AS time_of_day,
       dayofweek(started_at) IN (0, 6) AS is_weekend_ride
FROM ({RAW_ROWS_SQL}) WHERE started_at IS NOT NULL
"""

DISTANCE_SQL_EXPR = """6371 * acos(greatest(-1.0, least(1.0,
    cos(start_lat * 3.14159265359 / 180) * cos(end_lat * 3.14159265359 / 180)
    * cos(end_lng * 3.14159265359 / 180 - start_lng * 3.14159265359 / 180)
    + sin(start_lat * 3.14159265359 / 180) * sin(end_lat * 3.14159265359 / 180))))"""

VALID_COORDINATES_SQL_EXPR = """(start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL
    AND end_lng IS NOT NULL AND NOT isnan(CAST(CAST(start_lat AS VARCHAR) AS DOUBLE)) AND NOT isnan(CAST(CAST(start_lng AS VARCHAR) AS DOUBLE)) AND NOT isnan(CAST(CAST(end_lat AS VARCHAR) AS DOUBLE))
    AND NOT isnan(CAST(CAST(end_lng AS VARCHAR) AS DOUBLE)))"""

TRIP_DISTANCE_KM_SQL = f"""
SELECT ride_id, source_file, {DISTANCE_SQL_EXPR} AS ride_distance_km
FROM ride_records WHERE {VALID_COORDINATES_SQL_EXPR}
"""

CHECK_NOT_NULL_RIDE_ID_SQL = f"SELECT * FROM ({RAW_ROWS_SQL}) WHERE ride_id IS NULL"

CHECK_UNIQUE_RIDE_ID_SQL = """
SELECT year, month, ride_id, CAST(count(*) AS BIGINT) AS copies
FROM loaded_trips WHERE ride_id IS NOT NULL GROUP BY year, month, ride_id HAVING count(*) > 1
"""

CONFLICTING_RIDE_VERSIONS_SQL = f"""
SELECT ride_id, CAST(count(DISTINCT (rideable_type, started_at, ended_at, start_station_name, start_station_id,
                     end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual))
                     AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM ({RAW_ROWS_SQL}) WHERE ride_id IS NOT NULL GROUP BY ride_id
HAVING count(DISTINCT (rideable_type, started_at, ended_at, start_station_name, start_station_id,
                       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
                       member_casual)) > 1
"""

LATE_ROWS_SQL = f"""
SELECT r.source_file, p.year, p.month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE year(started_at) * 12 + month(started_at) < p.year * 12 + p.month) AS BIGINT)
         AS before_period,
       CAST(count(*) FILTER (WHERE year(started_at) * 12 + month(started_at) > p.year * 12 + p.month) AS BIGINT)
         AS after_period,
       CAST(count(*) FILTER (WHERE started_at IS NULL) AS BIGINT) AS no_start
FROM ({RAW_ROWS_SQL}) r JOIN ({FILE_PERIODS_SQL}) p USING (source_file)
WHERE p.valid GROUP BY r.source_file, p.year, p.month
"""

STATION_ID_NAME_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT start_station_id AS id, start_station_name AS name FROM ride_records
  WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name FROM ride_records
  WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL)
SELECT 'id_many_names' AS kind, id AS value, CAST(count(DISTINCT name) AS BIGINT) AS distinct_values,
       CAST(count(*) AS BIGINT) AS occurrences
FROM pairs GROUP BY id HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT 'name_many_ids', name, CAST(count(DISTINCT id) AS BIGINT), CAST(count(*) AS BIGINT)
FROM pairs GROUP BY name HAVING count(DISTINCT id) >= 2
"""

COORDINATE_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT ride_id, source_file, start_lat, start_lng, end_lat, end_lng,
         CASE WHEN start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL THEN 'missing'
              WHEN isnan(CAST(CAST(start_lat AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(start_lng AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(end_lat AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(end_lng AS VARCHAR) AS DOUBLE)) THEN 'not_a_number'
              WHEN (start_lat = 0 AND start_lng = 0) OR (end_lat = 0 AND end_lng = 0) THEN 'zero_point'
              WHEN abs(start_lat) > 90 OR abs(end_lat) > 90 OR abs(start_lng) > 180 OR abs(end_lng) > 180
                THEN 'out_of_range'
              WHEN {DISTANCE_SQL_EXPR} >= 100 THEN 'too_far' END AS anomaly
  FROM ride_records) WHERE anomaly IS NOT NULL
"""

DURATION_ANOMALIES_SQL = f"""
SELECT year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE end_timestamp - start_timestamp < 0) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE end_timestamp - start_timestamp = 0) AS BIGINT) AS zero,
       CAST(count(*) FILTER (WHERE end_timestamp - start_timestamp BETWEEN 1 AND 59) AS BIGINT) AS under_minute,
       CAST(count(*) FILTER (WHERE end_timestamp - start_timestamp > 86400) AS BIGINT) AS over_day
FROM ({CLEANED_TRIPS_SQL}) GROUP BY year, month
"""

MISSING_STATION_SHARE_SQL = f"""
SELECT year, month, rideable_type, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE start_station_id IS NULL) AS BIGINT) AS no_start_station,
       CAST(count(*) FILTER (WHERE end_station_id IS NULL) AS BIGINT) AS no_end_station,
       CAST(count(*) FILTER (WHERE start_station_id IS NULL OR end_station_id IS NULL) AS BIGINT)
         AS dropped_by_station,
       CAST(count(*) FILTER (WHERE start_station_id IS NULL OR end_station_id IS NULL) AS DOUBLE) * 100
         / count(*) AS dropped_share
FROM ({CLEANED_TRIPS_SQL}) GROUP BY year, month, rideable_type
"""

_REASON_SQL = f"""CASE WHEN ride_id IS NULL THEN 'missing_id'
     WHEN started_at IS NULL THEN 'missing_start'
     WHEN ended_at IS NULL THEN 'missing_end'
     WHEN start_station_id IS NULL THEN 'missing_start_station_id'
     WHEN end_station_id IS NULL THEN 'missing_end_station_id'
     WHEN trunc(CAST(e - s AS DOUBLE) / 60) <= 0 THEN 'short_or_negative'
     WHEN NOT {VALID_COORDINATES_SQL_EXPR} THEN 'missing_coordinates'
     WHEN NOT ({DISTANCE_SQL_EXPR} < 100) THEN 'too_far' END"""

QUARANTINE_ROWS_SQL = f"""
SELECT * EXCLUDE (s, e) FROM (SELECT *, {_REASON_SQL} AS reason FROM ({TIMED_ROWS_SQL}))
WHERE reason IS NOT NULL
"""

QUALITY_COUNTS_SQL = f"""
WITH tagged AS (
  SELECT p.year, p.month, r.ride_id, {_REASON_SQL} AS reason
  FROM ({TIMED_ROWS_SQL}) r JOIN ({FILE_PERIODS_SQL}) p USING (source_file)),
rep AS (
  SELECT year, month, count(*) AS n FROM (
    SELECT year, month, ride_id FROM tagged
    WHERE ride_id IS NOT NULL AND coalesce(reason NOT IN ('missing_id', 'missing_start', 'missing_end'), true)
    GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL)
SELECT t.year, t.month, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE coalesce(reason NOT IN ('missing_id', 'missing_start', 'missing_end'), true))
            AS BIGINT) AS cleaned_rows,
       CAST(count(*) FILTER (WHERE coalesce(reason NOT IN ('missing_id', 'missing_start', 'missing_end',
            'missing_start_station_id', 'missing_end_station_id'), true)) AS BIGINT) AS staged_rows,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS enriched_rows,
       CAST(count(*) FILTER (WHERE ride_id IS NULL) AS BIGINT) AS null_ids,
       CAST(coalesce(any_value(rep.n), 0) AS BIGINT) AS repeated_ids
FROM tagged t LEFT JOIN rep ON t.year = rep.year AND t.month = rep.month
GROUP BY t.year, t.month
"""
