"""Table schemas, in column order, for every stage of the trip data."""

from pyspark.sql import types as T

COORDINATES = ["start_lat", "start_lng", "end_lat", "end_lng"]

# The 13 columns of a raw trip CSV file, bound by position.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("member_casual", T.StringType()),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Raw rows as kept in the landing table: the 13 CSV columns plus where and when they arrived.
RECORD_COLUMNS = RAW_COLUMNS + ["source_file", "landed_at"]

PERIOD_COLUMNS = ["year", "month"]

# Cleaned trips, as written to the Parquet store (dates are DATE).
CLEANED_COLUMNS = [
    "ride_id",
    "rideable_type",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    *COORDINATES,
    "trip_duration_in_minutes",
    "start_date",
    "start_time",
    "end_date",
    "end_time",
    "start_timestamp",
    "end_timestamp",
    "membership",
]

# Loaded trips: cleaned trips in the monthly table, dates as ISO text, NaN as NULL.
LOADED_COLUMNS = CLEANED_COLUMNS

STAGED_COLUMNS = [
    "ride_id",
    "rideable_type",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    *COORDINATES,
    "started_at",
    "ended_at",
    "member_casual",
    "duration_minutes",
    "start_date",
    "end_date",
    "start_time",
    "end_time",
    "start_timestamp",
    "end_timestamp",
]

ENRICHED_COLUMNS = [
    "ride_id",
    "rideable_type",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    *COORDINATES,
    "started_at",
    "ended_at",
    "member_casual",
    "ride_duration_minutes",
    "start_hour",
    "day_of_week",
    "time_of_day",
    "is_weekend_ride",
    "ride_distance_km",
]

LOADED_DDL = (
    "ride_id STRING, rideable_type STRING, start_station_name STRING, start_station_id STRING, "
    "end_station_name STRING, end_station_id STRING, start_lat DOUBLE, start_lng DOUBLE, "
    "end_lat DOUBLE, end_lng DOUBLE, trip_duration_in_minutes DOUBLE, start_date STRING, "
    "start_time STRING, end_date STRING, end_time STRING, start_timestamp BIGINT, "
    "end_timestamp BIGINT, membership STRING, year INT, month INT"
)
