"""Staging of loaded (monthly table) trips: the first SQL model over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrips.functions.times import rebuild_timestamp

REQUIRED_IDS = ["ride_id", "start_station_id", "end_station_id"]


def _period_cols(df: DataFrame) -> list[str]:
    return [c for c in ("year", "month") if c in df.columns]


def rebuild_timestamps(loaded: DataFrame) -> DataFrame:
    """started_at and ended_at from the date and clock-time text of each loaded row."""
    return loaded.withColumns(
        {
            "started_at": rebuild_timestamp(F.col("start_date"), F.col("start_time")),
            "ended_at": rebuild_timestamp(F.col("end_date"), F.col("end_time")),
        }
    )


def stage_trips(loaded: DataFrame) -> DataFrame:
    """Keep rows with a ride id and both station ids, rebuild the timestamps, rename columns.

    Station names may be NULL. Year and month, when present, are carried through unchanged.
    """
    kept = loaded.where(F.col("ride_id").isNotNull() & F.col("start_station_id").isNotNull()
                        & F.col("end_station_id").isNotNull())
    return kept.select(
        "ride_id",
        "rideable_type",
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        rebuild_timestamp(F.col("start_date"), F.col("start_time")).alias("started_at"),
        rebuild_timestamp(F.col("end_date"), F.col("end_time")).alias("ended_at"),
        F.col("membership").alias("member_casual"),
        F.col("trip_duration_in_minutes").alias("duration_minutes"),
        "start_date",
        "end_date",
        "start_time",
        "end_time",
        "start_timestamp",
        "end_timestamp",
        *_period_cols(loaded),
    )
