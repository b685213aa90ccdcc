"""Enrichment of staged trips: time measures, distance, and removal of invalid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrips.functions.geo import great_circle_km, valid_coordinate
from velotrips.functions.times import day_of_week, elapsed_minutes, start_hour, time_of_day, weekend_flag
from velotrips.schemas import COORDINATES

# A trip must last more than this many whole minutes and be shorter than this many km.
MIN_WHOLE_MINUTES = 0
MAX_DISTANCE_KM = 100.0


def trip_measures(trips: DataFrame) -> DataFrame:
    """Add start_hour, day_of_week, time_of_day, is_weekend_ride, elapsed and distance columns."""
    hour = start_hour(F.col("started_at"))
    weekday = day_of_week(F.col("started_at"))
    return trips.withColumns(
        {
            "start_hour": hour,
            "day_of_week": weekday,
            "time_of_day": time_of_day(hour),
            "is_weekend_ride": weekend_flag(weekday),
            "elapsed_minutes": elapsed_minutes(F.col("started_at"), F.col("ended_at")),
            "ride_distance_km": great_circle_km(*[F.col(c) for c in COORDINATES]),
        }
    )


def valid_trip(min_minutes: int = MIN_WHOLE_MINUTES, max_km: float = MAX_DISTANCE_KM):
    """Predicate over trip_measures output: long enough, all coordinates known, not too far."""
    cond = F.col("elapsed_minutes") > F.lit(min_minutes)
    for c in COORDINATES:
        cond = cond & valid_coordinate(F.col(c))
    return cond & (F.col("ride_distance_km") < F.lit(max_km))


def enrich_trips(
    staged: DataFrame,
    min_minutes: int = MIN_WHOLE_MINUTES,
    max_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Staged trips -> enriched trips (19 columns, plus year and month when present).

    ride_duration_minutes prefers the truncated whole minutes and falls back to the rounded
    duration; the filter keeps only rows whose whole minutes exceed ``min_minutes``, so the
    fallback never reaches the output but the value is a double.
    """
    measured = trip_measures(staged)
    kept = measured.where(valid_trip(min_minutes, max_km))
    periods = [c for c in ("year", "month") if c in staged.columns]
    return kept.select(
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
        F.coalesce(F.col("elapsed_minutes").cast("double"), F.col("duration_minutes")).alias(
            "ride_duration_minutes"
        ),
        "start_hour",
        "day_of_week",
        "time_of_day",
        "is_weekend_ride",
        "ride_distance_km",
        *periods,
    )
