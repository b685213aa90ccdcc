"""Column expressions. All are native Spark expressions, so they stay inside whole-stage codegen."""

from velotrips.functions.geo import great_circle_km, nan_to_null, valid_coordinate
from velotrips.functions.periods import period_from_name, period_key
from velotrips.functions.times import (
    clock_time,
    day_of_week,
    elapsed_minutes,
    epoch_seconds,
    rebuild_timestamp,
    rounded_duration,
    start_hour,
    time_of_day,
    weekend_flag,
)
from velotrips.functions.membership import recode_membership

__all__ = [
    "clock_time",
    "day_of_week",
    "elapsed_minutes",
    "epoch_seconds",
    "great_circle_km",
    "nan_to_null",
    "period_from_name",
    "period_key",
    "rebuild_timestamp",
    "recode_membership",
    "rounded_duration",
    "start_hour",
    "time_of_day",
    "valid_coordinate",
    "weekend_flag",
]
