"""Time measures of a trip: epoch seconds, durations, clock text, hour, weekday and time band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day bands by start hour, both ends included; every other hour is 'Off Peak'.
TIME_BANDS = (
    (6, 10, "Morning Rush"),
    (11, 15, "Midday"),
    (16, 19, "Evening Rush"),
)
OFF_PEAK = "Off Peak"

# Weekday numbers of Saturday and Sunday when Sunday is 1 and Saturday 7.
WEEKEND_DAYS = (1, 7)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of the wall-clock time read as UTC; fractions are dropped."""
    return F.unix_timestamp(ts)


def rounded_duration(start_seconds: Column, end_seconds: Column) -> Column:
    """Elapsed minutes rounded half away from zero: 150 s gives 3.0 and -30 s gives -1.0."""
    return F.round((end_seconds - start_seconds) / F.lit(60.0))


def elapsed_minutes(started_at: Column, ended_at: Column) -> Column:
    """Whole minutes between two times cut to whole seconds, truncated toward zero."""
    seconds = F.unix_timestamp(ended_at) - F.unix_timestamp(started_at)
    # The cast truncates toward zero: -90 s gives -1, 150 s gives 2.
    return (seconds / F.lit(60)).cast("long")


def clock_time(ts: Column) -> Column:
    """24-hour clock text in whole seconds, e.g. '06:00:00'."""
    return F.date_format(ts, "HH:mm:ss")


def rebuild_timestamp(date_text: Column, time_text: Column) -> Column:
    """Join date and clock text with one space and read it as a timestamp.

    ``concat`` (not ``concat_ws``) keeps a NULL part NULL; text that is not a date-time gives NULL.
    """
    return F.concat(date_text, F.lit(" "), time_text).try_cast("timestamp")


def start_hour(ts: Column) -> Column:
    return F.hour(ts).cast("long")


def day_of_week(ts: Column) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(ts).cast("long")


def time_of_day(hour: Column) -> Column:
    expr = None
    for low, high, label in TIME_BANDS:
        cond = hour.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OFF_PEAK)


def weekend_flag(weekday: Column) -> Column:
    """True on Saturdays and Sundays; never NULL."""
    return F.when(weekday.isin(*WEEKEND_DAYS), True).otherwise(False)
