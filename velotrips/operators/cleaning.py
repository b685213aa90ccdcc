"""Cleaning of raw trip rows (13 CSV columns) into cleaned trips with a period.

No step here shuffles: every operation is a filter or a projection, so the job streams through
the input in one stage and its partitions follow the input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrips.functions.membership import UNKNOWN, recode_membership
from velotrips.functions.periods import period_code, period_of_code
from velotrips.functions.times import clock_time, epoch_seconds, rounded_duration

REQUIRED = ["ride_id", "started_at", "ended_at"]
FILLED = ["rideable_type", "member_casual"]


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows lacking a ride id, a start time or an end time; nothing else is checked.

    Written as IS NOT NULL predicates so that they reach the Parquet scan as pushed filters.
    """
    cond = None
    for name in REQUIRED:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return raw.where(cond)


def fill_unknown(raw: DataFrame) -> DataFrame:
    """Missing bike and rider types become 'unknown'; other values are kept as they are."""
    return raw.na.fill(UNKNOWN, subset=FILLED)


def file_period(raw: DataFrame, file_column: str = "source_file", with_valid: bool = False) -> DataFrame:
    """Add year and month from the name of each row's source file (2020-01 when it has none),
    and ``period_valid`` when asked.

    The name is searched once per row, in a projection of its own; year, month and validity are
    integer arithmetic on the result.
    """
    coded = raw.withColumn("_period_code", period_code(F.col(file_column)))
    period = period_of_code(F.col("_period_code"))
    cols = {"year": period["year"], "month": period["month"]}
    if with_valid:
        cols["period_valid"] = period["valid"]
    return coded.withColumns(cols).drop("_period_code")


def rows_in_periods(raw: DataFrame, first: int, last: int, file_column: str = "source_file") -> DataFrame:
    """Rows whose source file's period index (year * 100 + month) lies in [first, last]; a test of
    the file name in the scan's own stage, whatever the number of files.

    The test goes through a one-element array, so that the name is searched once per row. As a plain
    condition it would be repeated for every use of the year and month.
    """

    def inside(code: Column) -> Column:
        period = period_of_code(code)
        return (period["year"] * 100 + period["month"]).between(first, last)

    return raw.where(F.exists(F.array(period_code(F.col(file_column))), inside))


def cleaned_columns(started_at: Column, ended_at: Column) -> list[Column]:
    start_s = epoch_seconds(started_at)
    end_s = epoch_seconds(ended_at)
    return [
        F.col("ride_id"),
        F.col("rideable_type"),
        F.col("start_station_name"),
        F.col("start_station_id"),
        F.col("end_station_name"),
        F.col("end_station_id"),
        F.col("start_lat"),
        F.col("start_lng"),
        F.col("end_lat"),
        F.col("end_lng"),
        rounded_duration(start_s, end_s).alias("trip_duration_in_minutes"),
        F.to_date(started_at).alias("start_date"),
        clock_time(started_at).alias("start_time"),
        F.to_date(ended_at).alias("end_date"),
        clock_time(ended_at).alias("end_time"),
        start_s.alias("start_timestamp"),
        end_s.alias("end_timestamp"),
        recode_membership(F.col("member_casual")).alias("membership"),
    ]


def clean_trips(
    raw: DataFrame,
    period: tuple[int, int] | None = None,
    file_column: str = "source_file",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Raw trips -> cleaned trips with ``year`` and ``month``.

    The period is ``period`` when given (a monthly run of one archive), else the token rule applied
    to ``file_column``. Repeated rows and ride ids stay; negative durations survive. ``keep`` names
    input columns (such as ``source_file``) carried through after the period columns.
    """
    complete = fill_unknown(drop_incomplete(raw))
    if period is None:
        tagged = file_period(complete, file_column)
    else:
        tagged = complete.withColumns({"year": F.lit(int(period[0])), "month": F.lit(int(period[1]))})
    cols = cleaned_columns(F.col("started_at"), F.col("ended_at"))
    return tagged.select(
        *cols,
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        *[F.col(c) for c in keep],
    )


def to_loaded(cleaned: DataFrame) -> DataFrame:
    """Cleaned trips -> the monthly table's row form: ISO date text, NaN stored as NULL."""
    out = []
    for name, dtype in cleaned.dtypes:
        if name in ("start_date", "end_date"):
            out.append(F.col(name).cast("string").alias(name))
        elif dtype == "double":
            out.append(F.when(~F.isnan(name), F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return cleaned.select(*out)
