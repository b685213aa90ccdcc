"""Access to the landing tables a deployment provides as Parquet under one folder.

``ride_records`` holds raw trip rows as read from the monthly CSV files, ``loaded_trips`` the
monthly warehouse tables, ``trip_archives`` a binary-file listing of the ZIP archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrips.functions.periods import parse_period
from velotrips.session import use_wall_clock


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_wall_clock(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ride_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_records")


def loaded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_trips")


def trip_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_archives")


def latest_period(df: DataFrame) -> tuple[int, int]:
    """The most recent (year, month) present; a one-row aggregate, typically answered from
    Parquet statistics or partition values."""
    row = df.agg(F.max(F.col("year") * 100 + F.col("month")).alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError("the table holds no period")
    return divmod(int(row["p"]), 100)


def resolve_period(df: DataFrame, period: str | tuple[int, int] | None) -> tuple[int, int]:
    """A run parameter ('YYYYMM', (year, month) or None for the latest period) as (year, month)."""
    if period is None:
        return latest_period(df)
    if isinstance(period, str):
        return parse_period(period)
    return int(period[0]), int(period[1])


def in_period(df: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one period; on a table partitioned by year and month this prunes to one folder."""
    return df.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
