"""Jobs over the landed ZIP archives: validation, unpacking, and landing one period as raw CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrips.functions.periods import archive_period, parse_period, period_text
from velotrips.schemas import RAW_COLUMNS
from velotrips.session import fresh_dir
from velotrips.sources.archives import (
    archive_manifest,
    archives_of_period,
    extract_archives,
    typed_records,
    unpack_with_status,
)
from velotrips.sources.csv_files import CSV_OPTIONS, read_landed_csv
from velotrips.sources.store import write_one_period
from velotrips.sources.landing import trip_archives


class NoUsableArchive(RuntimeError):
    """Raised when a period has no readable archive with trip CSV; nothing has been written."""


def run_extract_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_archives(trip_archives(spark, tables_dir))


def run_archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_manifest(trip_archives(spark, tables_dir))


def unpack_period(
    spark: SparkSession, archives: DataFrame, period: str, staging_dir: str
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Unpack a period's archives once into a staging table; return its typed records and the
    (path, status) of the archives that add no rows.

    Raises NoUsableArchive when none of them is usable; only the staging folder has been written.
    """
    parse_period(period)
    unpack_with_status(archives_of_period(archives, period)).write.mode("overwrite").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    statuses = [(r.path, r.status) for r in staged.where(F.col("member").isNull()).select("path", "status").collect()]
    bad = [(p, s) for p, s in statuses if s != "ok"]
    if len(bad) == len(statuses):
        listed = ", ".join(f"{p} ({s})" for p, s in bad) or "no archive"
        raise NoUsableArchive(f"period {period} has no usable archive: {listed}")
    return typed_records(staged), bad


def latest_usable_period(archives: DataFrame) -> str:
    """The latest period that has at least one usable archive.

    Periods are listed from the archive names alone (the content column is not read); only the
    archives of the candidate periods, newest first, are opened until one is usable.
    """
    period = archive_period(F.col("path"))
    index = (period["year"] * 100 + period["month"]).alias("p")
    candidates = [r["p"] for r in archives.select(index).where(F.col("p").isNotNull()).distinct().collect()]
    for p in sorted(candidates, reverse=True):
        text = period_text(*divmod(int(p), 100))
        statuses = archive_manifest(archives_of_period(archives, text)).select("status").collect()
        if any(r.status == "ok" for r in statuses):
            return text
    raise NoUsableArchive("no archive is usable")


def land_archive_month(
    spark: SparkSession, archives: DataFrame, period: str, landing_root: str
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Unpack one period's archives into its raw CSV landing folder, replacing the folder.

    Returns the folder read back and the unusable archives by path.
    """
    year, month = parse_period(period)
    records, bad = unpack_period(spark, archives, period, fresh_dir(spark, "unpacked"))
    rows = records.select(*RAW_COLUMNS, F.lit(year).alias("year"), F.lit(month).alias("month"))
    write_one_period(rows, landing_root, year, month, fmt="csv", options=CSV_OPTIONS)
    landed = read_landed_csv(spark, landing_root).where((F.col("year") == year) & (F.col("month") == month))
    return landed, bad


def run_land_archive_month(
    spark: SparkSession, tables_dir: str, period: str | None = None, landing_root: str | None = None
) -> DataFrame:
    """Land the latest usable period's archives (or ``period``'s) as raw CSV and read it back."""
    archives = trip_archives(spark, tables_dir)
    chosen = period or latest_usable_period(archives)
    landed, _ = land_archive_month(spark, archives, chosen, landing_root or fresh_dir(spark, "landing"))
    return landed
