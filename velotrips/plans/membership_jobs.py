"""Stations whose casual riders ride like members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrips.operators.prospects import member_scores, score_errors, station_prospects
from velotrips.plans.monthly_reports import enriched_loaded
from velotrips.session import fresh_dir


def publish_prospects(enriched: DataFrame, output: str) -> dict[str, str]:
    """Write three Parquet tables below ``output``: ``trips`` (every trip with its score), ``stations`` (casual trips
    and their mean score) and ``errors`` (log loss of the scores and of the plain estimate). Each is replaced
    as a whole."""
    tables = {name: f"{output.rstrip('/')}/{name}" for name in ("trips", "stations", "errors")}
    member_scores(enriched).write.mode("overwrite").parquet(tables["trips"])
    scored = enriched.sparkSession.read.parquet(tables["trips"])
    station_prospects(scored).write.mode("overwrite").parquet(tables["stations"])
    score_errors(scored).write.mode("overwrite").parquet(tables["errors"])
    return tables


def run_membership_prospects(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every enriched trip of the monthly tables with the probability that a member rode it."""
    tables = publish_prospects(enriched_loaded(spark, tables_dir), output or fresh_dir(spark, "membership-prospects"))
    return spark.read.parquet(tables["trips"]).select(
        "ride_id", "year", "month", "start_station_name", "started_at", "ride_duration_minutes", "member_casual", "member_score"
    )
