"""The demand forecast: tested on the latest month, and made for the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrips.functions.periods import period_key
from velotrips.operators.forecast import daily_departures, forecast_errors, forecast_month, month_after, tested_forecast
from velotrips.plans.monthly_reports import enriched_loaded
from velotrips.session import fresh_dir, stored


def publish_forecast(enriched: DataFrame, output: str) -> dict[str, str]:
    """Write three Parquet tables below ``output``: ``tested`` (the latest month forecast from earlier trips, with
    the actual departures), ``errors`` (of the forecast and of the plain average) and ``next_month`` (forecast
    from all trips, with its ``period`` as YYYYMM). Each is replaced as a whole."""
    spark = enriched.sparkSession
    daily = stored(daily_departures(enriched), "daily-departures")
    tables = {name: f"{output.rstrip('/')}/{name}" for name in ("tested", "errors", "next_month")}
    tested, month = tested_forecast(daily)
    tested.write.mode("overwrite").parquet(tables["tested"])
    forecast_errors(spark.read.parquet(tables["tested"])).write.mode("overwrite").parquet(tables["errors"])
    if month:
        coming = forecast_month(daily, month_after(month)).drop("plain")
        coming.withColumn("period", period_key(F.col("ride_date"))).write.mode("overwrite").parquet(tables["next_month"])
    return tables


def run_station_demand_forecast(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Departures per station and date of the latest month beside those forecast from the months before."""
    tables = publish_forecast(enriched_loaded(spark, tables_dir), output or fresh_dir(spark, "demand-forecast"))
    return spark.read.parquet(tables["tested"]).select("ride_date", "station_name", "departures", "predicted")
