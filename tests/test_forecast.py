"""The demand forecast beats or equals the plain average on months that it has not seen."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from velotrips.operators import forecast
from velotrips.plans.forecast_jobs import publish_forecast, run_station_demand_forecast
from velotrips.plans.monthly_reports import enriched_loaded


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_error_beside_the_plain_average(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = run_station_demand_forecast(spark, folder).collect()
    trips = [(r[0].date(), r[1]) for r in enriched_loaded(spark, folder).select("started_at", "start_station_name").collect() if r[1] is not None]
    month = max(d for d, _ in trips).replace(day=1)
    past = [t for t in trips if t[0] < month]
    days = (month - min(d for d, _ in past)).days
    plain = {s: sum(t[1] == s for t in past) / days for s in {s for _, s in past}}
    assert {(r.ride_date, r.station_name) for r in rows} == {(month + dt.timedelta(days=k), s) for s in plain for k in range((forecast.month_after(month) - month).days)}
    assert all(r.departures == trips.count((r.ride_date, r.station_name)) for r in rows[:200]) and sum(r.departures for r in rows) > 0
    assert all(math.isfinite(r.predicted) and r.predicted >= 0 for r in rows)
    error = sum((r.predicted - r.departures) ** 2 for r in rows)
    assert error <= 1.02**2 * sum((plain[r.station_name] - r.departures) ** 2 for r in rows)


def test_only_earlier_trips_count(spark):
    """Departures made up for the test: a busy and a quiet station, busier in summer and at weekends."""
    start, rows = dt.date(2023, 1, 1), []
    for k in range(609):
        date = start + dt.timedelta(days=k)
        season = (3 if 5 <= date.month <= 8 else 1) * (2 if date.weekday() > 4 else 1)
        rows += [(date, "busy", 10 * season), *([(date, "quiet", season)] if k % 2 else [])]
    daily = spark.createDataFrame(rows, "ride_date date, station_name string, departures long")
    tested, month = forecast.tested_forecast(daily)
    assert month == dt.date(2024, 8, 1)
    errors = forecast.forecast_errors(tested).first()
    assert errors.rmse < 0.3 * errors.plain_rmse
    changed = daily.withColumn("departures", F.when(F.col("ride_date") >= F.lit(month), 999).otherwise(F.col("departures")))
    again, _ = forecast.tested_forecast(changed)
    assert sorted(tested.select("ride_date", "station_name", "predicted").collect()) == sorted(again.select("ride_date", "station_name", "predicted").collect())
    assert forecast.tested_forecast(daily.where("ride_date < '2023-02-01'"))[0].count() == 0
    assert forecast.tested_forecast(daily.limit(0))[0].count() == 0


def test_next_month_is_published(spark, data_root, tmp_path):
    enriched = enriched_loaded(spark, f"{data_root}/sf0.001")
    for _ in range(2):
        tables = publish_forecast(enriched, f"{tmp_path}/out")
    coming = spark.read.parquet(tables["next_month"])
    assert {r[0] for r in coming.select(F.trunc("ride_date", "month")).distinct().collect()} == {dt.date(2025, 1, 1)}
    assert [r.period for r in coming.select("period").distinct().collect()] == ["202501"]
    assert coming.where("predicted > 0").count() == coming.count() > 1000 and spark.read.parquet(tables["errors"]).count() == 1
