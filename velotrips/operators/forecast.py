"""Daily departures per station, forecast for a month from the trips before it.

A station's rate times a factor for the day gives the forecast. The factors, one per month of the year and
one per weekday, are shared by all stations. Each station's own rate is drawn towards the mean of all
stations, the more so the fewer trips it has seen and the more alike stations are (a Poisson rate with a
gamma prior fitted to the stations).
"""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTOR_WEIGHT = 30.0  # trips at the mean rate that are added to each month and weekday
MOST_PRIOR = 1e6


def daily_departures(enriched: DataFrame) -> DataFrame:
    """``departures`` by ``ride_date`` and ``station_name``, for dates with any."""
    named = enriched.where(F.col("start_station_name").isNotNull())
    return named.groupBy(F.to_date("started_at").alias("ride_date"), F.col("start_station_name").alias("station_name")).agg(F.count("*").alias("departures"))


def month_after(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def _factor(days: DataFrame, rate: float, number: Column) -> Column:
    """Trips on days with the same ``number`` against the mean; 1 for numbers without a day."""
    own = days.groupBy(number.alias("number")).agg(F.sum("departures").alias("trips"), F.count("*").alias("days")).collect()
    known = {r["number"]: (r["trips"] + FACTOR_WEIGHT) / (r["days"] * rate + FACTOR_WEIGHT) for r in own}
    return F.coalesce(F.create_map(*[F.lit(x) for x in chain(*known.items())])[number], F.lit(1.0))


def forecast_month(daily: DataFrame, month: dt.date) -> DataFrame:
    """``predicted`` departures and the ``plain`` average for every date of ``month`` and every station with a
    departure before it; later trips are not looked at. Without earlier trips there are no rows."""
    past = daily.where(F.col("ride_date") < F.lit(month))
    first = past.agg(F.min("ride_date")).first()[0]
    if first is None:
        return daily.select("ride_date", "station_name", F.lit(0.0).alias("predicted"), F.lit(0.0).alias("plain")).limit(0)
    days = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(month - dt.timedelta(days=1)))).alias("ride_date"))
    days = days.join(past.groupBy("ride_date").agg(F.sum("departures").alias("departures")), "ride_date", "left").fillna(0)
    n_days, trips = days.agg(F.count("*"), F.sum("departures")).first()
    factor = _factor(days, trips / n_days, F.month("ride_date")) * _factor(days, trips / n_days, F.dayofweek("ride_date"))
    exposure = days.agg(F.sum(factor)).first()[0]

    stations = past.groupBy("station_name").agg(F.sum("departures").alias("trips"))
    mean, variance = stations.agg(F.avg("trips"), F.var_samp("trips")).first()
    prior = min(MOST_PRIOR, mean**2 / max((variance or 0) - mean, mean**2 / MOST_PRIOR))
    rate = (F.col("trips") + prior) / (exposure * (1 + prior / mean))
    dates = F.explode(F.sequence(F.lit(month), F.lit(month_after(month) - dt.timedelta(days=1)))).alias("ride_date")
    return stations.select("station_name", dates, rate.alias("rate"), (F.col("trips") / n_days).alias("plain")).select(
        "ride_date", "station_name", (F.col("rate") * factor).alias("predicted"), "plain"
    )


def tested_forecast(daily: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """The latest month as forecast from the months before it, beside its actual ``departures``."""
    last = daily.agg(F.max("ride_date")).first()[0]
    month = last.replace(day=1) if last else None
    found = forecast_month(daily, month or dt.date(1970, 1, 1))
    tested = found.join(daily, ["ride_date", "station_name"], "left").select(
        "ride_date", "station_name", F.coalesce("departures", F.lit(0).cast("long")).alias("departures"), "predicted", "plain"
    )
    return tested, month


def forecast_errors(tested: DataFrame) -> DataFrame:
    """Root mean square error of the forecast and of the plain average."""
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("departures")) ** 2))
    return tested.agg(F.count("*").alias("forecasts"), error("predicted").alias("rmse"), error("plain").alias("plain_rmse"))
