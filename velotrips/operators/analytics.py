"""Multi-month analytics over enriched trips: summaries, trends, rankings, flows and distributions.

All are grouped aggregations with partial combining; the windows that follow them run over the
already-aggregated rows (a few per period, type or station), never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrips.functions.membership import CASUAL_CODE, MEMBER_CODE, UNKNOWN
from velotrips.operators.reports import KM, MINUTES, station_sides

PERIOD = ["year", "month"]

# Width of a duration band in minutes, and the start of the open-ended last band.
BAND_MINUTES = 5
LAST_BAND_START = 60


def monthly_summary(enriched: DataFrame) -> DataFrame:
    """One row of headline figures per period, in one aggregation. The station names of a period
    are gathered as a set, which is as large as the station list."""
    rider = F.col("member_casual")
    stations = F.array_union(F.collect_set("start_station_name"), F.collect_set("end_station_name"))
    return enriched.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(rider == MEMBER_CODE).alias("member_rides"),
        F.count_if(rider == CASUAL_CODE).alias("casual_rides"),
        F.count_if(rider == UNKNOWN).alias("unknown_rides"),
        F.count_if(F.col("is_weekend_ride")).alias("weekend_rides"),
        F.avg(MINUTES).alias("avg_duration"),
        F.avg(KM).alias("avg_distance"),
        F.sum(KM).alias("total_distance_km"),
        F.size(stations).cast("long").alias("stations_used"),
    )


def monthly_trend(enriched: DataFrame) -> DataFrame:
    """Trips per rider type and period, with the previous calendar month's trips and the change."""
    rides = enriched.groupBy(*PERIOD, F.col("member_casual").alias("user_type")).agg(
        F.count(F.lit(1)).alias("rides")
    )
    index = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("user_type").orderBy(index)
    prior = F.when(F.lag(index).over(w) == index - 1, F.lag("rides").over(w))
    with_prev = rides.withColumn("prev_rides", prior)
    change = F.round((F.col("rides") - F.col("prev_rides")) * F.lit(100.0) / F.col("prev_rides"), 2)
    return with_prev.select(
        *PERIOD, "user_type", "rides", "prev_rides", F.when(F.col("prev_rides").isNotNull(), change).alias("change_pct")
    )


def top_stations(popularity_by_month: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest station names of each period; Spark limits each period's rows before the
    shuffle (a window group limit), so only ``n`` rows per task and period move."""
    w = Window.partitionBy(*PERIOD).orderBy(F.desc("total_station_activity"), "station_name")
    ranked = popularity_by_month.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        *PERIOD, "rank", "station_name", "total_rides_started", "total_rides_ended", "total_station_activity"
    )


def station_pair_flows(enriched: DataFrame) -> DataFrame:
    """Trips between each (start name, end name) pair over all periods."""
    named = enriched.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
    agg = named.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(MINUTES).alias("avg_duration"),
        F.avg(KM).alias("avg_distance"),
        F.count_if(F.col("member_casual") == MEMBER_CODE).alias("members"),
    )
    return agg.select(
        "start_station_name",
        "end_station_name",
        "trips",
        "avg_duration",
        "avg_distance",
        (F.col("members") * F.lit(100.0) / F.col("trips")).alias("member_share"),
    )


def rideable_type_usage(enriched: DataFrame) -> DataFrame:
    """Trips, means and speed per bike type and period, with the type's share of the period."""
    agg = enriched.groupBy(*PERIOD, "rideable_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(MINUTES).alias("avg_duration"),
        F.avg(KM).alias("avg_distance"),
        F.avg(F.try_divide(F.col(KM), F.col(MINUTES)) * F.lit(60.0)).alias("avg_speed_kmh"),
    )
    month_total = F.sum("rides").over(Window.partitionBy(*PERIOD))
    return agg.withColumn("share_of_month", F.col("rides") * F.lit(100.0) / month_total)


def hourly_usage_by_weekday(enriched: DataFrame) -> DataFrame:
    """Trips and mean duration per weekday and start hour over all periods."""
    agg = enriched.groupBy("day_of_week", "start_hour").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(MINUTES).alias("avg_duration")
    )
    return agg.withColumn("is_weekend_ride", F.col("day_of_week").isin(1, 7))


def station_daily_activity(enriched: DataFrame) -> DataFrame:
    """Departures (on the start date) and arrivals (on the end date) per station name and day."""

    def side(name: str, ts: str, is_start: bool):
        return F.struct(
            F.to_date(F.col(ts)).alias("ride_date"),
            F.col(name).alias("station_name"),
            F.lit(is_start).alias("is_start"),
        )

    sides = enriched.select(
        F.inline(F.array(side("start_station_name", "started_at", True), side("end_station_name", "ended_at", False)))
    ).where(F.col("station_name").isNotNull())
    agg = sides.groupBy("ride_date", "station_name").agg(
        F.count_if(F.col("is_start")).alias("departures"),
        F.count_if(~F.col("is_start")).alias("arrivals"),
    )
    return agg.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def duration_band(minutes: Column) -> Column:
    """Start of a trip's five-minute duration band; 60 for an hour and more."""
    return (
        F.when(minutes < LAST_BAND_START, F.floor(minutes / BAND_MINUTES) * BAND_MINUTES)
        .otherwise(F.lit(LAST_BAND_START))
        .cast("int")
    )


def duration_distribution(enriched: DataFrame) -> DataFrame:
    """Trips per duration band, rider type and period, with the band's share of the type."""
    agg = enriched.groupBy(
        *PERIOD, F.col("member_casual").alias("user_type"), duration_band(F.col(MINUTES)).alias("band_start_minutes")
    ).agg(F.count(F.lit(1)).alias("rides"))
    type_total = F.sum("rides").over(Window.partitionBy(*PERIOD, "user_type"))
    return agg.withColumn("share_of_type", F.col("rides") * F.lit(100.0) / type_total)


# Sketch settings: relative standard deviation of the distinct-count sketch and the accuracy
# parameter of the quantile sketch (rank error about 1 / accuracy of the group size).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_duration_quantiles(enriched: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per time band (mergeable sketches)."""
    agg = enriched.groupBy("time_of_day").agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx(MINUTES, list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "time_of_day",
        "rides",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_stations(enriched: DataFrame) -> DataFrame:
    """Estimated distinct start and end station names per period (HyperLogLog++ sketches)."""
    return enriched.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("rides"),
        F.approx_count_distinct("start_station_name", DISTINCT_RSD).alias("start_stations"),
        F.approx_count_distinct("end_station_name", DISTINCT_RSD).alias("end_stations"),
    )


def top_departure_stations(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest start station names over raw trips, with their departure counts.

    Station names are few, so the per-name counts are exact: map-side partial counts leave one
    row per name and task for the shuffle, and the top-n is taken from those counts.
    """
    counts = records.where(F.col("start_station_name").isNotNull()).groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("departures")
    )
    return counts.orderBy(F.desc("departures"), "start_station_name").limit(n)


def station_round_trips(enriched: DataFrame) -> DataFrame:
    """Per period and start station name: departures, trips returning to the same name, their
    share of departures and their mean duration (NULL when there is none)."""
    named = enriched.where(F.col("start_station_name").isNotNull())
    round_trip = F.coalesce(F.col("end_station_name") == F.col("start_station_name"), F.lit(False))
    agg = named.groupBy(*PERIOD, F.col("start_station_name").alias("station_name")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(round_trip).alias("round_trips"),
        F.avg(F.when(round_trip, F.col(MINUTES))).alias("avg_round_trip_duration"),
    )
    return agg.select(
        *PERIOD,
        "station_name",
        "departures",
        "round_trips",
        (F.col("round_trips") * F.lit(100.0) / F.col("departures")).alias("round_trip_share"),
        "avg_round_trip_duration",
    )


def station_hourly_net_flow(enriched: DataFrame) -> DataFrame:
    """Per station name, weekday and hour over all periods: departures (by the start's weekday and
    hour), arrivals (by the end's) and net flow, the time-of-week profile used to plan rebalancing."""

    def side(name: str, ts: str, is_start: bool) -> Column:
        return F.struct(
            F.col(name).alias("station_name"),
            F.dayofweek(F.col(ts)).cast("long").alias("day_of_week"),
            F.hour(F.col(ts)).cast("long").alias("hour"),
            F.lit(is_start).alias("is_start"),
        )

    sides = enriched.select(
        F.inline(F.array(side("start_station_name", "started_at", True), side("end_station_name", "ended_at", False)))
    ).where(F.col("station_name").isNotNull())
    agg = sides.groupBy("station_name", "day_of_week", "hour").agg(
        F.count_if(F.col("is_start")).alias("departures"),
        F.count_if(~F.col("is_start")).alias("arrivals"),
    )
    return agg.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_bike_mix(enriched: DataFrame) -> DataFrame:
    """Per period, start station name and bike type: departures and their share of the station's
    departures in the period, for deciding where each kind of bike is wanted."""
    named = enriched.where(F.col("start_station_name").isNotNull())
    agg = named.groupBy(*PERIOD, F.col("start_station_name").alias("station_name"), "rideable_type").agg(
        F.count(F.lit(1)).alias("departures")
    )
    station_total = F.sum("departures").over(Window.partitionBy(*PERIOD, "station_name"))
    return agg.withColumn("share_of_station", F.col("departures") * F.lit(100.0) / station_total)
