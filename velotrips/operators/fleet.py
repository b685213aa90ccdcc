"""How many bikes and docks the trips of a day need, from the order in which bikes leave and arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
VERSION_ORDER = ("landed_at", "source_file", "end_timestamp", "start_timestamp")


def latest_rides(trips: DataFrame, *ties: str) -> DataFrame:
    """One cleaned trip per ride id: the version that landed last, in the greatest file, with the latest end,
    then start; what is still tied goes to the least ``ties``, NULL first. Each task keeps one row per id
    before the shuffle, so an id that is repeated everywhere stays small."""
    order = [F.desc(c) for c in VERSION_ORDER] + [F.asc_nulls_first(c) for c in ties]
    return trips.withColumn("version", F.row_number().over(Window.partitionBy("ride_id").orderBy(*order))).where("version = 1").drop("version")


def _date(second: Column) -> Column:
    return F.to_date(F.timestamp_seconds(second))


def dock_capacity_needs(rides: DataFrame) -> DataFrame:
    """Per station name and date, how many bikes must stand there at midnight and how many docks be free so that
    every departure finds a bike and every arrival a dock.

    A station's balance starts each date at 0 and is read after all moves of a second. Moves are summed by
    second first, so even the busiest station has at most 86,400 rows a day to order.
    """
    move = lambda side, bikes: F.struct(F.col(f"{side}_station_name").alias("station_name"), F.col(f"{side}_timestamp").alias("second"), F.lit(bikes).alias("bikes"))
    moves = rides.select(F.inline(F.array(move("start", -1), move("end", 1)))).where(F.col("station_name").isNotNull())
    moves = moves.groupBy(_date(F.col("second")).alias("ride_date"), "station_name", "second").agg(F.sum("bikes").alias("bikes"))
    day = Window.partitionBy("ride_date", "station_name").orderBy("second")
    days = moves.withColumn("balance", F.sum("bikes").over(day)).groupBy("ride_date", "station_name").agg(
        F.min(F.struct("balance", "second")).alias("lowest"), F.max("balance").alias("highest"), F.sum("bikes").alias("net_flow")
    )
    empty = F.col("lowest.balance") < 0
    return days.select(
        "ride_date", "station_name", F.when(empty, -F.col("lowest.balance")).otherwise(0).alias("bikes_needed"),
        F.greatest(F.lit(0).cast("long"), "highest").alias("docks_needed"),
        F.when(empty, F.timestamp_seconds("lowest.second")).alias("lowest_at"), "net_flow",
    )


def fleet_in_use(rides: DataFrame) -> DataFrame:
    """Per date and bike type, the trips that start and the most bikes under way in one second, with the first
    such second. A trip is under way from its start up to, but not including, its end.

    There are few bike types, so their trips are counted by date: what is still under way at midnight follows
    from the starts and ends of earlier dates, and each date is then ordered by itself.
    """
    rides = rides.where(F.col("end_timestamp") > F.col("start_timestamp"))
    change = lambda side, bikes: F.struct(F.col(f"{side}_timestamp").alias("second"), F.lit(bikes).alias("bikes"), F.lit(int(side == "start")).alias("started"))
    changes = rides.select("rideable_type", F.inline(F.array(change("start", 1), change("end", -1))))
    changes = changes.groupBy("rideable_type", "second").agg(F.sum("bikes").alias("bikes"), F.sum("started").alias("started"))
    midnight = F.col("second") - F.pmod("second", F.lit(DAY_SECONDS))

    earlier = Window.partitionBy("rideable_type").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    dates = changes.groupBy("rideable_type", midnight.alias("second")).agg(F.sum("bikes").alias("bikes"))
    carried = dates.select("rideable_type", "second", F.coalesce(F.sum("bikes").over(earlier), F.lit(0)).alias("bikes"), F.lit(0).cast("long").alias("started"))
    by_second = changes.unionByName(carried).groupBy("rideable_type", midnight.alias("midnight"), "second").agg(
        F.sum("bikes").alias("bikes"), F.sum("started").alias("started")
    )
    under_way = F.sum("bikes").over(Window.partitionBy("rideable_type", "midnight").orderBy("second"))
    days = by_second.withColumn("under_way", under_way).groupBy("rideable_type", "midnight").agg(
        F.sum("started").alias("trips_started"), F.min(F.struct(-F.col("under_way"), "second")).alias("peak")
    )
    return days.where(F.col("trips_started") > 0).select(
        _date(F.col("midnight")).alias("ride_date"), "rideable_type", "trips_started",
        (-F.col("peak.col1")).alias("peak_in_use"), F.timestamp_seconds("peak.second").alias("peak_at"),
    )
