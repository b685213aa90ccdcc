"""What changes in the values of a monthly feed: new codes, values gone, and values missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WATCHED = ("rideable_type", "membership", "start_station_id", "start_station_name", "end_station_id", "end_station_name")
PERIOD = ("year", "month")


def _percent(part: Column, whole: Column) -> Column:
    return part * 100.0 / whole


def monthly_feed_changes(trips: DataFrame, columns: tuple[str, ...] = WATCHED) -> DataFrame:
    """Each period's values of the given text columns against those of earlier periods.

    ``new_share`` is the share of trips whose value no earlier period has, ``gone_share`` the share of the period
    before whose value is missing now. The first period has nothing to compare with (NULL). Trips are counted by
    value once; everything else follows from these counts, one row per value and period.
    """
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = trips.select(*PERIOD, values).groupBy(*PERIOD, "column_name", "value").agg(F.count("*").alias("n"))
    period, known = F.struct(*PERIOD), F.col("value").isNotNull()
    same_value = Window.partitionBy("column_name", "value").orderBy(*PERIOD)
    counts = counts.withColumns({"is_new": known & F.lag("n").over(same_value).isNull(), "seen_next": F.lead(period).over(same_value)})
    months = counts.groupBy("column_name", *PERIOD).agg(
        F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"), F.count("value").alias("distinct_values"),
        F.count_if("is_new").alias("new_values"), F.coalesce(F.sum(F.when(F.col("is_new"), F.col("n"))), F.lit(0)).alias("new_trips"),
    )
    in_order = Window.partitionBy("column_name").orderBy(*PERIOD)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumns({
        "next_period": F.lead(period).over(in_order), "trips_before": F.lag("trips").over(in_order),
        "earlier_null_share": _percent(F.sum("nulls").over(earlier), F.sum("trips").over(earlier)),
    })
    last_seen = counts.where(known).join(months.select("column_name", *PERIOD, "next_period"), ["column_name", *PERIOD])
    gone = last_seen.where(F.col("next_period").isNotNull() & ~F.col("seen_next").eqNullSafe(F.col("next_period")))
    gone = gone.groupBy("column_name", F.col("next_period.year").alias("year"), F.col("next_period.month").alias("month")).agg(F.sum("n").alias("gone"))
    later = F.col("trips_before").isNotNull()
    return months.join(gone, ["column_name", *PERIOD], "left").select(
        *PERIOD, "column_name", "trips", _percent(F.col("nulls"), F.col("trips")).alias("null_share"), "earlier_null_share", "distinct_values",
        F.when(later, F.col("new_values")).alias("new_values"), F.when(later, _percent(F.col("new_trips"), F.col("trips"))).alias("new_share"),
        F.when(later, _percent(F.coalesce("gone", F.lit(0)), F.col("trips_before"))).alias("gone_share"),
    )
