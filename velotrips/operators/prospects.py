"""How likely a trip was ridden by a member, judged by similar trips of other periods.

Trips are counted by shape: duration, then time of day and kind of day, then bike type, then start station. The
share of members among trips of the same shape is drawn towards the share of the next coarser shape, the
more so the fewer trips it rests on. The counts of all periods less those of the trip's own give every
period a model that has not seen it, from one pass over the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrips.functions.membership import CASUAL_CODE, MEMBER_CODE

PERIOD = ["year", "month"]
BAND_MINUTES, LAST_BAND = 5, 24  # two hours and more are one band
BAND_TRIPS = 10  # trips of the overall share that are added to each duration band
SHAPE_TRIPS = 100  # trips of the coarser shape's share that are added to each finer one
SHAPES = [[], ["band"], ["band", "moment"], ["band", "moment", "bike"], ["band", "moment", "bike", "station"]]


def _text(column: str) -> Column:
    """Text that tells NULL from every value, so that it can serve as a join key."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def trip_shapes(enriched: DataFrame) -> DataFrame:
    return enriched.withColumns({
        "band": F.least(F.floor(F.col("ride_duration_minutes") / BAND_MINUTES), F.lit(LAST_BAND)).cast("int"),
        "moment": F.concat("time_of_day", F.when(F.col("is_weekend_ride"), " weekend").otherwise(" weekday")),
        "bike": _text("rideable_type"),
        "station": _text("start_station_name"),
    })


def member_scores(enriched: DataFrame) -> DataFrame:
    """Enriched trips with ``member_score``, the estimated probability that a member rode the trip, and ``plain``,
    the estimate from its duration alone.

    Both lie between 0 and 1 and rest only on trips of other periods whose rider type is known. Trips of a
    period are left out if the other periods lack members or casual riders.
    """
    trips = trip_shapes(enriched)
    known = F.col("member_casual").isin(MEMBER_CODE, CASUAL_CODE)
    counts = trips.groupBy(*SHAPES[-1], *PERIOD).agg(
        F.count_if(F.col("member_casual") == MEMBER_CODE).alias("members"), F.count_if(known).alias("known")
    )
    scores = None
    for depth, shape in enumerate(SHAPES):
        own = counts.groupBy(*shape, *PERIOD).agg(F.sum("members").alias("members"), F.sum("known").alias("known"))
        every = Window.partitionBy(*shape)  # one row per period
        others = own.select(*shape, *PERIOD, *[(F.sum(c).over(every) - F.col(c)).alias(c) for c in ("members", "known")])
        if scores is None:
            both = (F.col("members") > 0) & (F.col("members") < F.col("known"))
            scores = others.where(both).select(*PERIOD, (F.col("members") / F.col("known")).alias("score"))
            continue
        added = BAND_TRIPS if depth == 1 else SHAPE_TRIPS
        score = (F.col("members") + added * F.col("score")) / (F.col("known") + added)
        plain = score if depth == 1 else F.col("plain")
        scores = others.join(scores, [*SHAPES[depth - 1], *PERIOD]).select(*shape, *PERIOD, score.alias("score"), plain.alias("plain"))
    scored = trips.join(scores.withColumnRenamed("score", "member_score"), [*SHAPES[-1], *PERIOD])
    return scored.select(*enriched.columns, "member_score", "plain")


def score_errors(scored: DataFrame) -> DataFrame:
    """Mean log loss of the scores and of the plain estimate, over trips whose rider type is known."""
    loss = lambda c: F.avg(-F.log(F.when(F.col("member_casual") == MEMBER_CODE, F.col(c)).otherwise(1 - F.col(c))))
    known = scored.where(F.col("member_casual").isin(MEMBER_CODE, CASUAL_CODE))
    return known.agg(F.count("*").alias("trips"), loss("member_score").alias("log_loss"), loss("plain").alias("plain_log_loss"))


def station_prospects(scored: DataFrame) -> DataFrame:
    """Casual trips per start station and how much like members' trips they are on average."""
    casual = scored.where((F.col("member_casual") == CASUAL_CODE) & F.col("start_station_name").isNotNull())
    return casual.groupBy(F.col("start_station_name").alias("station_name")).agg(
        F.count("*").alias("casual_trips"), F.avg("member_score").alias("mean_score")
    )
