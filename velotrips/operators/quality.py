"""Data-quality checks and audits over raw trip rows and the monthly tables.

Each check is an aggregation or a filter that Spark distributes: listings are filters, counts are
grouped aggregations with partial (map-side) combining, so a hot key never gathers its rows in one
task before they are reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrips.functions.geo import great_circle_km, valid_coordinate
from velotrips.functions.membership import recode_membership
from velotrips.functions.times import (
    day_of_week,
    elapsed_minutes,
    epoch_seconds,
    rounded_duration,
    start_hour,
    time_of_day,
    weekend_flag,
)
from velotrips.operators.cleaning import file_period
from velotrips.operators.enrichment import MAX_DISTANCE_KM, MIN_WHOLE_MINUTES
from velotrips.schemas import COORDINATES, RAW_COLUMNS


def _coords() -> list[Column]:
    return [F.col(c) for c in COORDINATES]


# Seconds in a day, the bound above which a trip counts as lasting over a day.
DAY_SECONDS = 86400


# ---------------------------------------------------------------------------------------------
# Per-trip measures of raw rows


def trip_durations(records: DataFrame) -> DataFrame:
    """Epoch seconds, rounded minutes and truncated whole minutes of every timed raw trip."""
    timed = records.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    start_s = epoch_seconds(F.col("started_at"))
    end_s = epoch_seconds(F.col("ended_at"))
    return timed.select(
        "ride_id",
        "source_file",
        start_s.alias("start_timestamp"),
        end_s.alias("end_timestamp"),
        rounded_duration(start_s, end_s).alias("trip_duration_in_minutes"),
        elapsed_minutes(F.col("started_at"), F.col("ended_at")).alias("elapsed_minutes"),
    )


def trip_time_bands(records: DataFrame) -> DataFrame:
    """Start hour, weekday, time band and weekend flag of every raw trip with a start time."""
    hour = start_hour(F.col("started_at"))
    weekday = day_of_week(F.col("started_at"))
    return records.where(F.col("started_at").isNotNull()).select(
        "ride_id",
        "started_at",
        hour.alias("start_hour"),
        weekday.alias("day_of_week"),
        time_of_day(hour).alias("time_of_day"),
        weekend_flag(weekday).alias("is_weekend_ride"),
    )


def all_coordinates_valid() -> Column:
    cond = None
    for c in _coords():
        cond = valid_coordinate(c) if cond is None else cond & valid_coordinate(c)
    return cond


def trip_distance_km(records: DataFrame) -> DataFrame:
    """Great-circle distance of every raw trip whose four coordinates are numbers."""
    return records.where(all_coordinates_valid()).select(
        "ride_id", "source_file", great_circle_km(*_coords()).alias("ride_distance_km")
    )


def file_periods(records: DataFrame, file_column: str = "source_file") -> DataFrame:
    """One row per distinct source file with the year, month and validity of its name."""
    files = file_period(records.select(file_column).distinct(), file_column, with_valid=True)
    return files.select(file_column, "year", "month", F.col("period_valid").alias("valid"))


def membership_audit(records: DataFrame) -> DataFrame:
    """How each distinct raw member_casual value (NULL included) maps to a membership code."""
    counts = records.groupBy("member_casual").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("member_casual", "rows", recode_membership(F.col("member_casual")).alias("membership"))


# ---------------------------------------------------------------------------------------------
# Declared checks on ride ids


def missing_ride_ids(records: DataFrame) -> DataFrame:
    """Rows whose ride_id is NULL (empty text is not NULL); an empty result passes."""
    return records.where(F.col("ride_id").isNull())


def repeated_ride_ids(trips: DataFrame, by: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Non-NULL ride ids occurring more than once within a period, with their number of rows."""
    counts = trips.where(F.col("ride_id").isNotNull()).groupBy(*by, "ride_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return counts.where(F.col("copies") > 1)


def ride_id_checks(trips: DataFrame, by: tuple[str, ...] = ("year", "month")) -> dict:
    """Both declared checks in one scan: ride ids repeated within a period, and rows without one.

    Returns {"unique_ride_id": {...}, "not_null_ride_id": {...}}, each with pass/fail and the
    number of listed ids or rows.
    """
    per_id = trips.groupBy(*by, "ride_id").agg(F.count(F.lit(1)).alias("n"))
    row = per_id.agg(
        F.count_if(F.col("ride_id").isNotNull() & (F.col("n") > 1)).alias("repeated"),
        F.coalesce(F.sum(F.when(F.col("ride_id").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
    ).first()
    return {
        "unique_ride_id": {"passed": row["repeated"] == 0, "listed": int(row["repeated"])},
        "not_null_ride_id": {"passed": row["missing"] == 0, "listed": int(row["missing"])},
    }


def check_outcome(listing: DataFrame) -> dict:
    """Pass or fail of a listing check, with the number of listed rows."""
    n = listing.count()
    return {"passed": n == 0, "listed": n}


# ---------------------------------------------------------------------------------------------
# Audits of raw rows


def conflicting_ride_versions(records: DataFrame) -> DataFrame:
    """Ride ids whose raw rows differ in content, with versions, copies, files and landing times.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; text compares exactly. The first
    aggregation collapses identical rows of one file before the shuffle by ride id.
    """
    keyed = records.where(F.col("ride_id").isNotNull())
    per_version = keyed.groupBy("ride_id", *RAW_COLUMNS[1:], "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    content = F.struct(*[F.col(c) for c in RAW_COLUMNS[1:]])
    per_ride = per_version.groupBy("ride_id").agg(
        F.count_distinct(content).alias("versions"),
        F.sum("n").alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
    return per_ride.where(F.col("versions") > 1).select(
        "ride_id",
        F.col("versions").cast("long").alias("versions"),
        F.col("copies").cast("long").alias("copies"),
        F.col("files").cast("long").alias("files"),
        "first_landed",
        "last_landed",
    )


def late_rows(records: DataFrame) -> DataFrame:
    """Per source file with a valid period: rows starting before, after, or without a start."""
    started_month = F.year("started_at") * 12 + F.month("started_at")
    by_month = records.groupBy("source_file", started_month.alias("m")).agg(F.count(F.lit(1)).alias("n"))
    tagged = file_period(by_month, with_valid=True)
    claimed = F.col("year") * 12 + F.col("month")
    # The period is a function of the file, so it is carried as an aggregate of the per-file rows
    # and validity is tested on the result: a filter on the file's period before the aggregation
    # would be pushed down to the raw rows.
    per_file = tagged.groupBy("source_file").agg(
        F.max("year").alias("year"),
        F.max("month").alias("month"),
        F.max("period_valid").alias("valid"),
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("m") < claimed, F.col("n"))), F.lit(0)).cast("long").alias("before_period"),
        F.coalesce(F.sum(F.when(F.col("m") > claimed, F.col("n"))), F.lit(0)).cast("long").alias("after_period"),
        F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("no_start"),
    )
    return per_file.where(F.col("valid")).drop("valid")


def station_pairs(records: DataFrame) -> DataFrame:
    """(station_id, station_name) of both trip ends, where both parts are known."""
    def pair(side: str) -> Column:
        return F.struct(
            F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_station_name").alias("station_name")
        )

    pairs = records.select(F.inline(F.array(pair("start"), pair("end"))))
    return pairs.where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())


def station_id_name_conflicts(records: DataFrame) -> DataFrame:
    """Ids used with several names, and names used with several ids."""
    pairs = station_pairs(records)
    # Collapse repeated pairs first, so the distinct count per key shuffles one row per pair.
    distinct_pairs = pairs.groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("n"))

    def many(key: str, kind: str) -> DataFrame:
        agg = distinct_pairs.groupBy(key).agg(
            F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("occurrences")
        )
        return agg.where(F.col("distinct_values") >= 2).select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("value"),
            F.col("distinct_values").cast("long").alias("distinct_values"),
            F.col("occurrences").cast("long").alias("occurrences"),
        )

    return many("station_id", "id_many_names").unionByName(many("station_name", "name_many_ids"))


def coordinate_anomaly(max_km: float = MAX_DISTANCE_KM) -> Column:
    """The first anomaly of a row's coordinates, or NULL when there is none."""
    s_lat, s_lng, e_lat, e_lng = _coords()
    missing = s_lat.isNull() | s_lng.isNull() | e_lat.isNull() | e_lng.isNull()
    nan = F.isnan(s_lat) | F.isnan(s_lng) | F.isnan(e_lat) | F.isnan(e_lng)
    zero = ((s_lat == 0) & (s_lng == 0)) | ((e_lat == 0) & (e_lng == 0))
    out_of_range = (F.abs(s_lat) > 90) | (F.abs(e_lat) > 90) | (F.abs(s_lng) > 180) | (F.abs(e_lng) > 180)
    too_far = great_circle_km(*_coords()) >= F.lit(max_km)
    return (
        F.when(missing, "missing")
        .when(nan, "not_a_number")
        .when(zero, "zero_point")
        .when(out_of_range, "out_of_range")
        .when(too_far, "too_far")
    )


def coordinate_anomalies(records: DataFrame, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    flagged = records.select(
        "ride_id", "source_file", *COORDINATES, coordinate_anomaly(max_km).alias("anomaly")
    )
    return flagged.where(F.col("anomaly").isNotNull())


def duration_anomalies(cleaned: DataFrame) -> DataFrame:
    """Per period: cleaned trips ending before they start, lasting no time, under a minute, over a day."""
    seconds = F.col("end_timestamp") - F.col("start_timestamp")
    return cleaned.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(seconds < 0).alias("negative"),
        F.count_if(seconds == 0).alias("zero"),
        F.count_if((seconds > 0) & (seconds < 60)).alias("under_minute"),
        F.count_if(seconds > DAY_SECONDS).alias("over_day"),
    )


def missing_station_share(cleaned: DataFrame) -> DataFrame:
    """Per period and bike type: cleaned trips lacking a station id, which the reports drop."""
    no_start = F.col("start_station_id").isNull()
    no_end = F.col("end_station_id").isNull()
    agg = cleaned.groupBy("year", "month", "rideable_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(no_start).alias("no_start_station"),
        F.count_if(no_end).alias("no_end_station"),
        F.count_if(no_start | no_end).alias("dropped_by_station"),
    )
    return agg.withColumn("dropped_share", F.col("dropped_by_station") * F.lit(100.0) / F.col("trips"))


# ---------------------------------------------------------------------------------------------
# The drop rules of the whole chain, from raw rows to enriched trips

# Rules in the order the chain applies them; a dropped row reports the first it fails.
DROP_RULES = (
    "missing_id",
    "missing_start",
    "missing_end",
    "missing_start_station_id",
    "missing_end_station_id",
    "short_or_negative",
    "missing_coordinates",
    "too_far",
)


def drop_reason(min_minutes: int = MIN_WHOLE_MINUTES, max_km: float = MAX_DISTANCE_KM) -> Column:
    """The first rule of the chain that a raw row fails, or NULL when it becomes an enriched trip.

    Elapsed minutes use both times cut to whole seconds, as the monthly table stores them.
    """
    conditions = (
        F.col("ride_id").isNull(),
        F.col("started_at").isNull(),
        F.col("ended_at").isNull(),
        F.col("start_station_id").isNull(),
        F.col("end_station_id").isNull(),
        elapsed_minutes(F.col("started_at"), F.col("ended_at")) <= F.lit(min_minutes),
        ~all_coordinates_valid(),
        ~(great_circle_km(*_coords()) < F.lit(max_km)),
    )
    expr = None
    for rule, cond in zip(DROP_RULES, conditions):
        expr = F.when(cond, rule) if expr is None else expr.when(cond, rule)
    return expr


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Every raw row the chain drops, unchanged, with the first rule it fails."""
    tagged = records.withColumn("reason", drop_reason())
    return tagged.where(F.col("reason").isNotNull())


def quality_counts(records: DataFrame) -> DataFrame:
    """Per source period: rows surviving each stage, NULL ids and repeated ids among cleaned rows.

    One scan: rows are first counted per (period, ride id) with a flag per stage, which is also
    the grouping that finds repeated ids, and those counts are summed per period.
    """
    reason = F.col("reason")
    cleaned = ~F.coalesce(reason.isin(*DROP_RULES[:3]), F.lit(False))
    staged = ~F.coalesce(reason.isin(*DROP_RULES[:5]), F.lit(False))
    tagged = file_period(records).select("year", "month", "ride_id", drop_reason().alias("reason"))
    per_id = tagged.groupBy("year", "month", "ride_id").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(cleaned).alias("cleaned"),
        F.count_if(staged).alias("staged"),
        F.count_if(reason.isNull()).alias("enriched"),
    )
    return per_id.groupBy("year", "month").agg(
        F.sum("raw").cast("long").alias("raw_rows"),
        F.sum("cleaned").cast("long").alias("cleaned_rows"),
        F.sum("staged").cast("long").alias("staged_rows"),
        F.sum("enriched").cast("long").alias("enriched_rows"),
        F.coalesce(F.sum(F.when(F.col("ride_id").isNull(), F.col("raw"))), F.lit(0)).cast("long").alias("null_ids"),
        F.count_if(F.col("ride_id").isNotNull() & (F.col("cleaned") > 1)).alias("repeated_ids"),
    )


# Highest plausible speed in km/h by bike type; every other type has the bound under None.
PLAUSIBLE_KMH = {"classic_bike": 40.0, "docked_bike": 40.0, None: 50.0}


def speed_outliers(enriched: DataFrame, bounds: dict[str | None, float] = PLAUSIBLE_KMH) -> DataFrame:
    """Enriched trips faster than the bound of their bike type, with speed and bound."""
    bound = F.lit(bounds[None])
    for kind, most in bounds.items():
        if kind is not None:
            bound = F.when(F.col("rideable_type") == kind, most).otherwise(bound)
    speed = F.col("ride_distance_km") / F.col("ride_duration_minutes") * 60
    return (
        enriched.withColumns({"speed_kmh": speed, "max_speed_kmh": bound})
        .where(F.col("speed_kmh") > F.col("max_speed_kmh"))
        .select(
            "ride_id", "rideable_type", "start_station_name", "end_station_name", "start_lat", "start_lng", "end_lat",
            "end_lng", "started_at", "ended_at", "ride_duration_minutes", "ride_distance_km", "speed_kmh",
            "max_speed_kmh", "year", "month",
        )
    )
