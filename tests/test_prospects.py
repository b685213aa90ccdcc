"""Scores of trips against the definition and against the estimate from the duration alone."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from velotrips.operators.prospects import member_scores, score_errors
from velotrips.plans.membership_jobs import publish_prospects, run_membership_prospects
from velotrips.plans.monthly_reports import enriched_loaded

TRIPS = (
    "ride_id string, year int, month int, rideable_type string, start_station_name string, started_at timestamp, "
    "ride_duration_minutes double, time_of_day string, is_weekend_ride boolean, member_casual string"
)


def _plain_loss(rows):
    """Mean log loss of the members' share in the same duration band of the other periods, with ten trips added."""
    known = [(r.year * 100 + r.month, min(24, int(r.ride_duration_minutes // 5)), r.member_casual == "Yes") for r in rows if r.member_casual in ("Yes", "No")]
    trips, members = Counter(), Counter()
    for period, band, member in known:
        for key in ((), (period,), (None, band), (period, band)):
            trips[key] += 1
            members[key] += member
    loss = 0.0
    for period, band, member in known:
        share = (members[()] - members[period,]) / (trips[()] - trips[period,])
        p = (members[None, band] - members[period, band] + 10 * share) / (trips[None, band] - trips[period, band] + 10)
        loss -= math.log(p if member else 1 - p)
    return loss / len(known)


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_error_beside_the_plain_estimate(spark, data_root, tmp_path, which):
    folder = f"{data_root}/{which}"
    enriched = enriched_loaded(spark, folder)
    rows = run_membership_prospects(spark, folder, str(tmp_path)).collect()
    assert Counter((r.ride_id, r.started_at, r.member_casual) for r in rows) == Counter(map(tuple, enriched.select("ride_id", "started_at", "member_casual").collect()))
    assert all(0 < r.member_score < 1 for r in rows)
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert math.isclose(errors.plain_log_loss, _plain_loss(rows), rel_tol=1e-9)
    assert errors.log_loss <= 1.02 * errors.plain_log_loss
    found = {r.station_name: r.casual_trips for r in spark.read.parquet(f"{tmp_path}/stations").collect()}
    assert found == Counter(r.start_station_name for r in rows if r.member_casual == "No" and r.start_station_name is not None)


def _made_up(seed=5):
    """Trips made up for the test: members ride from the office on weekdays, casual riders from the park."""
    rng, rows = random.Random(seed), []
    for k in range(6000):
        month, office, weekend = rng.randrange(1, 5), rng.random() < 0.5, rng.random() < 0.3
        member = rng.random() < (0.85 if office and not weekend else 0.2)
        kind = rng.choice(["unknown", None]) if rng.random() < 0.05 else "Yes" if member else "No"
        name = rng.choice(["office", "Office"]) if office else rng.choice(["park", "", None])
        rows.append((f"r{k}", 2024, month, rng.choice(["bike", None]), name, dt.datetime(2024, month, 3), rng.choice([3.0, 12.0, 500.0]), "Morning", weekend, kind))
    return rows


def test_own_period_has_no_say(spark):
    trips = spark.createDataFrame(_made_up(), TRIPS)
    scored = member_scores(trips)
    assert scored.count() == 6000 and scored.where("member_score IS NULL").count() == 0
    errors = score_errors(scored).first()
    assert errors.log_loss < 0.85 * errors.plain_log_loss
    changed = trips.withColumn("member_casual", F.when(F.col("month") == 2, "No").otherwise(F.col("member_casual")))
    of_month = lambda df: {r.ride_id: r.member_score for r in df.where("month = 2").collect()}
    assert of_month(scored) == of_month(member_scores(changed))


def test_periods_without_others_to_learn_from(spark):
    trips = spark.createDataFrame(_made_up(), TRIPS)
    assert member_scores(trips.where("month = 1")).count() == member_scores(trips.limit(0)).count() == 0
    few = trips.where("month = 1 OR (month = 2 AND member_casual = 'Yes')")
    assert {r.month for r in member_scores(few).select("month").distinct().collect()} == {2}


def test_tables_are_replaced(spark, tmp_path):
    trips = spark.createDataFrame(_made_up(), TRIPS)
    for _ in range(2):
        tables = publish_prospects(trips, f"{tmp_path}/out")
    casual = [r for r in spark.read.parquet(tables["trips"]).collect() if r.member_casual == "No"]
    for station in spark.read.parquet(tables["stations"]).collect():
        own = [r.member_score for r in casual if r.start_station_name == station.station_name]
        assert station.casual_trips == len(own) and math.isclose(station.mean_score, sum(own) / len(own))
