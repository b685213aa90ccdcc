"""Changes of a monthly feed against plain Python over the same rows."""

import math
from collections import Counter

import pytest

from velotrips.operators.feed_changes import WATCHED, monthly_feed_changes
from velotrips.plans.analytics_jobs import run_monthly_feed_changes


def _plain(rows, column):
    periods = sorted({(r.year, r.month) for r in rows})
    held = {p: Counter(r[column] for r in rows if (r.year, r.month) == p) for p in periods}
    for k, p in enumerate(periods):
        own, n, past = held[p], sum(held[p].values()), periods[:k]
        known = {v for q in past for v in held[q]}
        new = [v for v in own if v is not None and v not in known]
        row = [*p, column, n, own[None] * 100 / n, None, len([v for v in own if v is not None]), None, None, None]
        if past:
            before = held[periods[k - 1]]
            gone = sum(c for v, c in before.items() if v is not None and v not in own)
            row[5] = sum(held[q][None] for q in past) * 100 / sum(sum(held[q].values()) for q in past)
            row[7:] = [len(new), sum(own[v] for v in new) * 100 / n, gone * 100 / sum(before.values())]
        yield row


def _agrees(got, rows):
    want = {(*r[:3],): r for c in WATCHED for r in _plain(rows, c)}
    assert len(got) == len(want)
    for r in got:
        assert all(a == b or math.isclose(a, b) for a, b in zip(r, want[tuple(r)[:3]])), (r, want[tuple(r)[:3]])


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_changes_equal_plain_counting(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = spark.read.parquet(f"{folder}/loaded_trips.parquet").select("year", "month", *WATCHED).collect()
    _agrees(run_monthly_feed_changes(spark, folder).collect(), rows)


def test_values_that_come_back_and_missing_months(spark):
    """Stations made up for the test: one renumbered, one that returns after a month, and a month without trips."""
    values = [(2023, 11, "a"), (2023, 11, "b"), (2023, 11, None), (2024, 1, "a"), (2024, 1, "A"), (2024, 2, "b"), (2024, 2, None), (2024, 3, None), (2024, 4, "b")]
    trips = spark.createDataFrame([(y, m, *[v] * len(WATCHED)) for y, m, v in values], "year int, month int, " + ", ".join(f"{c} string" for c in WATCHED))
    _agrees(monthly_feed_changes(trips).collect(), trips.collect())
    assert monthly_feed_changes(trips.limit(0)).count() == 0
