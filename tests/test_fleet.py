"""Bikes and docks needed, against a replay of every second in plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from velotrips.operators import fleet
from velotrips.plans import fleet_jobs as jobs

DAY = 86_400
RIDES = "start_timestamp long, end_timestamp long, start_station_name string, end_station_name string, rideable_type string"


def _date(second):
    return dt.date(1970, 1, 1) + dt.timedelta(second // DAY)


def _docks(rides):
    moves = defaultdict(Counter)
    for r in rides:
        for name, at, bikes in ((r.start_station_name, r.start_timestamp, -1), (r.end_station_name, r.end_timestamp, 1)):
            if name is not None:
                moves[_date(at), name][at] += bikes
    out = set()
    for (date, name), by_second in moves.items():
        balance, seen = 0, [(0, -1)]
        for at in sorted(by_second):
            balance += by_second[at]
            seen.append((balance, at))
        low, at = min(seen)
        out.add((date, name, -low, max(seen)[0], dt.datetime(1970, 1, 1) + dt.timedelta(seconds=at) if low < 0 else None, balance))
    return out


def _in_use(rides):
    types = defaultdict(list)
    for r in rides:
        if r.end_timestamp > r.start_timestamp:
            types[r.rideable_type].append((r.start_timestamp, r.end_timestamp))
    out = set()
    for kind, own in types.items():
        for date, started in Counter(_date(a) for a, _ in own).items():
            midnight = (date - dt.date(1970, 1, 1)).days * DAY
            near = [(a, b) for a, b in own if a < midnight + DAY and b > midnight]
            seconds = {midnight, *(a for a, _ in near if a >= midnight)}
            peak = min((-sum(a <= s < b for a, b in near), s) for s in seconds)
            out.add((date, kind, started, -peak[0], dt.datetime(1970, 1, 1) + dt.timedelta(seconds=peak[1])))
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_needs_equal_a_replay(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = {tuple(r) for r in jobs.run_dock_capacity_needs(spark, folder).collect()}
    assert got == _docks(jobs._rides(spark, folder, "start_station_name", "end_station_name").collect()) and len(got) > 500
    got = {tuple(r) for r in jobs.run_fleet_in_use(spark, folder).collect()}
    assert got == _in_use(jobs._rides(spark, folder, "rideable_type").collect()) and len(got) > 100


def test_moves_of_one_second_and_trips_over_days(spark):
    """Trips made up for the test: arrivals and departures in the same second, and trips that last for days."""
    d = 10 * DAY
    rows = [(d + 5, d + 9, "a", "b", "x"), (d + 9, d + 20, "b", "a", "x"), (d + 30, d + 4 * DAY, "a", "b", "x"), (d + 40, d + DAY, "a", None, "y"),
            (d + 3 * DAY, d + 3 * DAY + 1, None, "a", "x"), (d + 3 * DAY + 1, d + 3 * DAY + 2, "a", "a", "x"), (d + 50, d + 50, "b", "b", "x"),
            (d + 60, d + 2 * DAY + 7, "c", "c", "y"), (d + DAY, d + DAY + 5, "c", "c", "y"), (d + 70, d + 10, "b", "a", "x")]
    rides = spark.createDataFrame(rows, RIDES)
    assert {tuple(r) for r in fleet.dock_capacity_needs(rides).collect()} == _docks(rides.collect())
    got = {tuple(r) for r in fleet.fleet_in_use(rides).collect()}
    assert got == _in_use(rides.collect())
    assert (dt.date(1970, 1, 14), "x", 2, 2, dt.datetime(1970, 1, 14)) in got  # one bike was carried over from two days before
    assert fleet.dock_capacity_needs(rides.limit(0)).count() == fleet.fleet_in_use(rides.limit(0)).count() == 0


def test_versions_of_a_ride(spark):
    rows = [("r", 1, "f1", 10, 5, "b"), ("r", 1, "f2", 10, 5, "b"), ("r", 1, "f2", 12, 4, "c"), ("r", 1, "f2", 12, 4, None), ("s", 2, "f1", 1, 1, "a")]
    trips = spark.createDataFrame(rows * 3, "ride_id string, landed_at long, source_file string, end_timestamp long, start_timestamp long, name string")
    assert {tuple(r) for r in fleet.latest_rides(trips, "name").collect()} == {rows[3], rows[4]}
