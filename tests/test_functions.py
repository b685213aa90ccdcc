"""Column expressions on hand-made rows and random rows, against plain-Python definitions; and
plan checks: the row-level steps run without a shuffle or Python, and one-period reads prune."""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velotrips.functions.geo import great_circle_km
from velotrips.functions.periods import parse_period, period_from_name, period_range
from velotrips.functions.times import elapsed_minutes, epoch_seconds, rounded_duration, time_of_day

FILE_CASES = [
    ("t_202403.csv", 2024, 3, True),
    ("202403.csv", 2024, 3, True),
    ("t_2021.csv", 2021, 1, True),
    ("t_2019_202403.csv", 2019, 1, True),
    ("landing/x_1/trips_202401_000_r2.csv", 2024, 1, True),
    ("trips_2023_017_annual.csv", 2023, 1, True),
    ("202403-t.csv", 2020, 1, False),
    ("202403-tripdata-017.csv", 2020, 1, False),
    ("v1.t_202403.csv", 2020, 1, False),
    ("t_20240315.csv", 2020, 1, False),
    ("t_202413.csv", 2020, 1, False),
    ("t_202400.csv", 2020, 1, False),
    ("t__202405_.csv", 2024, 5, True),
    ("t_12345_2022.csv", 2022, 1, True),
    (None, 2020, 1, False),
]


def test_period_of_file_names(spark):
    df = spark.createDataFrame([(c[0],) for c in FILE_CASES], "name string")
    got = {r.name: (r.p.year, r.p.month, r.p.valid) for r in df.select("name", period_from_name(F.col("name")).alias("p")).collect()}
    for name, year, month, valid in FILE_CASES:
        assert got[name] == (year, month, valid), name


def test_run_parameters():
    assert parse_period("202407") == (2024, 7)
    for bad in ("2024-07", "20247", "202413", "202400", 202407):
        with pytest.raises(ValueError):
            parse_period(bad)
    assert period_range("202311", "202402") == [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]


def test_duration_examples(spark):
    rows = [
        ("a", dt.datetime(2024, 1, 4, 5, 59, 0, 900000), dt.datetime(2024, 1, 4, 6, 0, 0, 100000), 1, 1.0),
        ("b", dt.datetime(2024, 1, 2, 11, 0, 0), dt.datetime(2024, 1, 2, 11, 2, 30), 2, 3.0),
        ("c", dt.datetime(2024, 1, 4, 12, 0, 0), dt.datetime(2024, 1, 4, 11, 58, 30), -1, -2.0),
        ("d", dt.datetime(2024, 1, 4, 10, 0, 50), dt.datetime(2024, 1, 4, 10, 1, 35), 0, 1.0),
        ("e", dt.datetime(2024, 1, 4, 10, 0, 0), dt.datetime(2024, 1, 4, 9, 59, 30), 0, -1.0),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "k string, s timestamp, e timestamp")
    out = df.select(
        "k",
        elapsed_minutes(F.col("s"), F.col("e")).alias("whole"),
        rounded_duration(epoch_seconds(F.col("s")), epoch_seconds(F.col("e"))).alias("rounded"),
    ).collect()
    got = {r.k: (r.whole, r.rounded) for r in out}
    assert got == {r[0]: (r[3], r[4]) for r in rows}


def test_time_bands_at_their_edges(spark):
    df = spark.range(24).select(F.col("id").alias("h"), time_of_day(F.col("id")).alias("band"))
    got = {r.h: r.band for r in df.collect()}
    expect = {h: "Off Peak" for h in range(24)}
    expect.update({h: "Morning Rush" for h in range(6, 11)})
    expect.update({h: "Midday" for h in range(11, 16)})
    expect.update({h: "Evening Rush" for h in range(16, 20)})
    assert got == expect


def _py_distance(a, b, c, d):
    pi = 3.14159265359
    cosine = (math.cos(a * pi / 180) * math.cos(c * pi / 180) * math.cos(d * pi / 180 - b * pi / 180)
              + math.sin(a * pi / 180) * math.sin(c * pi / 180))
    return 6371 * math.acos(min(1.0, max(-1.0, cosine)))


def test_distance_guards_null_and_nan(spark):
    rows = [(41.8, -87.6, None, -87.6), (41.8, float("nan"), 41.8, -87.6), (41.8, -87.6, 41.8, -87.6),
            (41.80, -87.60, 41.81, -87.60)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r.km for r in df.select(great_circle_km(*[F.col(x) for x in "abcd"]).alias("km")).collect()]
    assert got[0] is None and got[1] is None
    assert got[2] < 0.001
    assert abs(got[3] - 1.1119) < 1e-3


coordinate = st.floats(min_value=-90, max_value=90, allow_nan=False)
longitude = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(coordinate, longitude, coordinate, longitude), min_size=1, max_size=40))
def test_distance_matches_python(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    got = [r.km for r in df.select(great_circle_km(*[F.col(x) for x in "abcd"]).alias("km")).collect()]
    for p, km in zip(points, got):
        assert math.isclose(km, _py_distance(*p), rel_tol=1e-9, abs_tol=1e-6)


instants = st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2025, 1, 1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(instants, st.integers(min_value=-7200, max_value=200000),
                          st.integers(min_value=0, max_value=999999)), min_size=1, max_size=40))
def test_durations_match_python(spark, trips):
    rows = [(s, s + dt.timedelta(seconds=d, microseconds=us)) for s, d, us in trips]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    out = df.select(
        elapsed_minutes(F.col("s"), F.col("e")).alias("whole"),
        rounded_duration(epoch_seconds(F.col("s")), epoch_seconds(F.col("e"))).alias("rounded"),
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for (s, e), r in zip(rows, out):
        secs = int((e - epoch).total_seconds() // 1) - int((s - epoch).total_seconds() // 1)
        assert r.whole == int(secs / 60)
        half_away = math.floor(abs(secs) / 60 + 0.5) * (1 if secs >= 0 else -1)
        assert r.rounded == float(half_away)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_steps_have_no_shuffle_or_python(spark, sf_small):
    from velotrips.operators.cleaning import clean_trips, to_loaded
    from velotrips.operators.enrichment import enrich_trips
    from velotrips.operators.staging import stage_trips
    from velotrips.sources.landing import loaded_trips, ride_records

    for df in (clean_trips(ride_records(spark, sf_small)), enrich_trips(stage_trips(loaded_trips(spark, sf_small))),
               enrich_trips(stage_trips(to_loaded(clean_trips(ride_records(spark, sf_small)))))):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_report_invariants(spark, odd_dir):
    from velotrips.plans import monthly_reports as mr

    enriched = mr.enriched_loaded(spark, odd_dir)
    per_period = {(r.year, r.month): r["count"] for r in enriched.groupBy("year", "month").count().collect()}
    peak = mr.run_peak_usage_by_month(spark, odd_dir).collect()
    riders = mr.run_rider_behaviour_by_month(spark, odd_dir).collect()
    for key, n in per_period.items():
        rows = [r for r in peak if (r.year, r.month) == key]
        assert sum(r.rides_count for r in rows) == n
        assert abs(sum(r.percentage_of_total_rides for r in rows) - 100) < 1e-9
        assert sum(r.total_rides for r in riders if (r.year, r.month) == key) == n
    assert all(r.weekend_rides + r.weekday_rides == r.total_rides for r in riders)


def test_rows_in_periods_equal_a_filter_on_the_file_period(spark, sf_small):
    from velotrips.operators.cleaning import file_period, rows_in_periods
    from velotrips.sources.landing import ride_records

    records = ride_records(spark, sf_small)
    chosen = rows_in_periods(records, 202303, 202406)
    listed = [
        r.source_file for r in file_period(records.select("source_file").distinct()).collect()
        if (2023, 3) <= (r.year, r.month) <= (2024, 6)
    ]
    filtered = records.where(records.source_file.isin(listed))
    assert chosen.columns == records.columns and 0 < filtered.count() < records.count()
    assert chosen.exceptAll(filtered).isEmpty() and filtered.exceptAll(chosen).isEmpty()


member_values = st.sampled_from(["member", "casual", "Member", "CASUAL", " member", "member ", None])
file_names = st.sampled_from(["trips_202403_001.csv", "trips_2023_001_annual.csv", "202403-tripdata-001.csv",
                              "trips_202413_001.csv", "trips_202401_001_r2.csv"])
maybe_time = st.one_of(st.none(), instants)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.text("ABCDEF0123", min_size=1, max_size=4)),
                          st.one_of(st.none(), st.sampled_from(["classic_bike", "electric_bike"])),
                          maybe_time, st.integers(min_value=-4000, max_value=90000),
                          member_values, file_names), min_size=1, max_size=30))
def test_cleaning_matches_python(spark, rows):
    from velotrips.operators.cleaning import clean_trips

    raw = []
    for ride, kind, start, seconds, member, name in rows:
        end = start + dt.timedelta(seconds=seconds) if start is not None else None
        raw.append((ride, kind, start, end, None, None, None, None, 41.8, -87.6, 41.81, -87.6, member, name))
    schema = ("ride_id string, rideable_type string, started_at timestamp, ended_at timestamp, "
              "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
              "start_lat double, start_lng double, end_lat double, end_lng double, member_casual string, "
              "source_file string")
    got = sorted(((r[0], r[1], r[2] + 0.0, *r[3:]) for r in clean_trips(spark.createDataFrame(raw, schema)).select(
        "ride_id", "rideable_type", "trip_duration_in_minutes", "start_time", "end_date", "membership", "year", "month"
    ).collect()), key=repr)
    periods = {"trips_202403_001.csv": (2024, 3), "trips_2023_001_annual.csv": (2023, 1),
               "202403-tripdata-001.csv": (2020, 1), "trips_202413_001.csv": (2020, 1),
               "trips_202401_001_r2.csv": (2024, 1)}
    want = []
    for ride, kind, start, seconds, member, name in rows:
        if ride is None or start is None:
            continue
        end = start + dt.timedelta(seconds=seconds)
        secs = int(end.timestamp() // 1) - int(start.timestamp() // 1)
        rounded = float(math.floor(abs(secs) / 60 + 0.5) * (1 if secs >= 0 else -1)) + 0.0
        code = {"member": "Yes", "casual": "No"}.get(member, "unknown")
        want.append((ride, kind or "unknown", rounded, start.strftime("%H:%M:%S"), end.date(), code, *periods[name]))
    assert got == sorted(want, key=repr)
