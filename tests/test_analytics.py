"""Multi-month analytics agree with check SQL; approximate summaries meet their error bounds;
station identity groups equal a brute-force union-find."""

import math

import pytest

from conftest import assert_same_rows, duck_rows
from velotrips.plans import analytics_jobs as aj
from velotrips.plans.monthly_reports import ENRICHED_TRIPS_SQL

CASES = [
    (aj.run_monthly_summary, aj.MONTHLY_SUMMARY_SQL),
    (aj.run_monthly_trend, aj.MONTHLY_TREND_SQL),
    (aj.run_top_stations_by_month, aj.TOP_STATIONS_BY_MONTH_SQL),
    (aj.run_station_pair_flows, aj.STATION_PAIR_FLOWS_SQL),
    (aj.run_rideable_type_usage, aj.RIDEABLE_TYPE_USAGE_SQL),
    (aj.run_hourly_usage_by_weekday, aj.HOURLY_USAGE_BY_WEEKDAY_SQL),
    (aj.run_station_daily_activity, aj.STATION_DAILY_ACTIVITY_SQL),
    (aj.run_duration_distribution, aj.DURATION_DISTRIBUTION_SQL),
    (aj.run_station_round_trips, aj.STATION_ROUND_TRIPS_SQL),
    (aj.run_station_hourly_net_flow, aj.STATION_HOURLY_NET_FLOW_SQL),
    (aj.run_station_bike_mix, aj.STATION_BIKE_MIX_SQL),
    (aj.run_speed_outliers, aj.SPEED_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_check_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_duration_quantiles_within_rank_error(spark, odd_dir):
    _, rows = duck_rows(
        f"SELECT time_of_day, list(ride_duration_minutes ORDER BY ride_duration_minutes) "
        f"FROM ({ENRICHED_TRIPS_SQL}) GROUP BY 1",
        odd_dir,
    )
    exact = dict(rows)
    for r in aj.run_approx_duration_quantiles(spark, odd_dir).collect():
        values = exact[r.time_of_day]
        assert r.rides == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9


def test_distinct_stations_within_error(spark, odd_dir):
    _, rows = duck_rows(
        f"SELECT year, month, count(*), count(DISTINCT start_station_name), count(DISTINCT end_station_name) "
        f"FROM ({ENRICHED_TRIPS_SQL}) GROUP BY ALL",
        odd_dir,
    )
    exact = {(y, m): (n, s, e) for y, m, n, s, e in rows}
    got = aj.run_approx_distinct_stations_by_month(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, s, e = exact[(r.year, r.month)]
        assert r.rides == n
        for est, true in ((r.start_stations, s), (r.end_stations, e)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


def test_top_stations_exact_counts(spark, odd_dir):
    _, rows = duck_rows(
        "SELECT start_station_name, count(*) FROM ride_records WHERE start_station_name IS NOT NULL "
        "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20",
        odd_dir,
    )
    got = [(r.start_station_name, r.departures) for r in aj.run_approx_top_stations(spark, odd_dir).collect()]
    assert got == [tuple(r) for r in rows]


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in pairs:
        parent[find(("i", i))] = find(("n", n))
    groups = {}
    for i, n in pairs:
        g = groups.setdefault(find(("i", i)), [set(), set(), 0])
        g[0].add(i)
        g[1].add(n)
        g[2] += 1
    return {min(ids): (sorted(ids), sorted(names), occ) for ids, names, occ in groups.values()}


def test_station_identity_groups_match_union_find(spark, odd_dir):
    _, rows = duck_rows(
        "SELECT start_station_id, start_station_name FROM ride_records "
        "WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL UNION ALL "
        "SELECT end_station_id, end_station_name FROM ride_records "
        "WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL",
        odd_dir,
    )
    want = _union_find_groups(rows)
    got = {
        r.group_id: (list(r.station_ids), list(r.station_names), r.occurrences)
        for r in aj.run_station_identity_groups(spark, odd_dir).collect()
    }
    assert got == want


def test_station_identity_groups_follow_long_chains(spark):
    # A chain a1-x-a2-y-a3 links through names; one group whose least id is a1.
    rows = [("a3", "y", "a2", "y"), ("a2", "x", "a1", "x"), ("a3", "z", None, "z"), ("b1", "q", None, "z")]
    df = spark.createDataFrame(rows, "start_station_id string, start_station_name string, "
                                     "end_station_id string, end_station_name string")
    from velotrips.operators.identity import station_identity_groups

    got = {r.group_id: (list(r.station_ids), list(r.station_names)) for r in station_identity_groups(df).collect()}
    assert got == {"a1": (["a1", "a2", "a3"], ["x", "y", "z"]), "b1": (["b1"], ["q"])}
