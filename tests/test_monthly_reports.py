"""The enriched trips and the three reports agree with check SQL on the test tables."""

import pytest

from conftest import assert_same_rows
from velotrips.plans import monthly_reports as mr

CASES = [
    (mr.run_stage_trips, mr.STAGED_TRIPS_SQL),
    (mr.run_enrich_trips, mr.ENRICHED_TRIPS_SQL),
    (mr.run_rebuild_timestamps, mr.REBUILT_TIMESTAMPS_SQL),
    (mr.run_peak_usage, mr.PEAK_USAGE_SQL),
    (mr.run_station_popularity, mr.STATION_POPULARITY_SQL),
    (mr.run_rider_behaviour, mr.RIDER_BEHAVIOUR_SQL),
    (mr.run_peak_usage_by_month, mr.PEAK_USAGE_BY_MONTH_SQL),
    (mr.run_station_popularity_by_month, mr.STATION_POPULARITY_BY_MONTH_SQL),
    (mr.run_rider_behaviour_by_month, mr.RIDER_BEHAVIOUR_BY_MONTH_SQL),
    (mr.run_rider_time_patterns, mr.RIDER_TIME_PATTERNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_check_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_peak_usage_order_and_shares(spark, sf_mid):
    rows = mr.run_peak_usage(spark, sf_mid).collect()
    keys = [(-r.rides_count, r.start_hour) for r in rows]
    assert keys == sorted(keys)
    assert abs(sum(r.percentage_of_total_rides for r in rows) - 100.0) < 1e-9


def test_station_and_rider_report_order(spark, sf_mid):
    stations = mr.run_station_popularity(spark, sf_mid).collect()
    keys = [(-r.total_station_activity, r.station_name) for r in stations]
    assert keys == sorted(keys) and len(keys) > 1
    riders = mr.run_rider_behaviour(spark, sf_mid).collect()
    keys = [(-r.total_rides, r.user_type) for r in riders]
    assert keys == sorted(keys)
