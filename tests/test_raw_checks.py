"""Per-trip measures and quality audits of raw rows agree with check SQL."""

import pytest

from conftest import assert_same_rows
from velotrips.plans import raw_checks as rc

CASES = [
    (rc.run_drop_incomplete, rc.DROP_INCOMPLETE_SQL),
    (rc.run_fill_unknown, rc.FILL_UNKNOWN_SQL),
    (rc.run_recode_membership, rc.RECODE_MEMBERSHIP_SQL),
    (rc.run_trip_durations, rc.TRIP_DURATIONS_SQL),
    (rc.run_trip_time_bands, rc.TRIP_TIME_BANDS_SQL),
    (rc.run_trip_distance_km, rc.TRIP_DISTANCE_KM_SQL),
    (rc.run_period_from_filename, rc.FILE_PERIODS_SQL),
    (rc.run_check_not_null_ride_id, rc.CHECK_NOT_NULL_RIDE_ID_SQL),
    (rc.run_check_unique_ride_id, rc.CHECK_UNIQUE_RIDE_ID_SQL),
    (rc.run_conflicting_ride_versions, rc.CONFLICTING_RIDE_VERSIONS_SQL),
    (rc.run_late_rows, rc.LATE_ROWS_SQL),
    (rc.run_station_id_name_conflicts, rc.STATION_ID_NAME_CONFLICTS_SQL),
    (rc.run_coordinate_anomalies, rc.COORDINATE_ANOMALIES_SQL),
    (rc.run_duration_anomalies, rc.DURATION_ANOMALIES_SQL),
    (rc.run_missing_station_share, rc.MISSING_STATION_SHARE_SQL),
    (rc.run_quality_counts, rc.QUALITY_COUNTS_SQL),
    (rc.run_quarantine_rows, rc.QUARANTINE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_check_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_quality_counts_are_monotone(spark, odd_dir):
    for r in rc.run_quality_counts(spark, odd_dir).collect():
        assert r.raw_rows >= r.cleaned_rows >= r.staged_rows >= r.enriched_rows


def test_quarantine_plus_enriched_is_everything(spark, odd_dir):
    from velotrips.sources.landing import ride_records

    total = ride_records(spark, odd_dir).count()
    counts = rc.run_quality_counts(spark, odd_dir).groupBy().sum("enriched_rows").first()[0]
    assert rc.run_quarantine_rows(spark, odd_dir).count() + counts == total


def test_ride_id_checks_in_one_scan_agree_with_listings(spark, odd_dir):
    from velotrips.operators import quality
    from velotrips.sources.landing import loaded_trips

    loaded = loaded_trips(spark, odd_dir)
    checks = quality.ride_id_checks(loaded)
    assert checks["unique_ride_id"] == quality.check_outcome(quality.repeated_ride_ids(loaded))
    assert checks["not_null_ride_id"] == quality.check_outcome(quality.missing_ride_ids(loaded))
