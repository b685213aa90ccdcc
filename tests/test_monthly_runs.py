"""Monthly runs: models publish views and tables, refresh and backfill are repeatable and keep
periods apart."""

import pytest


def _zip_bytes(members):
    import io
    import zipfile

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_command_line_refresh(spark):
    import os
    import tempfile

    from velotrips.__main__ import main

    header = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
              "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n")
    # Invented archives: one usable for the period, one without trip CSV, one of another period.
    rows = header + "c1,classic_bike,2024-05-01 08:00:00,2024-05-01 08:10:00,A,S1,B,S2,41.8,-87.6,41.81,-87.6,member\n"
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    for rel, content in (("b1/202405-tripdata.zip", _zip_bytes({"202405-tripdata.csv": rows})),
                         ("b2/202405-tripdata.zip", _zip_bytes({"README.txt": "x"})),
                         ("b3/202406-tripdata.zip", _zip_bytes({"202406-tripdata.csv": rows}))):
        os.makedirs(os.path.dirname(os.path.join(landing, rel)), exist_ok=True)
        with open(os.path.join(landing, rel), "wb") as fh:
            fh.write(content)
    result = main(["refresh", "--archives", landing, "--period", "202405", "--store", root + "/store",
                   "--table", "cli_wh.monthly_trips", "--staging-schema", "cli_stage",
                   "--analytics-schema", "cli_marts"], spark=spark)
    assert [p.split("/")[-2] for p, s in result["unusable_archives"]] == ["b2"]
    assert spark.table(result["tables"]["peak_usage"]).collect()[0].rides_count == 1
    assert spark.table("cli_wh.monthly_trips").select("year", "month").distinct().collect() == [(2024, 5)]
