"""Stores and tables: what is written reads back whole, and rewriting a period touches only it."""

import datetime as dt
import os
import tempfile

import pytest


GOLDEN_CSV = """ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual
r01,classic_bike,2024-01-01 06:00:00,2024-01-01 06:10:00,Alder,A,Birch,B,41.80,-87.60,41.81,-87.60,member
r02,electric_bike,2024-01-01 10:59:59,2024-01-01 11:19:59,Birch,B,Cedar,C,41.81,-87.60,41.83,-87.60,member
r03,classic_bike,2024-01-02 11:00:00,2024-01-02 11:02:30,Alder,A2,Birch,B,41.80,-87.60,41.81,-87.60,member
r04,classic_bike,2024-01-06 15:59:00,2024-01-06 16:29:00,Alder,A,Cedar,C,41.80,-87.60,41.83,-87.60,casual
r05,,2024-01-07 16:00:00,2024-01-07 16:20:00,Cedar,C,Dock,D,41.83,-87.60,41.86,-87.60,casual
r06,electric_bike,2024-01-03 19:59:00,2024-01-03 20:14:00,Elm,E,Alder,A,41.80,-87.63,41.80,-87.60,casual
r07,classic_bike,2024-01-03 20:00:00,2024-01-03 20:05:00,Alder,A,Alder,A,41.80,-87.60,41.80,-87.60,
r08,classic_bike,2024-01-31 23:50:00,2024-02-01 00:10:00,Birch,B,Alder,A,41.81,-87.60,41.80,-87.60,Member
r09,classic_bike,2024-01-04 05:59:00.900,2024-01-04 06:00:00.100,,A,Birch,B,41.80,-87.60,41.81,-87.60,member
r10,classic_bike,2024-01-04 10:00:50,2024-01-04 10:01:35,Alder,A,Birch,B,41.80,-87.60,41.81,-87.60,member
r11,classic_bike,2024-01-04 12:00:00,2024-01-04 11:58:30,Alder,A,Birch,B,41.80,-87.60,41.81,-87.60,member
r12,electric_bike,2024-01-05 08:00:00,2024-01-05 08:10:00,Alder,,Birch,B,41.80,-87.60,41.81,-87.60,casual
r13,electric_bike,2024-01-05 08:00:00,2024-01-05 08:10:00,Alder,A,Birch,,41.80,-87.60,41.81,-87.60,casual
r14,classic_bike,2024-01-05 09:00:00,2024-01-05 09:10:00,Alder,A,Birch,B,41.80,-87.60,,-87.60,member
r15,classic_bike,2024-01-05 09:00:00,2024-01-05 09:10:00,Alder,A,Birch,B,41.80,-87.60,0.0,0.0,member
,classic_bike,2024-01-05 09:00:00,2024-01-05 09:10:00,Alder,A,Birch,B,41.80,-87.60,41.81,-87.60,member
r17,classic_bike,not-a-time,2024-01-05 09:10:00,Alder,A,Birch,B,41.80,-87.60,41.81,-87.60,member
r18,classic_bike,2024-01-05 09:00:00,,Alder,A,Birch,B,41.80,-87.60,41.81,-87.60,member
r01,classic_bike,2024-01-01 06:00:00,2024-01-01 06:10:00,Alder,A,Birch,B,41.80,-87.60,41.81,-87.60,member
"""


def test_command_line_clean_replaces_only_its_period(spark):
    from velotrips.__main__ import main

    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "trips_202401.csv"), "w") as fh:
        fh.write(GOLDEN_CSV)
    with open(os.path.join(folder, "trips_202402.csv"), "w") as fh:
        fh.write(GOLDEN_CSV.replace("2024-01-0", "2024-02-0"))
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "cleaned")
    result = main(["clean", "--input", folder, "--output", store], spark=spark)
    assert result["periods"] == [(2024, 1), (2024, 2)]
    assert spark.read.parquet(store).count() == 32
    january_only = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(january_only, "trips_202401.csv"), "w") as fh:
        fh.write(GOLDEN_CSV.splitlines()[0] + "\n" + GOLDEN_CSV.splitlines()[1] + "\n")
    main(["clean", "--input", january_only, "--output", store, "--files-per-period", "1"], spark=spark)
    counts = {(r.year, r.month): r["count"] for r in spark.read.parquet(store).groupBy("year", "month").count().collect()}
    assert counts == {(2024, 1): 1, (2024, 2): 16}
