"""Jobs about bikes and docks, over one version of each raw trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrips.operators import fleet, rebalancing, stations
from velotrips.operators.cleaning import clean_trips
from velotrips.session import stored
from velotrips.sources.landing import ride_records


def _rides(spark: SparkSession, tables_dir: str, *ties: str) -> DataFrame:
    return fleet.latest_rides(clean_trips(ride_records(spark, tables_dir), keep=("source_file", "landed_at")), *ties)


def run_dock_capacity_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.dock_capacity_needs(_rides(spark, tables_dir, "start_station_name", "end_station_name"))


def run_fleet_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.fleet_in_use(_rides(spark, tables_dir, "rideable_type"))


def run_overnight_rebalancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    directory = stored(stations.station_directory(ride_records(spark, tables_dir)), "station-directory")
    return rebalancing.overnight_rebalancing(_rides(spark, tables_dir, "start_station_id", "end_station_id"), directory)
