"""Which bikes to carry between stations overnight so that each starts the next day as it started this one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrips.functions.geo import EARTH_RADIUS_KM, great_circle_km
from velotrips.session import ship_package

PLAN = "ride_date date, from_station_id string, to_station_id string, bikes long, from_lat double, from_lng double, to_lat double, to_lng double"


def station_balances(rides: DataFrame) -> DataFrame:
    """Arrivals minus departures by ``ride_date`` and ``station_id``, where they differ."""
    move = lambda side, bikes: F.struct(
        F.col(f"{side}_date").alias("ride_date"), F.col(f"{side}_station_id").alias("station_id"), F.lit(bikes).alias("bikes")
    )
    moves = rides.select(F.inline(F.array(move("start", -1), move("end", 1)))).where(F.col("station_id").isNotNull())
    return moves.groupBy("ride_date", "station_id").agg(F.sum("bikes").alias("balance")).where(F.col("balance") != 0)


def least_driving(spare: np.ndarray, missing: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Bikes to carry from each row to each column of ``km``: as many as ``spare`` and ``missing`` allow, over the
    least total distance.

    Each spare bike takes the shortest path to a station that still misses one. A path may take back earlier
    bikes and send them elsewhere; prices of rows and columns keep all its steps at or above zero.
    """
    if spare.sum() > missing.sum():
        return least_driving(missing, spare, km.T).T
    left, room = spare.copy(), missing.copy()
    carried = np.zeros(km.shape, np.int64)
    row_price, column_price = np.zeros(len(spare)), np.zeros(len(missing))
    every = np.arange(len(missing))
    for origin in range(len(spare)):
        while left[origin]:
            far, source, settled = np.full(len(missing), np.inf), np.zeros(len(missing), np.int64), np.zeros(len(missing), bool)
            row_far, back = np.full(len(spare), np.inf), np.full(len(spare), -1)
            fresh, at, row_far[origin] = np.array([origin]), 0.0, 0.0
            while True:
                if len(fresh):
                    steps = km[fresh] - row_price[fresh, None]
                    best = steps.argmin(axis=0)
                    reach = at + steps[best, every] - column_price
                    nearer = (reach < far) & ~settled
                    far[nearer], source[nearer] = reach[nearer], fresh[best[nearer]]
                end = int(np.where(settled, np.inf, far).argmin())
                at, settled[end] = far[end], True
                if room[end]:
                    break
                fresh = np.flatnonzero((carried[:, end] > 0) & np.isinf(row_far))
                row_far[fresh], back[fresh] = at, end
            reached = np.isfinite(row_far)
            row_price[reached] += at - row_far[reached]
            column_price[settled] -= at - far[settled]

            path, column = [], end
            while column >= 0:
                path.append((source[column], column))
                column = back[source[column]]
            undone = [(row, back[row]) for row, _ in path[:-1]]
            bikes = min([left[origin], room[end], *(carried[step] for step in undone)])
            for step in path:
                carried[step] += bikes
            for step in undone:
                carried[step] -= bikes
            left[origin] -= bikes
            room[end] -= bikes
    return carried


def _distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    def position(places: pd.DataFrame) -> np.ndarray:
        lat, lng = np.radians(places["latitude"].to_numpy()), np.radians(places["longitude"].to_numpy())
        return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)

    return EARTH_RADIUS_KM * np.arccos(np.clip(position(a) @ position(b).T, -1, 1))


def _plan_of_date(stations: pd.DataFrame) -> pd.DataFrame:
    stations = stations.sort_values("station_id")
    full, short = stations[stations["balance"] > 0], stations[stations["balance"] < 0]
    carried = least_driving(full["balance"].to_numpy(), -short["balance"].to_numpy(), _distances(full, short))
    i, j = np.nonzero(carried)
    a, b = full.iloc[i].reset_index(drop=True), short.iloc[j].reset_index(drop=True)
    return pd.DataFrame({
        "ride_date": a["ride_date"], "from_station_id": a["station_id"], "to_station_id": b["station_id"], "bikes": carried[i, j],
        "from_lat": a["latitude"], "from_lng": a["longitude"], "to_lat": b["latitude"], "to_lng": b["longitude"],
    })


def overnight_rebalancing(rides: DataFrame, directory: DataFrame) -> DataFrame:
    """Per date, the bikes to carry from stations that gained some to stations that lost some, over the least
    total distance, with the distance of each way.

    A station without an id or without a location in ``directory`` takes no part. Where gains and losses differ
    in total, the lesser is served in full. Each date is planned by one task, which holds one row per
    station and a distance for every pair of a gaining and a losing one, however many rides there were.
    """
    spark = rides.sparkSession
    ship_package(spark)
    places = directory.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    balances = station_balances(rides).join(places.select("station_id", "latitude", "longitude"), "station_id")
    # A fixed number of tasks: by their few bytes, all dates would be merged into one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = balances.repartition(tasks, "ride_date").groupBy("ride_date").applyInPandas(_plan_of_date, PLAN)
    km = great_circle_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    return plan.select("ride_date", "from_station_id", "to_station_id", "bikes", km.alias("distance_km"))
