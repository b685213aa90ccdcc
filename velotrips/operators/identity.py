"""Station identities: connected groups of station ids and names linked through shared use.

An id and a name are linked when some trip end carries both. The groups are the connected
components of that graph over the distinct pairs, named by their least id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrips.operators.components import connected_components
from velotrips.operators.quality import station_pairs
from velotrips.session import shared_dir


def station_identity_groups(records: DataFrame) -> DataFrame:
    shared_dir(records.sparkSession)
    pairs = station_pairs(records).groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # The leading number keeps ids and names apart and puts ids first, so an id names each group.
    station = F.concat(F.lit("1"), "station_id")
    groups = connected_components(pairs.select(station.alias("id"), F.concat(F.lit("2"), "station_name").alias("name")))
    labelled = pairs.join(groups, station == F.col("node"))
    return labelled.groupBy(F.substring("component", 2, 1 << 30).alias("group_id")).agg(
        F.sort_array(F.collect_set("station_id")).alias("station_ids"),
        F.sort_array(F.collect_set("station_name")).alias("station_names"),
        F.sum("n").cast("long").alias("occurrences"),
    )
