"""Shards of near equal size, by thousands of fixed virtual slots.

A record belongs to a virtual slot by a hash, for good. Which shard holds a slot is written in a
small map, one row per slot, kept under a version number. To even out the shards, or to add one,
the map is edited: a few slots change hands, and all other records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrips.session import fresh_dir
from velotrips.sources.landing import read_table

VIRTUAL_SLOTS = 4096
SHARDS = 8
MAP_SCHEMA = "virtual_slot int, shard int"


def sized_records(docs: DataFrame, n_slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and one), ``text_crc32`` and ``virtual_slot``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_slots)).cast("int"))


def rebalanced(shard_of: dict[int, int], sizes: dict[int, int], n_shards: int) -> dict[int, int]:
    """An edited slot map whose shards hold near equal sizes, moving few slots.

    While it helps, the slot that best halves the difference moves from the fullest to the emptiest
    shard; then pairs of slots are exchanged between them.
    """
    shard_of = dict(shard_of)
    load = [0] * n_shards
    members: list[set[int]] = [set() for _ in range(n_shards)]
    for slot, shard in shard_of.items():
        load[shard] += sizes.get(slot, 0)
        members[shard].add(slot)
    while True:
        full, free = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[free]
        moves = [(abs(gap - 2 * sizes[s]), s, None) for s in members[full] if 0 < sizes.get(s, 0) < gap]
        if not moves or min(moves)[0] > gap // 2:
            small = sorted((sizes.get(s, 0), s) for s in members[free])
            at = 0
            for size, s in sorted((sizes.get(s, 0), s) for s in members[full]):
                while at + 1 < len(small) and 2 * (size - small[at + 1][0]) >= gap:
                    at += 1
                moves += [
                    (abs(gap - 2 * (size - x)), s, y) for x, y in small[at : at + 2] if 0 < size - x < gap
                ]
        if not moves:
            return shard_of
        _, slot, back = min(moves, key=lambda m: (m[0], m[1]))
        for moved, source, target in ((slot, full, free), (back, free, full)):
            if moved is not None:
                members[source].discard(moved)
                members[target].add(moved)
                shard_of[moved] = target
                load[source] -= sizes.get(moved, 0)
                load[target] += sizes.get(moved, 0)


class SlotMap:
    """The versions of a slot map in a folder of a shared store, each written once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, version: int, shard_of: dict[int, int]) -> None:
        rows = self.spark.createDataFrame(sorted(shard_of.items()), MAP_SCHEMA)
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/version={version}")

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(MAP_SCHEMA).parquet(f"{self.folder}/version={version}")


def assign_shards(docs: DataFrame, slot_map: SlotMap, n_shards: int = SHARDS, version: int = 0) -> DataFrame:
    """Put every record into a shard, by a new version of ``slot_map`` fitted to the records' sizes.

    ``version`` is the one to edit; 0 stands for the even deal of slots that a new map starts from.
    Columns: ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``: shards are of near equal
    size), ``shard``, ``slot`` (the record's place in its shard, without gaps from 0),
    ``grown_shard`` (null under this law) and ``virtual_slot``. A null text has size 1. Rows that
    repeat have places of their own; other columns are ignored.
    """
    rows = sized_records(docs)
    loads = {
        r["virtual_slot"]: r
        for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    }
    if version:
        before = {r["virtual_slot"]: r["shard"] for r in slot_map.read(version).collect()}
    else:
        before = {slot: slot % n_shards for slot in range(VIRTUAL_SLOTS)}
    shard_of = rebalanced(before, {slot: r["size"] for slot, r in loads.items()}, n_shards)
    slot_map.write(version + 1, shard_of)

    taken, first = [0] * n_shards, []
    for slot, shard in sorted(shard_of.items()):
        first.append((slot, shard, taken[shard]))
        taken[shard] += loads[slot]["n"] if slot in loads else 0
    places = docs.sparkSession.createDataFrame(first, MAP_SCHEMA + ", first long")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(places), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("first") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
        )
    )


def document_shards(spark: SparkSession, tables_dir: str, map_dir: str | None = None, version: int = 0) -> DataFrame:
    """Shards of the ``documents`` table; scheduled runs pass the folder and version of their map."""
    slot_map = SlotMap(spark, map_dir or fresh_dir(spark, "slot-map"))
    return assign_shards(read_table(spark, tables_dir, "documents"), slot_map, version=version)
