"""Hard negatives: rows of another label that score almost as well as an anchor's positives.

Rows are scored by the inner product of their vectors in whole 256ths. Each row's angles to a few
reference directions are stored with it. An angle between two vectors lies between the difference and
the sum of their angles to any reference, so a run of similar rows (a window) has bounds on its scores
with an anchor. Only windows whose bounds, widened for rounding, meet the wanted scores are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrips.llm.vectors import BestRows, first_copies, gathered, id_blocks, matrix, usable_vectors
from velotrips.session import ship_package, stored
from velotrips.sources.landing import read_table

POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # of a positive's score
SCALE = 256
REFERENCES, REFERENCE_SAMPLE = 16, 4_096  # directions, and rows that they are chosen from
SHARD_ROWS, WINDOW_ROWS = 16_384, 64
ANCHOR_ROWS = 16_384  # anchors sent to the executors at once
ANCHOR_STEP = 50


def reference_directions(rows: np.ndarray) -> np.ndarray:
    """Some of ``rows`` as unit vectors, each the farthest from those before it."""
    rows = rows[np.linalg.norm(rows, axis=1) > 0]
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    chosen = units[:1]
    while 0 < len(chosen) < min(REFERENCES, len(units)):
        chosen = np.vstack([chosen, units[(units @ chosen.T).max(axis=1).argmin()]])
    return chosen


def angles(rows: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ references.T / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300), -1, 1))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; floating-point products are exact below 2^53."""
    small = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0) < 2**52
    return (a @ b.T).astype(np.int64) if small else a.astype(np.int64) @ b.astype(np.int64).T


def score_bounds(anchor_angles: np.ndarray, anchor_norms: np.ndarray, least: np.ndarray, most: np.ndarray, norms: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Between what each anchor's scores with a window lie, given the window's ``least`` and ``most`` angle to
    each reference and the range of its norms."""
    apart = np.maximum(least - anchor_angles, anchor_angles - most).max(axis=1)
    together = np.minimum(anchor_angles + most, 2 * np.pi - anchor_angles - least).min(axis=1)
    high, low = np.cos(np.maximum(apart, 0)), np.cos(np.minimum(together, np.pi))
    slack = 1 + 1e-7 * anchor_norms * norms[1]
    return (anchor_norms * low * np.where(low < 0, norms[1], norms[0]) - slack,
            anchor_norms * high * np.where(high > 0, norms[1], norms[0]) + slack)


class Shard:
    """Rows of one shard in windows of one label each, as they are stored."""

    SCHEMA = "ids array<long>, vectors binary, starts array<int>, labels array<long>, least binary, most binary, norms binary, width int"

    @staticmethod
    def packed(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray) -> dict:
        own = angles(vectors, references)
        near = own.argmin(axis=1) if own.size else np.zeros(len(ids), int)
        order = np.lexsort((own.min(axis=1, initial=np.pi), near, labels))
        ids, labels, vectors, own = ids[order], labels[order], vectors[order], own[order]
        firsts = np.append(np.flatnonzero(np.append(True, labels[1:] != labels[:-1])), len(ids))
        starts = np.concatenate([np.arange(a, b, WINDOW_ROWS) for a, b in zip(firsts[:-1], firsts[1:])])
        norms = np.linalg.norm(vectors, axis=1)
        bounds = np.stack([np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)], axis=1)
        return {
            "ids": ids, "vectors": vectors.tobytes(), "starts": starts, "labels": labels[starts], "norms": bounds.tobytes(),
            "least": np.minimum.reduceat(own, starts).tobytes(), "most": np.maximum.reduceat(own, starts).tobytes(), "width": vectors.shape[1],
        }

    def __init__(self, row: dict):
        self.ids, self.vectors = np.array(row["ids"]), np.frombuffer(row["vectors"]).reshape(-1, row["width"])
        n = len(row["starts"])
        self.least, self.most = (np.frombuffer(row[k]).reshape(n, -1) for k in ("least", "most"))
        self.norms, self.labels = np.frombuffer(row["norms"]).reshape(n, 2), row["labels"]
        self.ranges = list(zip(row["starts"], [*row["starts"][1:], len(self.ids)]))

    def windows(self, anchors: np.ndarray, references: np.ndarray) -> Iterator[tuple]:
        """Label, ids, vectors of each window and the score bounds of all anchors with it."""
        own, norms = angles(anchors, references), np.linalg.norm(anchors, axis=1)
        for k, (start, end) in enumerate(self.ranges):
            yield self.labels[k], self.ids[start:end], self.vectors[start:end], *score_bounds(own, norms, self.least[k], self.most[k], self.norms[k])


def _best_positives(shards: Iterator[dict], anchors: dict) -> BestRows:
    best = BestRows(len(anchors["ids"]), POSITIVES, np.int64)  # of negated scores
    for shard in shards:
        for label, ids, vectors, _, most in Shard(shard).windows(anchors["vectors"], anchors["references"]):
            at = np.flatnonzero((anchors["labels"] == label) & (-most <= best.limit))
            values = -scores(anchors["vectors"][at], vectors)
            values[anchors["ids"][at, None] == ids] = best.none
            best.add(at, values, ids)
    return best


def _best_negatives(shards: Iterator[dict], anchors: dict) -> BestRows:
    """The best rows of another label for each pair of an anchor and a positive."""
    owner, positive = anchors["owner"], anchors["positive_score"]
    least, most = -(-LEAST_PERCENT * positive // 100), MOST_PERCENT * positive // 100
    best = BestRows(len(owner), NEGATIVES, np.int64)
    for shard in shards:
        for label, ids, vectors, low, high in Shard(shard).windows(anchors["vectors"], anchors["references"]):
            wanted = (anchors["labels"][owner] != label) & (low[owner] <= most) & (high[owner] >= least) & (-high[owner] <= best.limit)
            at = np.flatnonzero(wanted)
            rows, place = np.unique(owner[at], return_inverse=True)
            own = scores(anchors["vectors"][rows], vectors)[place]
            fits = (own >= least[at, None]) & (own <= most[at, None])
            best.add(at, np.where(fits, -own, best.none), ids)
    return best


def _searched(shards: DataFrame, search, block) -> DataFrame:
    """Run ``search`` over the shards of each task: ``pair`` (the place of an anchor or pair), ``vec_id``, ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, ids, values = search((row for b in batches for row in b.to_pylist()), block.value).found()
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(ids), pa.array(-values)], ["pair", "vec_id", "score"])

    return shards.mapInArrow(run, "pair long, vec_id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    best = Window.partitionBy("pair").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _scaled(rows: DataFrame) -> DataFrame:
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))
    return usable_vectors(rows, "label").select("vec_id", whole.alias("vector"), F.col("label").cast("long").alias("label"))


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each of ``anchors`` and its five best positives, the three best rows of another label that score
    between 50 and 95 percent of the positive.

    Both tables have ``vec_id``, ``embedding`` and ``label``. Rows with a null among them or a null or
    non-finite component take no part; shorter vectors count as ending in zeros. Scores must fit 64 bits.
    Higher scores come first, ties by lower ids. Columns: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``. Pairs without a negative have no row.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = stored(first_copies(_scaled(rows), max(POSITIVES + 1, NEGATIVES), "label"), "scaled-vectors")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).toArrow().combine_chunks() if n else None
    references = reference_directions(matrix(sample["vector"].chunk(0), width)) if n else None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gathered(batches)
        if table:
            row = Shard.packed(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"].chunk(0), width), references)
            yield pa.RecordBatch.from_pylist([row], SHARD_SCHEMA)

    shards = stored(rows.repartition(n // SHARD_ROWS + 1, F.xxhash64("vec_id")).mapInArrow(pack, Shard.SCHEMA), "vector-shards")
    found = [_mine_block(shards, b.toArrow().combine_chunks(), references, width) for b in id_blocks(_scaled(anchors), ANCHOR_ROWS)] if n else []
    found = [f for f in found if f is not None]
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found)


SHARD_SCHEMA = pa.schema([
    ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("starts", pa.list_(pa.int32())), ("labels", pa.list_(pa.int64())),
    ("least", pa.binary()), ("most", pa.binary()), ("norms", pa.binary()), ("width", pa.int32()),
])


def _mine_block(shards: DataFrame, rows: pa.Table, references: np.ndarray, width: int) -> DataFrame | None:
    """Hard negatives of one block of anchors, whose positives are found first."""
    if not rows.num_rows:
        return None
    spark = shards.sparkSession
    anchors = {
        "ids": rows["vec_id"].to_numpy(), "labels": rows["label"].to_numpy(),
        "vectors": matrix(rows["vector"].chunk(0), width), "references": references,
    }
    positives = _ranked(_searched(shards, _best_positives, spark.sparkContext.broadcast(anchors)), POSITIVES).toArrow()
    anchors |= {"owner": positives["pair"].to_numpy(), "positive_score": positives["score"].to_numpy()}
    if not positives.num_rows:
        return None
    negatives = _ranked(_searched(shards, _best_negatives, spark.sparkContext.broadcast(anchors)), NEGATIVES)
    pairs = spark.createDataFrame(pa.table({
        "pair": np.arange(positives.num_rows), "anchor_id": anchors["ids"][anchors["owner"]],
        "positive_id": positives["vec_id"].to_numpy(), "positive_score": anchors["positive_score"],
    }))
    return negatives.join(F.broadcast(pairs), "pair").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth row of the ``embeddings`` table.

    The label of every seventh row is moved on by one of ten, as if it were wrongly labelled.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(rows, rows.where(F.col("vec_id") % ANCHOR_STEP == 0))
