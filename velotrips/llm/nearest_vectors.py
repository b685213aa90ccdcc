"""Nearest neighbours of embeddings by vantage-point trees, one per shard of the rows.

A tree splits its rows at the median distance from a vantage point. By the triangle inequality, a half
whose distances from that point are all too far from the query's own cannot hold a nearer row than those
already found. ``relax`` divides the radius that is searched: 1 gives the exact neighbours, more prunes
more and may miss some.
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

NEIGHBOURS = 10
RELAX = 4.0
SHARD_ROWS, LEAF_ROWS = 8_192, 128
QUERY_ROWS = 16_384  # queries sent to the executors at once
QUERY_STEP = 100


def _distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - point) ** 2).sum(axis=-1))


def build_tree(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows, and per inner node the least and greatest distance of both halves from its
    vantage point, which comes first in the node's range. The halves of node ``i`` are ``2i + 1`` and ``2i + 2``."""
    order = np.arange(len(rows))
    bounds: dict[int, list[float]] = {}
    ranges = [(0, 0, len(rows))]
    for node, start, end in ranges:
        if end - start > LEAF_ROWS:
            own = order[start:end]
            own = np.roll(own, -int(_distances(rows[own], rows[own[0]]).argmax()))  # a far row spreads distances well
            away = _distances(rows[own[1:]], rows[own[0]])
            rank = np.argsort(away, kind="stable")
            order[start:end] = np.append(own[0], own[1:][rank])
            half = len(rank) // 2
            bounds[node] = away[rank[[0, half - 1, half, -1]]].tolist()
            ranges += [(2 * node + 1, start + 1, start + 1 + half), (2 * node + 2, start + 1 + half, end)]
    flat = np.zeros((max(bounds, default=-1) + 1, 4))
    for node, b in bounds.items():
        flat[node] = b
    return order, flat


def vector_index(rows: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per tree (``ids``, ``vectors``, ``bounds``, ``width``), stored in the shared folder.

    ``rows`` has ``vec_id`` and ``embedding``. Null and zero vectors and those with null or non-finite
    components are left out; shorter vectors count as ending in zeros. Of equal vectors only the lowest ids,
    as many as a search for ``neighbours`` can return, are written.
    """
    ship_package(rows.sparkSession)
    rows = usable_vectors(rows).where(F.exists("vector", lambda x: x != 0))
    rows = stored(first_copies(rows, neighbours + 1), "vectors")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gathered(batches)
        if table:
            vectors = matrix(table["vector"].chunk(0), width)
            order, bounds = build_tree(vectors)
            row = {"ids": table["vec_id"].to_numpy()[order], "vectors": vectors[order].tobytes(), "bounds": bounds.tobytes(), "width": width}
            yield pa.RecordBatch.from_pylist([row], TREE_SCHEMA)

    shards = rows.repartition(n // SHARD_ROWS + 1, F.xxhash64("vec_id"))
    return stored(shards.mapInArrow(run, "ids array<long>, vectors binary, bounds binary, width int"), "vector-trees")


TREE_SCHEMA = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("bounds", pa.binary()), ("width", pa.int32())])


class Search:
    """Nearest rows of a block of queries, gathered tree by tree."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, neighbours: int, relax: float):
        self.ids, self.queries, self.relax = ids, queries, relax
        self.lengths = (queries**2).sum(axis=1)
        self.best = BestRows(len(ids), neighbours, np.float64)

    def visit(self, ids: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> None:
        """Search a tree: first the leaf nearest to each query for a first radius, then all that it leaves."""
        own = np.full(len(self.ids), -1)
        self._walk(ids, rows, bounds, own, True)
        self._walk(ids, rows, bounds, own, False)

    def _walk(self, ids: np.ndarray, rows: np.ndarray, bounds: np.ndarray, own: np.ndarray, first: bool) -> None:
        ranges = [(0, 0, len(ids), np.arange(len(self.ids)))]
        while ranges:
            node, start, end, at = ranges.pop()
            if end - start <= LEAF_ROWS:
                if first:
                    own[at] = node
                at = at if first else at[own[at] != node]
                self._compare(at, ids[start:end], rows[start:end])
                continue
            away = _distances(self.queries[at], rows[start])
            if not first:
                self._compare(at, ids[start : start + 1], rows[start : start + 1])
            half = start + 1 + (end - start - 1) // 2
            halves = ((2 * node + 1, start + 1, half), (2 * node + 2, half, end))
            gaps = [np.maximum(bounds[node][i] - away, away - bounds[node][i + 1]) for i in (0, 2)]
            nearer = gaps[0] <= gaps[1]
            for (child, a, b), gap, near in zip(halves, gaps, (nearer, ~nearer)):
                going = at[near if first else gap <= self.best.limit[at] / self.relax]
                if len(going):
                    ranges.append((child, a, b, going))

    def _compare(self, at: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        # Matrix products find the pairs within reach; their distances are then taken from the differences.
        size = self.lengths[at, None] + (rows**2).sum(axis=1)
        square = size - 2 * self.queries[at] @ rows.T
        query, row = np.nonzero((square <= self.best.limit[at, None] ** 2 + 1e-12 * size) & (self.ids[at, None] != ids))
        found = np.full(square.shape, np.inf)
        found[query, row] = _distances(self.queries[at[query]], rows[row])
        self.best.add(at, found, ids)


def nearest_vectors(index: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, relax: float = RELAX) -> DataFrame:
    """The nearest rows of ``index`` for each row of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the Euclidean distance.

    A query never finds its own id. Ties go to lower ids. Queries that the index would leave out find nothing.
    """
    spark = index.sparkSession
    ship_package(spark)
    width = index.agg(F.max("width")).first()[0] or 0
    queries = usable_vectors(queries).where(F.exists("vector", lambda x: x != 0))
    parts = []
    for block in id_blocks(queries, QUERY_ROWS):
        rows = block.toArrow().combine_chunks()
        if rows.num_rows:
            vectors = rows["vector"].chunk(0)
            widest = max(width, int(np.diff(vectors.offsets.to_numpy()).max()))
            parts.append(_search(index, spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), matrix(vectors, widest))), neighbours, relax))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(index: DataFrame, block, neighbours: int, relax: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        search = Search(ids, queries, neighbours, relax)
        for batch in batches:
            for tree in batch.to_pylist():
                rows = np.frombuffer(tree["vectors"]).reshape(-1, tree["width"])
                rows = np.pad(rows, ((0, 0), (0, queries.shape[1] - tree["width"])))
                search.visit(np.array(tree["ids"]), rows, np.frombuffer(tree["bounds"]).reshape(-1, 4))
        query, found, score = search.best.found()
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

    return index.mapInArrow(run, "query_id long, vec_id long, score double")


def neighbours_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one in the ``embeddings`` table."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vector_index(rows), rows.where(F.col("vec_id") % QUERY_STEP == 0))
