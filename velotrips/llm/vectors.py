"""Embedding rows as numpy matrices, and the best rows seen so far for many queries at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INFINITY = float("inf")


def usable_vectors(rows: DataFrame, *more: str) -> DataFrame:
    """``vec_id``, ``vector`` (array of doubles) and columns ``more`` of the rows that have them all, with
    finite components only. Of rows with the same ``vec_id`` the least one counts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < INFINITY))
    found = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), *more).where(finite)
    found = found.dropna(subset=["vec_id", *more])
    return found.groupBy("vec_id").agg(F.min(F.struct("vector", *more)).alias("row")).select("vec_id", "row.*")


def first_copies(rows: DataFrame, keep: int, *keys: str) -> DataFrame:
    """The ``keep`` lowest ids of rows that agree in ``vector`` and ``keys``.

    Equal rows score the same and ties go to lower ids, so no list of the ``keep`` best can hold another. Each
    task applies the limit before the shuffle, which keeps a vector with millions of copies small.
    """
    same = Window.partitionBy(F.xxhash64("vector"), "vector", *keys).orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= keep).drop("copy")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task as one table, or nothing if there are none."""
    held = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(held).combine_chunks() if held else None


def id_blocks(rows: DataFrame, block_rows: int) -> Iterator[DataFrame]:
    """``rows`` dealt into blocks of about ``block_rows`` by their ids."""
    blocks = rows.count() // block_rows + 1
    for k in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k)


class BestRows:
    """For each of ``queries`` the ``k`` rows of least value, ties to lower ids."""

    def __init__(self, queries: int, k: int, dtype: type):
        self.none = np.inf if dtype is np.float64 else np.iinfo(dtype).max
        self.values = np.full((queries, k), self.none, dtype)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    @property
    def limit(self) -> np.ndarray:
        """The greatest value that may still enter each query's list."""
        return self.values[:, -1]

    def add(self, at: np.ndarray, values: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows ``ids`` to queries ``at``; a value of ``none`` offers nothing."""
        new = ((values <= self.limit[at, None]) & (values < self.none)).any(axis=1)
        at, k = at[new], self.values.shape[1]
        both = np.concatenate([self.values[at], values[new]], axis=1)
        names = np.concatenate([self.ids[at], np.broadcast_to(ids, (len(at), len(ids)))], axis=1)
        order = np.lexsort((names, both), axis=1)[:, :k]
        self.values[at], self.ids[at] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row id and value of everything listed."""
        query, place = np.nonzero(self.values < self.none)
        return query, self.ids[query, place], self.values[query, place]
