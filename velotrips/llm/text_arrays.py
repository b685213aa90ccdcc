"""Whole columns of text as flat byte arrays: words, word hashes and batch plumbing.

Python code on executors works on the bytes of many documents at once with numpy instead of
looping over characters. Words are runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, which are the same runs as in the decoded text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrips.session import ship_package

SLICE_BYTES = 500_000  # text handled at once by a task; a longer document is taken alone
SHINGLE_WORDS = 5

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_CODES = np.random.default_rng(12).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row, dtype=np.uint64))
    return out[0], out[1]


class TextSlice:
    """Documents of one slice: ``data`` holds their bytes end to end, document ``i`` being
    ``data[offsets[i]:offsets[i + 1]]``. A null text is an empty one."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def words(self, between: np.ndarray = IS_SPACE, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and where each document's words begin in them.
        ``between`` tells for each byte value whether it separates words. A word also ends at the
        bytes ``cuts``, where another begins."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~between[self.data]
        fresh = np.zeros(len(self.data) + 1, bool)
        fresh[self.offsets] = True
        if cuts is not None:
            fresh[cuts] = True
        before = np.concatenate(([False], inside[:-1]))
        starts = np.flatnonzero(inside & (~before | fresh))
        ends = np.flatnonzero(before & (~inside | fresh))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
        size = 1 << max(16, int(len(self.data)).bit_length())
        power, inverse = _powers(size)
        codes = _BYTE_CODES[LOWER[self.data] if lower else self.data]
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=total[1:])
        return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of one document's five-word shingles from its word hashes, in order; a document
    with fewer words has one shingle, the whole sequence, and one without words none."""
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return mix((words * _PLACE_CODES[: len(words)]).sum(keepdims=True) + np.uint64(len(words))) if len(words) else words
    total = words[:n] * _PLACE_CODES[0]
    for j in range(1, SHINGLE_WORDS):
        total += words[j : j + n] * _PLACE_CODES[j]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, TextSlice]]:
    """Cut an Arrow batch into runs of rows with about ``SLICE_BYTES`` of text each."""
    text = batch.column(batch.schema.get_field_index(column))
    if pa.types.is_string(text.type):
        text = text.cast(pa.large_string())
    text = text.cast(pa.large_binary())
    if text.null_count:
        text = text.fill_null(b"")
    _, offset_buffer, data_buffer = text.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at), TextSlice(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def map_slices(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch, TextSlice], dict]) -> DataFrame:
    """Run ``work`` over slices of ``df`` (which has a ``text`` column) on the executors.

    ``work`` returns the output columns by name, as arrays or lists; they need not have as many
    rows as the slice.
    """
    ship_package(df.sparkSession)
    names, types = zip(*((f.name, f.dataType) for f in df.sparkSession.createDataFrame([], schema).schema.fields))
    from pyspark.sql.pandas.types import to_arrow_type

    arrow = [to_arrow_type(t) for t in types]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                out = work(rows, texts)
                yield pa.RecordBatch.from_arrays(
                    [_column(out[name], kind) for name, kind in zip(names, arrow)], names=list(names)
                )

    return df.mapInArrow(run, schema)


def _column(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` of documents, with further columns if named."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *more)
