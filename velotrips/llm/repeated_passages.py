"""Passages of 50 bytes or more that earlier documents already hold, marked and removed.

Every 50-byte window is filed under the least hash of the 20-byte strings in it, so equal windows
meet under the same key wherever they stand, and neighbouring windows mostly share their key and
form one run. A first shuffle of hashes alone finds the first document of every run. In all later
documents the whole run is a repeat, so copies never send any text. The rest is partial repeats: only
where runs of one key differ and start in different documents, the text of each, once, is compared
window by window. Read in order of document, a window that an earlier document has shown is a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrips.llm.text_arrays import TextSlice, map_slices, mix, slices, texts_of
from velotrips.session import ship_package, stored
from velotrips.sources.landing import read_table

WINDOW_BYTES, SEED_BYTES = 50, 20
SEEDS = WINDOW_BYTES - SEED_BYTES + 1


def window_runs(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key: document, first window, end of windows, key, and a
    hash of the run's text."""
    n = len(texts.data) - WINDOW_BYTES + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(texts.data) - SEED_BYTES + 1)
    least, reach = texts.hashes(at, at + SEED_BYTES, lower=False).view(np.int64), 1
    while 2 * reach <= SEEDS:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:n], least[SEEDS - reach : SEEDS - reach + n])
    change = np.ones(n + 1, bool)
    change[1:-1] = least[1:] != least[:-1]
    change[texts.offsets[texts.offsets < n]] = True
    ends = texts.offsets[1:] - WINDOW_BYTES + 1  # windows that would reach into the next document
    change[ends[(ends > 0) & (ends < n)]] = True
    starts = np.flatnonzero(change[:-1])
    stops = np.append(starts[1:], n)
    doc = np.searchsorted(texts.offsets, starts, "right") - 1
    whole = starts + WINDOW_BYTES <= texts.offsets[doc + 1]
    doc, starts, stops = doc[whole], starts[whole], stops[whole]
    run = texts.hashes(starts, stops + WINDOW_BYTES - 1, lower=False).view(np.int64)
    return doc, starts, stops, least[starts], run


def _in_document(run: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """One number for a run in a document of a slice."""
    return mix(run.view(np.uint64) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeats(runs: DataFrame) -> DataFrame:
    """Byte ranges whose windows an earlier document has: ``doc_id``, ``content``, ``start``, ``end``.

    Rows come by key and document. Across batches only the different windows of the last key are
    remembered, each with the first document that showed it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known, owners = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for rows, texts in slices(batch):
                keys, docs = rows.column("key").to_numpy(), rows.column("doc_id").to_numpy()
                if keys[0] != last:
                    known, owners = known[:0], owners[:0]
                counts = np.diff(texts.offsets) - WINDOW_BYTES + 1
                row = np.repeat(np.arange(len(rows)), counts)
                inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = texts.offsets[row] + inner
                windows = texts.hashes(at, at + WINDOW_BYTES, lower=False)
                # Remembered windows come first and rows by document, so the first of equals is the earliest.
                every, owner = np.concatenate([known, windows]), np.concatenate([owners, docs[row]])
                order = np.argsort(every, kind="stable")
                new = np.ones(len(order), bool)
                new[1:] = every[order[1:]] != every[order[:-1]]
                first = np.empty(len(order), np.int64)
                first[order] = np.minimum.reduceat(owner[order], np.flatnonzero(new))[np.cumsum(new) - 1]
                hit, fresh = first[len(known) :] < docs[row], inner == 0
                last = keys[-1]
                held = np.concatenate([np.full(len(known), keys[0] == last), keys[row] == last])
                known, place = np.unique(every[held], return_index=True)
                owners = first[held][place]
                begins = np.flatnonzero(hit & (fresh | ~np.append(False, hit[:-1])))
                stops = np.flatnonzero(hit & (np.append(fresh[1:], True) | ~np.append(hit[1:], False)))
                base = rows.column("start").to_numpy()[row[begins]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[row[begins]]), pa.array(rows.column("content").to_numpy()[row[begins]]),
                     pa.array(base + inner[begins]), pa.array(base + inner[stops] + WINDOW_BYTES)],
                    ["doc_id", "content", "start", "end"],
                )

    ordered = runs.repartition("key").sortWithinPartitions("key", "doc_id")
    return ordered.mapInArrow(run, "doc_id long, content long, start long, end long")


def remove_repeated_passages(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that a document with a smaller id also has.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256``, the digest of the remaining bytes; ``with_text`` adds these as
    ``kept``. Strings are judged on the input and never cross documents. A null or short text keeps
    all it has. Rows without an id are left whole and remove nothing, and rows that share an id do
    not remove each other's text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = texts_of(docs).withColumn("content", F.xxhash64("text"))

    def hashed(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        doc, _, _, key, run = window_runs(texts)
        _, one = np.unique(_in_document(run, doc), return_index=True)
        return {"doc_id": rows.column("doc_id").take(pa.array(doc[one])), "key": key[one], "run": run[one]}

    def located(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        doc, start, stop, key, run = window_runs(texts)
        here = _in_document(run, doc)

        def listed(name: str) -> np.ndarray:
            lists = rows.column(name)
            owner = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
            return np.flatnonzero(np.isin(here, _in_document(lists.flatten().to_numpy(), owner)))

        whole, partial = listed("repeated"), listed("unsure")
        # Repeated runs that follow each other are one range.
        fresh = np.ones(len(whole) + 1, bool)
        fresh[1:-1] = (doc[whole[1:]] != doc[whole[:-1]]) | (start[whole[1:]] != stop[whole[:-1]])
        first, last = np.append(whole[fresh[:-1]], partial), np.append(whole[fresh[1:]], partial)
        end = stop[last] + WINDOW_BYTES - 1
        where = pa.array(doc[first])
        texts_sent = [texts.data[a:b].tobytes() for a, b in zip(start[partial].tolist(), stop[partial] + WINDOW_BYTES - 1)]
        return {
            "doc_id": rows.column("doc_id").take(where), "content": rows.column("content").take(where), "key": key[first],
            "start": start[first] - texts.offsets[doc[first]], "end": end - texts.offsets[doc[first]],
            "text": [None] * (len(first) - len(partial)) + texts_sent,
        }

    def cut(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
        contents = rows.column("content").to_pylist()
        for i, spans in enumerate(rows.column("spans").to_pylist()):
            raw = texts.raw(i)
            kept, at, removed = [], 0, []
            for s in sorted((s["start"], s["end"]) for s in spans or () if s["content"] == contents[i]):
                if removed and s[0] <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], s[1])
                else:
                    removed.append(list(s))
            for start, end in removed:
                kept.append(raw[at:start])
                at = end
            rest = b"".join([*kept, raw[at:]])
            values = (len(raw), len(raw) - len(rest), len(removed), hashlib.sha256(rest).hexdigest(), rest)
            for name, value in zip(out, values):
                out[name].append(value)
        return out | {"doc_id": rows.column("doc_id")}

    by_key = Window.partitionBy("key")
    found = map_slices(texts.where(F.col("doc_id").isNotNull()), "doc_id long, key long, run long", hashed)
    later = F.col("doc_id") > F.col("owner")
    shared = (
        found.repartition("key")  # serves both windows
        .withColumn("owner", F.min("doc_id").over(Window.partitionBy("key", "run")))
        .select("*", F.min("owner").over(by_key).alias("least"), F.max("owner").over(by_key).alias("most"))
        .where(later | (F.col("least") < F.col("most")))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(later, F.col("run"))).alias("repeated"),
            F.collect_list(F.when(~later, F.col("run"))).alias("unsure"),
        )
    )
    # Each step is stored, so the shuffles of hashes, of runs and of texts never fill the disks together.
    runs = stored(
        map_slices(
            texts.join(stored(shared, "shared-runs"), "doc_id"),
            "doc_id long, content long, key long, start long, end long, text binary",
            located,
        ),
        "runs",
    )
    whole = runs.where(F.col("text").isNull()).select("doc_id", "content", "start", "end")
    ranges = whole.union(stored(_repeats(runs.where(F.col("text").isNotNull())), "repeated-ranges"))
    spans = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("content", "start", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return map_slices(texts.join(spans, "doc_id", "left"), schema, cut)


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))
