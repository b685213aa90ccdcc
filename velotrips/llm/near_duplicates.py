"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Two documents are linked when the sets of their five-word shingles have a Jaccard similarity of at
least 0.75; linked documents, directly or through others, form a group.

1. Documents with equal shingle sets become one class, so copies cost one row from here on.
2. A class has a signature of 60 symbols, each the short form of a least hash. Linked classes
   differ in about 15 of them at most, and in more than 29 about once in ten thousand pairs.
3. The signature is split into 15 chunks of four symbols. Two signatures that differ in at most 29
   places have a chunk with at most one difference, so each chunk is looked up four times, with
   one symbol left out: no pair within that distance is missed.
4. Classes that meet in a lookup and are within the distance form clusters.
5. Inside a cluster the full shingle sets decide. The links found are joined into groups. In a large
   cluster that weak links chain together, only classes that share a lookup are compared.

Lookups and clusters that many classes share are cut into blocks, and each pair of blocks is
compared by a task of its own. A task reports a spanning forest of the links it finds, never all
pairs, and does not compare what it has already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrips.llm.text_arrays import TextSlice, map_slices, mix, shingle_hashes, texts_of
from velotrips.operators.components import connected_components
from velotrips.session import ship_package, stored
from velotrips.sources.landing import read_table

LEAST_PERCENT = 75
SYMBOLS, CHUNK = 60, 4
MOST_DIFFERENT = 2 * (SYMBOLS // CHUNK) - 1
BLOCK_ROWS = 2000
HASHED_AT_ONCE = 8192

_FACTORS = np.random.default_rng(21).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = np.random.default_rng(22).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 60 symbols (16 bits each) of a shingle set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), HASHED_AT_ONCE):
        part = shingles[at : at + HASHED_AT_ONCE, None] * _FACTORS + _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def lookup_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key per chunk and left-out symbol."""
    chunks = signatures.reshape(len(signatures), SYMBOLS // CHUNK, CHUNK).astype(np.uint64)
    keys = []
    for out in range(CHUNK):
        key = np.arange(SYMBOLS // CHUNK, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(out)
        for j in range(CHUNK):
            if j != out:
                key = key * np.uint64(1 << 16) + chunks[:, :, j]
        keys.append(np.broadcast_to(mix(key), chunks.shape[:2]))
    return np.concatenate(keys, axis=1).view(np.int64)


def _shingled(docs: DataFrame) -> DataFrame:
    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        starts, ends, firsts = texts.words()
        words = texts.hashes(starts, ends)
        sets = [np.unique(shingle_hashes(words[a:b])) for a, b in zip(firsts[:-1], firsts[1:])]
        return {
            "doc_id": rows.column("doc_id"),
            "n_shingles": [len(s) for s in sets],
            "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "signature": [signature(s).tobytes() if len(s) else None for s in sets],
        }

    return map_slices(texts_of(docs), "doc_id long, n_shingles long, content binary, signature binary", work)


def _connected(group: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For rows sorted by group, the first row each is connected to through alike rows of its group."""
    parent = np.arange(len(group))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    apart = 1
    left = np.flatnonzero(group[:-1] == group[1:])
    while len(left):
        first = left[parent[left] != parent[left + apart]]
        for a in first[alike(first, first + apart)].tolist() if len(first) else ():
            a, b = root(a), root(a + apart)
            parent[max(a, b)] = min(a, b)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        apart += 1
        left = left[left + apart < len(group)]
        left = left[group[left] == group[left + apart]]
    return parent


def _links_in_groups(
    rows: DataFrame, key: str, payload: list[str], alike_for: Callable[[pa.Table], Callable]
) -> DataFrame:
    """Links (``a``, ``b``) that connect the alike rows of each group.

    ``rows`` has ``node``, ``key``, the group's size ``n`` and the payload that ``alike_for`` turns
    into a comparison of row numbers.
    """
    ship_package(rows.sparkSession)
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    paired = rows.select(
        key, "node", *payload, block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    ).select(key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", *payload)
    place = [key, "low", "high"]

    def links(table: pa.Table) -> pa.RecordBatch:
        columns = [table.column(c).to_numpy() for c in place]
        change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        group = np.concatenate([[0], np.cumsum(change)])
        parent = _connected(group, alike_for(table))
        node = table.column("node").to_numpy()
        moved = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[parent[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(c)[-1].as_py() for c in place]
            same = np.all([batch.column(c).to_numpy() == v for c, v in zip(place, last)], axis=0)
            whole = int(len(same) - np.argmin(same[::-1])) if not same.all() else 0
            before = [held[-1].column(c)[-1].as_py() for c in place] if held else last
            if whole or before != last:
                yield links(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield links(pa.Table.from_batches(held))

    return paired.repartition(*place).sortWithinPartitions(*place, "node").mapInArrow(run, "a long, b long")


def _near_signatures(table: pa.Table) -> Callable:
    symbols = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
    short = (symbols & 0xFF).astype(np.uint8)

    def alike(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return (short[i] != short[j]).sum(axis=1) <= MOST_DIFFERENT

    return alike


def _near_sets(table: pa.Table) -> Callable:
    close = _near_signatures(table)
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]

    def linked(a: np.ndarray, b: np.ndarray) -> bool:
        if 100 * min(len(a), len(b)) < LEAST_PERCENT * max(len(a), len(b)):
            return False
        both = np.sort(np.concatenate([a, b]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= LEAST_PERCENT * (len(a) + len(b) - common)

    def alike(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        found = close(i, j)
        for k in np.flatnonzero(found):
            found[k] = linked(sets[i[k]], sets[j[k]])
        return found

    return alike


def _looked_up(classes: DataFrame) -> DataFrame:
    """The lookup keys of every class: ``key``, ``node``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
            found = lookup_keys(symbols)
            node = np.repeat(batch.column("node").to_numpy(), found.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), pa.array(node)], ["key", "node"])

    ship_package(classes.sparkSession)
    return classes.select("node", "signature").mapInArrow(keys, "key long, node long")


def _clusters(classes: DataFrame) -> DataFrame:
    """Classes connected by signatures within the distance: ``node``, ``component``."""
    looked_up = _looked_up(classes)
    shared = looked_up.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    met = looked_up.join(shared, "key").join(classes, "node")
    links = _links_in_groups(met, "key", ["signature"], _near_signatures)
    return connected_components(stored(links, "signature-links"))


def _compared_rows(n: Column) -> Column:
    """Rows that comparing a group of ``n`` takes, each block meeting every other."""
    return n * F.ceil(n / BLOCK_ROWS)


def _meeting_places(classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Where the classes of a cluster are compared: ``node``, ``signature`` and ``places``, a list of (``place``, ``n``).

    As a rule that is the cluster. Half-similar documents can chain into a cluster of many blocks, though, of
    which most pairs share no lookup. Where it takes fewer rows, members meet by lookup once more.
    """
    place = lambda key: F.struct(F.xxhash64("cluster", key).alias("place"), "n")
    whole = lambda rows: rows.select("node", "signature", F.array(place(F.lit(None))).alias("places"))
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(F.count(F.lit(1)).alias("n"))
    members = clusters.withColumnRenamed("component", "cluster").join(sizes, "cluster").join(classes, "node")
    if sizes.where(F.col("n") > BLOCK_ROWS).isEmpty():
        return whole(members)
    large = members.where(F.col("n") > BLOCK_ROWS)
    met = _looked_up(large).join(large.select("node", "cluster"), "node")
    lookups = met.groupBy("cluster", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    fewer = lookups.groupBy("cluster").agg(F.sum(_compared_rows(F.col("n"))).alias("by_lookup")).join(
        large.groupBy("cluster").agg(F.first("n").alias("n")), "cluster"
    )
    fewer = stored(fewer.where(F.col("by_lookup") < _compared_rows(F.col("n"))).select("cluster"), "chained-clusters")
    spread = met.join(lookups.join(fewer, "cluster", "left_semi"), ["cluster", "key"]).groupBy("node").agg(
        F.collect_list(place("key")).alias("places")  # at most one for each of a signature's lookups
    )
    return whole(members.join(fewer, "cluster", "left_anti")).union(spread.join(members.select("node", "signature"), "node").select("node", "signature", "places"))


def _confirmed_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links between classes of a cluster whose full shingle sets are similar enough."""

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        starts, ends, firsts = texts.words()
        words = texts.hashes(starts, ends)
        sets = [np.unique(shingle_hashes(words[a:b])) for a, b in zip(firsts[:-1], firsts[1:])]
        return {name: rows.column(name) for name in ("node", "signature", "places")} | {"shingles": [s.tobytes() for s in sets]}

    places = _meeting_places(classes, clusters)
    texts = texts_of(docs).join(places, F.col("doc_id") == F.col("node"))
    sets = map_slices(
        texts.select("node", "signature", "places", "text"),
        "node long, signature binary, places array<struct<place: long, n: long>>, shingles binary",
        work,
    ).select("node", "signature", "shingles", F.inline("places"))
    return _links_in_groups(sets, "place", ["signature", "shingles"], _near_sets)


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of documents, one row per input row.

    Columns: ``doc_id``; ``n_shingles``, the size of its shingle set; ``component_id``, the least id
    of its group; ``kept``, true for the document of that id. Words are compared without regard to
    A-Z case. A document of fewer than five words has one shingle; one without words, or with a null
    text, has none and is a group of its own. Rows that repeat an id count as one document, with
    the links of all their texts. Rows without an id join a group but never name it; where a whole
    group lacks ids, ``component_id`` is null and its rows are kept. Other columns are ignored.
    """
    shingled = stored(_shingled(docs), "near-duplicates")
    named = shingled.where(F.col("signature").isNotNull()).groupBy("content").agg(
        F.min("doc_id").alias("node"), F.min("signature").alias("signature")
    )
    classes = named.where(F.col("node").isNotNull()).select("node", "signature")
    links = _confirmed_links(docs, classes, _clusters(classes))
    several = shingled.groupBy("doc_id").agg(F.min("content").alias("x"), F.max("content").alias("y")).where("x != y")
    repeated = shingled.join(several, "doc_id", "left_semi").join(named, "content").select("doc_id", "node")
    groups = connected_components(stored(links.union(repeated), "document-links"))
    found = shingled.join(named.select("content", "node"), "content", "left").join(groups, "node", "left")
    group = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "node"))
    return found.select(
        "doc_id", "n_shingles", group.alias("component_id"),
        F.coalesce(F.col("doc_id") == group, group.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without all but one of each near-duplicate group, and without repeated rows."""
    dropped = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(stored(dropped, "dropped"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
