"""Collocations: phrases of two to five words that stand together more often than their parts suggest.

Phrases are counted within pieces of text between punctuation marks or line ends, for each language by
itself. A phrase can only be frequent if its parts are, so words are counted first, then pairs of frequent
words, then longer phrases made of frequent pairs. Which parts are frequent is sent to the tasks as a set of
bits of fixed size; a part let through by mistake costs time only, since counts are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrips.llm.quotient_filter import QuotientFilter, permuted, restored
from velotrips.llm.text_arrays import LOWER, TextSlice, map_slices, mix, slices
from velotrips.session import ship_package, stored
from velotrips.sources.landing import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
LISTED = 2000
BIT_POWER = 27  # size of the set of frequent parts: 2^27 bits, 16 MB
FILTER_KEYS = 1_000_000  # phrases that a task holds before it sorts and counts them
PART_WORDS = 4_000_000  # words of text for each range of quotients, which one task merges

BREAKS = np.zeros(256, bool)  # marks between pieces
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = BREAKS.copy()
BETWEEN[[0x20, 0x09]] = True


class Words:
    """The words of a slice of documents: ``ids`` by language and text, and the ``pieces`` they stand in."""

    def __init__(self, texts: TextSlice, languages: np.ndarray, salt: int):
        self.starts, self.ends, firsts = texts.words(BETWEEN)
        docs = np.repeat(np.arange(len(texts)), np.diff(firsts))
        self.lowered = LOWER[texts.data]
        codes = np.random.default_rng(salt).permutation(256).astype(np.uint8)[self.lowered]  # another salt, other ids
        self.ids = mix(TextSlice(codes, texts.offsets).hashes(self.starts, self.ends, lower=False) + mix(languages)[docs])
        self.pieces = np.cumsum(BREAKS[texts.data])[self.starts] + docs if len(docs) else docs
        self.docs = docs

    def phrases(self, size: int) -> np.ndarray:
        """All runs of ``size`` words of one piece: the place of their first word."""
        last = len(self.ids) - size + 1
        return np.flatnonzero(self.pieces[:last] == self.pieces[size - 1 :]) if last > 0 else np.zeros(0, np.int64)

    def keys(self, places: np.ndarray, size: int) -> np.ndarray:
        return permuted(self.ids[places[:, None] + np.arange(size)])


def _languages(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("language").to_numpy().view(np.uint64)


def _count_words(docs: DataFrame, salt: int) -> DataFrame:
    """``id``, ``lang``, ``word`` and count ``n`` of every different word."""

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        words = Words(texts, _languages(rows), salt)
        ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
        raw = words.lowered.tobytes()
        found = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        langs = rows.column("lang").take(pa.array(words.docs[first]))
        return {"id": ids.view(np.int64), "lang": langs, "word": pa.array(found, pa.binary()).cast(pa.string()), "n": n}

    return map_slices(docs, "id long, lang string, word string, n long", work).groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def _bits(hashes: DataFrame) -> np.ndarray:
    """A set of ``hash`` values, by their leading bits, as 64-bit groups."""
    place = F.shiftrightunsigned("hash", 64 - BIT_POWER)
    groups = hashes.groupBy(F.shiftrightunsigned(place, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))).alias("bits")
    ).toArrow()
    out = np.zeros(1 << (BIT_POWER - 6), np.uint64)
    out[groups["at"].to_numpy()] = groups["bits"].to_numpy().view(np.uint64)
    return out


def _among(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BIT_POWER)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_phrases(docs: DataFrame, salt: int, sizes: range, part_size: int, parts: DataFrame, range_bits: int, least: int) -> DataFrame:
    """``words`` (ids), ``hash`` and count ``n`` of the phrases of the given sizes found ``least`` times or more,
    whose runs of ``part_size`` words are all among ``parts``."""
    known = docs.sparkSession.sparkContext.broadcast(_bits(parts))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = defaultdict(list)

        def flush(size: int) -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(held.pop(size))
            for k, part in QuotientFilter.of(keys, np.ones(len(keys), np.int64)).parts(range_bits):
                yield pa.RecordBatch.from_pylist([{"part": k, "filter": part.packed()}])

        for batch in batches:
            for rows, texts in slices(batch):
                words = Words(texts, _languages(rows), salt)
                places = words.phrases(part_size)
                hashes = words.keys(places, part_size)[:, 0] if part_size > 1 else words.ids
                frequent = np.zeros(len(words.ids) + MOST_WORDS, bool)
                frequent[places[_among(hashes, known.value)]] = True
                for size in sizes:
                    places = words.phrases(size)
                    whole = np.all([frequent[places + i] for i in range(size - part_size + 1)], axis=0)
                    held[size].append(words.keys(places[whole], size))
                    if sum(map(len, held[size])) >= FILTER_KEYS:
                        yield from flush(size)
        for size in [*held]:
            yield from flush(size)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[QuotientFilter]] = defaultdict(list)
        for batch in batches:
            for data in batch.column("filter"):
                new = QuotientFilter.unpacked(data.as_py())
                own = held[new.keys.shape[1]]
                own.append(new)
                if len(own) > 2 and sum(map(len, own[1:])) > len(own[0]):  # keeps the time in proportion to the keys
                    own[:] = [QuotientFilter.merged(own)]
        for filters in held.values():
            whole = QuotientFilter.merged(filters)
            enough = whole.counts >= least
            keys = whole.keys[enough]
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1) * keys.shape[1], restored(keys).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([lists.cast(pa.list_(pa.int64())), pa.array(keys[:, 0].view(np.int64)), pa.array(whole.counts[enough])], ["words", "hash", "n"])

    filters = docs.mapInArrow(gather, "part long, filter binary").repartition(1 << range_bits, "part")
    return filters.mapInArrow(merge, "words array<long>, hash long, n long")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of several words with the cut into two parts that scores lowest: ``l``, ``r``, ``score``."""
    cuts = phrases.where(F.size("words") > 1).select(
        "words", "lang", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    )
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select(F.col("words").alias(side), F.col("n").alias(name)), side)
    # Decimals hold 38 digits, which the products of two counts do not pass.
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = cuts.join(totals, "lang").groupBy("words", "lang", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("words", "lang", "a", "n", "cut.score", "cut.l", "cut.r")


def _without_fragments(phrases: DataFrame, scored: DataFrame) -> DataFrame:
    """Drop phrases that never stand outside some longer one. If there is such a one, there is one that is longer
    by a single word."""
    size = F.size("words")
    longer = phrases.where(size > 2).select(
        "n", F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words")
    )
    return scored.join(longer.groupBy("words").agg(F.max("n").alias("a")), ["words", "a"], "left_anti")


def find_collocations(docs: DataFrame, least_count: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``, those of its two parts
    ``l`` and ``r``, all words of the language ``n`` and ``score``, 1000 a n / (l r) rounded down.

    Of the ways to cut a phrase in two the lowest score counts. Phrases found less than ``least_count`` times and
    those that only occur inside one longer phrase are left out. ``docs`` has ``text`` and ``lang``; a null
    language is ``und``, a null text is empty, repeated rows count each time, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("language"))
    for salt in count():
        every = stored(_count_words(docs, salt), "words")
        words = every.where(F.col("n") >= least_count)
        shared = every.groupBy("id").agg(F.count("*").alias("texts")).where(F.col("texts") > 1)
        if shared.join(words, "id", "left_semi").isEmpty():  # else two words have one id
            break
    totals = stored(every.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    range_bits = min(16, max(3, int((totals.agg(F.sum("n")).first()[0] or 0) // PART_WORDS).bit_length()))

    single = words.select(F.array("id").alias("words"), F.col("id").alias("hash"), "n")
    pairs = stored(_count_phrases(docs, salt, range(2, 3), 1, single, range_bits, least_count), "word-pairs")
    longer = stored(_count_phrases(docs, salt, range(3, MOST_WORDS + 1), 2, pairs, range_bits, least_count), "phrases")
    langs = words.select("id", "lang")
    phrases = single.union(pairs).union(longer).join(langs, F.col("words")[0] == F.col("id")).select("words", "lang", "n")
    phrases = stored(phrases, "phrases-by-language")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    top = _without_fragments(phrases, _scored(phrases, totals)).withColumn("place", F.rank().over(best)).where(F.col("place") <= listed)
    top = stored(top.drop("place"), "best-phrases")
    spelled = top.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")
    )
    ranked = top.join(spelled, "words").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the ``documents`` table."""
    return find_collocations(read_table(spark, tables_dir, "documents"))
