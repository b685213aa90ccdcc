"""Quality rules: repetition limits, and divergence from how a language is usually written.

For every language the whole corpus yields two references: the shares of character classes and
the shares of its most common words. A document's own shares are compared with those of its
language by Jensen-Shannon distance; text that is all capitals, tables, symbols or word salad lies
far off. Short documents have noisy shares, so each comparison asks for a least length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrips.llm.text_arrays import IS_SPACE, TextSlice, map_slices, shingle_hashes, texts_of
from velotrips.sources.landing import read_table

COMMON_WORDS = 64
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

SYMBOLS = b"#*$%&|<>"
# Classes of bytes: 0 lower case, 1 upper case, 2 digits, 3 white space, 4 punctuation, 5 symbols,
# 6 bytes of characters beyond ASCII.
N_CLASSES = 7
BYTE_CLASS = np.full(256, 5, np.int64)
BYTE_CLASS[97:123], BYTE_CLASS[65:91], BYTE_CLASS[48:58], BYTE_CLASS[128:] = 0, 1, 2, 6
BYTE_CLASS[np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)] = 3
BYTE_CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 4
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))


@dataclass(frozen=True)
class Limits:
    """Greatest Jensen-Shannon distances (0 to 1) and the lengths from which they apply."""

    class_distance: float = 0.25
    class_bytes: int = 200
    word_distance: float = 0.45
    word_count: int = 100


@dataclass(frozen=True)
class Reference:
    classes: np.ndarray  # shares, N_CLASSES long
    words: np.ndarray  # sorted hashes of the common words
    word_shares: np.ndarray  # their shares, then the share of all other words


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Square root of the Jensen-Shannon divergence in bits of two distributions."""
    middle = (p + q) / 2
    total = 0.0
    for side in (p, q):
        there = side > 0
        total += float((side[there] * np.log2(side[there] / middle[there])).sum())
    return max(0.0, total / 2) ** 0.5


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """References of every language from all documents that name one; a few hundred numbers each."""

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        langs = rows.column("lang").to_pylist()
        starts, ends, firsts = texts.words()
        hashes = texts.hashes(starts, ends).view(np.int64)
        found: dict[str, list] = {"lang": [], "feature": [], "n": [], "word": []}
        for lang in sorted(set(langs) - {None}):
            own = np.array([x == lang for x in langs])
            words, n = np.unique(hashes[np.repeat(own, np.diff(firsts))], return_counts=True)
            classes = np.bincount(BYTE_CLASS[texts.data[np.repeat(own, np.diff(texts.offsets))]], minlength=N_CLASSES)
            found["lang"] += [lang] * (len(words) + N_CLASSES)
            found["feature"] += [words, np.arange(N_CLASSES)]
            found["n"] += [n, classes]
            found["word"] += [np.ones(len(words), bool), np.zeros(N_CLASSES, bool)]
        return found | {k: np.concatenate(found[k]) if found[k] else [] for k in ("feature", "n", "word")}

    counts = (
        map_slices(texts_of(docs, "lang").where(F.col("lang").isNotNull()), "lang string, word boolean, feature long, n long", work)
        .groupBy("lang", "word", "feature")
        .agg(F.sum("n").alias("n"))
    )
    by_count = Window.partitionBy("lang", "word").orderBy(F.desc("n"), "feature")
    top = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= COMMON_WORDS)
    totals = {(r["lang"], r["word"]): r["n"] for r in counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).collect()}
    shares: dict = {}
    for r in top.collect():
        shares.setdefault(r["lang"], {}).setdefault(r["word"], {})[r["feature"]] = r["n"] / max(1, totals[r["lang"], r["word"]])
    out = {}
    for lang, found in shares.items():
        words = np.array(sorted(found.get(True, {})), np.int64)
        own = np.array([found[True][w] for w in words.tolist()])
        classes = np.array([found[False][c] for c in range(N_CLASSES)])
        out[lang] = Reference(classes, words, np.append(own, max(0.0, 1 - own.sum())))
    return out


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a five-word window found at least twice."""
    if len(words) < 6:
        return 0
    _, which, n = np.unique(shingle_hashes(words), return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[which] > 1)
    if not len(again):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + 5, -1)
    return int((np.cumsum(change) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _distances(text: np.ndarray, words: np.ndarray, reference: Reference) -> tuple[float, float]:
    classes = np.bincount(BYTE_CLASS[text], minlength=N_CLASSES) / max(1, len(text))
    own = np.zeros(len(reference.words) + 1)
    if len(reference.words) and len(words):
        at = np.minimum(np.searchsorted(reference.words, words), len(reference.words) - 1)
        at[reference.words[at] != words] = len(reference.words)
        own = np.bincount(at, minlength=len(own)) / len(words)
    return js_distance(classes, reference.classes), js_distance(own, reference.word_shares)


def judge_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts and verdict for each document's whole text, one row per input row.

    Columns: ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``; ``base_failed`` (too few words, or too many repeated ones); ``kept``;
    ``class_distance`` and ``word_distance``. A document without a language, or with one that no
    reference covers, is compared with the nearest reference. Null and empty texts have no words
    and fail. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(language_references(docs))

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        references = shared.value
        starts, ends, firsts = texts.words()
        raw = texts.hashes(starts, ends, lower=False)
        folded = texts.hashes(starts, ends).view(np.int64)
        out: dict[str, list] = {name: [] for name in schema_names}
        letters = (texts.data & 0xC0) != 0x80
        letters &= ~IS_SPACE[texts.data]
        symbols = IS_SYMBOL[texts.data]
        for i, lang in enumerate(rows.column("lang").to_pylist()):
            a, b = texts.offsets[i], texts.offsets[i + 1]
            own = slice(firsts[i], firsts[i + 1])
            n, again = int(firsts[i + 1] - firsts[i]), _repeated_words(raw[own])
            near = [references[lang]] if lang in references else references.values()
            classes, words = min((_distances(texts.data[a:b], folded[own], r) for r in near), default=(0.0, 0.0))
            failed = n < LEAST_WORDS or 100 * again > MOST_REPEATED_PERCENT * n
            unlike = (b - a >= limits.class_bytes and classes > limits.class_distance) or (
                n >= limits.word_count and words > limits.word_distance
            )
            row = (n, int(letters[a:b].sum()), int(symbols[a:b].sum()), _repeated_lines(texts.raw(i)), again)
            for name, value in zip(schema_names, (*row, failed, bool(not failed and not unlike), classes, words)):
                out[name].append(value)
        return out | {"doc_id": rows.column("doc_id")}

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema_names = (*counts, "base_failed", "kept", "class_distance", "word_distance")
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in counts)
    return map_slices(
        texts_of(docs, "lang"),
        schema + ", base_failed boolean, kept boolean, class_distance double, word_distance double",
        work,
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the ``documents`` table."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
