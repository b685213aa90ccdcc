"""Personal data in documents: fixed kinds by their form, further identifiers by their context.

E-mail and IP addresses, card and phone numbers are found by form. They seed a search for
identifiers of unknown form: what stands before a seed is a lexical pattern, and a pattern that
mostly precedes identifiers vouches for the others it precedes. Patterns and instances score each
other over a few passes of Spark joins; what a trusted pattern introduces is reported as well.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrips.llm.spans import Span, span_digest, span_text
from velotrips.llm.text_arrays import TextSlice, map_slices, texts_of
from velotrips.session import fresh_dir
from velotrips.sources.landing import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_KIND = "context"
PASSES = 3
TRUSTED_SCORE = 0.8
TRUSTED_SEEDS = 5  # different seeds, or instances of trusted patterns, that a pattern must precede

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# An identifier of unknown form: letters, digits and joining marks, at least five digits.
IDENTIFIER = re.compile(r"(?<![^\s\"'(:=#])(?=(?:[A-Za-z._/-]*[0-9]){5})[A-Za-z0-9][A-Za-z0-9._/-]*[A-Za-z0-9]")
BEFORE = re.compile(r"([^\W\d_]+)[\s:=#\"'(]+([^\W\d_]+)[\s:=#\"'(]*$")
IDENTIFIER_REACH, BEFORE_REACH = 64, 60

WANTED = np.zeros(256, bool)
WANTED[np.frombuffer(b"0123456789@", np.uint8)] = True


def _emails(text: str) -> list[Span]:
    """Each ``@`` with the longest local part before it and a domain after it; looking outwards
    from the mark keeps the time in proportion to the text."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    value = digits.lstrip("0") or "0"
    return len(value) < 4 and int(value) < 256


def find_by_form(text: str) -> list[Span]:
    found = _emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(_is_octet(g) for g in m.groups())]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() <= 37 else ""
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _in_context(text: str, known: list[Span]) -> list[dict]:
    """Identifiers with the two words before them, the known ones marked as seeds."""
    spans = [(start, end, True) for _, start, end in known]
    taken = {i for start, end, _ in spans for i in range(start, end)}
    for m in IDENTIFIER.finditer(text):
        if m.end() - m.start() <= IDENTIFIER_REACH and taken.isdisjoint(range(*m.span())):
            spans.append((*m.span(), False))
    out = []
    for start, end, seed in spans:
        words = BEFORE.search(text, max(0, start - BEFORE_REACH), start)
        if words:
            pattern = f"{words[1]} {words[2]}".lower()
            out.append({"pattern": pattern, "instance": text[start:end], "start": start, "end": end, "seed": seed})
    return out


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Score patterns and instances against each other; the patterns worth trusting.

    A pattern scores the mean of its instances, an instance that is no seed the score of its best
    pattern that saw enough seeds. An instance that a trusted pattern backs counts as a seed in the
    next pass, so patterns that never precede a seed can be trusted too. Mentions are counted per pair
    first, so a pattern or an instance that is repeated everywhere costs one row.
    """
    pairs = mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    scored = pairs.withColumn("score", F.col("seed").cast("double"))  # a seed scores 1
    for step in range(PASSES):
        patterns = scored.groupBy("pattern").agg(
            F.avg("score").alias("pattern_score"), F.count_if(F.col("score") >= TRUSTED_SCORE).alias("seeds")
        )
        patterns = patterns.where(F.col("seeds") >= TRUSTED_SEEDS)
        if step < PASSES - 1:
            backed = pairs.join(patterns, "pattern").groupBy("instance").agg(F.max("pattern_score").alias("backing"))
            scored = pairs.join(backed, "instance", "left").withColumn(
                "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("backing", F.lit(0.0)))
            )
    return patterns.where(F.col("pattern_score") >= TRUSTED_SCORE).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each document's whole text, one row per input row.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``; ``base_sha256``, the digest
    of the spans of those kinds; ``spans``, all spans as ``kind:start:end`` in code points, with
    identifiers found by context as kind ``context``. A null or empty text has no spans. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        seen = np.concatenate([[0], np.cumsum(WANTED[texts.data])])[texts.offsets]
        out: dict[str, list] = {name: [] for name in ("base", "base_sha256", "mentions", *(f"n_{k}" for k in BASE_KINDS))}
        for i, some in enumerate((np.diff(seen) > 0).tolist()):
            text = texts.raw(i).decode() if some else ""
            found = find_by_form(text) if some else []
            out["base"].append(span_text(found, BASE_KINDS))
            out["base_sha256"].append(span_digest(found, BASE_KINDS))
            out["mentions"].append(_in_context(text, found) if some else [])
            for kind in BASE_KINDS:
                out[f"n_{kind}"].append(sum(s[0] == kind for s in found))
        return out | {"doc_id": rows.column("doc_id")}

    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    mention = "struct<pattern: string, instance: string, start: long, end: long, seed: boolean>"
    schema = f"doc_id long, {counts}, base_sha256 string, base string, mentions array<{mention}>"
    folder = fresh_dir(spark, "personal-data")
    map_slices(texts_of(docs), schema, work).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    found = spark.read.parquet(folder)

    mentions = found.where(F.size("mentions") > 0).select("row", F.inline("mentions"))
    news = mentions.where(~F.col("seed")).join(trusted_patterns(mentions), "pattern", "left_semi")
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    news = news.groupBy("row").agg(
        F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.lit(CONTEXT_KIND), s["start"], s["end"])), ",").alias("more")
    )
    both = F.split(F.concat_ws(",", F.nullif("base", F.lit("")), "more"), ",")
    ordered = F.array_sort(both, _by_start)
    return found.join(news, "row", "left").select(
        "doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256",
        F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_join(ordered, ",")).alias("spans"),
    )


def _by_start(a: F.Column, b: F.Column) -> F.Column:
    """Order span texts by start; no two spans of different origin share one."""
    return (F.split_part(a, F.lit(":"), F.lit(2)).cast("long") - F.split_part(b, F.lit(":"), F.lit(2)).cast("long")).cast("int")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
