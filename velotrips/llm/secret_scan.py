"""Secrets in documents: assigned passwords and keys, access key ids, hex strings, service tokens.

All rules are compiled into one automaton on the driver and sent to the executors, which pass
once over the bytes of every text. Pieces in which the automaton finds a rule are searched with
that rule's own expression for the exact spans. Matches of one kind are the leftmost ones that do
not overlap; matches shorter than the rule's least length are dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrips.llm.byte_automaton import ByteAutomaton
from velotrips.llm.spans import Span, code_points_before, redacted, span_digest, span_text
from velotrips.llm.text_arrays import TextSlice, map_slices, texts_of
from velotrips.sources.landing import read_table


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: bytes
    group: int = 0  # the group that must be ``least`` bytes long
    least: int = 0


BASE_RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", rb"[0-9a-f]+", 0, 24),
)
SERVICE_RULES = (
    Rule("private_key", rb"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", rb"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", rb"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
MASK = "[SECRET]"


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES):
        self.rules = rules
        self.kinds = tuple(r.kind for r in rules)
        self.automaton = ByteAutomaton([self._sought(r) for r in rules])
        self.patterns = [re.compile(r.pattern) for r in rules]

    @staticmethod
    def _sought(rule: Rule) -> bytes:
        """A rule that is one repeated class need only be sought at its least length."""
        if rule.least and rule.group == 0 and rule.pattern.endswith(b"]+"):
            fixed = len(rule.pattern[: rule.pattern.rindex(b"[")])
            return rule.pattern[:-1] + b"{%d,}" % (rule.least - fixed)
        return rule.pattern

    def find(self, texts: TextSlice) -> dict[int, list[Span]]:
        """Spans of the documents that hold any, by their place in the slice."""
        starts, ends, found = self.automaton.scan(texts)
        if not len(starts):
            return {}
        points = code_points_before(texts)
        owner = np.searchsorted(texts.offsets, starts, "right") - 1
        out: dict[int, list[Span]] = {}
        for doc, start, end, mask in zip(owner.tolist(), starts.tolist(), ends.tolist(), found.tolist()):
            piece = texts.data[start:end].tobytes()
            before = int(points[texts.offsets[doc]])
            for k, rule in enumerate(self.rules):
                for m in self.patterns[k].finditer(piece) if mask >> k & 1 else ():
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        span = (rule.kind, int(points[start + m.start()]) - before, int(points[start + m.end()]) - before)
                        out.setdefault(doc, []).append(span)
        return out


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Spans of secrets in each document's whole text, one row per input row.

    Columns: ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256``, the digest of the
    spans of those three kinds; ``spans``, all spans as ``kind:start:end`` in code points. A text
    that is null, empty or free of secrets has no spans. Other columns of ``docs`` are ignored.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    base = tuple(r.kind for r in BASE_RULES)

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        found = scanner.value.find(texts)
        spans = [found.get(i, []) for i in range(len(texts))]
        return {
            "doc_id": rows.column("doc_id"),
            **{f"n_{kind}": [sum(s[0] == kind for s in x) for x in spans] for kind in base},
            "base_sha256": [span_digest(x, base) for x in spans],
            "spans": [span_text(x, scanner.value.kinds) for x in spans],
        }

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_slices(texts_of(docs), schema, work)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each secret in their text replaced by a mask; null texts stay null."""
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner())
    plain = docs.withColumn("text", F.col("text").cast("string"))

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        found = scanner.value.find(texts)
        out = dict(zip(rows.schema.names, rows.columns))
        if found:
            values = out["text"].to_pylist()
            for i, spans in found.items():
                values[i] = redacted(values[i], spans, MASK)
            out["text"] = values
        return out

    return map_slices(plain, ", ".join(f"`{n}` {t}" for n, t in plain.dtypes), work)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))
