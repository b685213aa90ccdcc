"""Secret spans against plain searches with each rule's expression. All secrets are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from velotrips.llm.byte_automaton import ByteAutomaton
from velotrips.llm.secret_scan import MASK, redact_secrets, scan_secrets
from velotrips.llm.text_arrays import TextSlice

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = ("assign", "access", "hex")


def _plain(text):
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _invented_texts():
    rng = random.Random(7)
    parts = ["password", "PassWd", "secret", "toKen", "api_key", "apikey", "AKIA", "0f3a" * 6, "ABCD1234" * 2, "=", ":", " ",
             '"', "'", "\n", "é", "ſ", "😀", ",", "value99", "a.b-c/d", "x", "deadbeef", "ghp_" + "a1B2" * 9, "0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    return [None, "", "token = abcdef", "a" * 70_000 + "é" + "AKIA" + "Z" * 90_000, " ".join(["token=abc1234"] * 3000)] + texts


def test_spans_equal_plain_search(spark):
    texts = _invented_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "secret: hunter22", "x"), (3, texts[3], "x")]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        want, row = _plain(text), by_id[i]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == k for s in want) for k in KINDS]
        assert ",".join(s for s in row.spans.split(",") if s.split(":")[0] in KINDS) == joined
    assert by_id[None].n_assign == 1


def test_redaction_and_empty_table(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, "é token=abcdefgh, then", "en"), (2, None, None), (3, "clean", "fr")], schema)
    assert {r.doc_id: r.text for r in redact_secrets(docs).collect()} == {1: f"é {MASK}, then", 2: None, 3: "clean"}
    assert redact_secrets(docs).schema == docs.schema
    assert scan_secrets(docs.limit(0)).count() == 0


def test_automaton_is_minimal_and_finds_each_expression():
    automaton = ByteAutomaton([b"ab+c", b"x[yz][yz]", b"ab*c"])
    texts = [b"zabbc", b"ac", b"xyz", b"xy", b"", b"abxzyac"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    starts, _, found = automaton.scan(TextSlice(data, offsets))
    assert dict(zip(starts.tolist(), found.tolist())) == {0: 5, 5: 4, 7: 2, 12: 6}
    assert ByteAutomaton([b"ab+c"]).n_states == ByteAutomaton([b"abb*c", b"ab+c"]).n_states == 4
    with pytest.raises(ValueError):
        ByteAutomaton([rb"a(?=b)"])
