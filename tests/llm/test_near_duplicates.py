"""Near-duplicate groups against a comparison of all pairs, on small invented texts."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from velotrips.llm import near_duplicates
from velotrips.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def _shingles(text):
    lowered = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows):
    sets = [(i, _shingles(t)) for i, t in rows]
    component = {i: i for i, _ in rows}
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and component[i] != component[j] and 100 * len(a & b) >= 75 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    return component


def _edited(rng, words, share):
    return [rng.choice("vwxyz") * 4 if rng.random() < share else w for w in words]


@pytest.mark.parametrize("block_rows", [2000, 7])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rng = random.Random(13)
    texts = [None, "", " \n\t", "one two", "One  two", "one two three", "É a b c d e", "é a b c d e", "x " * 3000]
    for _ in range(25):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randrange(4, 120))]
        texts += [" ".join(_edited(rng, words, rng.choice([0, 0.01, 0.03, 0.06]))) for _ in range(rng.randrange(1, 16))]
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in group_near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == _groups(rows)
    assert all(got[i].n_shingles == len(_shingles(t)) and got[i].kept == (got[i].component_id == i) for i, t in rows)


def _chain(length, seed=19):
    """Texts made up for the test: each is half new against the one before; every fifth has a near copy."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40 * length + 200)]
    texts = []
    for k in range(length):
        text = words[40 * k : 40 * k + 200]
        texts.append(" ".join(text))
        if k % 5 == 0:
            texts.append(" ".join(text[:-2]))
    return list(enumerate(texts))


def test_chains_of_half_similar_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    compared, links = [], near_duplicates._links_in_groups

    def counted(rows, key, payload, alike_for):
        if "shingles" in payload:
            compared.append(rows.agg(F.sum(F.ceil(F.col("n") / 5))).first()[0])
        return links(rows, key, payload, alike_for)

    monkeypatch.setattr(near_duplicates, "_links_in_groups", counted)
    for length in (240, 480):
        rows = _chain(length)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert {r.doc_id: r.component_id for r in group_near_duplicates(docs).collect()} == _groups(rows)
    assert compared[1] < 2.2 * compared[0]  # twice the documents


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, "only here"), (9, "p q r"), (9, "a b c d e f"), (2, "p q r"), (2, "p q r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in group_near_duplicates(docs).collect() if r.component_id)
    assert got == [(0, 2, False), (2, 2, True), (2, 2, True), (4, 2, False), (9, 2, False), (9, 2, False)]
    assert sorted((r.doc_id or 0, r.text) for r in drop_near_duplicates(docs).collect()) == [
        (0, "a b c d e f"), (0, "only here"), (2, "p q r")
    ]
    assert group_near_duplicates(docs.limit(0)).count() == 0
