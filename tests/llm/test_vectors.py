"""Vector searches against brute force. All vectors are made up for these tests."""

import math
import random

from pyspark.sql import functions as F

from velotrips.llm import hard_negatives, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
ODD = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] * 8, [0.5, 0.25], [3.0] * 8, [-1e3] * 8]


def _rows(spark, monkeypatch):
    """Groups of near and equal vectors, odd ones, and repeated rows, in several small shards."""
    for module, sizes in ((nearest_vectors, {"SHARD_ROWS": 300, "LEAF_ROWS": 8, "QUERY_ROWS": 40}),
                          (hard_negatives, {"SHARD_ROWS": 300, "WINDOW_ROWS": 7, "ANCHOR_ROWS": 40})):
        for name, size in sizes.items():
            monkeypatch.setattr(module, name, size)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    near = lambda c: [x + rng.gauss(0, 0.2) for x in c]
    vectors = [near(rng.choice(centres)) for _ in range(700)] + [centres[0]] * 150 + ODD
    rows = [(i, v, rng.choice([0, 1, 2, None]) if i % 9 == 0 else i % 3, "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + rows[:5], SCHEMA)
    return df, {r.vec_id: (r.embedding + [0.0] * (8 - len(r.embedding)), r.label) for r in df.collect()
                if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}


def test_nearest_vectors(spark, monkeypatch):
    df, known = _rows(spark, monkeypatch)
    known = {i: v for i, (v, _) in known.items() if any(v)}
    want = {}
    for q in [i for i in known if i % 5 == 0]:
        near = sorted((math.dist(known[q], v), i) for i, v in known.items() if i != q)
        want[q] = [i for _, i in near[:10]], near[:10]
    index = nearest_vectors.vector_index(df)
    queries = df.where("vec_id % 5 = 0")
    got: dict = {}
    for r in nearest_vectors.nearest_vectors(index, queries, relax=1).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(got[r.query_id]) and math.isclose(r.score, math.dist(known[r.query_id], known[r.vec_id]))
    assert got == {q: ids for q, (ids, _) in want.items()}
    relaxed = nearest_vectors.nearest_vectors(index, queries).collect()
    assert sum(r.vec_id in want[r.query_id][0] for r in relaxed) > 0.9 * 10 * len(want)
    for empty in (df.limit(0), df.where("vec_id >= 850 and vec_id < 856")):
        assert nearest_vectors.nearest_vectors(nearest_vectors.vector_index(empty), queries).count() == 0
        assert nearest_vectors.nearest_vectors(index, empty).count() == 0


def test_hard_negatives(spark, monkeypatch):
    df, known = _rows(spark, monkeypatch)
    known = {i: ([math.floor(256 * x) for x in v], label) for i, (v, label) in known.items() if label is not None}
    want = set()
    for a in [i for i in known if i % 6 == 0]:
        scored = sorted((-sum(x * y for x, y in zip(known[a][0], v)), i) for i, (v, _) in known.items() if i != a)
        for p, positive in [s for s in scored if known[s[1]][1] == known[a][1]][:5]:
            fits = [s for s in scored if known[s[1]][1] != known[a][1] and 50 * -p <= 100 * -s[0] <= 95 * -p]
            want |= {(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(fits[:3])}
    assert {tuple(r) for r in hard_negatives.mine_hard_negatives(df, df.where("vec_id % 6 = 0")).collect()} == want
    assert len(want) > 500
    for empty in (df.limit(0), df.withColumn("label", F.lit(None).cast("int"))):
        assert hard_negatives.mine_hard_negatives(empty, df).count() == 0 == hard_negatives.mine_hard_negatives(df, empty).count()
