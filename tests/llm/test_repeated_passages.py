"""Removed passages against a search for every 50-byte string, on small invented texts."""

import hashlib
import random

from velotrips.llm.repeated_passages import remove_repeated_passages


def _plain(rows):
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for a in range(len(raw) - 49):
            s = raw[a : a + 50]
            first[s] = min(i, first.get(s, i))
    out = {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - 49):
            if first[raw[a : a + 50]] < i:
                gone[a : a + 50] = b"\1" * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_removed_bytes_equal_plain_search(spark):
    rng = random.Random(17)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randrange(1, 8)))
    passages = [" ".join(word() for _ in range(rng.randrange(6, 60))) for _ in range(12)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "y" + "x" * 51, "ab" * 400, "ba" * 300, passages[0], passages[0], passages[0][:-1]]
    for _ in range(60):
        texts.append(" ".join(rng.choice([word(), word(), rng.choice(passages)[rng.randrange(20) :]]) for _ in range(rng.randrange(12))))
    rows = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert got == _plain(rows)


def test_missing_and_repeated_ids(spark):
    text = "".join(map(str, range(60)))
    rows = [(None, text), (3, text), (3, text), (3, "z" + text), (5, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_passages(docs, with_text=True).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 110), (3, 110), (3, 110), (3, 111), (5, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
