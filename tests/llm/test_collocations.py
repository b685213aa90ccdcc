"""Phrase counts and collocations against plain counting. All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from velotrips.llm import collocations
from velotrips.llm.quotient_filter import QuotientFilter, permuted, restored


def test_filters_lose_nothing():
    rng = np.random.default_rng(1)
    for width in (1, 2, 5):
        words = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
        keys = words[rng.integers(0, 30, (5000, width))]
        keys[:400] = keys[0]
        want = Counter(map(tuple, keys.tolist()))
        halves = [QuotientFilter.of(permuted(k), np.ones(len(k), np.int64)) for k in (keys[:3000], keys[3000:])]
        parts = [QuotientFilter.unpacked(p.packed()) for f in halves for _, p in f.parts(3)]
        whole = QuotientFilter.merged(parts)
        assert dict(zip(map(tuple, restored(whole.keys).tolist()), whole.counts.tolist())) == want


def _plain(rows, least, listed):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        inside = Counter()
        for p, a in f.items():
            if a >= least:
                for n in range(2, len(p)):
                    for i in range(len(p) - n + 1):
                        inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and inside[p] < a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:listed], 1):
            yield lang, rank, p.decode(), -a, left, right, totals[lang], -s


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_KEYS", 500)
    rng = random.Random(2)
    parts = ["the", "Old", "stone House", "by the river", "É", "été", "of", "in good time at last", "x.", "y,", "\n", "\t", "!", "ÀB", "new york city"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    odd = [None, "", " \n.", "a", "word " * 3000, "z" * 30_000, "same old song " * 40, "a b c\x1cd " * 30]
    rows = [(t, rng.choice(["en", "en", "fr", None, "und"])) for t in texts + odd + odd]
    df = spark.createDataFrame([(*r, 1, "p") for r in rows], "text string, lang string, n long, words string")
    for least, listed in ((20, 2000), (5, 7)):
        want = list(_plain(rows, least, listed))
        assert sorted(map(tuple, collocations.find_collocations(df, least, listed).collect())) == sorted(want)
        assert len(want) > 20
    assert collocations.find_collocations(df.limit(0)).count() == 0
    assert collocations.find_collocations(df.where("text = ''")).count() == 0


def test_scores_beyond_64_bits(spark):
    a, left, right, n = 10**12 + 7, 3 * 10**12 + 1, 10**13 + 3, 10**15 + 9
    phrases = spark.createDataFrame([([1, 2], "en", a), ([1], "en", left), ([2], "en", right)], "words array<long>, lang string, n long")
    got = collocations._scored(phrases, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert got.score == 1000 * a * n // (left * right)
