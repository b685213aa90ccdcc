"""Row-level corpus operators against plain definitions. All texts are made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from velotrips.llm import language_id, packing, personal_data, quality_rules, sharding, token_counts

ODD = [None, "", "  \n\t", "a", "é ü", "word " * 400, "x" * 30_000, "A B C\nA B C\n\nA B C", "<|endoftext|> hi", "𝄞 ok"]
SCHEMA = "doc_id long, text string, lang string, size string, spans string"


def _docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_token_counts_and_cache(spark, tmp_path):
    from tokenizers import Tokenizer

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{tmp_path}/cache"
    tokenizer = Tokenizer.from_file(path)
    docs = _docs(spark, [*ODD, "a", "a"])
    for _ in range(2):  # the second run finds every content in the cache
        got = {r.doc_id: r for r in token_counts.count_tokens(docs, path, cache).collect()}
        for i, text in enumerate([*ODD, "a", "a"]):
            n = len(tokenizer.encode(text or "", add_special_tokens=False))
            assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 1024)
        assert spark.read.parquet(cache).count() == len(set(ODD) - {None})
    assert token_counts.count_tokens(docs.limit(0), path, f"{tmp_path}/new").count() == 0


def _plain_quality(text):
    words, lines, seen = re.findall(r"[^\x20\x09-\x0D]+", text), [], Counter()
    for i in range(len(words) - 4):
        seen[tuple(words[i : i + 5])] += 1
    covered = {j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdict(spark):
    rng = random.Random(3)
    prose = [" ".join(rng.choices(["the", "of", "and", "cat", "house", "river", "stone", "old", "tree."], k=150)) for _ in range(60)]
    words = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(150)) + " the of" for _ in range(60)]
    texts = [*ODD, *words, words[0].upper(), "a b c d e f a b c d e g | < *", *prose[:5]]
    got = {r.doc_id: r for r in quality_rules.judge_quality(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want, r = _plain_quality(text or ""), got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and not (r.kept and r.base_failed)
    clean = range(len(ODD), len(ODD) + len(words))
    assert all(got[i].kept for i in clean) and not got[clean[-1] + 1].kept
    assert quality_rules.judge_quality(_docs(spark, ODD, None)).count() == len(ODD)


def test_language_accuracy_on_held_out_rows(spark):
    rng = random.Random(4)
    letters = {"en": "thewandsoig", "de": "schundeißärg", "fr": "leauxqéèpon", "es": "ciónñloaras"}
    rows = []
    for i in range(800):
        lang = rng.choice(list(letters))
        text = " ".join("".join(rng.choices(letters[lang], k=rng.randrange(2, 8))) for _ in range(30))
        rows.append((i, text, lang))
    odd = [(900, None, "en"), (901, "12 34 !", "en"), (902, "", None), (None, "the wands", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.train(docs)).collect()}
    held = [(i, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(got[i].held_out for i, _ in held) and sum(r.held_out for r in got.values()) - len(held) < 4
    assert sum(got[i].lang_pred == lang for i, lang in held) > 0.98 * len(held)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = language_id.keep_known_languages(docs, language_id.train(docs))
    assert kept.columns == docs.columns and kept.where("doc_id in (900, 901, 902)").count() == 0
    unlabelled = docs.where("lang is null")
    assert {r.lang_pred for r in language_id.identify_languages(unlabelled, language_id.train(unlabelled)).collect()} == {"und"}


def test_only_texts_in_learned_languages_are_kept(spark):
    rng = random.Random(9)
    parts = {"en": "the and ing ou sh er on", "de": "sch ein ung ber ich er ge"}
    parts["xx"] = "zyw grzk plo wj kvi chrz ybu"  # an invented language that nothing was learned of

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang].split(), k=rng.randrange(1, 4))) for _ in range(40))

    learned = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 100)]
    noise = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=300))
    new = [(1000 + i, text("xx") if i % 2 else noise(), None) for i in range(40)]
    mixed = [(2000 + i, " ".join(text(lang) for lang in ("en", "de")), None) for i in range(10)]
    docs = spark.createDataFrame(learned + new + mixed, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language_id.keep_known_languages(docs, language_id.train(docs)).collect()}
    assert kept == {r[0] for r in learned + mixed}


PLAIN_PII = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_pii(text):
    found = []
    for kind, pattern in PLAIN_PII.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            fits = {
                "email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PLAIN_PII).index(s[0])))


def test_personal_data_spans(spark):
    rng = random.Random(5)
    parts = ["@", ".", "a.b", "x", "é", " ", "-", "+", "+1 (555) 123-4567", "4111 1111 1111 1111", "10.0.0.1", "256", "7", "me@site.org", "%", "\n"]
    texts = [*ODD, "1" * 5000, *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(500))]
    got = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = ",".join(f"{k}:{a}:{b}" for k, a, b in _plain_pii(text))
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert ",".join(s for s in got[i].spans.split(",") if s and not s.startswith("context")) == want


def test_personal_data_in_very_long_runs(spark):
    texts = [f"{'0' * 5000}10.0.0.1", ":" * 1_000_000 + "1", "a:" * 300_000 + "7" * 4, "x" * 1_000_000 + "@", "1-" * 300_000]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert got == {0: "ip:0:5008", 1: "", 2: "", 3: "", 4: ""}


def test_identifiers_found_by_context(spark):
    seeds = [f"please write account owner: user{i}@site.org now" for i in range(12)]
    texts = [*seeds, "the account owner: AB-99817-X left", "a random thing 8812345 left"]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert got[12] == "context:19:29" and got[13] == ""


def test_identifiers_found_through_other_identifiers(spark):
    owners = [f"account owner: user{i}@site.org now" for i in range(40)] + [f"account owner: AB-9981{i}-X now" for i in range(6)]
    holders = [f"the passport number AB-9981{i}-X is his" for i in range(6)]
    texts = [*owners, *holders, "the passport number ZK-55123-Q is hers", "a random thing 8812345 left"]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert all(got[i] == "context:20:30" for i in range(46, 53)) and got[53] == ""


def test_packing_places_every_unit_once(spark):
    rng = random.Random(8)
    sizes = [None, 0, 1, 16384, 16385, 50_000, *(rng.randrange(1, 9000) for _ in range(300))]
    docs = spark.createDataFrame([(i % 290, n, "x") for i, n in enumerate(sizes)], "doc_id long, n long, length string")
    rows = packing.pack_documents(docs, "n", group_documents=100).collect()
    assert sum(r.length for r in rows) == sum(max(1, n or 1) for n in sizes)
    bins: dict = {}
    for r in rows:
        bins.setdefault((r.sequence_id, r.sequence_length), []).append((r.sequence_start, r.length))
    for (_, capacity), held in bins.items():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert capacity == min(c for c in packing.SEQUENCE_LENGTHS if c >= ends[-1])
    assert packing.pack_documents(docs.limit(0), "n").count() == 0


def test_shards_even_and_edited(spark, tmp_path):
    texts = [*(t for t in ODD if len(t or "") < 3000), *("z" * (i % 97) for i in range(3000))]
    slot_map = sharding.SlotMap(spark, f"{tmp_path}/map")
    rows = sharding.assign_shards(_docs(spark, texts), slot_map).collect()
    loads: Counter = Counter()
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        loads[shard] = sum(r["size"] for r in own)
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert len(rows) == len(texts) and max(loads.values()) - min(loads.values()) <= 100
    grown = sharding.assign_shards(_docs(spark, texts), slot_map, n_shards=9, version=1)
    before = {r.doc_id: r.shard for r in rows}
    assert grown.where("shard = 8").count() > 200
    assert sum(before[r.doc_id] != r.shard for r in grown.collect()) < len(rows) / 4
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        slot_map.write(1, {0: 0})
