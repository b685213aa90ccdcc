"""Language identification in two steps: the language family, then the language within it.

A linear classifier for each family tells it from the others. Within the best family, a linear
support vector machine for each pair of languages votes, so closely related languages are
separated by models that saw only them. These models only choose between learned languages; whether
a text is in any of them is told by how likely its n-grams are in that language, measured against
the language's own texts. All models read the shares of hashed letter n-grams of the whole text,
which makes their scores sums over the text. Each model is fitted in a task of its own, on a sample
of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotrips.llm.text_arrays import LOWER, TextSlice, map_slices, texts_of
from velotrips.sources.landing import read_table

UNKNOWN = "und"
# Families by language code; a language not named here is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}
N_FEATURES = 2048
SAMPLE_PER_LANGUAGE = 500
# A text may be so many times less typical of its language than all but a twentieth of the training
# texts are, and shorter ones still less: they vary more.
TOLERANCE, LEAST_TOLERANCE = 4, 2.5
SHORT_LETTERS = 100
WINDOW_BYTES = 256  # parts of a text that can be in different languages

IS_LETTER = np.zeros(256, bool)
IS_LETTER[97:123] = True
IS_LETTER[128:] = True


def _gram_codes(texts: TextSlice) -> np.ndarray:
    """A feature number for the one, two and three letters that end at each byte, in three rows.
    Whatever is not a letter counts as a space."""
    letters = LOWER[texts.data].astype(np.uint32)
    letters[~IS_LETTER[letters]] = 32
    letters = np.concatenate([np.full(2, 32, np.uint32), letters])
    one = letters[2:]
    two = one * np.uint32(257) + letters[1:-1]
    three = two * np.uint32(263) + letters[:-2]
    return np.stack([(x * np.uint32(2654435761)) >> np.uint32(21) for x in (one, two + np.uint32(1 << 20), three + np.uint32(1 << 28))])


@dataclass
class Models:
    languages: dict[str, list[str]]  # by family
    weights: dict[str, np.ndarray]  # by model name; the last number is the offset
    profiles: dict[str, np.ndarray]  # by language, likewise: 0 is typical of it, -1 the least of a long text

    @property
    def families(self) -> list[str]:
        return sorted(self.languages)


def _pair(a: str, b: str) -> str:
    return f"{a} or {b}"


def _profile_of(lang: str) -> str:
    return f"like {lang}"


def _held_out(doc_id) -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Models:
    """Fit all models on at most ``per_language`` labelled documents of each language, chosen by a
    hash of their id, of those not held out for testing."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~_held_out("doc_id"))
    by_hash = Window.partitionBy("lang").orderBy("h", "doc_id")
    ids = (
        labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= per_language)
        .select("doc_id")
        .distinct()
    )
    sample = texts_of(labelled.join(F.broadcast(ids), "doc_id"), "lang")

    languages: dict[str, list[str]] = {}
    for (lang,) in sample.select("lang").distinct().orderBy("lang").collect():
        languages.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    sides: dict[str, list[tuple[str, float]]] = {}  # the models that learn from a language, and its side
    for family, own in languages.items():
        for lang in own:
            sides[lang] = [(f, 1.0 if f == family else -1.0) for f in languages] if len(languages) > 1 else []
        for a, b in combinations(own, 2):
            sides[a].append((_pair(a, b), -1.0))
            sides[b].append((_pair(a, b), 1.0))

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        codes, is_letter = _gram_codes(texts), IS_LETTER[LOWER[texts.data]]
        out: dict[str, list] = {"model": [], "side": [], "shares": []}
        for lang, a, b in zip(rows.column("lang").to_pylist(), texts.offsets[:-1], texts.offsets[1:]):
            shares = np.bincount(codes[:, a:b].ravel(), minlength=N_FEATURES) / max(1, b - a)
            found = [(model, side, shares) for model, side in sides[lang]]
            if is_letter[a:b].any():
                grams = codes[:, a:b][:, is_letter[a:b]]
                found.append((_profile_of(lang), 1.0, np.bincount(grams.ravel(), minlength=N_FEATURES) / grams.shape[1]))
            for model, side, shares in found:
                for name, value in zip(out, (model, side, shares.astype(np.float32).tobytes())):
                    out[name].append(value)
        return out

    profile_names = {_profile_of(lang): lang for lang in sides}

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.frombuffer(s, np.float32) for s in rows["shares"]])
        weights = fit_profile(x) if rows["model"].iloc[0] in profile_names else fit_machine(x, rows["side"].to_numpy())
        return pd.DataFrame({"model": rows["model"][:1], "weights": [weights.tolist()]})

    fits = (
        map_slices(sample, "model string, side double, shares binary", work)
        .groupBy("model")
        .applyInPandas(fitted, "model string, weights array<double>")
    )
    weights = {r["model"]: np.array(r["weights"]) for r in fits.collect()}
    profiles = {lang: weights.pop(name) for name, lang in profile_names.items() if name in weights}
    return Models(languages, weights, profiles)


def fit_profile(x: np.ndarray) -> np.ndarray:
    """Weights and offset of the mean log-likelihood of a text's n-grams in the language of the rows.

    Each row is measured by the n-grams of the others, as a new text would be. The median row scores
    0, and -1 is the limit that the spread of the rows sets.
    """
    x = x.astype(np.float64)
    total, unseen = x.sum(axis=0), 1 / (400 * len(x))
    others = np.maximum(total - x, 0) / max(1, len(x) - 1)
    typical, low = np.quantile((x * np.log(others + unseen)).sum(axis=1), [0.5, 0.05])
    limit = max(LEAST_TOLERANCE, TOLERANCE * (typical - low))
    return np.append(np.log(total / len(x) + unseen), -typical) / limit


def fit_machine(x: np.ndarray, side: np.ndarray, slack: float = 0.02, steps: int = 12) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss.

    Each step solves the problem exactly for the rows now inside the margin, until they no longer
    change. ``side`` is -1 or 1; both sides count alike, however many rows each has.
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    share = np.where(side > 0, 1 / max(1, (side > 0).sum()), 1 / max(1, (side < 0).sum()))
    weights, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(steps):
        part = x[inside] * share[inside, None]
        weights = np.linalg.solve(part.T @ x[inside] + slack * 1e-3 * np.eye(x.shape[1]), part.T @ side[inside])
        now = side * (x @ weights) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return weights


def _sure(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(3 * margin, -50, 50))))


def _decide(models: Models, scores: dict[str, float]) -> tuple[str, float]:
    """The language and how sure the models are of it, from one document's scores."""
    family, sure = models.families[0], 1.0
    if len(models.families) > 1:
        family = max(models.families, key=lambda f: scores[f])
        sure = _sure(scores[family])
    langs = models.languages[family]
    votes: dict[str, list[float]] = {lang: [] for lang in langs}
    for a, b in combinations(langs, 2):
        for_b = _sure(scores[_pair(a, b)])
        votes[a].append(1 - for_b)
        votes[b].append(for_b)
    best = max(langs, key=lambda x: (sum(v > 0.5 for v in votes[x]), sum(votes[x])))
    return best, sure * min(votes[best], default=1.0)


def _predicted(models: Models, texts: TextSlice) -> tuple[list[str], list[float]]:
    codes = _gram_codes(texts)
    plain = np.concatenate([[0], np.cumsum(IS_LETTER[LOWER[texts.data]] & (texts.data < 128))])
    scores = {}
    for name, weights in models.weights.items():
        each = weights[codes[0]] + weights[codes[1]] + weights[codes[2]]
        sums = np.diff(np.concatenate([[0.0], np.cumsum(each)])[texts.offsets])
        scores[name] = sums / np.maximum(np.diff(texts.offsets), 1) + weights[-1]
    langs, sure = [], []
    for i in range(len(texts)):
        has_letter = plain[texts.offsets[i + 1]] > plain[texts.offsets[i]] or any(map(str.isalpha, texts.raw(i).decode()))
        known = has_letter and models.languages
        lang, score = _decide(models, {name: x[i] for name, x in scores.items()}) if known else (UNKNOWN, 0.0)
        langs.append(lang)
        sure.append(score)
    return langs, sure


def _recognised(models: Models, texts: TextSlice) -> np.ndarray:
    """Whether each text is as likely in learned languages as their own texts are. Every window counts
    by the language it fits best, so a text may mix learned languages."""
    codes, is_letter = _gram_codes(texts), IS_LETTER[LOWER[texts.data]]
    n = -(-np.diff(texts.offsets) // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(texts)), n)
    starts = texts.offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW_BYTES
    ends = np.minimum(starts + WINDOW_BYTES, texts.offsets[owner + 1])

    def sums(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[ends] - total[starts]

    best = np.full(len(owner), -np.inf)
    for weights in models.profiles.values():
        best = np.maximum(best, sums((weights[codes].sum(axis=0) + weights[-1]) * is_letter))
    letters = np.maximum(np.bincount(owner, sums(is_letter), minlength=len(texts)), 1)
    return np.bincount(owner, best, minlength=len(texts)) / letters >= -np.sqrt(1 + SHORT_LETTERS / letters)


def identify_languages(docs: DataFrame, models: Models) -> DataFrame:
    """Predicted language of each document's whole text, one row per input row.

    Columns: ``doc_id``, ``held_out`` (never used for training), ``lang_pred`` and ``score`` (0 to
    1). A text that is null or has no letter, or any text when nothing was learned, is ``und`` with
    score 0. Only the text decides; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        langs, scores = _predicted(shared.value, texts)
        return {"doc_id": rows.column("doc_id"), "lang_pred": langs, "score": scores}

    predicted = map_slices(texts_of(docs), "doc_id long, lang_pred string, score double", work)
    return predicted.select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, models: Models) -> DataFrame:
    """The documents whose text is in learned languages, with all their columns.

    Dropped are texts that are ``und`` and those whose n-grams are too unlikely in every learned
    language. A missing ``lang`` is filled with the prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def work(rows: pa.RecordBatch, texts: TextSlice) -> dict:
        langs, _ = _predicted(shared.value, texts)
        out = dict(zip(rows.schema.names, rows.columns))
        out["lang"] = pc.coalesce(out["lang"], pa.array(langs, out["lang"].type))
        keep = pa.array(_recognised(shared.value, texts) & (np.array(langs, object) != UNKNOWN))
        return {name: column.filter(keep) for name, column in out.items()}

    return map_slices(docs, ", ".join(f"`{n}` {t}" for n, t in docs.dtypes), work)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, by models trained on its labelled rows."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, train(docs))
