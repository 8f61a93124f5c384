"""Language identification in two steps: family, then language.

One linear classifier tells language families apart.  Within a family,
one-versus-one linear support vector machines vote between its languages,
so closely related languages are judged by what tells those two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.tables import crc_bucket, table, text_or_empty

UNDETERMINED = "und"
FEATURES = 1 << 12
#: Training documents per language; the classifiers are fitted on the driver.
SAMPLE_PER_LANGUAGE = 700
EPOCHS = 12

#: Families by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr uz",
    "indic": "bn gu hi mr ne pa ur",
    "malayic": "id jv ms",
    "uralic": "et fi hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def features(text: str) -> np.ndarray:
    """Hashed byte 1-, 2-, 3- and 4-grams of the whole text: square roots of their counts, at unit length."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts, gram = np.zeros(FEATURES), np.zeros(len(raw), np.uint32)
    for n in range(1, 5):
        if len(raw) < n:
            break
        gram = gram[: len(raw) - n + 1] * np.uint32(0x01000193) + raw[n - 1 :] + np.uint32(n)
        mixed = gram * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(20), minlength=FEATURES)
    vector = np.sqrt(counts)
    return (vector / np.linalg.norm(vector)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, seed: int = 0, strength: float = 1e-4) -> np.ndarray:
    """Weights and offset (last) of a linear support vector machine for labels -1 and 1, by averaged subgradient steps."""
    rng, batch = np.random.default_rng(seed), 32
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    w, mean, t = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for i in range(0, len(x), batch):
            rows, t = order[i : i + batch], t + 1
            own = np.hstack([x[rows], np.ones((len(rows), 1))])  # only these rows are held in full width
            wrong = y[rows] * (own @ w) < 1
            step = 1 / (strength * (t + 1 / strength / 8))
            w *= 1 - step * strength
            w += step / len(rows) * ((y[rows] * weight[rows] * wrong) @ own)
            mean += (w - mean) * (2 / (t + 1))
    return mean.astype(np.float32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))


@dataclass
class LanguageModel:
    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, vectors: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Languages, and scores from 0 to 1: the family's share times the language's share of the votes in it."""
        if not self.families:
            return [UNDETERMINED] * len(vectors), np.zeros(len(vectors))
        x = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
        share = _sigmoid(x @ self.family_weights.T)
        share /= share.sum(axis=1, keepdims=True)
        chosen, languages, scores = share.argmax(axis=1), [""] * len(x), share.max(axis=1)
        for number, family in enumerate(self.families):
            rows = np.flatnonzero(chosen == number)
            votes = np.zeros((len(rows), len(family)))
            for a, b in combinations(range(len(family)), 2):
                first = _sigmoid(x[rows] @ self.pair_weights[family[a], family[b]])
                votes[:, a] += first
                votes[:, b] += 1 - first
            best = votes.argmax(axis=1)
            if len(family) > 1:
                scores[rows] *= votes.max(axis=1) / (len(family) - 1)
            for row, k in zip(rows, best):
                languages[row] = family[k]
        return languages, np.clip(scores, 0, 1)


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fits the classifiers on rows of (text, lang), at most ``per_language`` of each language.

    Rows without a language or without letters teach nothing; a model that
    learned nothing knows no families and answers ``und``.  The sample is
    the texts with the smallest hashes, each text once, so it does not depend on row order.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    # copies count once, as they are drawn once
    sizes = usable.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("texts")).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES + 1), np.float32), {})
    # a hash threshold per language keeps the sample small before anything is sorted
    threshold = F.lit(None)
    for row in sizes:
        threshold = F.when(F.col("lang") == row["lang"], min(1.0, 1.5 * per_language / row["texts"])).otherwise(threshold)
    drawn = usable.where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)) < threshold).dropDuplicates(["lang", "text"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [features(t).astype(np.float16).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["lang", "vector"])

    rows = drawn.mapInArrow(vectors, "lang string, vector binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["vector"]))
    x = np.stack([np.frombuffer(r["vector"], np.float16) for r in rows])
    langs = np.array([r["lang"] for r in rows])
    del rows
    names = sorted(set(langs))
    family_of = np.array([FAMILY_OF.get(code, code) for code in langs])
    families = [[n for n in names if FAMILY_OF.get(n, n) == f] for f in sorted(set(family_of))]
    kinds = sorted(set(family_of))
    weights = [fit_svm(x, np.where(family_of == f, 1.0, -1.0)) for f in kinds] if len(kinds) > 1 else [np.zeros(FEATURES + 1, np.float32)]
    pairs = {}
    for family in families:
        for a, b in combinations(family, 2):
            rows_ab = np.isin(langs, [a, b])
            pairs[a, b] = fit_svm(x[rows_ab], np.where(langs[rows_ab] == a, 1.0, -1.0))
    return LanguageModel(families, np.stack(weights), pairs)


def identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` as its last columns; columns of those names are replaced.

    The whole text counts.  Null, empty and letterless texts get ``und`` with
    score 0.  Repeated rows each get the same answer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                texts = [t or "" for t in rows.column(text).to_pylist()]
                langs, scores = shared.value.predict(np.stack([features(t) for t in texts]))
                lettered = [any(map(str.isalpha, t)) for t in texts]
                answers = [(lang, float(score)) if ok else (UNDETERMINED, 0.0) for lang, score, ok in zip(langs, scores, lettered)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([a for a, _ in answers], pa.string()), pa.array([b for _, b in answers], pa.float64())],
                    [*rows.schema.names, "lang_pred", "score"],
                )

    kept = docs.drop("lang_pred", "score")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(predict, schema)


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """Fits on two thirds of the documents; a third, by id, stays held out."""
    return fit_languages(docs.where(crc_bucket("doc_id", 3) != 1))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The predicted language of every document, with the held-out third marked."""
    docs = table(spark, sf_dir, "documents")
    texts = docs.select("doc_id", (crc_bucket("doc_id", 3) == 1).alias("held_out"), text_or_empty().alias("text"))
    return identified(texts, learn_from_documents(docs)).select("doc_id", "held_out", "lang_pred", "score")
