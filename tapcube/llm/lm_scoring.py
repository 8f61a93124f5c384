"""Log-likelihood of documents under a recurrent language model.

Word counts come from the whole training part of the corpus.  The recurrent
model predicts frequent words one by one and all other words by group; within
a group a word's share follows its count.  Counts of frequent words travel to
the tasks, all others are joined by shuffle.

The recurrent model learns from every training text.  One task starts it on a
small even share of them; after that many tasks go on side by side, each on its
own texts, and their weights are averaged at the end of each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.recurrent import RecurrentModel
from tapcube.llm.tables import crc_bucket, staged, table
from tapcube.llm.words import word_hashes

#: Words that the model predicts one by one.
MODEL_WORDS = 2400
#: Groups of all other words, by their last byte; 32 at most.
GROUPS = 24
#: A word that makes up at least this share of the training tokens is frequent, so there are at most as many as its inverse.
FREQUENT_SHARE = 1 / (1 << 20)
#: Training tokens, about, that a single task starts the recurrent model on, before many tasks learn from the rest.
START_TOKENS = 500_000
#: Times that the tasks' weights are averaged; each round reads its own share of the texts.
ROUNDS = 3
#: Training tokens, about, of one task in a round.
TASK_TOKENS = 1_000_000
#: Longer texts are learned from in parts of so many tokens, so that they spread over tasks.
PART_TOKENS = 1024
#: Pieces in which weights travel to be averaged.
PIECES = 8

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def token_hashes(text: str | None) -> np.ndarray:
    """One number per word (a run of anything but ASCII white space, A-Z in lower case): 59 hashed bits, then its group."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.int64)
    spaced = b" ".join(words) + b" "
    raw = np.frombuffer(spaced, np.uint8)
    groups = raw[np.flatnonzero(raw == 0x20) - 1] % GROUPS
    return ((word_hashes(spaced) & np.uint64((1 << 64) - 32)) | groups).view(np.int64)


def group_of(words):
    return words & 31


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs`` (text): columns word (as ``token_hashes`` has it), c."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [token_hashes(t) for t in batch.column(0).to_pylist()]
            if found:
                words, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "c"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


class _Lexicon:
    """What a task needs to turn words into the model's ids."""

    def __init__(self, frequent: list, masses: np.ndarray, end_count: int):
        frequent = sorted(frequent, key=lambda r: (-r["c"], r["word"]))
        words = np.array([r["word"] for r in frequent], np.int64)
        order = np.argsort(words)
        self.words, self.counts = words[order], np.array([r["c"] for r in frequent], np.int64)[order]
        self.ids = np.where(order < MODEL_WORDS, order + 1, -1)
        self.modelled = min(MODEL_WORDS, len(frequent)) + 1
        self.group_logs, self.end_count = np.log10(masses), end_count

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's id of each word, and its training count (-1: not frequent)."""
        groups = group_of(words)
        if not len(self.words):
            return groups + self.modelled, np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        ids = np.where(known & (self.ids[at] > 0), self.ids[at], groups + self.modelled)
        return ids, np.where(known, self.counts[at], -1)


def _parts(training: DataFrame, lexicon: _Lexicon, start_share: float) -> DataFrame:
    """Every training text as ids, in parts, each with the round that learns from it: round 0 gets ``start_share`` of them.

    Rounds are dealt by counting, so copies of a text spread like any others.
    """
    shared = training.sparkSession.sparkContext.broadcast(lexicon)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, offset = 0, TaskContext.get().partitionId() * 0.7548776662466927
        for batch in batches:
            parts = []
            for text in batch.column(0).to_pylist():
                ids = np.append(shared.value.look_up(token_hashes(text))[0], 0).astype("<i2")
                parts += [np.append(~ids[i - 1 : i], ids[i : i + PART_TOKENS]).tobytes() if i else ids[:PART_TOKENS].tobytes() for i in range(0, len(ids), PART_TOKENS)]
            places = (offset + (count + np.arange(len(parts))) * 0.6180339887498949) % 1
            count += len(parts)
            later = 1 + (places - start_share) / max(1 - start_share, 1e-9) * ROUNDS
            rounds = np.where(places < start_share, 0, np.clip(later, 1, ROUNDS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(rounds), pa.array(parts, pa.binary())], ["round", "ids"])

    return training.select("text").mapInArrow(cut, "round int, ids binary")


def _learned(parts: DataFrame, model: RecurrentModel, tasks: int, **how) -> dict[str, np.ndarray] | None:
    """Weights after ``tasks`` tasks each went on from ``model`` with their own share of ``parts``: the mean by tokens."""
    shared = parts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted(ids for batch in batches for ids in batch.column(0).to_pylist())
        if held:
            own = deepcopy(shared.value)  # later tasks of this process start from the same weights
            own.fit([np.frombuffer(ids, "<i2") for ids in held], **how)
            tokens = sum(map(len, held)) // 2
            pieces = np.array_split(np.concatenate([w.ravel() for w in own.p.values()]), PIECES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PIECES), pa.int32()), pa.array([tokens] * PIECES, pa.int64()), pa.array([w.tobytes() for w in pieces], pa.binary())],
                ["piece", "tokens", "weights"],
            )

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for piece, tokens, weights in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(piece, [0, 0.0])
                total[0] += tokens
                total[1] = total[1] + tokens * np.frombuffer(weights, np.float32).astype(np.float64)
        means = [(total / tokens).astype(np.float32).tobytes() for tokens, total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], ["piece", "weights"])

    learned = parts.select("ids").repartition(tasks).mapInArrow(learn, "piece int, tokens long, weights binary")
    means = learned.repartition("piece").mapInArrow(average, "piece int, weights binary").collect()
    if not means:
        return None
    flat = np.frombuffer(b"".join(r["weights"] for r in sorted(means, key=lambda r: r["piece"])), np.float32)
    ends = np.cumsum([w.size for w in model.p.values()])
    return {k: part.reshape(w.shape).copy() for (k, w), part in zip(model.p.items(), np.split(flat, ends[:-1]))}


def fitted(training: DataFrame, lexicon: _Lexicon, tokens: int, start_tokens: int = START_TOKENS) -> RecurrentModel:
    """The recurrent model after it has read all of ``training`` (text), which has ``tokens`` tokens."""
    model = RecurrentModel(lexicon.modelled, GROUPS)
    start_share = min(1.0, start_tokens / max(1, tokens))
    parts = staged(_parts(training, lexicon, start_share), "training-parts")
    model.p = _learned(parts.where("round = 0"), model, 1) or model.p
    if start_share < 1:
        tasks = int(np.ceil((tokens - start_tokens) / ROUNDS / TASK_TOKENS))
        for turn in range(1, ROUNDS + 1):
            own = parts.where(F.col("round") == turn)
            model.p = _learned(own, model, tasks, epochs=1, most_lanes=256, rate=2e-3 / turn, least_steps=1) or model.p
    return model


def scored(docs: DataFrame, held_out: str = "held_out", start_tokens: int = START_TOKENS) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text, and the boolean ``held_out``); learns from the others.

    A text's tokens are its words and one end; a null text is empty and has only
    its end.  Repeated rows each get a score and each count in training.
    With nothing to learn from, all words are unseen.  Words are told apart by
    their hashes.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by add-one word counts) and
    score (by the recurrent model).
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col(held_out).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = staged(word_counts(training), "word-counts")
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = total + ends, distinct + (ends > 0)
    frequent = counts.where(F.col("c") >= max(2.0, tokens * FREQUENT_SHARE)).collect()
    sums = {r["group"]: r["mass"] for r in counts.groupBy(F.col("word").bitwiseAND(F.lit(31)).alias("group")).agg(F.sum(F.col("c") + 1).alias("mass")).collect()}
    masses = np.array([sums.get(g, 0) + 1.0 for g in range(GROUPS)])  # one part for unseen words
    for r in sorted(frequent, key=lambda r: (-r["c"], r["word"]))[:MODEL_WORDS]:
        masses[group_of(r["word"])] -= r["c"] + 1
    lexicon = _Lexicon(frequent, masses, ends)

    model = fitted(training, lexicon, tokens, start_tokens)
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        rng = np.random.default_rng()
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                rows = batch.slice(start, 8192)
                sequences, known, frequent_logs, group_logs, rare = [], [], [], [], []
                for text in rows.column(1).to_pylist():
                    words = token_hashes(text)
                    ids, found = lexicon.look_up(words)
                    sequences.append(np.append(ids, 0))
                    logs, grouped = np.log10(np.maximum(found, 0) + 1.0), ids >= lexicon.modelled
                    known.append(int((found > 0).sum()) + (lexicon.end_count > 0))
                    frequent_logs.append(float(logs.sum() + np.log10(lexicon.end_count + 1)))
                    group_logs.append(float(logs[grouped].sum() - lexicon.group_logs[group_of(words[grouped])].sum()))
                    rare.append(words[found < 0])
                model_logs = model.score(sequences) / np.log(10) + np.array(group_logs)
                offsets = np.cumsum([0, *map(len, rare)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0), rows.column(2), pa.array(rng.integers(0, 1 << 63, rows.num_rows)),
                        pa.array([len(s) for s in sequences], pa.int64()), pa.array(known, pa.int64()),
                        pa.array(frequent_logs, pa.float64()), pa.array(model_logs, pa.float64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare))),
                    ],
                    ["doc_id", "held_out", "row", "n_tokens", "known", "base_logs", "model_logs", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, row long, n_tokens long, known long, base_logs double, model_logs double, rare array<long>"
    texts = staged(docs.select("doc_id", "text", "held_out").mapInArrow(score, schema), "scores")
    rare = (
        texts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "c"), "word")
        .groupBy("row").agg(F.sum(F.log10(F.col("c") + 1)).alias("rare_logs"), F.count(F.lit(1)).alias("rare_known"))
    )
    more = F.coalesce("rare_logs", F.lit(0.0))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_logs") + more - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("model_logs") + more).alias("score"),
    )


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Scores all documents, learning from six in seven of them, by id."""
    docs = table(spark, sf_dir, "documents")
    return scored(docs.select("doc_id", "text", F.coalesce(crc_bucket("doc_id", 7) == 2, F.lit(False)).alias("held_out")))
