"""Byte strings that occur more than once in a corpus, found and removed exactly.

Every string of ``length`` bytes is represented by one short gram inside it,
the one with the least hash, so equal strings are represented alike.  Strings
that follow one another and share a gram form a run, judged as a whole: a run
that occurs twice is repeated, a gram that occurs once has nothing repeated, and
only runs that share a gram but differ are looked at again, with longer grams.
The last grams are the strings themselves.  All comparisons are counts by hash,
which add up before they are shuffled, so no passage is too common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.tables import staged, table, text_or_empty, with_small
from tapcube.llm.words import mix, powers

LENGTH = 400
#: Bytes of the grams, as shares of the length, from step to step.
STEPS = (0.2, 0.93, 1.0)
#: String starts that are looked at together in one text.
PIECE = 1 << 19

_RUN = "struct<start:int,stop:int>"


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones."""
    if width == 1:
        return values
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def runs(text: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share a gram: hash of the gram, hash of the run's text, first and last start."""
    up, down = powers(len(text) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * up[: len(text)], dtype=np.uint64)])
    grams = mix((sums[gram:] - sums[:-gram]) * down[: len(text) - gram + 1])
    # the low bits hold the place, so of equal grams the first one stands for the string
    low = np.uint64((1 << 20) - 1)
    places = (_window_minima((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    last = np.append(first[1:], len(places)) - 1
    end = last + length
    whole = mix((sums[end] - sums[first]) * down[first]) + (last - first).astype(np.uint64)
    return grams[places[first]], mix(whole + (places[first] - first).astype(np.uint64)), first, last


def _runs_of(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs within the wanted starts of each text: columns key, gram, run, start, stop."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                rows = batch.slice(begin, 256)
                found = []
                for key, text, wanted in zip(*(c.to_pylist() for c in rows.columns)):
                    raw = np.frombuffer((text or "").encode(), np.uint8)
                    spans = [(0, len(raw) - length)] if wanted is None else [(w["start"], w["stop"]) for w in wanted]
                    for start, stop in spans:
                        for a in range(start, stop + 1, PIECE):
                            b = min(stop, a + PIECE - 1)
                            grams, whole, first, last = runs(raw[a : b + length], length, gram)
                            found.append((np.full(len(grams), key), grams.view(np.int64), whole.view(np.int64), first + a, last + a))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns[:3]), *(pa.array(c.astype(np.int32)) for c in columns[3:])], ["key", "gram", "run", "start", "stop"]
                    )

    return docs.mapInArrow(find, "key long, gram long, run long, start int, stop int")


def merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins inclusive ranges that overlap or touch, in order."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1))
    return first[new], last[np.append(new[1:], len(last)) - 1]


def _by_text(spans: DataFrame, name: str) -> DataFrame:
    """The ranges (key, start, stop) of each text as one array, joined where they touch."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = [merged(own.values.field("start").to_numpy(), own.values.field("stop").to_numpy()) for own in batch.column(1)]
            offsets = np.cumsum([0, *(len(first) for first, _ in joined)]).astype(np.int32)
            ends = [pa.array(np.concatenate(side) if joined else [], pa.int32()) for side in (list(zip(*joined)) or [(), ()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(ends, ["start", "stop"]))], ["key", name])

    own = spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias(name))
    return own.mapInArrow(join, f"key long, {name} array<{_RUN}>")


def repeated_starts(texts: DataFrame, length: int = LENGTH, steps: tuple[float, ...] = STEPS) -> DataFrame:
    """Starts of strings that occur elsewhere in ``texts`` (key, text): columns key, start, stop (inclusive)."""
    wanted, repeated = texts.select("key", "text", F.lit(None).cast(f"array<{_RUN}>").alias("wanted")), []
    for step in steps:
        found = staged(_runs_of(wanted, length, max(1, round(step * length))), "runs")
        counts = found.groupBy("gram", "run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "stop")).alias("one"))
        if step == steps[-1]:
            again = counts.where("n > 1").select("gram", "run")
            repeated.append(found.join(again, ["gram", "run"], "left_semi").select("key", "start", "stop"))
            break
        counts = staged(counts, "run-counts")
        again = counts.where("n > 1").select("gram", "run")
        repeated.append(found.join(again, ["gram", "run"], "left_semi").select("key", "start", "stop"))
        unlike = counts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("gram")
        # one copy of each differing run goes on to the next step
        unsettled = staged(_by_text(counts.join(unlike, "gram", "left_semi").select("one.*"), "wanted"), "unsettled")
        wanted = with_small(texts, unsettled, "key", "inner").select("key", "text", "wanted")
    out = repeated[0]
    for more in repeated[1:]:
        out = out.unionByName(more)
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes that repeated strings cover.

    Texts are bytes of UTF-8.  A byte goes when a string of ``length`` bytes that
    covers it also starts anywhere else, in the same text or another; strings are
    judged on the input, and matches never cross texts.  A null text is empty,
    shorter texts stay whole, and of several copies none is spared.  Repeated
    rows are copies of each other.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256, and removed: the
    byte spans that went.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    long_enough = texts.where(F.octet_length("text") >= length)
    starts = staged(_by_text(repeated_starts(long_enough.select("key", "text"), length), "starts"), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own in zip(batch.column(1).to_pylist(), batch.column(2)):
                raw, spans = text.encode(), []
                if own.is_valid:
                    first, last = merged(own.values.field("start").to_numpy(), own.values.field("stop").to_numpy() + length - 1)
                    spans = list(zip(first.tolist(), (last + 1).tolist()))
                digest, at = hashlib.sha256(), 0
                for a, b in spans:
                    digest.update(raw[at:a])
                    at = b
                digest.update(raw[at:])
                out.append((len(raw), sum(b - a for a, b in spans), len(spans), digest.hexdigest(), [{"start": a, "end": b} for a, b in spans]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_small(texts, starts, "key", "left").select("doc_id", "text", "starts").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>"
    )


def document_repeats(spark, sf_dir: str) -> DataFrame:
    """Every document without the passages that repeat in the corpus, as counts and a digest."""
    return without_repeats(table(spark, sf_dir, "documents"))
