"""Removes long word passages that recur, located by Aho-Corasick automata.

First, recurring passages are confirmed.  Every window of words is represented by
one short anchor phrase inside it, the one with the least hash, so equal windows
have equal anchors.  Neighbouring windows with one anchor form a run.  Runs are
counted by content; where different runs share an anchor, their windows are
counted one by one.  Of each passage that recurs, one example is kept.

The examples are dealt to shards of bounded size.  A shard cuts its passages into
phrases half a window long, so that every window holds a whole phrase, and compiles
them into one automaton.  Each text is streamed through the automata of the shards
whose passages it may hold.  The windows around a located phrase are compared with
the shard's passages, which settles what recurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.repeated_passages import PIECE, merged, runs
from tapcube.llm.tables import staged, table, text_or_empty, with_small
from tapcube.llm.words import mix, powers, word_hashes

WINDOW = 35
#: Words of an anchor phrase, as a share of the window.
ANCHOR = 0.2
#: Words of passages in one shard, on average, and texts that one task streams through its automaton.
SHARD_WORDS = 400_000
SHARD_TEXTS = 20_000
#: Words of one text whose passages stay together.
STRETCH = 1 << 16

_RANGE = "struct<start:int,stop:int>"


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, unchanged, in UTF-8."""
    return text.encode().split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return word_hashes(b" ".join([*words, b""]))


def window_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """One hash per window of words."""
    if len(hashes) < window:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((hashes + np.uint64(1)) * up[: len(hashes)], dtype=np.uint64)])
    return mix((sums[window:] - sums[:-window]) * down[: len(hashes) - window + 1])


def _letters(hashes: np.ndarray) -> str:
    """Three characters for each word, from alphabets of their own, so that matches begin and end with words."""
    digits = np.stack([(hashes >> np.uint64(8 * i)).astype(np.uint8).astype(np.uint16) + np.uint16(256 * i + 1) for i in range(3)], axis=1)
    return digits.astype("<u2").tobytes().decode("utf-16-le")


class Phrases:
    """An automaton over the phrases of recurring passages."""

    def __init__(self, passages: list[list[bytes]], window: int):
        self.window, self.phrase = window, (window + 1) // 2
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        windows = []
        for words in passages:
            hashes = _hashes(words)
            letters = _letters(hashes)
            for i in range(0, len(words) - self.phrase + 1, self.phrase):
                self.automaton.add_word(letters[3 * i : 3 * (i + self.phrase)])
            windows.append(window_hashes(hashes, window))
        self.windows = np.unique(np.concatenate(windows)) if windows else np.zeros(0, np.uint64)
        self.automaton.make_automaton()

    def located(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """First and last starts of the windows of ``words`` that stand in the passages."""
        if len(words) < self.window or not len(self.windows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = _hashes(words)
        ends = np.array([end for end, _ in self.automaton.iter(_letters(hashes))], np.int64) // 3 + 1
        # a window that holds the phrase starts at most window words before the phrase ends
        near = np.zeros(len(words) + 2, np.int64)
        np.add.at(near, np.maximum(ends - self.window, 0), 1)
        np.add.at(near, ends - self.phrase + 1, -1)
        starts = np.flatnonzero(np.cumsum(near)[: len(words) - self.window + 1])
        own = window_hashes(hashes, self.window)[starts]
        place = np.minimum(np.searchsorted(self.windows, own), len(self.windows) - 1)
        starts = starts[self.windows[place] == own]
        return merged(starts, starts)


def _runs_of(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows that share an anchor: key, anchor, run (hashes), start, stop (of the windows, in words)."""
    anchor = max(1, round(ANCHOR * window))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                out = []
                for key, text in zip(*(c.to_pylist() for c in batch.slice(begin, 512).columns)):
                    hashes = _hashes(split_words(text))
                    for a in range(0, len(hashes) - window + 1, PIECE):
                        anchors, whole, first, last = runs(hashes[a : a + PIECE + window - 1], window, anchor)
                        out.append((np.full(len(first), key), anchors.view(np.int64), whole.view(np.int64), (first + a).astype(np.int32), (last + a).astype(np.int32)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["key", "anchor", "run", "start", "stop"])

    return texts.select("key", "text").mapInArrow(find, "key long, anchor long, run long, start int, stop int")


def _windows_of(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The windows that start within the wanted ranges: key, content (a hash), start."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                out = []
                for key, text, ranges in zip(*(c.to_pylist() for c in batch.slice(begin, 512).columns)):
                    own = window_hashes(_hashes(split_words(text)), window)
                    starts = np.concatenate([np.arange(r["start"], r["stop"] + 1) for r in ranges])
                    out.append((np.full(len(starts), key), own[starts].view(np.int64), starts.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["key", "content", "start"])

    ranges = staged(wanted.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges")), "unsettled")
    return with_small(texts, ranges, "key", "inner").select("key", "text", "ranges").mapInArrow(find, "key long, content long, start int")


def _dealt(texts: DataFrame, window: int) -> DataFrame:
    """What each text has to do with the recurring passages.

    Returns key, shards (whose passages it may hold) and examples (the start
    ranges of windows that it contributes to a shard).
    """
    one = F.min(F.struct("key", "start", "stop")).alias("one")
    found = staged(_runs_of(texts, window), "runs")
    counted = staged(found.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("n"), one), "run-counts")
    unlike = counted.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1").select("anchor")
    windows = staged(_windows_of(texts, counted.join(unlike, "anchor", "left_semi").select("one.*"), window), "windows")
    again = windows.withColumn("stop", F.col("start")).groupBy("content").agg(F.count(F.lit(1)).alias("n"), one).where("n > 1")
    again = staged(again.select("content", "one"), "window-counts")
    counted = counted.where("n > 1").select("anchor", "run", "one")

    size = F.sum(F.col("one.stop") - F.col("one.start") + 1)
    words = sum(df.agg(size).first()[0] or 0 for df in (counted, again))
    shard = F.pmod(F.xxhash64("one.key", F.floor(F.col("one.start") / STRETCH)), F.lit(-(-words // SHARD_WORDS) or 1)).alias("shard")
    held = found.join(counted.select("anchor", "run", shard), ["anchor", "run"]).select("key", "shard")
    held = held.unionByName(windows.join(again.select("content", shard), "content").select("key", "shard"))
    examples = counted.select("one.*", shard).unionByName(again.select("one.*", shard))
    examples = examples.groupBy("key").agg(F.collect_list(F.struct("shard", "start", "stop")).alias("examples"))
    return staged(held.groupBy("key").agg(F.collect_set("shard").alias("shards")).join(examples, "key", "left"), "dealt")


def _located(texts: DataFrame, dealt: DataFrame, window: int) -> DataFrame:
    """Ranges of recurring windows (key, start, stop), found by streaming texts through the shards' automata."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                out = []
                for key, text, shards, examples in zip(*(c.to_pylist() for c in batch.slice(begin, 256).columns)):
                    out += [(shard, key, text) for shard in shards]
                    words = split_words(text) if examples else []
                    for shard in {e["shard"] for e in examples or ()}:
                        own = [(e["start"], e["stop"]) for e in examples if e["shard"] == shard]
                        for first, last in zip(*merged(*np.array(own).T)):
                            out.append((shard, None, b" ".join(words[first : last + window]).decode()))
                columns = [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "key", "text"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, passages, phrases = None, [], None
        for batch in batches:
            out = []
            for shard, part, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (shard, part) != current:
                    current, passages, phrases = (shard, part), [], None
                if key is None:
                    passages.append(split_words(text))
                    continue
                if phrases is None:
                    phrases, passages = Phrases(passages, window), []
                first, last = phrases.located(split_words(text))
                out.append((np.full(len(first), key, np.int64), first.astype(np.int32), last.astype(np.int32)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["key", "start", "stop"])

    # a shard with many texts is worked on by several tasks, each with all of its passages
    parts = dealt.select(F.explode("shards").alias("shard")).groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_TEXTS).cast("int").alias("parts"))
    sent = with_small(texts, dealt, "key", "inner").select("key", "text", "shards", "examples").mapInArrow(send, "shard long, key long, text string")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    sent = with_small(sent, staged(parts, "parts"), "shard", "inner").select(
        "shard", F.explode(F.when(F.col("key").isNull(), every).otherwise(own)).alias("part"), "key", "text"
    )
    return sent.repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("key").asc_nulls_first()).mapInArrow(locate, "key long, start int, stop int")


def without_recurring_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) without the words that recurring passages cover.

    Words lie between ASCII white space and are compared unchanged.  A word goes
    when ``window`` consecutive words that include it also start anywhere else, in
    the same text or another; passages are judged on the input, never cross texts,
    and of several copies none is spared.  Repeated rows are copies of each other,
    a null text is empty, and shorter texts stay whole.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by
    spaces) and removed, the word ranges that went.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    ranges = _located(texts, _dealt(texts, window), window).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words, kept, spans, at = split_words(text), [], [], 0
                if ranges:
                    first, last = merged(*np.array([(r["start"], r["stop"] + window - 1) for r in ranges]).T)
                    spans = list(zip(first.tolist(), (last + 1).tolist()))
                for a, b in spans:
                    kept += words[at:a]
                    at = b
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(), [{"start": a, "end": b} for a, b in spans]))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_small(texts, staged(ranges, "recurring"), "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, removed array<struct<start:long,end:long>>"
    )


def document_phrases(spark, sf_dir: str) -> DataFrame:
    """Every document without the passages that recur in the corpus, as counts and a digest."""
    return without_recurring_passages(table(spark, sf_dir, "documents"))
