"""Benchmark passages in documents, found by one Aho-Corasick automaton.

The patterns are windows of consecutive words of the benchmark items.  A text
is normalised once (ASCII lower case, single spaces between words) and read
once by the automaton; hits are word numbers, which map back to places in the
original text.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.tables import table
from tapcube.llm.words import spaced_words

WINDOW = 13
#: Characters of pattern text in one automaton; a larger benchmark is searched in several passes.
PATTERN_CHARS = 30_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_FOUND = "n_words long, n_hit long, n_items long, items_sha256 string, items array<string>, spans array<struct<start:long,end:long>>"


def normalised(text: str | None) -> str:
    """Words with a space on either side; one character stands for one byte of UTF-8."""
    spaced = spaced_words(text)
    return " " + spaced.decode("latin-1") if spaced else ""


def item_windows(items: list[tuple[str, str | None]], window: int = WINDOW) -> dict[str, set[str]]:
    """Every window of the items' words, with the ids of the items that hold it."""
    found = defaultdict(set)
    for item_id, text in items:
        words = normalised(text).split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found[" " + " ".join(words[i : i + window]) + " "].add(item_id)
    return found


def _automaton(windows: dict[str, set[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, ids in windows.items():
        automaton.add_word(pattern, (len(pattern), pattern.count(" ") - 1, tuple(ids)))
    automaton.make_automaton()
    return automaton


def _blocks(windows: dict[str, set[str]], chars: int) -> list[dict[str, set[str]]]:
    blocks, size = [{}], 0
    for pattern, ids in windows.items():
        if size + len(pattern) > chars and blocks[-1]:
            blocks.append({})
            size = 0
        blocks[-1][pattern] = ids
        size += len(pattern)
    return blocks


def _search(text: str, automaton: ahocorasick.Automaton, runs: list, ids: set[str]) -> None:
    """Adds the (first, last + 1) word numbers of each occurrence to ``runs``, and its items to ``ids``."""
    seen = word = 0
    for end, (length, words, items) in automaton.iter(text):
        # the closing space of the last word: spaces up to it, less the leading one
        word += text.count(" ", seen, end + 1)
        seen = end + 1
        runs.append((word - 1 - words, word - 1))
        ids.update(items)


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _original(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Code point offsets, in the text as given, of runs of word numbers."""
    places = np.array([m.span() for m in _WORD.finditer(text)])
    return [{"start": int(places[a, 0]), "end": int(places[b - 1, 1])} for a, b in runs]


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_per_hit: int = 20, pattern_chars: int = PATTERN_CHARS
) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the words that also stand in a benchmark item.

    A word is hit when it lies in an occurrence of ``window`` consecutive words
    of an item, or of the whole item if that is shorter.  A document is
    contaminated when it has a hit word for every ``words_per_hit`` of its words.  Null and empty
    texts have no words and items without words match nothing.  Repeated rows
    each get their own result.  ``benchmark`` (item_id, text) is a fixed test
    set: it is sent to every task, which searches it in blocks of
    ``pattern_chars``.

    Returns doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items
    (their ids) and spans (code point offsets of the hit passages).
    """
    items = [(str(r[0]), r[1]) for r in benchmark.select("item_id", "text").collect() if r[0] is not None]
    shared = docs.sparkSession.sparkContext.broadcast(_blocks(item_windows(items, window), pattern_chars))
    built: dict[int, ahocorasick.Automaton] = {}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            clean = [normalised(t) for t in texts]
            runs, ids = [[] for _ in texts], [set() for _ in texts]
            for number, block in enumerate(shared.value):
                if number not in built:
                    built.clear()
                    built[number] = _automaton(block)
                for text, own, found in zip(clean, runs, ids) if block else ():
                    _search(text, built[number], own, found)
            merged = [_merged(r) for r in runs]
            names = [sorted(x) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([max(0, t.count(" ") - 1) for t in clean], pa.int64()),
                    pa.array([sum(b - a for a, b in r) for r in merged], pa.int64()),
                    pa.array([len(x) for x in names], pa.int64()),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names]),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array([_original(t, r) if r else [] for t, r in zip(texts, merged)], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "items", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, f"doc_id {kind}, {_FOUND}")
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
        ((F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "items", "spans",
    )


def benchmark_contamination(spark, sf_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages."""
    return contaminated_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
