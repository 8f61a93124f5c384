"""Ranked word search by bit-sliced signatures, exact to the last rank.

The index keeps a Bloom signature of every text.  Signatures of many texts are
stored as slices: one bitmap over the texts for each signature bit.  The texts
that may hold a term are the common bits of its few slices; false hits happen,
missed ones don't.  A term is entered once for each of several numbers of
occurrences that it reaches, so the slices also bound how often it occurs.
Weighted sums of these bitmaps bound every text's score from above.

The texts with the highest bounds are scored exactly.  Whatever cannot reach the
scores found there is proven to rank lower; all the rest is scored exactly too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapcube.llm.tables import staged, table, text_or_empty, with_small
from tapcube.llm.words import mix, spaced_words, word_hashes

TOP = 50
#: Occurrences of a term in a text that have an entry of their own in the signature.
LEVELS = (1, 2, 3, 4, 6, 9, 14, 22, 40, 80)
#: Signature bits per entry, and how many of them an entry sets.
BITS, PICKS = 10, 4
#: Texts in one block of the index, and bits in its slices.
TEXTS, AREA = 2048, 1 << 23
#: Terms of the queries that are looked up in one pass over the index.
TERMS = 4096
#: Bytes of text that are hashed together.
CHUNK = 1 << 22


def _entries(hashes: np.ndarray, level: int) -> np.ndarray:
    return mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))


def _slices_of(entries: np.ndarray, width: int) -> np.ndarray:
    """The slices that hold each entry in a signature of ``width`` bits, one row per pick."""
    step = (entries >> np.uint64(32)) | np.uint64(1)
    return np.stack([((entries + np.uint64(i) * step) % np.uint64(width)).astype(np.int64) for i in range(PICKS)])


def _text_entries(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and all (text number, entry) pairs in order of the texts."""
    spaced = [spaced_words(t) for t in texts]
    counts = np.array([s.count(b" ") for s in spaced], np.int64)
    hashes, owner = word_hashes(b"".join(spaced)), np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))) if len(hashes) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(hashes)))
    found = [(owner[first[times >= level]], _entries(hashes[first[times >= level]], level)) for level in LEVELS]
    owner, entries = (np.concatenate(side) for side in zip(*found))
    order = np.argsort(owner, kind="stable")
    return counts, owner[order], entries[order]


class _Block:
    """Texts of similar length, waiting to be stored together."""

    def __init__(self, size: int):
        self.width = BITS << size
        self.limit = max(1, min(TEXTS, AREA // self.width))
        self.texts: list[tuple] = []

    def sliced(self) -> tuple:
        bits = np.zeros((self.width, len(self.texts)), np.uint8)
        for i, (*_, entries) in enumerate(self.texts):
            bits[_slices_of(entries, self.width).ravel(), i] = 1
        row = (self.width, [t[0] for t in self.texts], [t[1] for t in self.texts], [t[2] for t in self.texts], np.packbits(bits, axis=1).tobytes())
        self.texts = []
        return row


def signatures(texts: DataFrame) -> DataFrame:
    """The index over ``texts`` (key, doc_id, text): blocks of texts with as many signature bits as their words need.

    A text without words has no place in it.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    names = ["width", "keys", "doc_ids", "lengths", "slices"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, _Block] = {}
        id_type = None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            types = [pa.int32(), pa.list_(pa.int64()), pa.list_(id_type), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names)

        for batch in batches:
            id_type = batch.column(1).type
            keys, ids, all_texts = (c.to_pylist() for c in batch.columns)
            at = 0
            while at < len(keys):
                end, size = at, 0
                while end < len(keys) and (end == at or size + len(all_texts[end]) <= CHUNK):
                    size += len(all_texts[end])
                    end += 1
                counts, owner, entries = _text_entries(all_texts[at:end])
                borders = np.searchsorted(owner, np.arange(end - at + 1))
                for i in np.flatnonzero(counts):
                    own = entries[borders[i] : borders[i + 1]]
                    size_class = max(3, (len(own) - 1).bit_length())
                    block = blocks.setdefault(size_class, _Block(size_class))
                    block.texts.append((keys[at + i], ids[at + i], int(counts[i]), own))
                    if len(block.texts) == block.limit:
                        yield rows([block.sliced()])
                at = end
        for block in blocks.values():
            if block.texts:
                yield rows([block.sliced()])

    return texts.select("key", "doc_id", "text").mapInArrow(build, f"width int, keys array<long>, doc_ids array<{kind}>, lengths array<long>, slices binary")


class Queries:
    """Items to search for, each a set of terms, with the weights and text lengths that scores depend on."""

    def __init__(self, items: list[set[bytes]]):
        self.items = items
        self.terms = sorted(set().union(*items)) if items else []
        self.numbers = {t: i for i, t in enumerate(self.terms)}
        self.hashes = word_hashes(b"".join(t + b" " for t in self.terms))
        self.members = [np.array(sorted(self.numbers[t] for t in item), np.int64) for item in items]

    def weigh(self, texts: int, words: int, holders: dict[int, int]) -> None:
        """Takes the number of texts with words, of their words, and of the texts that hold each term."""
        self.texts, self.words = texts, words
        self.weights = [math.floor(1000 * math.log((2 * texts + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(self.terms))]

    def norm(self, length):
        return 50 + (50 * length * self.texts) // self.words

    def score(self, words: Counter, length: int, item: int) -> int:
        norm = self.norm(length)
        return sum(self.weights[self.numbers[t]] * (1_000_000_000 * n // (1000 * n + 20 * norm)) for t in self.items[item] if (n := words[t]))

    def bounds(self, width: int, lengths: np.ndarray, slices: bytes) -> np.ndarray:
        """Upper bounds of the scores: one row per item, one column per text of the block."""
        texts = len(lengths)
        bitmaps = np.frombuffer(slices, np.uint8).reshape(width, -1)
        norm, weights = self.norm(lengths), np.array(self.weights, np.float64)
        out, before = np.zeros((len(self.items), texts), np.int64), np.zeros(texts, np.int64)
        held, alive = None, np.arange(len(self.terms))
        for level, following in zip(LEVELS, (*LEVELS[1:], None)):
            picks = _slices_of(_entries(self.hashes[alive], level), width)
            common = bitmaps[picks[0]]
            for pick in picks[1:]:
                common &= bitmaps[pick]
            if held is not None:
                common &= held
            some = common.any(axis=1)
            alive, held = alive[some], common[some]
            if not len(alive):
                break
            # a text that reaches this level but not the next holds the term at most this often
            most = np.minimum(lengths, following - 1) if following else lengths
            gain = 1_000_000_000 * most // (1000 * most + 20 * norm)
            present = np.zeros((len(self.terms), texts))
            present[alive] = np.unpackbits(held, axis=1, count=texts) * weights[alive, None]
            sums = np.stack([present[own].sum(axis=0) for own in self.members])
            out += sums.astype(np.int64) * (gain - before)
            before = gain
        return out


def _statistics(texts: DataFrame, queries) -> tuple[int, int, dict[int, int]]:
    """Texts with words, their words, and texts that hold each query term, over all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found = queries.value.numbers, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = spaced_words(text).split()
                found[-1] += bool(words)
                found[-2] += len(words)
                found.update(numbers[t] for t in numbers.keys() & set(words))
        yield pa.RecordBatch.from_arrays([pa.array(list(found.keys()), pa.int64()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    counts = dict(texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return counts.pop(-1, 0), counts.pop(-2, 0), counts


def _highest_bounds(index: DataFrame, queries, kind: str, n: int) -> DataFrame:
    """The ``n`` texts with the highest bounds of each item, from each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.value.items]
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("doc_ids").type.value_type
            for row in batch.to_pylist():
                bounds = queries.value.bounds(row["width"], np.array(row["lengths"]), row["slices"])
                for item, own in enumerate(bounds):
                    floor = best[item][-1][0] if len(best[item]) == n else 0
                    places = np.flatnonzero(own > floor)
                    if len(places) > n:
                        places = places[np.argpartition(-own[places], n - 1)[:n]]
                    if len(places):
                        best[item] += [(int(own[i]), row["keys"][i], row["doc_ids"][i]) for i in places]
                        best[item].sort(key=lambda x: -x[0])
                        del best[item][n:]
        if id_type is not None:
            yield _hits([(item, *hit) for item, own in enumerate(best) for hit in own], id_type)

    return index.mapInArrow(search, f"item int, bound long, key long, doc_id {kind}")


def _hits(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), id_type]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["item", "bound", "key", "doc_id"])


def _not_excluded(index: DataFrame, queries, kind: str, floors: dict[int, int]) -> DataFrame:
    """All texts whose bound reaches the item's floor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.array([max(1, floors.get(i, 1)) for i in range(len(queries.value.items))])
        for batch in batches:
            for row in batch.to_pylist():
                bounds = queries.value.bounds(row["width"], np.array(row["lengths"]), row["slices"])
                found = [(i, int(bounds[i, t]), row["keys"][t], row["doc_ids"][t]) for i, t in np.argwhere(bounds >= least[:, None])]
                if found:
                    yield _hits(found, batch.schema.field("doc_ids").type.value_type)

    return index.mapInArrow(search, f"item int, bound long, key long, doc_id {kind}")


def _scored(texts: DataFrame, wanted: DataFrame, queries, kind: str) -> DataFrame:
    """Exact scores above 0 of the (item, key) pairs in ``wanted``."""
    items = staged(wanted.groupBy("key").agg(F.collect_set("item").alias("items")), "candidates")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out, known = batch.column(0), [], queries.value
            for i, (text, own) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                words = spaced_words(text).split()
                counted = Counter(words)
                out += [(i, item, s) for item in own if (s := known.score(counted, len(words), item)) > 0]
            columns = [pa.array([r[c] for r in out], t) for c, t in ((0, pa.int32()), (1, pa.int32()), (2, pa.int64()))]
            yield pa.RecordBatch.from_arrays([rows.take(columns[0]), *columns[1:]], ["doc_id", "item", "score"])

    return with_small(texts, items, "key", "inner").select("doc_id", "text", "items").mapInArrow(score, f"doc_id {kind}, item int, score long")


def _best(scored: DataFrame, by: str, n: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _query_blocks(items: DataFrame, terms: int) -> Iterator[list[tuple]]:
    """(item_id, terms) of the items, in blocks of about ``terms`` terms."""
    grouped = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list(F.col("text").cast("string"))).alias("text"))
    block, held = [], 0
    for item_id, text in grouped.toLocalIterator():
        own = set(spaced_words(text).split())
        if block and held + len(own) > terms:
            yield block
            block, held = [], 0
        if own:
            block.append((item_id, own))
            held += len(own)
    if block:
        yield block


def ranked_texts(docs: DataFrame, items: DataFrame, top: int = TOP, terms: int = TERMS) -> DataFrame:
    """The ``top`` rows of ``docs`` (doc_id, text) that score highest for each of ``items`` (item_id, text).

    Terms are words in lower case (A-Z only).  With N texts that have words, L
    words in them, and df texts that hold a term, the term weighs
    floor(1000 ln((2N+2)/(2df+1))).  A text of n words, tf of them the term, adds
    weight * (10^9 tf div (1000 tf + 20 m)), where m = 50 + (50 n N div L).
    Equal scores rank by ascending doc_id, nulls first.

    Null and empty texts match nothing, repeated rows rank one after the other,
    rows of one item_id form one item, and an item without matches has no rows.
    Items are searched in blocks of about ``terms`` terms, each in full.

    Returns item_id, rank (from 1), doc_id and score.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    out, index = spark.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {kind}, score long"), None
    for block in _query_blocks(items, terms):
        queries = Queries([own for _, own in block])
        found = _statistics(texts, spark.sparkContext.broadcast(queries))
        if not found[0]:
            break
        queries.weigh(*found)
        shared = spark.sparkContext.broadcast(queries)
        index = index or staged(signatures(texts), "signatures")
        first = _best(_highest_bounds(index, shared, kind, 2 * top), "bound", 2 * top)
        last = _best(_scored(texts, first, shared, kind), "score", top).where(F.col("rank") == top)
        last = staged(last.select("item", F.col("score").alias("floor"), F.col("doc_id").alias("last_id")), "floors")
        floors = {r.item: r.floor for r in last.collect()}
        left = _not_excluded(index, shared, kind, floors).join(F.broadcast(last), "item", "left")
        # at the floor itself, only a lower doc_id can still rank
        left = left.where(F.col("floor").isNull() | (F.col("bound") > F.col("floor")) | F.col("doc_id").isNull() | (F.col("doc_id") <= F.col("last_id")))
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {item_kind}")
        ranked = staged(_best(_scored(texts, left, shared, kind), "score", top), "ranks")
        out = out.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_neighbours(spark, sf_dir: str) -> DataFrame:
    """For every benchmark item, the documents that share the most telling words with it."""
    return ranked_texts(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
