"""Near duplicates by order MinHash, verified by banded alignment.

A sketch samples, several times over, the few shingles of a text with the least
hashes (repeated shingles are told apart by their occurrence number) and keeps
them in text order, so it answers to edit similarity, not to word counts alone.
Texts that share a sketch value are compared by aligning their shingles within
the band that the similarity threshold leaves open.

A line that stands in very many texts makes unlike texts share a value.  Texts
of buckets that such lines crowd are dealt anew, by their rarest shingles: so
many of them that any two texts similar enough share at least one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapcube.llm.graph import components
from tapcube.llm.tables import staged, table, with_small
from tapcube.llm.words import mix, shingle_hashes, spaced_words, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Sketch values per text, and shingles in each: texts of similarity 0.8 share one with probability over 0.9999.
SAMPLES = 20
ORDERED = 4
#: Members above which a bucket of unlike texts is split by rare shingles.
CROWD = 24
#: Counters of the table that tells common shingles from rare ones, as a power of two; shingles share them by hash.
COUNTER_BITS = 18
#: Rows in which a task hands on its counters.
COUNTER_BLOCKS = 64
#: Texts that a task turns into Python objects at a time.
SLICE = 256
#: Growth per turn of the number of members of a bucket that the others are compared with.
LEADERS = 8


def sketch(shingles: np.ndarray, samples: int = SAMPLES, ordered: int = ORDERED) -> np.ndarray:
    """``samples`` sketch values of a text, given the hashes of its shingles in order."""
    order = np.argsort(shingles, kind="stable")
    new = np.concatenate([[True], np.diff(shingles[order]) != 0])
    places = np.arange(len(order))
    occurrence = np.zeros(len(order), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    labelled = mix(shingles + occurrence)
    least = np.empty((samples, min(ordered, len(shingles))), np.int64)
    for i in range(samples):
        ranked = (labelled ^ (labelled >> np.uint64(29)) ^ np.uint64(i * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * np.uint64(2 * i * 0x9E3779B97F4A7 + 0x94D049BB133111EB)
        least[i] = np.argpartition(ranked, ordered)[:ordered] if len(ranked) > ordered else places
    value = np.arange(samples, dtype=np.uint64)
    for column in shingles[np.sort(least, axis=1)].T:
        value = mix(value * np.uint64(31) + column)
    return value


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Shingles that align in order, as a share of all shingles of both texts.

    Exact from ``threshold`` up; below it, a lower bound.  The band is the
    widest shift between the texts that the threshold allows.
    """
    needed = int(np.ceil(threshold / (1 + threshold) * (len(a) + len(b)) - 1e-9))
    if needed > min(len(a), len(b)):
        return 0.0
    if len(a) == len(b) and np.array_equal(a, b):
        return 1.0
    shared = np.isin(a, b)
    if shared.sum() < needed:
        return 0.0
    before, after = len(a) - needed, len(b) - needed  # most shingles of either text that stay unaligned
    places: dict[int, list[int]] = {}
    for at, shingle in enumerate(b.tolist()):
        places.setdefault(shingle, []).append(at)
    # One bit per column of the alignment table in the band; a cleared bit means that its score rises there.
    low, width, aligned = -before, before + after + 1, 0
    row = (1 << width) - 1
    top = 1 << (width - 1)
    for shingle in a.tolist():
        matches = 0
        for at in places.get(shingle, ()):
            if 0 <= at - low < width:
                matches |= 1 << (at - low)
        if matches:
            matches &= row
            row = ((row + matches) | (row - matches)) & (2 * top - 1)
        aligned += not row & 1
        row = row >> 1 | top
        low += 1
    aligned += width - row.bit_count()
    return aligned / (len(a) + len(b) - aligned)


def set_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Distinct shingles in both texts, as a share of those in either."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """For each row its id, a digest of its words, and its sketch values."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                digests, values = [], []
                part = batch.slice(begin, SLICE)
                for text in part.column(1).to_pylist():
                    spaced = spaced_words(text)
                    digests.append(hashlib.md5(spaced or b"\0" + (text or "").encode()).digest())
                    values.append(sketch(shingle_hashes(word_hashes(spaced), shingle)).view(np.int64) if spaced else ())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(digests, pa.binary()), pa.array(values, pa.list_(pa.int64()))], ["id", "digest", "sketch"]
                )

    return docs.mapInArrow(rows, "id long, digest binary, sketch array<long>")


def _packed_words(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The word hashes of the texts with those ids (distinct ones), four bytes each, written once."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                part = batch.slice(begin, SLICE)
                packed = [word_hashes(spaced_words(t)).astype("<u4").tobytes() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["id", "words"])

    return staged(with_small(docs, staged(ids, "named"), "id", "left_semi").mapInArrow(hashed, "id long, words binary"), "words")


def _shingles(packed: pa.BinaryScalar, shingle: int) -> np.ndarray:
    return shingle_hashes(np.frombuffer(packed.as_buffer(), "<u4").astype(np.uint64), shingle)


def _verified(pairs: DataFrame, words: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Those pairs (a, b) of ids whose texts, given by their packed ``words``, are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                a, b = _shingles(x, shingle), _shingles(y, shingle)
                keep.append(set_similarity(a, b) >= similarity and aligned_similarity(a, b, similarity) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x, y = (with_small(words.toDF(end, name), pairs.select(end), end, "left_semi") for end, name in (("a", "x"), ("b", "y")))
    both = pairs.join(y, "b").join(x, "a")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def rarest(shingles: np.ndarray, commonness: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """The rarest distinct shingles of a text, one more than a text of that similarity can lack.

    Two texts whose distinct shingles are that similar have one of these in
    common, whatever order ``commonness`` (by leading bits of the hash) gives.
    """
    distinct = np.unique(shingles)
    shared = int(np.ceil(similarity * len(distinct) - 1e-9))
    order = np.argsort(commonness[_counters(distinct)], kind="stable")
    return distinct[order[: len(distinct) - shared + 1]]


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _by_rare_shingles(words: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Buckets (id, bucket, size, rest) of the texts that share one of their rarest shingles, counted over all of ``words``.

    ``size`` is the number of the text's distinct shingles, and ``rest`` how many of them are no rarer than the bucket's.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for packed in batch.column("words"):
                np.add.at(counts, _counters(np.unique(_shingles(packed, shingle))), 1)
        blocks = [(i, block.tobytes()) for i, block in enumerate(counts.reshape(COUNTER_BLOCKS, -1)) if block.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in blocks], pa.int32()), pa.array([b for _, b in blocks], pa.binary())], ["block", "counts"])

    def added(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in part["counts"])
        return pa.table({"block": part["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    commonness = np.zeros((COUNTER_BLOCKS, (1 << COUNTER_BITS) // COUNTER_BLOCKS), np.uint8)
    for block, counts in words.mapInArrow(counted, schema).groupBy("block").applyInArrow(added, schema).collect():
        commonness[block] = 4 * np.log2(1 + np.frombuffer(counts, np.int64))
    commonness = commonness.ravel()

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                part = batch.slice(begin, SLICE)
                distinct = [np.unique(_shingles(packed, shingle)) for packed in part.column("words")]
                rare = [rarest(d, commonness, similarity).view(np.int64) for d in distinct]
                ids, sizes = (np.repeat(v, [len(r) for r in rare]) for v in (part.column("id").to_numpy(), [len(d) for d in distinct]))
                rest = sizes - np.concatenate([np.arange(len(r)) for r in rare])
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids, np.concatenate(rare), sizes, rest)], ["id", "bucket", "size", "rest"])

    return words.mapInArrow(dealt, "id long, bucket long, size long, rest long")


#: Columns of a text in a bucket; the last two are NULL in buckets of sketch values.
MEMBER = ["id", "bucket", "class", "size", "rest"]


def _can_be_similar(similarity: float) -> Column:
    """False for a text and a leader that share too little if the bucket's shingle is the rarest one in both.

    If it is not, they also meet in the bucket of the rarest one.
    """
    most = F.least("rest", "leader_rest")
    return F.col("size").isNull() | (most * (1 + similarity) >= similarity * (F.col("size") + F.col("leader_size")) - 1e-6)


def _unlike(members: DataFrame) -> DataFrame:
    """``members`` of buckets that hold several classes, with ``small`` true for buckets of up to ``CROWD`` members."""
    several = members.groupBy("bucket").agg(F.min("class").alias("x"), F.max("class").alias("y"), (F.count(F.lit(1)) <= CROWD).alias("small"))
    return staged(members.select(MEMBER).join(several.where("x != y").select("bucket", "small"), "bucket"), "buckets")


def _leaders(members: DataFrame, turn: int) -> DataFrame:
    """All members of small buckets, and a few of each other one, more with each turn, spread over its classes."""
    class_part = F.pmod(F.xxhash64("class", F.lit(turn)), F.lit(LEADERS if turn else 1))
    parts = [
        F.when(F.col("small"), F.col("id")).otherwise(class_part).alias("class_part"),
        F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(LEADERS ** max(turn - 1, 0))).alias("id_part"),
    ]
    first = F.min(F.struct(F.xxhash64("id").alias("rank"), "id", "class", "size", "rest")).alias("first")
    return members.groupBy("bucket", *parts).agg(first).select(
        "bucket", F.col("first.id").alias("leader"), F.col("first.class").alias("leader_class"),
        F.col("first.size").alias("leader_size"), F.col("first.rest").alias("leader_rest"),
    )


def _linked_classes(buckets: DataFrame, docs: DataFrame, shingle: int, similarity: float) -> DataFrame | None:
    """Classes (node, component) of the texts that are linked within ``buckets`` (id, bucket); None without links.

    In each turn all members of a bucket are compared with its leaders of other
    classes. The leaders then leave the bucket, and so do buckets with a single
    class left, until none remains: no pair of different classes is missed, and
    the members of one class are not compared with each other.

    After the first turn, most copies of one text are one class.  A bucket in which more
    than ``CROWD`` members of several classes remain is then one of unlike texts;
    its members are dealt to new buckets by their rarest shingles, which keeps
    every pair that is similar enough together.  From then on, buckets of up to
    ``CROWD`` members are compared in full in one turn.
    """
    members = staged(buckets.select("*", F.col("id").alias("class"), *(F.lit(None).cast("long").alias(c) for c in MEMBER[3:]), F.lit(False).alias("small")), "buckets")
    words = _packed_words(docs, members.select("id").distinct())
    classes = compared = None
    turn = 0
    while not members.isEmpty():
        leaders = staged(_leaders(members, turn), "leaders")
        pairs = members.join(leaders, "bucket").where((F.col("class") != F.col("leader_class")) & _can_be_similar(similarity))
        pairs = pairs.select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = staged(pairs, "pairs")
        compared = pairs if compared is None else compared.unionByName(pairs)
        links = pairs if pairs.isEmpty() else staged(_verified(pairs, words, shingle, similarity), "verified")
        members = members.join(leaders.select("bucket", F.col("leader").alias("id")), ["bucket", "id"], "left_anti")
        if not links.isEmpty():
            known = links if classes is None else links.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b")))
            classes = staged(components(known), "classes")
            members = members.join(classes, members["id"] == classes["node"], "left").select(
                "id", "bucket", F.coalesce("component", "class").alias("class"), "size", "rest", "small"
            )
        members = _unlike(members)
        if turn == 0:
            crowded = staged(members.where("not small").select("id", "class").distinct(), "crowded")
            if not crowded.isEmpty():
                rare = _by_rare_shingles(with_small(words, crowded.select("id"), "id", "left_semi"), shingle, similarity)
                members = _unlike(members.where("small").select(MEMBER).unionByName(rare.join(crowded, "id").select(MEMBER)))
        turn += 1
    return classes


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the class of near duplicates it belongs to.

    Two texts are linked when at least ``similarity`` of their ``shingle``-word
    runs align in order, and as large a share of the distinct ones is in both, so
    that one line repeated many times does not link texts by itself; classes follow chains of links.  Words are ASCII
    letters and digits in lower case and all other non-ASCII characters, so
    texts that differ only in punctuation are equal.  Texts without words are
    linked only to exact copies; null is the empty text.  Texts that share a
    sketch value are compared unless other links already put them in one class.  A row without an
    id belongs to the class of its exact copies, if any, and else to none; repeated
    rows share a class; other columns are ignored.

    Returns doc_id, class_id (the least doc_id of the class), class_size and
    kept (true for the one document of a class that stays).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sketches = staged(_sketches(texts, shingle), "sketches")
    # texts with the same words count once from here on
    distinct = sketches.where("id is not null").groupBy("digest").agg(F.min(F.struct("id", "sketch")).alias("first")).select("first.*")
    buckets = distinct.select("id", F.explode("sketch").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    classes = _linked_classes(buckets.join(crowded, "bucket", "left_semi"), texts, shingle, similarity)
    copies = sketches.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    placed = sketches.select("id", "digest").join(copies, "digest", "left").select("id", F.coalesce("first", "id").alias("first"))
    if classes is not None:
        placed = placed.join(classes, placed["first"] == classes["node"], "left").select("id", F.coalesce("component", "first").alias("first"))
    placed = staged(placed, "placed")
    sizes = placed.groupBy("first").agg(F.count(F.lit(1)).alias("class_size")).where("class_size > 1")
    return placed.join(sizes, "first", "left").select(
        F.col("id").alias("doc_id"), F.col("first").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.col("id").eqNullSafe(F.col("first")).alias("kept"),
    )


def document_classes(spark, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(table(spark, sf_dir, "documents"))
