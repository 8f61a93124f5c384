"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Each partition sorts the 64-bit fingerprints of its texts, codes the gaps
between them and sends every slice of the fingerprint range to that slice's
owner.  An owner answers with one bit per fingerprint: seen elsewhere, or not.
Only texts whose bit is set are shuffled, grouped by their bytes, so
fingerprints that collide never merge different texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.tables import staged, table, text_or_empty

#: Fingerprints that one owner compares at a time, on average.
PER_OWNER = 1 << 18
#: Fingerprints that a partition holds before it sends them on.
PER_CHUNK = 1 << 20

_SLICE = "chunk string, owner long, n long, low_bits int, high binary, low binary, again binary"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Codes ascending unsigned 64-bit ``values`` as gaps: (bits of a remainder, unary quotients, remainders)."""
    gaps = np.diff(values, prepend=np.uint64(0))
    bits = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values)))))
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(bits, dtype=np.uint64)
    low = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return bits, np.packbits(unary).tobytes(), np.packbits(low).tobytes()


def golomb_decode(n: int, bits: int, high: bytes, low: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:n]
    quotients = np.diff(ends, prepend=-1) - 1
    places = np.arange(bits, dtype=np.uint64)
    unpacked = np.unpackbits(np.frombuffer(low, np.uint8), count=n * bits).reshape(n, bits)
    remainders = (unpacked.astype(np.uint64) << places).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(bits)) + remainders, dtype=np.uint64)


def _slices(fingerprints: np.ndarray, owners: int) -> pd.DataFrame:
    """One coded slice per owner; ``again`` marks fingerprints that repeat within the chunk."""
    values, counts = np.unique(fingerprints.view(np.uint64), return_counts=True)
    width = np.uint64((1 << 64) // owners)
    owner = np.minimum(values // width, np.uint64(owners - 1)).astype(np.int64)
    chunk, rows = uuid.uuid4().hex, []
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(values)]):
        coded = golomb_encode(values[a:b] - owner[a].astype(np.uint64) * width)
        rows.append((chunk, owner[a], b - a, *coded, np.packbits(counts[a:b] > 1).tobytes()))
    return pd.DataFrame(rows, columns=["chunk", "owner", "n", "low_bits", "high", "low", "again"])


def duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The distinct values of the long column ``fp`` that occur more than once."""
    rows = fingerprints.count()
    owners = 1 << max(4, (rows // PER_OWNER).bit_length())
    width = (1 << 64) // owners

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch["fp"].to_numpy(np.int64))
            n += len(batch)
            if n >= PER_CHUNK:
                yield _slices(np.concatenate(held), owners)
                held, n = [], 0
        if n:
            yield _slices(np.concatenate(held), owners)

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        decoded = [golomb_decode(*x) for x in zip(group["n"], group["low_bits"], group["high"], group["low"])]
        values, back, counts = np.unique(np.concatenate(decoded), return_inverse=True, return_counts=True)
        bits = np.split(counts[back] > 1, np.cumsum(group["n"].to_numpy())[:-1])
        return pd.DataFrame({"chunk": group["chunk"], "owner": group["owner"], "elsewhere": [np.packbits(b).tobytes() for b in bits]})

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                values = golomb_decode(row.n, row.low_bits, row.high, row.low) + np.uint64(int(row.owner) * width)
                bits = np.frombuffer(row.again, np.uint8) | np.frombuffer(row.elsewhere, np.uint8)
                yield pd.DataFrame({"fp": values[np.unpackbits(bits, count=row.n) > 0].view(np.int64)})

    slices = staged(fingerprints.select("fp").mapInPandas(send, _SLICE), "fingerprints")
    bitmaps = slices.groupBy("owner").applyInPandas(answer, "chunk string, owner long, elsewhere binary")
    return slices.join(bitmaps, ["chunk", "owner"]).mapInPandas(marked, "fp long").distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which copy of its text stays.

    Texts are equal when their bytes are; null counts as the empty text.  The
    largest doc_id of equal texts stays.  Rows that repeat a doc_id together
    with its text share one fate, and a group whose ids are all null keeps them.
    Other columns are ignored; an empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    suspects = docs.withColumn("fp", F.xxhash64("text")).join(
        duplicate_fingerprints(docs.select(F.xxhash64("text").alias("fp"))), "fp", "left_semi"
    )
    groups = (
        suspects.groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    hashed = docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark, sf_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(table(spark, sf_dir, "documents"))
