"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before
it kept, and returns whole rows of ``docs``; the last one adds ``token_ids``.
Rows without a doc_id cannot be told apart and are never dropped as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcube.llm.bpe import encoded
from tapcube.llm.contamination import contaminated_documents
from tapcube.llm.exact_dedup import exact_duplicates
from tapcube.llm.language import UNDETERMINED, identified, learn_from_documents
from tapcube.llm.near_dedup import near_duplicates
from tapcube.llm.tables import staged, table, with_small


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``dropped``."""
    return with_small(docs, staged(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language can be told: those with letters. Without labelled documents, keeps all."""
    model = learn_from_documents(docs)
    if not model.families:
        return docs
    rows = docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"))
    return identified(rows, model).where(F.col("lang_pred") != UNDETERMINED).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return _without(docs, exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return _without(docs, contaminated_documents(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return encoded(docs)


STAGES = [
    ("languages", identify_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each writes its result before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
