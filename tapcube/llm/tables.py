"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcube.plans.locations import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later stages read the files, so a lost executor never repeats the work
    that made them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes of compressed files of a table that may be sent to every executor.
SMALL = 16 << 20


def with_small(large: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    """Joins on ``key``; broadcasts ``other``, a staged table or groups of its rows, only if its files show that it is small."""
    size = int(other._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return large.join(F.broadcast(other) if size <= SMALL else other, key, how)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def crc_bucket(id_column: str, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``: a stable split into folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % buckets
