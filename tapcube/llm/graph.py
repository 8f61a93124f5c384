"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.tables import staged, with_small


def _ordered(a, b) -> list:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hangs the larger neighbours of each node on its least neighbour, or on itself if it is less: one link for each of ``links``."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return with_small(links.select(F.col("b").alias("a"), F.col("a").alias("larger")), least, "a", "inner").select(*_ordered("larger", "m"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return with_small(links, least, "a", "inner").select(*_ordered("b", "m")).unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node of each node's component, from links (a, b): columns node, component.

    Nodes without a link to another node do not appear.  Each step is written
    to shared storage; the number of steps grows with the logarithm of the
    longest chain of links.
    """
    links = staged(links.where("a != b").select(*_ordered("a", "b")), "links")
    state = None
    while True:
        links = staged(_hang_smaller(staged(_hang_larger(links), "links")), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
