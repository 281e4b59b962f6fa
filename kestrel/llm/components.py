"""Connected components of a graph that is never held in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import settled


def _lowest(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with the smallest of ``a`` and its neighbours. The
    minimum is combined before the shuffle, so a hub costs no more than others."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links(a, b)``; the root is the
    smallest node of its component and is listed with itself.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Each
    round roughly squares how far a label travels, so rounds grow with the
    logarithm of the longest path. Links with a null end count for nothing.
    """
    links = settled(links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(large)
        links = settled(
            small.select("b", "low").unionByName(small.select(F.col("a").alias("b"), "low"))
            .filter(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
