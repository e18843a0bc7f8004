"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrends.llm.stored import stored


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        edges.join(least, "high")
        .where(F.col("low") > F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    A smallest node points at nothing and has no row.  Links to itself or to null
    are ignored.  Each round is one job over the links; their number only shrinks,
    and long chains halve each round.
    """
    edges = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        edges = stored(_among_smaller(_towards_smallest(edges)), "links")
