"""Connected components of a link table, as rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordshift.session import cut_lineage


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of each node to the smallest node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (
        both.where("b > a").join(lowest, "a")
        .select(F.col("low").alias("a"), "b").where("a < b").distinct()
    )


def _to_stars(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("b").agg(F.min("a").alias("low"))
    others = edges.join(lowest, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return others.union(lowest.select(F.col("low").alias("a"), "b")).where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two integer columns ``a`` and ``b`` in either order; loops and
    repeated links are ignored. Returns ``node`` and ``component``, the smallest
    node reachable; nodes without a link to another node are absent.

    Two alternating steps turn every component into a star around its smallest
    node in a number of rounds that grows with the logarithm of its size. Each
    round is stored in the checkpoint folder, so a lost executor costs one round
    at most, and no task ever holds a whole component.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    mark = None
    while True:
        edges = cut_lineage(_to_stars(_towards_minimum(edges)))
        # The link set is a fixed point once its size and hash sum no longer change.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
