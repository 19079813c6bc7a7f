"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.llm.storage import written


def _hang_on_roots(edges: DataFrame) -> bool:
    """Whether each node hangs on one other node, which itself hangs on none."""
    nodes = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    seen = nodes.groupBy("node").agg(F.sum("hangs").alias("up"), F.min("hangs").alias("least"))
    return seen.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that a link (a, b) touches.

    A component's id is its smallest node.  Links are re-hung on ever smaller
    neighbours until each node hangs on its component's smallest node
    (alternating large-star and small-star steps).  Each step is a grouped
    minimum and a join back, so a node with very many links is combined before
    the shuffle.  Null ends and self-links count for nothing; an empty link
    table gives an empty result.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _hang_on_roots(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        large = written(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()
