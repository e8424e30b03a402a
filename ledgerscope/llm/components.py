"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.storage import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Links `a`, `b` to rows `node`, `root`: the root is the least node that a node reaches.

    Every step hangs each node's neighbours onto the least of them. The number of links never
    grows, and the depth of a component shrinks until all its nodes hang on the root. Nodes
    without a link to another node have no row.
    """
    edges = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = state
        edges = settled(small_star(large_star(edges)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node onto its least neighbour, or onto the node itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours onto the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
