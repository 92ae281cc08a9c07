"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datamill.llm.storage import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    linked = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other link; then nothing is left to do."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("down"))
            .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("down"))))
    links = ends.groupBy("node").agg(F.max("down").alias("down"), F.count("*").alias("n"))
    return links.where("down = 1 and n > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a link.

    ``edges`` has the long columns ``a`` and ``b``, in any order and direction; loops are ignored.
    Returns ``node`` and ``component`` for every node but each component's smallest. Each step
    aggregates before it shuffles, keeps at most one link per node and is written to the shared
    checkpoint folder; the number of steps grows with the logarithm of the longest path.
    """
    edges = edges.where("a <> b").select("a", "b").distinct()
    while True:
        edges = written(_small_star(_large_star(edges)), "components")
        if _only_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components``, as :func:`connected_components` returns them, after adding ``links``."""
    if links.isEmpty():
        return components
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.unionByName(links))
