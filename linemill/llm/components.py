"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.storage import stored


def _hang(pairs: DataFrame, above: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them or itself: the greater neighbours if
    ``above``, else the smaller ones and the node."""
    if above:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = pairs  # b < a
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    near = both.join(least.withColumn("least", F.least("a", "least")), "a")
    if above:
        out = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            near.select("a", F.col("least").alias("b"))
        )
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For ``links`` (a, b), the smallest node reachable from each node: (node, component), without
    nodes that are the smallest themselves.

    Each round hangs greater neighbours, then smaller ones, below the smallest in reach, until
    no node hangs below another that does. Rounds grow with the logarithm of the number of nodes.
    The driver sees only counts; a node with very many links is pre-aggregated, and its join can be split.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "links")
    while True:
        n, nodes = edges.agg(F.count("*"), F.count_distinct("a")).first()
        tops = edges.select(F.col("b").alias("a")).join(edges, "a", "left_semi")
        if n == nodes and tops.isEmpty():  # every node hangs directly below the smallest in reach
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = stored(_hang(_hang(edges, above=True), above=False), "links")
