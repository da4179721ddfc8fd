"""Connected components of graphs that don't fit into one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm import tables


def components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b) the smallest node that it reaches: (node, root).

    Each round merges every node into its smallest neighbour and goes on with
    the merged graph, which shrinks by a constant share as long as the numbers
    of nodes have nothing to do with their place in the graph.
    """
    left = tables.kept(edges.where("a != b").select("a", "b").distinct(), "edges")
    rounds = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        merged = tables.kept(
            both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "merged"
        )
        rounds.append(merged)
        to = lambda name: merged.select(F.col("node").alias(name), F.col("root").alias(f"new_{name}"))
        left = tables.kept(
            left.join(to("a"), "a").join(to("b"), "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .where("a != b").distinct(),
            "edges",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    found = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = earlier.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
