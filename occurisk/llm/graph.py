"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from occurisk.session import saved


def components(edges: DataFrame, most_rounds: int = 100) -> DataFrame:
    """(node, component) for each node of `edges` (a long, b long); a
    component is named by its smallest node.

    Each round merges every node into the smallest of its neighbourhood and
    keeps the edges between what is left, so the graph shrinks quickly. Its
    aggregates combine before the shuffle, which spreads the work of hubs."""
    edges = saved(edges.select("a", "b").filter("a != b").distinct(), "graph-edges")
    names = saved(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")), "graph-names")
    for _ in range(most_rounds):
        if edges.isEmpty():
            return names
        both = edges.union(edges.select("b", "a"))
        least = saved(both.groupBy(F.col("a").alias("old")).agg(F.least(F.min("b"), F.col("old")).alias("new")), "graph-least")
        further = least.select(F.col("old").alias("new"), F.col("new").alias("last"))
        least = saved(least.join(further, "new").select("old", F.col("last").alias("new")), "graph-least")
        renamed = lambda df, column: df.join(least, F.col(column) == F.col("old"), "left").withColumn(
            column, F.coalesce("new", column)).drop("old", "new")
        edges = saved(renamed(renamed(edges, "a"), "b").filter("a != b").distinct(), "graph-edges")
        names = saved(renamed(names, "component"), "graph-names")
    raise RuntimeError(f"the graph still has edges after {most_rounds} rounds")
