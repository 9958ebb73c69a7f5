"""Connected components of an edge list, using hooking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.sources.scratch import Workspace


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints, "moved")


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its ``component``, the smallest node reachable from it.

    Component roots are omitted. Each iteration hooks every node to its smallest neighbour, halves the tree depth,
    and moves the remaining edges towards the roots. The edge count never grows, and high-degree nodes only pass
    through partial aggregations and joins that adaptive query execution (AQE) can split.
    """
    edges = _orient_edges(input_edges.withColumn("moved", F.lit(True)))
    while True:
        # Materialize first: Spark only splits a skewed join if neither side comes directly from an aggregation.
        parents = workspace.materialize(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        is_tree_edge = F.col("other") == F.col("parent")
        next_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("other", "beyond"), "other", "left")
            .select(
                F.when(is_tree_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("a"),
                F.coalesce("beyond", "other").alias("b"),
                (~is_tree_edge | F.col("beyond").isNotNull()).alias("moved"),
            )
        )
        edges = workspace.materialize(_orient_edges(next_edges))
        if edges.where("moved").count() == 0:
            return edges.select("node", F.col("other").alias("component")).distinct()
