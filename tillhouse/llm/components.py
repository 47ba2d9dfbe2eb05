"""Connected components using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize
from tillhouse.operators.lookup import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` must have two columns of the same sortable type. Direction, duplicates, self-loops and
    edges with a null endpoint are ignored, so a node with no other edges is omitted.

    Each iteration hooks every node to its smallest neighbour, shortcuts those links by one level
    and moves all other edges to the parent nodes (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components"). The edge count never grows, and the number of iterations
    is logarithmic in the longest path. Joins on high-degree nodes are salted, and every iteration
    is checkpointed to the shared directory.
    """
    edges = _canonicalize_edges(edges.toDF("high", "low").dropna())
    while True:
        nodes, converged = _parents(edges)
        if converged:
            return nodes.select("node", F.col("parent").alias("component"))
        for side, other_side in (("high", "low"), ("low", "high")):
            parents = nodes.select(
                F.col("node").alias(side), F.col("parent").alias(f"over_{side}")
            )
            degrees = nodes.select(
                F.col("node").alias(side), F.col(f"as_{side}").alias("count")
            )
            edges = salted_join(edges, parents, [side], other_side, degrees)
        is_parent_edge = F.col("low") == F.col("over_high")
        new_high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("over_high"))
        edges = _canonicalize_edges(
            edges.select(new_high.alias("high"), F.col("over_low").alias("low"))
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    endpoints = F.greatest("high", "low").alias("high"), F.least("high", "low").alias(
        "low"
    )
    return materialize(edges.filter("high != low").select(*endpoints).distinct())


def _parents(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's parent and degrees, and whether every component is a star graph.

    The parent is the smallest of the node and its neighbours.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"),
        F.count_if(F.col("node") != F.col("low")).alias("as_high"),
        F.count_if(F.col("node") == F.col("low")).alias("as_low"),
    )
    is_root = F.expr("as_high = 0")
    is_leaf = F.expr("as_high = 1 AND as_low = 0")
    observation = Observation()
    nodes = materialize(
        nodes.observe(observation, F.count_if(~is_root & ~is_leaf).alias("open"))
    )
    return nodes, not observation.get.get("open")
