"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains shrink geometrically, and the number of edges never grows. Each node's minimum neighbour is
aggregated and joined back, so no task has to hold all neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from tiffin.operators.joins import lookup
from tiffin.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same type. Root nodes have no row in the result.
    """
    non_loop_edges = edges.toDF("a", "b").where("a != b")
    directed_edges = non_loop_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    parent_edges = materialize(directed_edges.distinct())
    while not _has_converged(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        parent_edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    joined_df = lookup(parent_edges, min_neighbours, "root", "left")
    return joined_df.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = parent_edges.groupBy("node").agg(F.min("root").alias("least"))
    joined_df = lookup(parent_edges, min_neighbours, "node")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(parent_edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = parent_edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, points)"
    )
    degrees = endpoints.groupBy("end").agg(
        bool_or("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where("points AND edges > 1").isEmpty()
