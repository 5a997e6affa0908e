"""Graph algorithms that handle paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to the shared scratch folder, so query plans stay small and losing
an executor only recomputes part of one iteration. Loops run to convergence, with no iteration cap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.sources.scratch import IterationCheckpoint


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each ``(node, parent)`` edge of a forest.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor.
    """
    checkpoint = IterationCheckpoint("ancestors")
    ancestors = checkpoint.store(
        edges.selectExpr("node", "parent AS root", "1 AS depth", "true AS moving")
    )
    while not ancestors.filter("moving").isEmpty():
        next_hops = ancestors.selectExpr(
            "node AS root", "struct(root, depth, moving) AS onward"
        )
        advanced = lookup_join(
            ancestors.filter("moving"), next_hops, "root", spread_by="node", how="left"
        )
        advanced = advanced.selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.moving, false) AS moving",
        )
        ancestors = checkpoint.store(
            advanced.unionByName(ancestors.filter("NOT moving"))
        )
    return ancestors.drop("moving")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` of undirected edges ``(a, b)`` with its ``component``.

    A component is identified by its minimum node. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither increases the
    edge count, and at convergence every node is directly connected to its component's minimum.
    """
    oriented_edges = edges.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).filter("high > low")
    checkpoint = IterationCheckpoint("links")
    oriented_edges = checkpoint.store(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint.store(_large_star(oriented_edges))
        oriented_edges = checkpoint.store(_small_star(oriented_edges))
    members = oriented_edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    )
    return members.distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", spread_by="high", how="left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges), "high", spread_by="low")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
