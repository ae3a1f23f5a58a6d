"""Connected components and shortest paths on edge lists with ``source`` and ``target`` columns.

Both algorithms run to convergence, in a number of iterations logarithmic in the longest path.
Every iteration is checkpointed, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_join
from tillhouse.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (smallest node).

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows and adjacency lists are never collected, so a
    high-degree node costs no more than its edges, which are distributed across all tasks.
    """
    checkpointer = IterationCheckpointer()
    parent_edges = checkpointer.store(
        edges.filter("source != target")
        .selectExpr(
            "greatest(source, target) AS child", "least(source, target) AS parent"
        )
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        # Large-star preserves each child's edge count, so the counts can be computed beforehand.
        edge_counts = parent_edges.groupBy("child").count()
        parent_edges = checkpointer.store(
            _small_star(_large_star(parent_edges), edge_counts).distinct()
        )
    return parent_edges.toDF("node", "component")


def _with_min_parent(
    edges: DataFrame, node_col: str, edge_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``lowest``, the minimum parent of each edge's ``node_col``, or null if it has none."""
    min_parents = edges.groupBy(F.col("child").alias(node_col)).agg(
        F.min(edges.parent).alias("lowest")
    )
    edge_hash = F.xxhash64("child", "parent")
    return salted_join(
        edges, min_parents, [node_col], "left", spread_by=edge_hash, sizes=edge_counts
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    joined = _with_min_parent(edges, "parent")
    return joined.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame, edge_counts: DataFrame) -> DataFrame:
    """Attach each child and its other parents to the child's minimum parent."""
    joined = _with_min_parent(edges, "child", edge_counts)
    return joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, has_parent)"
    )
    has_extra_edges = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def compute_shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest directed distance (at least 1) per reachable ``source`` and ``target``.

    A shortest path longer than ``max_distance`` starts with a shortest path of exactly that length,
    so extending only that frontier by all known paths doubles ``max_distance`` each iteration.
    """
    checkpointer = IterationCheckpointer()
    paths = checkpointer.store(
        edges.select("source", "target", F.lit(1).alias("distance")).distinct()
    )
    max_distance = 1
    while not (frontier := paths.filter(F.col("distance") == max_distance)).isEmpty():
        prefixes = frontier.selectExpr("source", "target AS via")
        suffixes = paths.selectExpr(
            "source AS via", "target", f"distance + {max_distance} AS distance"
        )
        candidates = paths.unionByName(prefixes.join(suffixes, "via").drop("via"))
        paths = checkpointer.store(
            candidates.groupBy("source", "target").agg(
                F.min("distance").alias("distance")
            )
        )
        max_distance *= 2
    return paths
