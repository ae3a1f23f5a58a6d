"""Derive the category hierarchy from the category paths of raw products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.records import (
    LINE_RECENCY_COLUMNS,
    get_identified_products,
    parse_raw_products,
)
from tillhouse.operators.graph import compute_shortest_distances
from tillhouse.operators.latest import get_max_rows


def category_levels(lines: DataFrame) -> DataFrame:
    """Explode each category path into one row per element, with its 0-based level and parent."""
    elements = parse_raw_products(lines).select(
        "dt",
        "sku",
        "category_path",
        F.posexplode("category_path").alias("level", "category"),
    )
    return elements.selectExpr(
        "dt", "sku", "level", "category", "get(category_path, level - 1) AS parent"
    )


def current_paths(lines: DataFrame) -> DataFrame:
    """Return each SKU's latest category ``path``, truncated before its first null element."""
    records = get_identified_products(lines).select(
        "sku", *LINE_RECENCY_COLUMNS, "category_path"
    )
    first_null_pos = "array_position(array_append(transform(category_path, n -> n IS NULL), true), true)"
    return get_max_rows(records, ["sku"], LINE_RECENCY_COLUMNS).selectExpr(
        "sku", f"slice(category_path, 1, int({first_null_pos}) - 1) AS path"
    )


def category_ancestry(lines: DataFrame) -> DataFrame:
    """Return the transitive closure of the parent-child category edges across all products.

    ``distance`` is the shortest path length. ``in_cycle`` flags pairs that are also connected in
    reverse, which is invalid in a tree and would make a rollup double-count sales.
    """
    edges = (
        category_levels(lines)
        .selectExpr("parent AS source", "category AS target")
        .dropna()
    )
    pairs = compute_shortest_distances(edges).toDF("ancestor", "descendant", "distance")
    reversed_pairs = pairs.selectExpr(
        "descendant AS ancestor", "ancestor AS descendant", "1 AS back"
    )
    return pairs.join(reversed_pairs, ["ancestor", "descendant"], "left").selectExpr(
        "ancestor", "descendant", "distance", "back IS NOT NULL AS in_cycle"
    )
