"""Approximate sales metrics from sketches whose size is independent of the data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import week_start
from tillhouse.operators.similarity import find_similar_sets
from tillhouse.sales.facts import filter_purchases, sum_columns
from tillhouse.schemas import BIGINT, BINARY, DATE, INT, schema
from tillhouse.scratch import materialize

SKU_SKETCHES_SCHEMA = schema(
    store_id=INT, transaction_rows=BIGINT, skus=BINARY, dt=DATE
)

# The base-2 logarithm of the sketch size, which keeps the standard error below 1%.
_HLL_PRECISION = 14

# Minimum Jaccard similarity between two stores' SKU sets for them to count as peers.
MIN_PEER_OVERLAP = 0.2


def range_summaries(transactions: DataFrame) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of the SKUs per store and day."""
    by_store_day = filter_purchases(transactions).groupBy("store_id", "dt")
    return by_store_day.agg(
        F.count("*").alias("transaction_rows"),
        F.hll_sketch_agg("sku", _HLL_PRECISION).alias("skus"),
    )


def estimate_distinct_skus(sketches: DataFrame) -> DataFrame:
    """Estimate distinct SKUs per store and week from :func:`range_summaries`; null means all."""
    cube = sketches.withColumn("week_start", week_start()).cube(
        "store_id", "week_start"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("skus"))
    return cube.agg(*sum_columns("transaction_rows"), estimate.alias("sku_estimate"))


def find_frequent_skus(transactions: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return every SKU with at least ``min_share`` of a store's rows, and none below half of that.

    Each store's frequent-items sketch tracks enough SKUs to bound its error by ``min_share / 5``.
    """
    top_k = int(2 / min_share) + 1
    max_tracked = int(24 / min_share)
    top_skus = transactions.groupBy("store_id").agg(
        F.count("*").alias("store_rows"),
        F.expr(f"approx_top_k(sku, {top_k}, {max_tracked}) AS leaders"),
    )
    return (
        top_skus.select(
            "store_id", "store_rows", F.inline("leaders").alias("sku", "row_estimate")
        )
        .filter(F.col("row_estimate") >= 0.75 * min_share * F.col("store_rows"))
        .select("store_id", "sku", "store_rows", "row_estimate")
    )


def compute_store_overlap(
    transactions: DataFrame, threshold: float = MIN_PEER_OVERLAP
) -> DataFrame:
    """Return store pairs whose SKU sets have a Jaccard similarity of at least ``threshold``.

    Counting by blocks of stores is cheap enough for the ``overlap_estimate`` to be exact.
    """
    store_skus = materialize(
        filter_purchases(transactions).select("store_id", "sku").distinct()
    )
    pairs = find_similar_sets(store_skus, threshold).drop("shared")
    return pairs.toDF("store_a", "store_b", "skus_a", "skus_b", "overlap_estimate")
