"""Assortment recommendations using store-based collaborative filtering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ranking import number_rows, get_top_k_per_group
from tillhouse.operators.similarity import find_nearest_sets
from tillhouse.sales.facts import filter_purchases
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

_STORE_SKU_KEYS = ["store_id", "sku"]

# Weights are scaled to integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000
_POPULARITY_WEIGHT = 0.01
_RANKS_PER_ROW = 10_000


def recommend(
    assortments: DataFrame, picks: int = 10, neighbours: int = 10
) -> DataFrame:
    """Return the top ``picks`` SKUs each store does not carry, given distinct store-SKU pairs.

    A SKU's score is the weighted share of the store's nearest neighbours that sell it, plus a
    small popularity bonus. SKUs that no neighbour sells therefore rank by popularity alone, so
    only those with a popularity rank up to the store's assortment size plus ``picks`` can qualify.
    Pruning the rest gives the same result as scoring every SKU for every store.
    """
    assortment_sizes = assortments.groupBy("store_id").count()
    popularity = number_rows(
        assortments.groupBy("sku").agg(F.count("*").alias("stores")),
        [F.desc("stores"), "sku"],
    ).rows
    neighbour_skus = _find_nearest_neighbours(assortments, neighbours).join(
        assortments.withColumnRenamed("store_id", "neighbour"), "neighbour"
    )
    popular_skus = _generate_ranks(assortment_sizes, F.col("count") + picks).join(
        popularity, "row_no"
    )
    contributions = (
        neighbour_skus.select(*_STORE_SKU_KEYS, "weight", F.lit(False).alias("carried"))
        .union(popular_skus.select(*_STORE_SKU_KEYS, F.lit(0), F.lit(False)))
        .union(assortments.select(*_STORE_SKU_KEYS, F.lit(0), F.lit(True)))
    )
    candidates = contributions.groupBy(*_STORE_SKU_KEYS).agg(
        F.sum("weight").alias("support"), F.bool_or("carried").alias("carried")
    )
    score = F.col("support") / _WEIGHT_SCALE + _POPULARITY_WEIGHT * F.log1p("stores")
    scored = (
        candidates.filter("NOT carried")
        .join(popularity, "sku")
        .withColumn("score", score)
    )
    recommendations = get_top_k_per_group(
        scored, ["store_id"], [F.desc("score"), "sku"], picks, "pick_rank"
    )
    return recommendations.select("store_id", "pick_rank", "sku", "score")


def backtest(transactions: DataFrame, picks: int = 10) -> DataFrame:
    """Hold out about 20% of sold store-SKU pairs, recommend from the rest and flag holdout hits."""
    is_holdout = F.pmod(F.pmod("sku", 997) * F.col("store_id"), 997) < 200
    sold_pairs = filter_purchases(transactions).select(*_STORE_SKU_KEYS).distinct()
    sold_pairs = materialize(sold_pairs.withColumn("was_hidden", is_holdout))
    recommendations = recommend(
        sold_pairs.filter("NOT was_hidden").select(*_STORE_SKU_KEYS), picks
    )
    flagged = recommendations.join(
        sold_pairs.filter("was_hidden"), _STORE_SKU_KEYS, "left"
    )
    return flagged.select(*recommendations.columns, "was_hidden").fillna(
        {"was_hidden": False}
    )


def _find_nearest_neighbours(assortments: DataFrame, k: int) -> DataFrame:
    """Find each store's ``k`` neighbours by assortment, weighted by squared cosine similarity."""
    nearest = find_nearest_sets(assortments.select(*_STORE_SKU_KEYS), k).selectExpr(
        "a AS store_id",
        "b AS neighbour",
        "shared * shared / size_a / size_b AS likeness",
    )
    share = F.col("likeness") / F.sum("likeness").over(Window.partitionBy("store_id"))
    return nearest.select(
        "store_id", "neighbour", F.floor(share * _WEIGHT_SCALE).alias("weight")
    )


def _generate_ranks(stores: DataFrame, max_rank: Column) -> DataFrame:
    """Generate ``row_no`` from 1 to ``max_rank`` for each store, in chunks to avoid task skew."""
    chunks = stores.select("store_id", max_rank.alias("depth")).withColumn(
        "start", F.expr(f"explode(sequence(1, depth, {_RANKS_PER_ROW}))")
    )
    ranks = F.expr(
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth)))"
    )
    num_partitions = get_shuffle_partitions(stores.sparkSession)
    return chunks.repartition(num_partitions, "store_id", "start").select(
        "store_id", ranks.alias("row_no")
    )
