"""Estimate the price elasticity of demand.

Both estimators use SKU fixed effects: a product is compared with itself on other days, never with
a more expensive or more popular product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import drop_null_skus, get_latest_values
from tillhouse.functions.constants import typed_literal
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.days import distinct_dates
from tillhouse.operators.joins import join_null_safe
from tillhouse.sales.facts import filter_purchases, aggregate_sales, sum_columns
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

PRIOR_ELASTICITY = -1.5
CANDIDATE_ELASTICITIES = tuple(-tenths / 10 for tenths in range(1, 51))

# Prior precisions (1 / variance) of the chain around the prior, and of categories around the chain.
_PRIOR_WEIGHT = 0.2
_CHAIN_WEIGHT = 4.0


def estimate_price_elasticity(
    products: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Fit the least-squares slope of log units on log price per category, using days with sales."""
    daily_sales = _join_daily_prices_to_sales(products, transactions, "inner")
    sku_stats = daily_sales.groupBy("sku").agg(
        F.count("*").alias("observations"),
        (F.min("price") < F.max("price")).alias("repriced"),
        F.regr_sxy(F.log("units_sold"), F.log("price")).alias("sxy"),
        F.regr_sxx(F.log("units_sold"), F.log("price")).alias("sxx"),
    )
    slope = F.round(F.try_divide(F.sum("sxy"), F.sum("sxx")), 8)
    return (
        sku_stats.filter("repriced")
        .join(get_latest_values(products, "category"), "sku")
        .groupBy("category")
        .agg(
            F.count("*").alias("sku_count"),
            *sum_columns("observations"),
            slope.alias("elasticity")
        )
    )


def with_elasticity(
    df: DataFrame,
    products: DataFrame,
    transactions: DataFrame,
    candidates: Sequence[float] = CANDIDATE_ELASTICITIES,
) -> DataFrame:
    """Add an ``elasticity`` column for pricing decisions, based on each row's ``category``.

    Fits a Poisson regression of daily units on log price. This includes zero-sales days, which a
    log-log model must drop, losing much of the price response of slow-moving SKUs. Categories with
    little data are shrunk toward the chain-wide estimate, which is in turn shrunk toward a prior.
    The result is the maximum a posteriori (MAP) estimate among the ``candidates``.
    """
    log_likelihoods = materialize(
        _compute_log_likelihoods(products, transactions, candidates)
    )

    def maximize_posterior(prior_mean: Column, precision: float) -> Column:
        log_posterior = F.col("fit") - precision / 2 * F.pow(
            F.col("elasticity") - prior_mean, 2
        )
        return F.max_by("elasticity", log_posterior)

    prior = F.lit(PRIOR_ELASTICITY)
    pooled = log_likelihoods.groupBy("elasticity").agg(*sum_columns("fit"))
    chain_estimate = F.coalesce(
        pooled.agg(maximize_posterior(prior, _PRIOR_WEIGHT)).scalar(), prior
    )
    category_estimates = (
        log_likelihoods.withColumn("chain", chain_estimate)
        .groupBy("category")
        .agg(maximize_posterior(F.col("chain"), _CHAIN_WEIGHT).alias("elasticity"))
    )
    joined = join_null_safe(df, category_estimates, ["category"], "left")
    return joined.withColumn("elasticity", F.coalesce("elasticity", chain_estimate))


def _compute_log_likelihoods(
    products: DataFrame, transactions: DataFrame, candidates: Sequence[float]
) -> DataFrame:
    """Compute the log-likelihood (``fit``) of unit sales per category and candidate elasticity."""
    is_trading_day = F.array_contains(distinct_dates(transactions), F.col("dt"))
    price_levels = (
        _join_daily_prices_to_sales(products, transactions, "left")
        .filter(is_trading_day)
        .groupBy("sku", "price")
        .agg(F.count("*").alias("days"), sum_or_zero("units_sold").alias("units"))
        # Repartition explicitly: the data size does not yet reflect the explode over candidates.
        .repartition(get_shuffle_partitions(products.sparkSession), "sku")
        .withColumn("prices", F.count("*").over(Window.partitionBy("sku")))
    )
    rate = F.pow("price", "elasticity")
    log_likelihood = F.sum(F.col("units") * F.log(rate)) - F.sum("units") * F.log(
        F.sum(F.col("days") * rate)
    )
    return (
        price_levels.filter("prices > 1")
        .join(get_latest_values(products, "category"), "sku")
        .withColumn("elasticity", F.explode(typed_literal(candidates, "array<double>")))
        .groupBy("sku", "category", "elasticity")
        .agg(log_likelihood.alias("fit"))
        .groupBy("category", "elasticity")
        .agg(*sum_columns("fit"))
    )


def _join_daily_prices_to_sales(
    products: DataFrame, transactions: DataFrame, how: str
) -> DataFrame:
    """Join each SKU's maximum positive ``price`` per snapshot date to that day's purchases."""
    by_sku_date = drop_null_skus(products).filter("sale_price > 0").groupBy("sku", "dt")
    prices = by_sku_date.agg(F.max("sale_price").alias("price"))
    return prices.join(
        aggregate_sales(filter_purchases(transactions), "sku", "dt"), ["sku", "dt"], how
    )
