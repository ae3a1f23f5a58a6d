"""Detect promotions in catalog snapshots and measure their sales uplift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import get_daily_values
from tillhouse.functions import prices
from tillhouse.sales.facts import aggregate_sales


def _get_price_observations(products: DataFrame) -> DataFrame:
    """Return each SKU's daily sale and regular price, if both positive, and a ``promoted`` flag."""
    priced_products = products.filter("sale_price > 0 AND regular_price > 0")
    daily_prices = get_daily_values(priced_products, "sale_price", "regular_price")
    return daily_prices.withColumn("promoted", prices.on_sale())


def promotion_episodes(products: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Group each SKU's consecutive promoted snapshots into episodes, ignoring missing dates.

    ``prior_lowest_price`` is the minimum price in the ``lookback_days`` before the episode. It
    shows whether the promotion actually undercut what customers had been paying.
    """
    window = Window.partitionBy("sku").orderBy("day_no")
    observations = (
        _get_price_observations(products)
        .withColumn("day_no", F.unix_date("dt"))
        .withColumns(
            {
                "episode": F.count_if(~F.col("promoted")).over(window),
                "prior": F.min("sale_price").over(
                    window.rangeBetween(-lookback_days, -1)
                ),
                "is_last": F.lead("dt").over(window).isNull(),
            }
        )
    )
    episodes = observations.filter("promoted").groupBy("sku", "episode")
    return episodes.agg(
        F.min("dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.count("*").alias("snapshots"),
        F.min("sale_price").alias("lowest_price"),
        F.max(prices.discount_pct()).alias("max_discount_pct"),
        F.min_by("prior", "dt").alias("prior_lowest_price"),
        F.bool_or("is_last").alias("is_open"),
    ).drop("episode")


def promotion_uplift(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare mean daily units on promoted and non-promoted days for each SKU that has both."""
    units = F.coalesce("units_sold", F.lit(0))
    is_promoted = F.col("promoted")
    sku_stats = (
        _get_price_observations(products)
        .join(aggregate_sales(transactions, "sku", "dt"), ["sku", "dt"], "left")
        .groupBy("sku")
        .agg(
            F.count_if(is_promoted).alias("promo_days"),
            F.count_if(~is_promoted).alias("normal_days"),
            F.avg(F.when(is_promoted, units)).alias("promo_daily_units"),
            F.avg(F.when(~is_promoted, units)).alias("normal_daily_units"),
        )
    )
    baseline_units = F.col("normal_daily_units")
    lift = F.when(baseline_units > 0, F.col("promo_daily_units") / baseline_units)
    return sku_stats.filter("promo_days > 0 AND normal_days > 0").withColumn(
        "lift", lift
    )
