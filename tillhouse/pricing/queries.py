"""Run the pricing reports on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.pricing import elasticity, levels, markdowns, promotions
from tillhouse.sources.dataset import Dataset


def pricing_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKU count, on-sale share and mean discount per day and category."""
    return levels.compute_pricing_kpis(Dataset(spark, folder).products)


def category_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's price index over time."""
    return levels.price_index(Dataset(spark, folder).products)


def promotion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's promotions, with their duration and discount depth."""
    return promotions.promotion_episodes(Dataset(spark, folder).products)


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's sales on promoted and non-promoted days."""
    data = Dataset(spark, folder)
    return promotions.promotion_uplift(data.products, data.transactions)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price elasticity of demand for each category."""
    data = Dataset(spark, folder)
    return elasticity.estimate_price_elasticity(data.products, data.transactions)


def markdown_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best clearance discount for each overstocked SKU and store."""
    data = Dataset(spark, folder)
    return markdowns.plan_markdowns(data.transactions, data.inventory, data.products)
