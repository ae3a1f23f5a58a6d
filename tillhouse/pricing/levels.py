"""Catalog price levels and trends per category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import drop_null_skus
from tillhouse.operators.days import distinct_dates, with_adjacent_dates


def compute_pricing_kpis(products: DataFrame) -> DataFrame:
    """Compute daily SKU count, on-sale row share and mean discount per category.

    Uses the stored ``on_sale`` and ``discount_pct`` values.
    """
    return products.groupBy("dt", "category").agg(
        F.count_distinct("sku").alias("sku_count"),
        F.avg(F.col("on_sale").cast("double")).alias("on_sale_share"),
        F.avg("discount_pct").alias("avg_discount_pct"),
    )


def price_index(products: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per category and snapshot date, with base 100.

    Each link is the geometric mean of the price ratios of SKUs priced on two consecutive dates,
    so adding or removing products does not affect the index. Each SKU is assigned to its latest
    category for all dates.
    """
    price = F.max(F.when(F.col("sale_price") > 0, F.col("sale_price")))
    by_sku_date = drop_null_skus(products).groupBy("sku", "dt")
    daily_prices = by_sku_date.agg(
        price.alias("price"), F.max("category").alias("category")
    )
    window = Window.partitionBy("sku").orderBy(F.desc("dt"))
    log_ratio = F.when(
        F.lead("dt").over(window) == F.col("previous_dt"),
        F.log(F.col("price") / F.lead("price").over(window)),
    )
    links = (
        with_adjacent_dates(daily_prices, products)
        .select(
            "dt",
            F.first("category").over(window).alias("category"),
            log_ratio.alias("ln"),
        )
        .groupBy("category", "dt")
        .agg(
            F.struct(F.count("ln").alias("skus"), F.avg("ln").alias("ln")).alias("link")
        )
    )
    # Each category has at most one link per date. Expand to all dates to fill the gaps.
    date_spine = (
        links.groupBy("category")
        .agg(F.map_from_entries(F.collect_list(F.struct("dt", "link"))).alias("links"))
        .withColumn("days", distinct_dates(products))
        .withColumn("dt", F.explode("days"))
        .selectExpr("category", "dt", "try_element_at(links, dt) AS link")
    )
    log_link = F.coalesce("link.ln", F.lit(0.0))
    log_index = F.sum(log_link).over(Window.partitionBy("category").orderBy("dt"))
    return date_spine.select(
        "category",
        "dt",
        F.coalesce("link.skus", F.lit(0)).alias("matched_skus"),
        F.exp(log_link).alias("price_link"),
        (100 * F.exp(log_index)).alias("price_index"),
    )
