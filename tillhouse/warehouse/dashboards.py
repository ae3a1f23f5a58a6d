"""Product performance, sales trends and category insights from the KPI fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, from_cents, sum_or_zero
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sales.facts import revenue
from tillhouse.scratch import materialize


def _sales_aggregates() -> list[Column]:
    return [
        sum_or_zero("units_sold").alias("units_sold"),
        sum_or_zero(cents("revenue")).alias("revenue_cents"),
    ]


def top_products(kpis_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` SKUs by revenue, each with its latest product name."""
    sort_order = [F.desc("revenue_cents"), "sku"]
    top_skus_df = (
        kpis_df.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(*_sales_aggregates())
        .orderBy(*sort_order)
        .limit(k)
    )
    # Look up names only for the top k SKUs to keep strings out of the large aggregation.
    top_products_df = (
        kpis_df.select("sku", "dt", "product_name")
        .join(broadcast_if_small(top_skus_df, k), "sku")
        .groupBy(*top_skus_df.columns)
        .agg(
            F.max(F.struct("dt", "product_name"))["product_name"].alias("product_name")
        )
    )
    # At most k rows remain, so an unpartitioned window is safe.
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("revenue_rank")
    return top_products_df.select(rank, "sku", "product_name", "units_sold", revenue())


def compute_sales_trend(kpis_df: DataFrame) -> DataFrame:
    """Return daily sales per store with day-over-day changes, null if the prior day is missing."""
    store_window = Window.partitionBy("store_id").orderBy("dt")
    has_previous_day = F.lag("dt").over(store_window) == F.date_sub("dt", 1)

    def compute_daily_change(column: str) -> Column:
        return F.when(
            has_previous_day, F.col(column) - F.lag(column).over(store_window)
        )

    daily_sales_df = kpis_df.groupBy("store_id", "dt").agg(*_sales_aggregates())
    return daily_sales_df.select(
        "store_id",
        "dt",
        "units_sold",
        revenue(),
        compute_daily_change("units_sold").alias("units_change"),
        from_cents(compute_daily_change("revenue_cents")).alias("revenue_change"),
    )


def compute_category_insights(kpis_df: DataFrame) -> DataFrame:
    """Return sales, revenue share, SKU count and stock-out rate per category, including null."""
    totals_df = kpis_df.groupBy("category").agg(
        *_sales_aggregates(),
        F.count_distinct("sku").alias("sku_count"),
        F.avg("stock_out_rate").alias("avg_stock_out_rate"),
    )
    categories_df = materialize(totals_df)
    total_revenue_cents = categories_df.agg(F.sum("revenue_cents")).scalar()
    return categories_df.select(
        "category",
        "units_sold",
        revenue(),
        "sku_count",
        F.try_divide("revenue_cents", total_revenue_cents).alias("revenue_share"),
        "avg_stock_out_rate",
    )
