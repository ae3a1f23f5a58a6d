"""Sales by category."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.hierarchy import current_paths
from tillhouse.catalog.snapshots import get_latest_values
from tillhouse.functions.calendar import week_start
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranking import get_top_k_per_group
from tillhouse.sales.facts import revenue, aggregate_sales, sum_columns

NO_CATEGORY_PATH = "(none)"


def _aggregate_sales_with_category(
    transactions: DataFrame, products: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate sales by SKU and ``keys``, then join each SKU's current category."""
    totals = aggregate_sales(transactions, "sku", *keys)
    return join_null_safe(
        totals, get_latest_values(products, "category"), ["sku"], "left"
    )


def build_sales_cube(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of units, revenue and distinct SKUs over week, store and category.

    ``rollup_level`` is a bitmask of rolled-up dimensions (week 4, store 2, category 1) that
    distinguishes subtotals from the null category. Each SKU has one category, so distinct counts
    are additive across categories and only four of the eight grouping sets need SKU-level data.
    """
    week = week_start().alias("week_start")
    sales = _aggregate_sales_with_category(transactions, products, week, "store_id")
    grouping_sets = [["week_start", "store_id"], ["week_start"], ["store_id"], []]
    per_category = sales.groupingSets(
        [[*keys, "category"] for keys in grouping_sets],
        "week_start",
        "store_id",
        "category",
    ).agg(
        F.grouping_id().cast("int").alias("level"),
        *sum_columns("units_sold", "revenue_cents"),
        F.count_distinct("sku").alias("sku_count"),
    )
    dimensions = ["rollup_level", "week_start", "store_id", "category"]
    measures = ["units_sold", "revenue_cents", "sku_count"]
    with_subtotals = per_category.selectExpr(
        "stack(2, level, category, level + 1, NULL) AS (rollup_level, category)",
        "week_start",
        "store_id",
        *measures,
    )
    totals = with_subtotals.groupBy(*dimensions).agg(*sum_columns(*measures))
    return totals.select(*dimensions, "units_sold", revenue(), "sku_count")


def roll_up_category_revenue(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Roll up sales to every node on each sold SKU's current category path."""
    path = F.when(F.array_size("path") > 0, F.col("path")).otherwise(
        F.lit([NO_CATEGORY_PATH])
    )
    per_path = (
        aggregate_sales(transactions, "sku")
        .join(current_paths(lines), "sku", "left")
        .groupBy(path.alias("path"))
        .agg(
            F.count("*").alias("sku_count"), *sum_columns("units_sold", "revenue_cents")
        )
    )
    return (
        per_path.withColumn("depth", F.expr("explode(sequence(1, size(path)))"))
        .groupBy(
            "depth", F.array_join(F.slice("path", 1, "depth"), " > ").alias("node_path")
        )
        .agg(*sum_columns("sku_count", "units_sold", "revenue_cents"))
        .select("depth", "node_path", "sku_count", "units_sold", revenue())
    )


def get_best_sellers(
    transactions: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` SKUs by revenue per store and category, with their revenue share."""
    group_keys = ["store_id", "category"]
    sales = _aggregate_sales_with_category(transactions, products, "store_id")
    top_skus = get_top_k_per_group(
        sales, group_keys, [F.desc("revenue_cents"), "sku"], k, "revenue_rank"
    )
    totals = sales.groupBy(*group_keys).agg(F.sum("revenue_cents").alias("shelf_cents"))
    share = F.try_divide("revenue_cents", "shelf_cents")
    return join_null_safe(top_skus, totals, group_keys).select(
        *group_keys,
        "revenue_rank",
        "sku",
        "units_sold",
        revenue(),
        share.alias("revenue_share"),
    )


def compute_ticket_quantiles(
    transactions: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute percentiles (``p50`` etc.) of positive transaction totals per category and week.

    Totals have low cardinality, so exact frequency counts are cheaper than a quantile sketch.
    Counts are first aggregated into narrow price buckets, so prices are sorted only within the
    few buckets that contain a requested percentile.
    """
    group_keys = ["category", "week_start"]
    positive_sales = transactions.filter("total_price > 0").withColumn(
        "week_start", week_start()
    )
    price_counts = (
        _aggregate_sales_with_category(
            positive_sales, products, "week_start", "total_price"
        )
        .groupBy(*group_keys, "total_price")
        .agg(F.sum("transaction_rows").alias("tickets"))
        .withColumn("band", F.floor(F.log("total_price") * 100))
    )

    def reaches_percentile(count_col: str, pct: int) -> Column:
        return F.col(count_col) * 100 >= F.col("transaction_rows") * pct

    group_window = Window.partitionBy(*group_keys)
    target_buckets = (
        price_counts.groupBy(*group_keys, "band")
        .agg(F.sum("tickets").alias("in_band"))
        .withColumn("transaction_rows", F.sum("in_band").over(group_window))
        .withColumn("up_to", F.sum("in_band").over(group_window.orderBy("band")))
        .withColumn("below", F.col("up_to") - F.col("in_band"))
        .filter(
            reduce(
                or_,
                (
                    reaches_percentile("up_to", pct) & ~reaches_percentile("below", pct)
                    for pct in percentiles
                ),
            )
        )
    )
    bucket_window = Window.partitionBy(*group_keys, "band").orderBy("total_price")
    percentile_exprs = [
        F.min(F.when(reaches_percentile("place", pct), F.col("total_price"))).alias(
            f"p{pct}"
        )
        for pct in percentiles
    ]
    return (
        join_null_safe(price_counts, target_buckets, [*group_keys, "band"])
        .withColumn("place", F.col("below") + F.sum("tickets").over(bucket_window))
        .groupBy(*group_keys, "transaction_rows")
        .agg(*percentile_exprs)
    )
