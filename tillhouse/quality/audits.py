"""Cross-table and cross-date audits for issues that row-level validation cannot detect."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import drop_null_skus
from tillhouse.functions.money import cents, from_cents
from tillhouse.operators.as_of import lookup_as_of
from tillhouse.operators.joins import join_null_safe, salted_join
from tillhouse.sales.facts import current_transactions, aggregate_sales
from tillhouse.schemas import GRAIN_KEYS

MEASURE_COLUMNS = {
    "product_snapshots": ["regular_price", "sale_price", "discount_pct"],
    "store_inventory": ["stock_on_hand", "stock_reserved"],
    "store_transactions": ["quantity", "unit_price", "total_price"],
}


def referential_gaps(
    transactions: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Summarize, per SKU and store, sales with no listed product or no inventory record."""
    inventory_keys = (
        inventory.select(*GRAIN_KEYS).distinct().withColumn("counted", F.lit(True))
    )
    listings = (
        drop_null_skus(products).groupBy("sku").agg(F.min("dt").alias("listed_dt"))
    )
    sales = aggregate_sales(transactions, *GRAIN_KEYS).join(
        inventory_keys, GRAIN_KEYS, "left"
    )
    gap_types = F.array(
        F.when(F.isnull("listed_dt"), "unknown_sku"),
        F.when(F.col("listed_dt") > F.col("dt"), "not_yet_listed"),
        F.when(F.isnull("counted"), "no_stock_row"),
    )
    return (
        join_null_safe(sales, listings, ["sku"], "left")
        .withColumn("gap", F.explode(gap_types))
        .filter("gap IS NOT NULL")
        .groupBy("sku", "store_id", "gap")
        .agg(
            F.sum("transaction_rows").alias("transaction_rows"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            from_cents(F.sum("revenue_cents")).alias("revenue"),
        )
    )


def audit_prices(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return transactions whose unit price differs from the catalog price as of the sale date.

    ``stale_catalog`` flags a price taken from an earlier snapshot, which may itself be out of date.
    """
    daily_prices = (
        drop_null_skus(products)
        .groupBy("sku", "dt")
        .agg(F.max("sale_price").alias("sale_price"))
    )
    with_catalog_price = salted_join(
        current_transactions(transactions),
        lookup_as_of(daily_prices, transactions, "sku"),
        ["sku", "dt"],
        spread_by=F.xxhash64("transaction_id"),
        sizes=transactions.groupBy("sku", "dt").count(),
    )
    diff_cents = cents("unit_price") - cents("sale_price")
    return with_catalog_price.filter(diff_cents != 0).select(
        "transaction_id",
        *GRAIN_KEYS,
        "quantity",
        "unit_price",
        F.col("valid_from").alias("catalog_dt"),
        F.col("sale_price").alias("catalog_price"),
        from_cents(diff_cents * F.col("quantity")).alias("overcharge"),
        (F.col("valid_from") < F.col("dt")).alias("stale_catalog"),
    )


def profile_columns_by_day(
    tables: Mapping[str, DataFrame],
    measures: Mapping[str, Sequence[str]] = MEASURE_COLUMNS,
) -> DataFrame:
    """Compute daily counts, min, max, mean and stddev per numeric column in one scan per table."""
    unpivoted_dfs = [
        tables[name]
        .select(
            F.lit(name).alias("table_name"),
            "dt",
            *(F.col(c).cast("double") for c in columns),
        )
        .unpivot(["table_name", "dt"], None, "column_name", "value")
        for name, columns in measures.items()
    ]
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("table_name", "column_name", "dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.count_distinct("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
    )
