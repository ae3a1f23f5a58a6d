"""The daily KPI table: sales per SKU and store, joined to product prices and that day's stock.

Two column names need a caveat. ``margin_pct`` compares revenue with the list price, because cost
data is unavailable. ``stock_out_rate`` is a flag, 1 when units sold exceed the day's opening
stock; it becomes a rate when averaged.
"""

from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import (
    get_daily_values,
    drop_null_skus,
    get_latest_values,
)
from tillhouse.functions.calendar import ingestion_timestamp
from tillhouse.functions.money import cents, from_cents
from tillhouse.inventory.positions import positions
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.repeat import replicate_rows
from tillhouse.schemas import GRAIN_KEYS, KPIS_SCHEMA
from tillhouse.sinks.table import Table, WriteResult

# Column order is the tie-break order for conflicting snapshot rows on the same date.
_PRODUCT_COLUMNS = ["sale_price", "regular_price", "discount_pct", "name", "category"]
_STOCK_COLUMNS = ["stock_on_hand", "stock_reserved"]


class CatalogJoinMode(Enum):
    """How daily sales are joined to a SKU's catalog snapshots."""

    AS_OF = "as-of"
    """Join the snapshot in effect that day. Sales before the first snapshot have no product data."""

    LATEST = "latest"
    """Join the latest snapshot, for backfilling sales that predate the catalog."""

    ALL = "all"
    """Join every snapshot row and every inventory count for the day. The fan-out duplicates sales
    and inflates totals; this is for consumers that expect a plain join on SKU."""


def compute_daily_kpis(
    transactions: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    join_mode: CatalogJoinMode = CatalogJoinMode.AS_OF,
    ingested_at: datetime | None = None,
    sign: Column | None = None,
) -> DataFrame:
    """Compute KPIs for each date, SKU and store that has transactions.

    For ledger input, a row whose ``sign`` is -1 retracts an identical row whose ``sign`` is 1.
    """
    sales = _aggregate_daily_sales(transactions, F.lit(1) if sign is None else sign)
    if join_mode is CatalogJoinMode.ALL:
        joined = _join_all_snapshots(sales, products, inventory)
    else:
        sales_with_stock = sales.join(
            positions(inventory).select(*GRAIN_KEYS, *_STOCK_COLUMNS),
            GRAIN_KEYS,
            "left",
        )
        if join_mode is CatalogJoinMode.LATEST:
            joined = join_null_safe(
                sales_with_stock,
                get_latest_values(products, *_PRODUCT_COLUMNS),
                ["sku"],
                "left",
            )
        else:
            joined = _join_products_as_of(sales_with_stock, products)

    revenue = F.col("revenue_cents")
    list_revenue = cents("regular_price").cast("double") * F.col("units_sold")
    is_oversold = F.col("units_sold") > F.col("stock_on_hand")
    derived_columns = {
        "product_name": F.col("name"),
        "revenue": from_cents(revenue),
        "avg_unit_price": from_cents("unit_cents"),
        "margin_pct": F.when(
            revenue > 0, (revenue - list_revenue) / revenue * 100
        ).otherwise(0.0),
        "stock_out_rate": is_oversold.eqNullSafe(True).cast("double"),
        "ingested_at": ingestion_timestamp(ingested_at),
    }
    return joined.withColumns(derived_columns).select(*KPIS_SCHEMA.names)


def build_kpis(
    transactions: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    target: Table,
    join_mode: CatalogJoinMode = CatalogJoinMode.AS_OF,
    ingested_at: datetime | None = None,
) -> WriteResult:
    """Write :func:`compute_daily_kpis` to ``target``, overwriting only dates with transactions."""
    kpis = compute_daily_kpis(transactions, products, inventory, join_mode, ingested_at)
    return target.replace(kpis, clustered=join_mode is CatalogJoinMode.ALL)


def filter_product_changes(products: DataFrame) -> DataFrame:
    """Keep only snapshot rows where a KPI product attribute changes. As-of KPIs are unaffected."""
    attributes = F.struct(*_PRODUCT_COLUMNS)
    is_unchanged = attributes.eqNullSafe(
        F.lag(attributes).over(Window.partitionBy("sku").orderBy("dt"))
    )
    flagged = get_daily_values(products, *_PRODUCT_COLUMNS).withColumn(
        "is_unchanged", is_unchanged
    )
    return flagged.filter("NOT is_unchanged").drop("is_unchanged")


def _aggregate_daily_sales(transactions: DataFrame, sign: Column) -> DataFrame:
    """Aggregate units sold, revenue in cents and the unweighted mean unit price.

    Revenue and mean price are null when they have no non-null inputs.
    """
    sign = sign.cast("bigint")

    def net_non_null_count(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNotNull(), sign))

    daily_sales = transactions.groupBy(*GRAIN_KEYS).agg(
        F.sum(sign).alias("transaction_rows"),
        F.sum(sign * F.col("quantity")).alias("units_sold"),
        F.when(
            net_non_null_count("total_price") > 0, F.sum(sign * cents("total_price"))
        ).alias("revenue_cents"),
        F.try_divide(
            F.sum(sign * cents("unit_price")), net_non_null_count("unit_price")
        ).alias("unit_cents"),
    )
    return daily_sales.filter("transaction_rows > 0")


def _join_products_as_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Range join sales to each SKU's few product versions, so sales are scanned only once."""
    valid_to = (
        F.lead("dt").over(Window.partitionBy("sku").orderBy("dt")).alias("valid_to")
    )
    versions = filter_product_changes(products).select(
        F.col("sku").alias("listed_sku"),
        F.col("dt").alias("valid_from"),
        valid_to,
        *_PRODUCT_COLUMNS
    )
    # Null-safe join keys force a dedicated shuffle on both sides, so a skewed SKU can be split.
    join_condition = "sku <=> listed_sku AND valid_from <= dt AND (valid_to IS NULL OR dt < valid_to)"
    return sales.join(versions, F.expr(join_condition), "left")


def _join_all_snapshots(
    sales: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Join sales to all of their SKU's snapshots and that day's inventory counts, clustered by date.

    Most snapshots of a SKU are identical, so duplicates are collapsed into one row with a count
    before the join, and replicated only after the final shuffle.
    """
    stock_counts = inventory.groupBy(*GRAIN_KEYS, *_STOCK_COLUMNS).agg(
        F.count("*").alias("counts")
    )
    snapshots = (
        drop_null_skus(products)
        .groupBy("sku", *_PRODUCT_COLUMNS)
        .agg(F.count("*").alias("snapshots"))
    )
    joined = join_null_safe(
        sales.join(stock_counts, GRAIN_KEYS, "left"), snapshots, ["sku"], "left"
    )
    return replicate_rows(
        joined, F.expr("nvl(counts, 1) * nvl(snapshots, 1)"), cluster_by="dt"
    )
