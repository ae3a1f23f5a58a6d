"""Daily stock positions and stock level metrics.

A position is the latest stock count for a SKU, store and day. There is at most one per day, so a
SKU-store window partition is bounded by the number of days, regardless of recounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import get_daily_values
from tillhouse.functions.money import cents, from_cents, sum_or_zero
from tillhouse.operators.as_of import lookup_as_of
from tillhouse.operators.days import forward_fill, max_date
from tillhouse.operators.latest import get_latest_rows
from tillhouse.schemas import BIGINT, DATE, GRAIN_KEYS, INT, SKU_STORE_KEYS, schema

LOW_STOCK_THRESHOLD = 10

GRID_SCHEMA = schema(
    dt=DATE,
    sku=BIGINT,
    store_id=INT,
    stock_on_hand=INT,
    stock_reserved=INT,
    counted_dt=DATE,
)


def positions(inventory: DataFrame) -> DataFrame:
    """Return the most recently ingested stock count for each day, SKU and store."""
    return get_latest_rows(inventory, GRAIN_KEYS)


def available() -> Column:
    """Return on-hand minus reserved units: negative if over-reserved, null if either is null."""
    return F.col("stock_on_hand").cast("bigint") - F.col("stock_reserved")


def find_low_stock(
    inventory: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return positions with fewer than ``threshold`` units available, regardless of sales."""
    stock_levels = positions(inventory).select(
        *GRAIN_KEYS, "stock_on_hand", "stock_reserved", available().alias("available")
    )
    return stock_levels.withColumn("shortfall", threshold - F.col("available")).filter(
        "shortfall > 0"
    )


def inventory_health(
    inventory: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Aggregate available units and total, low-stock and unknown-stock SKUs per day and store."""
    by_store_day = positions(inventory).groupBy("dt", "store_id")
    metrics = by_store_day.agg(
        F.count("*").alias("sku_count"),
        F.count_if(available().isNull()).alias("unknown_count"),
        F.count_if(available() < threshold).alias("low_count"),
        sum_or_zero(available()).alias("available_units"),
    )
    return metrics.withColumn("low_share", F.col("low_count") / F.col("sku_count"))


def build_daily_grid(inventory: DataFrame, days: int = 30) -> DataFrame:
    """Forward-fill stock counts for every SKU-store pair over the last ``days`` days.

    ``counted_dt`` is the date of the count used, which may precede the grid. Values are null
    until the pair has a count with a non-null ``stock_on_hand``.
    """
    valid_stock = F.when(
        F.col("stock_on_hand").isNotNull(),
        F.struct("stock_on_hand", "stock_reserved", F.col("dt").alias("counted_dt")),
    )
    running_window = (
        Window.partitionBy(*SKU_STORE_KEYS)
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_known_stock = positions(inventory).select(
        *GRAIN_KEYS,
        F.last(valid_stock, ignorenulls=True).over(running_window).alias("known")
    )
    end_date = max_date(inventory)
    return forward_fill(
        last_known_stock, SKU_STORE_KEYS, end_date, F.date_sub(end_date, days - 1)
    ).select(*GRAIN_KEYS, "known.*")


def compute_valuation(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute stock value per day, store and category using catalog prices as of that day.

    Units without a positive price are reported as ``unpriced_units`` and excluded from the value.
    """
    catalog = lookup_as_of(
        get_daily_values(products, "sale_price", "category"), inventory, "sku"
    ).select(
        "sku",
        "dt",
        "category",
        F.when(F.col("sale_price") > 0, cents("sale_price")).alias("price"),
    )
    units = F.col("stock_on_hand")
    return (
        positions(inventory)
        .filter(units > 0)
        .join(catalog, ["sku", "dt"], "left")
        .groupBy("dt", "store_id", "category")
        .agg(
            F.sum(units).alias("units_on_hand"),
            from_cents(sum_or_zero(units * F.col("price"))).alias("stock_value"),
            sum_or_zero(F.when(F.isnull("price"), units)).alias("unpriced_units"),
        )
    )
