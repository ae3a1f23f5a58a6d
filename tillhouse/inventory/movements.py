"""Infer deliveries, losses and stock age from successive stock counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import get_latest_values
from tillhouse.functions.money import cents, from_cents
from tillhouse.inventory.positions import positions
from tillhouse.operators.days import max_date
from tillhouse.sales.facts import (
    current_transactions,
    filter_purchases,
    aggregate_sales,
    sum_columns,
)
from tillhouse.schemas import GRAIN_KEYS, SKU_STORE_KEYS


def compute_movement_balance(
    inventory: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Break down the stock change per SKU and store into sales, deliveries and losses.

    A day is included only if both it and the next day have a stock count. The change that sales
    do not explain is treated as a delivery if positive and a loss if negative.
    """
    date_window = Window.partitionBy(*SKU_STORE_KEYS).orderBy("dt")
    stock_change = F.when(
        F.lead("dt").over(date_window) == F.date_add("dt", 1),
        F.lead("stock_on_hand").over(date_window)
        - F.col("stock_on_hand").cast("bigint"),
    )
    residual = F.col("stock_change") + F.col("units_sold")
    return (
        positions(inventory)
        .join(
            aggregate_sales(current_transactions(transactions), *GRAIN_KEYS),
            GRAIN_KEYS,
            "left",
        )
        .fillna(0, ["units_sold"])
        .withColumn("stock_change", stock_change)
        .filter("stock_change IS NOT NULL")
        .groupBy(*SKU_STORE_KEYS)
        .agg(
            F.count("*").alias("days_balanced"),
            *sum_columns("units_sold"),
            F.sum(F.greatest(residual, F.lit(0))).alias("units_received"),
            F.sum(F.greatest(-residual, F.lit(0))).alias("units_lost"),
            *sum_columns("stock_change"),
        )
    )


def stock_ageing(inventory: DataFrame) -> DataFrame:
    """Split the latest stock per SKU and store into lots by receipt date, assuming FIFO.

    Under FIFO the remaining units are the most recently received, so the latest count is
    allocated to lots from newest to oldest without replaying the intermediate decreases.
    """
    date_desc_window = Window.partitionBy(*SKU_STORE_KEYS).orderBy(F.desc("dt"))
    stock = F.greatest(F.col("stock_on_hand").cast("bigint"), F.lit(0))
    stock_counts = (
        positions(inventory)
        .filter("stock_on_hand IS NOT NULL")
        .withColumn("stock", stock)
    )
    lots = stock_counts.withColumns(
        {
            "received": F.col("stock") - F.lead("stock", 1, 0).over(date_desc_window),
            "last_stock": F.first("stock").over(date_desc_window),
            "last_dt": F.first("dt").over(date_desc_window),
        }
    ).filter("received > 0")
    received_later = F.sum("received").over(date_desc_window) - F.col("received")
    return lots.select(
        *SKU_STORE_KEYS,
        F.col("dt").alias("received_dt"),
        F.least("received", F.col("last_stock") - received_later).alias("units_left"),
        F.datediff("last_dt", "dt").alias("age_days"),
    ).filter("units_left > 0")


def dead_stock(
    inventory: DataFrame,
    transactions: DataFrame,
    products: DataFrame,
    idle_days: int = 28,
) -> DataFrame:
    """Find and value stock unsold in its store for ``idle_days`` as of the latest inventory date.

    SKU-store pairs first counted within that period are excluded as too new.
    ``other_stores_selling`` helps decide whether to transfer the stock or mark it down.
    """
    as_of_date = max_date(inventory)
    inventory_with_age = inventory.withColumn("age", F.datediff(as_of_date, "dt"))
    current_stock = F.max_by(
        "stock_on_hand", F.when(F.col("age") == 0, F.col("ingested_at"))
    )
    candidates = (
        inventory_with_age.groupBy(*SKU_STORE_KEYS)
        .agg(current_stock.alias("stock_on_hand"), F.max("age").alias("known_for"))
        .filter(f"stock_on_hand > 0 AND known_for >= {idle_days}")
    )
    last_sales = (
        filter_purchases(transactions)
        .filter(F.col("dt") <= as_of_date)
        .groupBy(*SKU_STORE_KEYS)
        .agg(F.max("dt").alias("last_sale_dt"))
        .withColumn("selling", F.datediff(as_of_date, "last_sale_dt") < idle_days)
    )
    selling_store_counts = last_sales.groupBy("sku").agg(
        F.count_if("selling").alias("stores")
    )
    return (
        candidates.join(last_sales, SKU_STORE_KEYS, "left")
        .filter("selling IS NOT TRUE")
        .join(selling_store_counts, "sku", "left")
        .join(get_latest_values(products, "sale_price"), "sku", "left")
        .select(
            *SKU_STORE_KEYS,
            "stock_on_hand",
            "last_sale_dt",
            F.coalesce("stores", F.lit(0)).alias("other_stores_selling"),
            from_cents(cents("sale_price") * F.col("stock_on_hand")).alias(
                "stock_value"
            ),
        )
    )
