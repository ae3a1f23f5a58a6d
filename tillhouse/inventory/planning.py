"""Plan replenishment orders and stock transfers between stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.inventory.positions import LOW_STOCK_THRESHOLD, available, positions
from tillhouse.operators.days import max_date
from tillhouse.operators.latest import get_latest_rows
from tillhouse.sales.facts import filter_purchases, aggregate_sales
from tillhouse.schemas import SKU_STORE_KEYS

DEMAND_DAYS = 28


def replenishment_needs(
    inventory: DataFrame, transactions: DataFrame, cover_days: int = 14
) -> DataFrame:
    """Compute days of supply and the order quantity to cover ``cover_days`` per SKU and store.

    Stock is the pair's latest non-null count. Demand is its units sold in the four weeks before
    the latest inventory date, which is excluded because its sales are still incomplete.
    """
    as_of_date = max_date(inventory)
    stock_counts = (
        positions(inventory)
        .filter("stock_on_hand IS NOT NULL")
        .fillna(0, ["stock_reserved"])
    )
    in_demand_period = F.col("dt").between(
        F.date_sub(as_of_date, DEMAND_DAYS), F.date_sub(as_of_date, 1)
    )
    stock_with_demand = (
        get_latest_rows(stock_counts, SKU_STORE_KEYS, "dt")
        .join(
            aggregate_sales(
                filter_purchases(transactions).filter(in_demand_period), *SKU_STORE_KEYS
            ),
            SKU_STORE_KEYS,
            "left",
        )
        .select(
            *SKU_STORE_KEYS,
            F.col("dt").alias("counted_dt"),
            F.greatest(available(), F.lit(0)).alias("available"),
            F.coalesce("units_sold", F.lit(0)).alias("units_28d"),
        )
    )
    target_stock = F.ceil(F.col("units_28d") * cover_days / DEMAND_DAYS)
    return stock_with_demand.withColumns(
        {
            "days_of_supply": F.try_divide(
                F.col("available") * DEMAND_DAYS, "units_28d"
            ),
            "order_units": F.greatest(target_stock - F.col("available"), F.lit(0)),
        }
    )


def plan_transfers(
    inventory: DataFrame,
    min_stock: int = LOW_STOCK_THRESHOLD,
    safety_stock: int = 2 * LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Plan transfers from stores above ``safety_stock`` to stores below ``min_stock``.

    Uses the latest inventory date and fills the largest shortfall first, from the largest
    surpluses. Running totals of shortfalls and surpluses are sorted together, and each interval
    between consecutive totals is one transfer. This needs one row per SKU and store, avoiding a
    cross join of stores.
    """
    latest_positions = positions(inventory.filter(F.col("dt") == max_date(inventory)))
    stock = F.greatest(available(), F.lit(0))
    imbalances = (
        latest_positions.filter(available().isNotNull())
        .withColumn("needs", stock < min_stock)
        .withColumn("size", F.greatest(min_stock - stock, stock - safety_stock))
        .filter("size > 0")
    )
    needs_stock = F.col("needs")
    quantity = F.col("size")
    quantity_desc_window = Window.partitionBy("sku").orderBy(
        quantity.desc(), "store_id"
    )
    running_total = F.when(
        needs_stock, F.sum(F.when(needs_stock, quantity)).over(quantity_desc_window)
    ).otherwise(F.sum(F.when(~needs_stock, quantity)).over(quantity_desc_window))
    total_desc_window = Window.partitionBy("sku").orderBy(F.desc("end"), "needs")
    transfers = imbalances.withColumn("end", running_total).select(
        "sku",
        F.last(F.when(~needs_stock, F.col("store_id")), True)
        .over(total_desc_window)
        .alias("from_store_id"),
        F.last(F.when(needs_stock, F.col("store_id")), True)
        .over(total_desc_window)
        .alias("to_store_id"),
        (F.col("end") - F.lead("end", 1, 0).over(total_desc_window)).alias("units"),
    )
    return transfers.dropna().filter("units > 0")
