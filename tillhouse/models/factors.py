"""Decompose demand into product popularity and store strength factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.sales.facts import filter_purchases, aggregate_sales
from tillhouse.schemas import SKU_STORE_KEYS
from tillhouse.scratch import IterationCheckpointer, materialize


def fit_demand_factors(transactions: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit units sold as a SKU factor times a store factor, starting from store factors of 1.

    Uses iterative proportional fitting. Only SKU-store pairs with sales are included, so a store
    is not penalised for products it does not carry. ``performance`` below 1 indicates a pair that
    sells less than its factors predict.
    """
    sales = materialize(
        aggregate_sales(filter_purchases(transactions), *SKU_STORE_KEYS).select(
            *SKU_STORE_KEYS, "units_sold"
        )
    )
    store_factors = sales.select(
        "store_id", F.lit(1.0).alias("store_factor")
    ).distinct()
    checkpointer = IterationCheckpointer()
    for _ in range(iterations - 1):
        store_factors = checkpointer.store(_update_factors(sales, store_factors)[1])

    with_sku_factors, store_factors = _update_factors(sales, store_factors)
    expected_units = F.col("sku_factor") * F.col("store_factor")
    return join_null_safe(with_sku_factors, store_factors, ["store_id"]).withColumns(
        {
            "expected_units": expected_units,
            "performance": F.col("units_sold") / expected_units,
        }
    )


def _update_factors(
    sales: DataFrame, store_factors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run one iteration and return the sales with new SKU factors, and the new store factors."""
    total_units = F.sum("units_sold")
    by_sku = sales.join(store_factors, "store_id").groupBy("sku")
    sku_factors = by_sku.agg((total_units / F.sum("store_factor")).alias("sku_factor"))
    with_sku_factors = join_null_safe(sales, sku_factors, ["sku"])
    by_store = with_sku_factors.groupBy("store_id")
    return with_sku_factors, by_store.agg(
        (total_units / F.sum("sku_factor")).alias("store_factor")
    )
