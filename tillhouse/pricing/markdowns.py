"""Plan markdowns to clear excess inventory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import get_daily_values
from tillhouse.functions.constants import typed_literal
from tillhouse.inventory.planning import DEMAND_DAYS, replenishment_needs
from tillhouse.operators.days import max_date
from tillhouse.operators.joins import join_null_safe
from tillhouse.pricing.elasticity import with_elasticity

DISCOUNT_STEPS = (0, 5, 10, 15, 20, 25, 30, 40, 50, 60, 70)


def plan_markdowns(
    transactions: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    horizon_days: int = 28,
    discount_steps: Sequence[int] = DISCOUNT_STEPS,
) -> DataFrame:
    """Choose a discount for each priced SKU and store with available stock above forecast demand.

    Demand over the horizon is the pair's recent sales rate, scaled by its category's elasticity
    for the change from the recent listed price to the new one. The highest-revenue step expected
    to clear the stock is chosen. If no step clears it, the highest-revenue step overall is chosen
    and ``clears_stock`` is false. A pair with no recent sales is treated as having sold half a
    unit, because a zero rate would score all steps equally.
    """
    catalog = with_elasticity(
        _summarise_prices(products, max_date(inventory)), products, transactions
    )
    stock = join_null_safe(
        replenishment_needs(inventory, transactions), catalog, ["sku"]
    )
    sales_rates = stock.withColumn(
        "daily_units", F.greatest("units_28d", F.lit(0.5)) / DEMAND_DAYS
    )

    def forecast_demand(price: Column) -> Column:
        multiplier = F.pow(price / F.col("recent_price"), "elasticity")
        return horizon_days * F.col("daily_units") * multiplier

    def evaluate_discount(pct: Column) -> Column:
        price = F.greatest(F.rint(F.col("current_price") * (100 - pct)), F.lit(1)) / 100
        units = F.least(forecast_demand(price), "available")
        # Structs compare field by field, so field order sets the ranking priority.
        return F.struct(
            (units >= F.col("available")).alias("clears_stock"),
            F.round(price * units, 2).alias("revenue"),
            price.alias("price"),
            pct.alias("pct"),
            units.alias("units"),
        )

    baseline_demand = forecast_demand(F.col("current_price"))
    best = F.array_max(
        F.transform(typed_literal(discount_steps, "array<int>"), evaluate_discount)
    )
    markdowns = sales_rates.filter(F.col("available") > baseline_demand).withColumn(
        "best", best
    )
    return markdowns.select(
        "sku",
        "store_id",
        "category",
        "counted_dt",
        "available",
        "daily_units",
        "elasticity",
        "current_price",
        F.col("best.pct").alias("discount_pct"),
        F.col("best.price").alias("markdown_price"),
        F.col("best.units").alias("expected_units"),
        F.col("best.revenue").alias("expected_revenue"),
        F.round(F.col("current_price") * baseline_demand, 2).alias(
            "revenue_without_markdown"
        ),
        "best.clears_stock",
    )


def _summarise_prices(products: DataFrame, as_of_date: Column) -> DataFrame:
    """Return each priced SKU's category, latest positive price and recent average price."""
    price = F.when(F.col("sale_price") > 0, F.col("sale_price"))
    current_price = F.max_by(price, F.when(price.isNotNull(), F.col("dt")))
    recent_avg_price = F.round(
        F.avg(F.when(F.col("age").between(1, DEMAND_DAYS), price)), 8
    )
    return (
        get_daily_values(products, "sale_price", "category")
        .withColumn("age", F.datediff(as_of_date, "dt"))
        .groupBy("sku")
        .agg(
            F.max_by("category", "dt").alias("category"),
            current_price.alias("current_price"),
            F.coalesce(recent_avg_price, current_price).alias("recent_price"),
        )
        .filter("recent_price > 0")
    )
