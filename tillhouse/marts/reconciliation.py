"""Reconcile KPI tables against their source transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import drop_null_skus
from tillhouse.functions.money import cents, from_cents, sum_or_zero
from tillhouse.operators.joins import join_null_safe
from tillhouse.quality.rules import Rule, UniqueRule, evaluate_rules
from tillhouse.sales.facts import aggregate_sales
from tillhouse.schemas import GRAIN_KEYS


def fanout(
    transactions: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Measure daily row and revenue fan-out from joining sales to all snapshots and stock counts.

    Match counts are multiplied per key, so the fanned-out table is never built.
    """
    inventory_counts = inventory.groupBy(*GRAIN_KEYS).agg(F.count("*").alias("counts"))
    snapshot_counts = (
        drop_null_skus(products).groupBy("sku").agg(F.count("*").alias("snapshots"))
    )
    sales = aggregate_sales(transactions, *GRAIN_KEYS).join(
        inventory_counts, GRAIN_KEYS, "left"
    )
    fanout_factor = F.expr("nvl(counts, 1) * nvl(snapshots, 1)")
    daily_totals = (
        join_null_safe(sales, snapshot_counts, ["sku"], "left")
        .groupBy("dt")
        .agg(
            F.count("*").alias("sales_groups"),
            from_cents(F.sum("revenue_cents")).alias("sales_revenue"),
            F.sum(fanout_factor).alias("mart_rows"),
            from_cents(
                F.sum(F.col("revenue_cents").cast("decimal(19)") * fanout_factor)
            ).alias("mart_revenue"),
        )
    )
    return daily_totals.withColumn(
        "inflation", F.try_divide("mart_revenue", "sales_revenue")
    )


def reconcile(kpis: DataFrame, transactions: DataFrame) -> DataFrame:
    """Report whether KPI keys are unique and daily revenue matches sales to the cent."""
    kpi_revenue = kpis.select("dt", cents("revenue").alias("cents"))
    negated_sales = transactions.select("dt", -cents("total_price"))
    daily_diffs = (
        kpi_revenue.union(negated_sales)
        .groupBy("dt")
        .agg(sum_or_zero("cents").alias("difference"))
    )
    return evaluate_rules(kpis, [UniqueRule("unique_grain", GRAIN_KEYS)]).union(
        evaluate_rules(
            daily_diffs, [Rule("revenue_matches_sales", F.col("difference") == 0)]
        )
    )
