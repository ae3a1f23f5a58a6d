"""Sales by product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.days import fill_missing_dates, max_date
from tillhouse.operators.ranking import number_rows
from tillhouse.sales.facts import revenue, aggregate_sales, sum_columns
from tillhouse.schemas import GRAIN_KEYS, SKU_STORE_KEYS


def abc_classes(transactions: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank SKUs by revenue and assign ABC classes by the cumulative share of higher-ranked SKUs.

    A SKU is ``A`` if that share is below ``a_pct`` percent, ``B`` if below ``b_pct``, else ``C``.
    SKUs without positive revenue have a null share and are always ``C``.
    """
    sku_revenue = F.col("revenue_cents")
    ranked = number_rows(
        aggregate_sales(transactions, "sku").select("sku", sku_revenue),
        [sku_revenue.desc(), "sku"],
        amount=F.greatest(sku_revenue, F.lit(0)),
    )

    def is_within_cutoff(pct: int) -> Column:
        cutoff_cents = -(-ranked.total * pct // 100)
        return (sku_revenue > 0) & (F.col("running_total") - sku_revenue < cutoff_cents)

    abc_class = (
        F.when(is_within_cutoff(a_pct), "A")
        .when(is_within_cutoff(b_pct), "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "sku",
        revenue(),
        F.col("row_no").alias("revenue_rank"),
        F.when(sku_revenue > 0, F.col("running_total") / ranked.total).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def compute_rolling_demand(transactions: DataFrame) -> DataFrame:
    """Compute each SKU's daily units, rolling 7- and 28-day units and 7-day distinct store count.

    Stores are counted without collecting sets. A sale makes its store active until its next sale
    or for seven days, whichever is sooner. These intervals never overlap, so a running sum of +1
    at each start and -1 at each end gives the exact distinct count.
    """
    store_days = transactions.groupBy(*GRAIN_KEYS).agg(
        F.sum("quantity").alias("units"),
        F.max(F.expr("int(quantity > 0)")).alias("sold"),
    )
    next_sale_dt = F.lead("dt").over(
        Window.partitionBy(*SKU_STORE_KEYS, "sold").orderBy("dt")
    )
    deltas = store_days.withColumn(
        "until", F.least(next_sale_dt, F.date_add("dt", 7))
    ).selectExpr(
        "sku",
        "stack(2, dt, units, sold, until, 0L, -sold) AS (dt, units_sold, store_change)",
    )
    daily = deltas.groupBy("sku", "dt").agg(*sum_columns("units_sold", "store_change"))
    sku_window = Window.partitionBy("sku").orderBy("dt")
    gap_filled = fill_missing_dates(daily, ["sku"], max_date(transactions)).fillna(
        0, ["units_sold"]
    )
    return gap_filled.select(
        "sku",
        "dt",
        "units_sold",
        F.sum("units_sold").over(sku_window.rowsBetween(-6, 0)).alias("units_7d"),
        F.sum("units_sold").over(sku_window.rowsBetween(-27, 0)).alias("units_28d"),
        F.sum("store_change").over(sku_window).alias("stores_7d"),
    )
