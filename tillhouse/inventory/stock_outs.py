"""Stock-out detection and lost sales estimation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import SECONDS_PER_MINUTE, period_index
from tillhouse.functions.money import from_cents, sum_or_zero
from tillhouse.inventory.positions import positions
from tillhouse.operators.days import max_date
from tillhouse.sales.facts import (
    current_transactions,
    filter_purchases,
    aggregate_sales,
)
from tillhouse.schemas import GRAIN_KEYS, SKU_STORE_KEYS


def stock_out_episodes(inventory: DataFrame) -> DataFrame:
    """Return each run of consecutive out-of-stock days per SKU and store, with its outcome."""
    date_window = Window.partitionBy(*SKU_STORE_KEYS).orderBy("dt")
    has_next_day_snapshot = F.lead("dt").over(date_window) == F.date_add("dt", 1)
    episodes = (
        positions(inventory)
        .withColumn(
            "refilled",
            has_next_day_snapshot & (F.lead("stock_on_hand").over(date_window) > 0),
        )
        .filter("stock_on_hand <= 0")
        .withColumn("episode", F.unix_date("dt") - F.row_number().over(date_window))
        .groupBy(*SKU_STORE_KEYS, "episode")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count("*").cast("int").alias("days_out"),
            F.bool_or("refilled").alias("refilled"),
        )
    )
    outcome = (
        F.when(F.col("refilled"), "restocked")
        .when(F.col("end_dt") == max_date(inventory), "ongoing")
        .otherwise("unknown")
    )
    return episodes.select(
        *SKU_STORE_KEYS, "start_dt", "end_dt", "days_out", outcome.alias("outcome")
    )


def estimate_lost_sales(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate sales lost on out-of-stock days per SKU and store, using the in-stock sales rate."""
    sales = aggregate_sales(
        filter_purchases(transactions).filter("total_price IS NOT NULL"), *GRAIN_KEYS
    )
    in_stock = F.col("stock_on_hand") > 0
    sku_store_totals = (
        positions(inventory)
        .join(sales, GRAIN_KEYS, "left")
        .groupBy(*SKU_STORE_KEYS)
        .agg(
            F.count_if(in_stock).alias("stocked_days"),
            F.count_if(~in_stock).alias("out_days"),
            sum_or_zero(F.when(in_stock, F.col("units_sold"))).alias("stocked_units"),
            sum_or_zero(F.when(~in_stock, F.col("units_sold"))).alias("out_units"),
            sum_or_zero(F.when(in_stock, F.col("revenue_cents"))).alias(
                "stocked_cents"
            ),
        )
    )
    shortfall = F.expr(
        "greatest(stocked_units * out_days - out_units * stocked_days, 0)"
    )
    lost_revenue = F.try_divide(
        F.col("lost_units") * from_cents("stocked_cents"), "stocked_units"
    )
    return (
        sku_store_totals.filter("stocked_days > 0 AND out_days > 0")
        .withColumn("lost_units", shortfall / F.col("stocked_days"))
        .withColumn("lost_revenue", F.coalesce(lost_revenue, F.lit(0.0)))
        .drop("stocked_cents")
    )


def find_sellouts(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find when cumulative net sales first reached the opening stock, per SKU, store and day.

    The running total is computed in two stages, within each minute and across minutes, so the
    transactions of a hot key are partitioned by minute instead of landing in a single task.
    """
    timestamped = current_transactions(transactions).filter("ts IS NOT NULL")
    sales = timestamped.withColumn("minute", period_index("ts", SECONDS_PER_MINUTE))
    minute_totals = sales.groupBy(*GRAIN_KEYS, "minute").agg(
        F.sum("quantity").alias("net"),
        F.sum(F.greatest("quantity", F.lit(0))).alias("gross"),
    )
    opening_stock = (
        positions(inventory)
        .filter("stock_on_hand > 0")
        .select(*GRAIN_KEYS, "stock_on_hand")
    )
    day_window = Window.partitionBy(*GRAIN_KEYS).orderBy("minute")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only check individual transactions for minutes whose gross sales could reach the opening stock
    # and that start before the running total has reached it at any minute boundary.
    candidate_minutes = (
        minute_totals.join(opening_stock, GRAIN_KEYS)
        .withColumn("before", F.coalesce(F.sum("net").over(preceding_window), F.lit(0)))
        .withColumn("day_units", F.sum("net").over(full_day_window))
        .withColumn("peak_before", F.max("before").over(day_window))
        .filter("peak_before < stock_on_hand AND before + gross >= stock_on_hand")
    )
    minute_window = Window.partitionBy(*GRAIN_KEYS, "minute").orderBy("ts")
    sellouts = (
        sales.join(candidate_minutes, [*GRAIN_KEYS, "minute"])
        .groupBy(*GRAIN_KEYS, "minute", "ts", "stock_on_hand", "before", "day_units")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("running", F.col("before") + F.sum("units").over(minute_window))
        .filter("running >= stock_on_hand")
        .groupBy(*GRAIN_KEYS, "stock_on_hand", "day_units")
        .agg(
            F.min("ts").alias("sellout_ts"),
            F.min_by("running", "ts").alias("units_at_sellout"),
        )
    )
    units_after = F.col("day_units") - F.col("units_at_sellout")
    return sellouts.withColumn("units_after", units_after).drop("day_units")
