"""Completeness, latency and redelivery checks for the store and catalog feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_midnight,
)
from tillhouse.functions.money import from_cents
from tillhouse.operators.days import fill_missing_dates, min_date, max_date
from tillhouse.sales.facts import current_transactions, aggregate_sales

# A day's rows are due by 06:00 UTC of the next day.
DELIVERY_SLA_SECONDS = SECONDS_PER_DAY + 6 * SECONDS_PER_HOUR


def check_feed_completeness(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Report whether sales and inventory arrived and met the SLA, per store and calendar day.

    A day is ``late`` if more than 10% of its rows missed the SLA.
    """
    columns = ["store_id", "dt", "ingested_at"]
    arrivals = transactions.select(*columns, F.lit(True).alias("is_sale")).union(
        inventory.select(*columns, F.lit(False))
    )
    is_late = (
        micros_between(utc_midnight("dt"), "ingested_at")
        >= DELIVERY_SLA_SECONDS * MICROS_PER_SECOND
    )
    counts = {
        "transaction_rows": F.count_if("is_sale"),
        "inventory_rows": F.count_if(~F.col("is_sale")),
        "late_rows": F.count_if(is_late),
    }
    daily_counts = arrivals.groupBy("store_id", "dt").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    total_rows = F.col("transaction_rows") + F.col("inventory_rows")
    status = (
        F.when(total_rows == 0, "missing")
        .when(F.col("transaction_rows") == 0, "no_sales")
        .when(F.col("inventory_rows") == 0, "no_inventory")
        .when(F.col("late_rows") * 10 > total_rows, "late")
        .otherwise("complete")
    )
    gap_filled = fill_missing_dates(
        daily_counts, ["store_id"], max_date(arrivals), min_date(arrivals)
    )
    return gap_filled.fillna(0, list(counts)).withColumn("status", status)


def profile_ingestion_delays(transactions: DataFrame) -> DataFrame:
    """Count each store's transactions by the delay between event time and ingestion time.

    Shows how many rows would exceed the streaming lateness thresholds, and reveals POS clock
    skew: sales timestamped after their ingestion are counted in ``early_rows``.
    """
    delay_hours = micros_between("ts", "ingested_at") / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    return transactions.groupBy("store_id").agg(
        F.count("*").alias("transaction_rows"),
        F.count_if(delay_hours.isNull()).alias("untimed_rows"),
        F.count_if(delay_hours < 0).alias("early_rows"),
        *(
            F.count_if(delay_hours > limit).alias(f"rows_after_{limit}h")
            for limit in (1, 24, 72)
        ),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def reconcile_redeliveries(transactions: DataFrame) -> DataFrame:
    """Compare raw and deduplicated daily sales to measure the overstatement from redeliveries."""

    def aggregate_daily(df: DataFrame, prefix: str) -> DataFrame:
        daily = aggregate_sales(df, "dt")
        return daily.selectExpr(
            "dt", f"transaction_rows {prefix}_rows", f"revenue_cents {prefix}_cents"
        )

    daily_totals = aggregate_daily(transactions, "delivered").join(
        aggregate_daily(current_transactions(transactions), "final"), "dt", "left"
    )
    return daily_totals.fillna(0).select(
        "dt",
        "delivered_rows",
        "final_rows",
        from_cents("delivered_cents").alias("delivered_revenue"),
        from_cents("final_cents").alias("final_revenue"),
        from_cents(F.col("delivered_cents") - F.col("final_cents")).alias(
            "overstated_revenue"
        ),
    )


def check_snapshot_health(
    products: DataFrame, max_drop_pct: int = 20, lookback: int = 28
) -> DataFrame:
    """Count SKUs and priced SKUs per snapshot date and flag large drops from their recent peaks.

    A truncated extract passes every row-level rule but nulls the prices in that day's KPIs. It is
    reported as ``shrunk`` or ``unpriced``. Peaks cover the previous ``lookback`` snapshots, so
    consecutive bad extracts are still detected. A snapshot with no prices is never ``ok``.
    """
    skus = products.groupBy("dt", "sku").agg(
        F.bool_or(F.col("sale_price") > 0).alias("priced")
    )
    daily_counts = skus.groupBy("dt").agg(
        F.count("sku").alias("skus"),
        F.expr("count(if(priced, sku, NULL)) AS priced_skus"),
    )
    # Only one row per date remains, so an unpartitioned window is safe.
    lookback_window = Window.orderBy("dt").rowsBetween(-lookback, -1)
    peaks = {
        f"peak_{metric}": F.max(metric).over(lookback_window)
        for metric in ("skus", "priced_skus")
    }

    def is_below_threshold(metric: str) -> Column:
        return F.col(metric) * 100 < F.col(f"peak_{metric}") * (100 - max_drop_pct)

    is_unpriced = is_below_threshold("priced_skus") | (F.col("priced_skus") == 0)
    status = (
        F.when(is_below_threshold("skus"), "shrunk")
        .when(is_unpriced, "unpriced")
        .otherwise("ok")
    )
    return daily_counts.withColumns(peaks).withColumn("status", status)
