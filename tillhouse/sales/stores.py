"""Store-level sales analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import utc_date, utc_hour, week_start
from tillhouse.functions.money import from_cents, sum_or_zero
from tillhouse.sales.facts import filter_purchases, revenue, aggregate_sales


def build_hourly_profile(transactions: DataFrame) -> DataFrame:
    """Aggregate each store's sales by UTC weekday and hour, flagging each weekday's peak hour."""
    hourly_sales = aggregate_sales(
        transactions.filter("ts IS NOT NULL"),
        "store_id",
        (F.weekday(utc_date("ts")) + 1).alias("day_of_week"),
        utc_hour("ts").alias("hour_of_day"),
    )
    row_count = F.col("transaction_rows")
    peak_window = Window.partitionBy("store_id", "day_of_week").orderBy(
        -row_count, "hour_of_day"
    )
    return hourly_sales.select(
        "*",
        revenue(),
        (row_count / F.sum(row_count).over(Window.partitionBy("store_id"))).alias(
            "store_share"
        ),
        (F.row_number().over(peak_window) == 1).alias("is_peak"),
    ).drop("revenue_cents")


def detect_revenue_anomalies(
    transactions: DataFrame, threshold: float = 6
) -> DataFrame:
    """Score each store's daily revenue against its median for that weekday and flag outliers.

    ``score`` is the distance from the median in median absolute deviations (MAD). Unlike the mean
    and standard deviation, these statistics are robust to the outliers being detected.
    """
    weekday_window = Window.partitionBy("store_id", "weekday")
    deviation = F.col("revenue_cents") - F.col("usual")
    scored = (
        aggregate_sales(transactions, "store_id", "dt")
        .withColumn("weekday", F.weekday("dt"))
        .withColumn("usual", F.percentile("revenue_cents", 0.5).over(weekday_window))
        .withColumn("spread", F.percentile(F.abs(deviation), 0.5).over(weekday_window))
        .withColumn("score", F.try_divide(deviation, "spread"))
    )
    score = F.col("score")
    anomaly = (
        F.when(score > threshold, "high")
        .when(score < -threshold, "low")
        .otherwise("none")
    )
    return scored.select(
        "store_id",
        "dt",
        revenue(),
        from_cents("usual").alias("usual_revenue"),
        from_cents("spread").alias("spread"),
        score,
        anomaly.alias("anomaly"),
    )


def build_weekly_revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Decompose each store's week-over-week revenue change into four effects.

    A SKU sold in both weeks has a volume effect (its change in units at the previous price) and a
    price effect (the remainder). Other SKUs count as new or lost. The effects reconcile to the cent.
    """
    paid_purchases = filter_purchases(transactions).filter("total_price > 0")
    weekly_sales = aggregate_sales(
        paid_purchases, "store_id", "sku", week_start().alias("week")
    )
    # Emit each total twice: as its own week's current period and the next week's prior period.
    stacked = weekly_sales.selectExpr(
        "store_id",
        "sku",
        """stack(2,
            week, NULL, NULL, units_sold, revenue_cents,
            date_add(week, 7), units_sold, revenue_cents, NULL, NULL
        ) AS (week_start, q0, r0, q1, r1)""",
    )
    week_pairs = stacked.groupBy("store_id", "sku", "week_start").agg(
        *(F.max(name).alias(name) for name in ("q0", "r0", "q1", "r1"))
    )
    # Round half away from zero using integer division; doubles would misround exact halves.
    effects = week_pairs.withColumn(
        "moved", F.expr("CAST(q1 - q0 AS DECIMAL(16)) * r0")
    ).withColumn("volume", F.expr("(2 * moved + if(moved < 0, -q0, q0)) div (2 * q0)"))

    def sum_amount(cents_expr: str) -> Column:
        return from_cents(sum_or_zero(F.expr(cents_expr)))

    bridges = effects.groupBy("store_id", "week_start").agg(
        F.expr("count(q0) > 0 AND count(q1) > 0 AS sold_in_both"),
        sum_amount("r0").alias("previous_revenue"),
        sum_amount("r1").alias("revenue"),
        sum_amount("r1 - r0 - volume").alias("price_effect"),
        sum_amount("volume").alias("volume_effect"),
        sum_amount("if(q0 IS NULL, r1, 0)").alias("new_effect"),
        sum_amount("if(q1 IS NULL, -r0, 0)").alias("lost_effect"),
    )
    return bridges.filter("sold_in_both").drop("sold_in_both")
