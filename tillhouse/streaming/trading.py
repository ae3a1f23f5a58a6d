"""Streaming sales aggregations by event time.

These jobs set no watermark on ``ts``. It comes from point-of-sale clocks, and a single clock
running ahead would advance the watermark and cause other stores' rows to be dropped. Lateness is
determined from each row's own timestamps, so results do not depend on batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    hour_start,
    micros_between,
    period_index,
    utc_date,
)
from tillhouse.functions.money import cents, sum_or_zero
from tillhouse.operators.days import collect_dates
from tillhouse.operators.ranking import get_top_k_per_group
from tillhouse.sales.facts import (
    filter_purchases,
    revenue,
    aggregate_sales,
    sum_columns,
)
from tillhouse.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TIMESTAMP,
    TRANSACTIONS_SCHEMA,
    schema,
)
from tillhouse.sinks.table import Table
from tillhouse.streaming.batches import BatchLog, for_each_batch, write_batch

_STORE_HOUR_SCHEMA = schema(
    store_id=INT, window_start=TIMESTAMP, transaction_rows=BIGINT, units_sold=BIGINT
)
HOURLY_SALES_SCHEMA = schema(_STORE_HOUR_SCHEMA, revenue=DOUBLE, dt=DATE)
LATE_TRANSACTIONS_SCHEMA = schema(TRANSACTIONS_SCHEMA, batch_id=BIGINT)
TRENDING_SCHEMA = schema(
    window_start=TIMESTAMP, units_rank=INT, sku=BIGINT, units_sold=BIGINT, dt=DATE
)
SESSIONS_SCHEMA = schema(
    store_id=INT,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    transaction_rows=BIGINT,
    revenue=DOUBLE,
    batch_id=BIGINT,
    dt=DATE,
)


def _arrived_within(hours: int) -> Column:
    return (
        micros_between("ts", "ingested_at")
        <= hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    ).eqNullSafe(True)


def start_hourly_sales(
    transactions: DataFrame,
    target: Table,
    set_aside: Table,
    every: str | None = None,
    max_delay_hours: int = 24,
) -> StreamingQuery:
    """Maintain sales totals per store and UTC hour.

    Rows with a null timestamp or a delay over ``max_delay_hours`` are quarantined in ``set_aside``.
    """
    subtotals = BatchLog(
        target, "subtotals", schema(_STORE_HOUR_SCHEMA, revenue_cents=BIGINT, dt=DATE)
    )
    group_keys = ["store_id", "window_start", "dt"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_on_time = _arrived_within(max_delay_hours)
        write_batch(batch.filter(~is_on_time), batch_id, set_aside)
        windowed = batch.withColumns(
            {"window_start": hour_start("ts"), "dt": utc_date("ts")}
        )
        batch_totals = subtotals.record(
            aggregate_sales(windowed.filter(is_on_time), *group_keys), batch_id
        )
        grouped = subtotals.on(collect_dates(batch_totals)).groupBy(*group_keys)
        totals = grouped.agg(
            *sum_columns("transaction_rows", "units_sold", "revenue_cents")
        )
        target.replace(totals.select("*", revenue()))

    return for_each_batch(transactions, process_batch, target, "hourly_sales", every)


def start_trending(
    transactions: DataFrame,
    target: Table,
    every: str | None = None,
    window_hours: int = 3,
    k: int = 5,
) -> StreamingQuery:
    """Maintain the top ``k`` SKUs by units sold across all stores, in windows that slide hourly."""
    subtotal_schema = schema(
        window_start=TIMESTAMP, sku=BIGINT, units_sold=BIGINT, dt=DATE
    )
    subtotals = BatchLog(target, "subtotals", subtotal_schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        window = F.window("ts", f"{window_hours} hours", "1 hour")
        batch_totals = aggregate_sales(
            filter_purchases(batch), window, "sku"
        ).withColumns(
            {"window_start": F.col("window.start"), "dt": utc_date("window.start")}
        )
        affected_subtotals = subtotals.on(
            collect_dates(subtotals.record(batch_totals, batch_id))
        )
        totals = affected_subtotals.groupBy("dt", "window_start", "sku").agg(
            *sum_columns("units_sold")
        )
        order_by = [F.desc("units_sold"), "sku"]
        target.replace(
            get_top_k_per_group(totals, ["window_start"], order_by, k, "units_rank")
        )

    return for_each_batch(transactions, process_batch, target, "trending", every)


def start_trading_sessions(
    transactions: DataFrame,
    target: Table,
    every: str | None = None,
    gap_minutes: int = 30,
    max_delay_hours: int = 72,
) -> StreamingQuery:
    """Maintain each store's trading sessions, including those still open.

    An inactivity gap longer than ``gap_minutes`` ends a session, and a late row can merge two
    sessions. Sessions are partitioned by end date, so a batch rewrites only the partitions it
    could affect.
    """
    gap_seconds = gap_minutes * SECONDS_PER_MINUTE

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sales = batch.filter(_arrived_within(max_delay_hours))
        (start_date,) = sales.agg(
            utc_date(F.min("ts") - timedelta(seconds=gap_seconds))
        ).first()
        if start_date is None:
            return
        target.prepare()
        days = [day for day in target.partitions() if day >= start_date]
        already_merged = days and target.read(days).filter(
            F.col("batch_id") == batch_id
        ).take(1)
        if not already_merged:
            batch_columns = {"batch_id": F.lit(batch_id)}
            target.rewrite(
                days,
                lambda df: _merge_sessions(df, sales, gap_seconds).withColumns(
                    batch_columns
                ),
            )

    return for_each_batch(
        transactions, process_batch, target, "trading_sessions", every
    )


def _merge_sessions(
    existing_sessions: DataFrame, sales: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge new sales into existing sessions.

    Sales in the same tumbling window of ``gap_seconds`` always belong to one session.
    Pre-aggregating them leaves only a few dozen intervals per day to sort, even for the busiest
    store.
    """
    periods = sales.groupBy(
        "store_id", period_index("ts", gap_seconds).alias("period")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("transaction_rows"),
        sum_or_zero(cents("total_price")).alias("revenue_cents"),
    )
    new_intervals = periods.drop("period")
    intervals = new_intervals.union(
        existing_sessions.withColumn("revenue_cents", cents("revenue")).select(
            *new_intervals.columns
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        intervals.withColumn(
            "after_pause",
            micros_between(previous_end, "first_ts") > gap_seconds * MICROS_PER_SECOND,
        )
        .withColumn("session", F.count_if("after_pause").over(store_window))
        .groupBy("store_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *sum_columns("transaction_rows", "revenue_cents"),
        )
    )
    return sessions.select("*", revenue(), utc_date("last_ts").alias("dt"))
