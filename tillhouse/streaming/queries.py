"""Run streaming jobs on a dataset folder: each replays its input and returns the final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import KPIS_SCHEMA, TRANSACTIONS_SCHEMA
from tillhouse.sinks.table import copy_to_scratch_table, create_scratch_table
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.replay import LandingReplay, TableReplay, run_replays
from tillhouse.streaming import alerts, tables, trading
from tillhouse.streaming.batches import BATCH_PARTITION_COLUMNS


def stream_current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each product after all catalog files have landed."""
    replay = LandingReplay.by_file(Dataset(spark, folder).lines, "file_path")
    target = create_scratch_table(
        spark,
        "current_catalog",
        tables.CURRENT_CATALOG_SCHEMA,
        tables.LAYER_PARTITION_COLUMNS,
    )
    run_replays(partial(tables.start_current_catalog, replay.landing, target), replay)
    current_products = tables.get_current_products(target.read())
    return current_products.drop("file_path", "landing_no", "line_no", "layer")


def stream_transaction_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales table with duplicate deliveries removed."""
    replay = TableReplay.in_arrival_order(Dataset(spark, folder).transactions)
    target = create_scratch_table(spark, "sales", TRANSACTIONS_SCHEMA)
    run_replays(partial(tables.start_sales_table, replay.stream(), target), replay)
    return target.read().drop("ingested_at")


def stream_kpi_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI table with all corrections applied."""
    dataset = Dataset(spark, folder)
    replay = TableReplay.in_arrival_order(dataset.transactions)
    target = create_scratch_table(spark, "kpis", KPIS_SCHEMA)
    start_query = partial(
        tables.start_kpi_table,
        replay.stream(),
        dataset.products,
        dataset.inventory,
        target,
    )
    run_replays(start_query, replay)
    return target.read().drop("ingested_at")


def stream_warehouse_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table with each staged date overwritten by its latest export."""
    dataset = Dataset(spark, folder)
    replay = TableReplay.by_file(dataset.staged, "file_name")
    target = copy_to_scratch_table(dataset.warehouse, "warehouse")
    run_replays(partial(tables.start_restatement, replay.stream(), target), replay)
    return target.read()


def stream_hourly_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly sales per store, excluding rows that arrived more than a day late."""
    replay = TableReplay.in_arrival_order(Dataset(spark, folder).transactions)
    target = create_scratch_table(spark, "hourly_sales", trading.HOURLY_SALES_SCHEMA)
    quarantine = create_scratch_table(
        spark, "set_aside", trading.LATE_TRANSACTIONS_SCHEMA, BATCH_PARTITION_COLUMNS
    )
    run_replays(
        partial(trading.start_hourly_sales, replay.stream(), target, quarantine), replay
    )
    return target.read().drop("dt")


def stream_trending_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five SKUs by units sold in each three-hour sliding window."""
    replay = TableReplay.in_arrival_order(
        Dataset(spark, folder).transactions.drop("transaction_id")
    )
    target = create_scratch_table(spark, "trending", trading.TRENDING_SCHEMA)
    run_replays(partial(trading.start_trending, replay.stream(), target), replay)
    return target.read().drop("dt")


def stream_trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's trading sessions, separated by inactivity gaps."""
    replay = TableReplay.in_arrival_order(
        Dataset(spark, folder).transactions.drop("transaction_id")
    )
    target = create_scratch_table(spark, "sessions", trading.SESSIONS_SCHEMA)
    run_replays(
        partial(trading.start_trading_sessions, replay.stream(), target), replay
    )
    return target.read().drop("batch_id", "dt")


def stream_low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all low-stock and recovery alerts for each SKU and store."""
    replay = TableReplay.in_arrival_order(Dataset(spark, folder).inventory)
    target = create_scratch_table(
        spark, "low_stock_alerts", alerts.LOW_STOCK_ALERTS_SCHEMA
    )
    run_replays(partial(alerts.start_low_stock_alerts, replay.stream(), target), replay)
    return target.read()


def stream_oversell_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for sales that exceed the recently reported available stock."""
    dataset = Dataset(spark, folder)
    sales_replay = TableReplay.in_arrival_order(dataset.transactions)
    inventory_replay = TableReplay.in_arrival_order(dataset.inventory)
    target = create_scratch_table(
        spark, "oversell_alerts", alerts.OVERSELL_ALERTS_SCHEMA
    )
    start_query = partial(
        alerts.start_oversell_alerts,
        sales_replay.stream(),
        inventory_replay.stream(),
        target,
    )
    run_replays(start_query, sales_replay, inventory_replay)
    return target.read()
