"""Mart queries over a dataset folder. Each mart is written to scratch space and read back."""

from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.kpis import CatalogJoinMode, build_kpis
from tillhouse.marts.published import PublishedMart
from tillhouse.marts.reconciliation import fanout
from tillhouse.marts.refresh import refresh_kpis
from tillhouse.marts.star import StarSchema
from tillhouse.marts.stock_positions import STOCK_POSITIONS_SCHEMA, stock_positions
from tillhouse.quality.publishing import (
    REJECTED_INVENTORY_SCHEMA,
    REJECTED_TRANSACTIONS_SCHEMA,
)
from tillhouse.schemas import INVENTORY_SCHEMA, KPIS_SCHEMA, TRANSACTIONS_SCHEMA
from tillhouse.scratch import create_scratch_folder
from tillhouse.sinks.table import create_scratch_table
from tillhouse.sources.dataset import Dataset


def _build_kpi_mart(
    spark: SparkSession, folder: str, join_mode: CatalogJoinMode
) -> DataFrame:
    dataset = Dataset(spark, folder)
    kpis = create_scratch_table(spark, "kpis", KPIS_SCHEMA, named=True)
    build_kpis(
        dataset.transactions, dataset.products, dataset.inventory, kpis, join_mode
    )
    return kpis.read().drop("ingested_at")


def kpi_mart_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily KPIs using the product data in effect on each date."""
    return _build_kpi_mart(spark, folder, CatalogJoinMode.AS_OF)


def kpi_mart_latest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily KPIs using the latest product data for each SKU."""
    return _build_kpi_mart(spark, folder, CatalogJoinMode.LATEST)


def kpi_mart_all_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily KPIs fanned out across every SKU snapshot and same-day inventory count."""
    return _build_kpi_mart(spark, folder, CatalogJoinMode.ALL)


def kpi_mart_late_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build KPIs as of the start of the last sales date, then refresh and flag ``rebuilt`` dates."""
    dataset = Dataset(spark, folder)
    inputs = dataset.transactions, dataset.products, dataset.inventory
    kpis = create_scratch_table(spark, "kpis", KPIS_SCHEMA)
    (last_sales_date,) = dataset.transactions.agg(F.max("dt")).first()
    if last_sales_date:
        refresh_kpis(
            *inputs,
            kpis,
            before=datetime.combine(last_sales_date, time(), timezone.utc)
        )
    rebuilt_dates = refresh_kpis(*inputs, kpis).partitions
    return (
        kpis.read()
        .drop("ingested_at")
        .withColumn("rebuilt", F.col("dt").isin(*rebuilt_dates))
    )


def kpi_mart_published_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily KPIs from published sales and stock, excluding duplicate and quarantined rows."""
    dataset = Dataset(spark, folder)
    mart = PublishedMart(
        create_scratch_table(spark, "sales", TRANSACTIONS_SCHEMA),
        create_scratch_table(spark, "rejected_sales", REJECTED_TRANSACTIONS_SCHEMA),
        create_scratch_table(spark, "inventory", INVENTORY_SCHEMA),
        create_scratch_table(spark, "rejected_inventory", REJECTED_INVENTORY_SCHEMA),
        create_scratch_table(spark, "kpis", KPIS_SCHEMA, named=True),
    )
    mart.publish(dataset.transactions, dataset.inventory)
    mart.build(dataset.products)
    return mart.kpis.read().drop("ingested_at")


def stock_position_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales joined to stock positions, including stock with no sales."""
    dataset = Dataset(spark, folder)
    mart = create_scratch_table(spark, "stock_positions", STOCK_POSITIONS_SCHEMA)
    mart.replace(stock_positions(dataset.transactions, dataset.inventory))
    return mart.read()


def mart_fanout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much the fan-out from joining all snapshots inflates each day's revenue."""
    dataset = Dataset(spark, folder)
    return fanout(dataset.transactions, dataset.products, dataset.inventory)


def warehouse_star_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales star schema and return its facts joined to their dimensions."""
    dataset = Dataset(spark, folder)
    star_schema = StarSchema(spark, create_scratch_folder(spark, "star"))
    star_schema.publish(dataset.transactions, dataset.products)
    key_columns = ["date_key", "sku", "store_id", "product_key"]
    return star_schema.read().select(
        *key_columns, "week_start", "category", "units_sold", "revenue"
    )
