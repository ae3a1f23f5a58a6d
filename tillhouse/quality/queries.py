"""Quality queries on a dataset folder. They write to scratch space; failed checks do not raise."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import audits, configured, deliveries, publishing, suites
from tillhouse.schemas import INVENTORY_SCHEMA, TRANSACTIONS_SCHEMA
from tillhouse.scratch import create_scratch_folder
from tillhouse.sinks.table import create_scratch_table
from tillhouse.sources.dataset import Dataset

VALIDATED_TABLES = [
    "product_snapshots",
    "store_inventory",
    "store_transactions",
    "staged_kpis",
]

_BATCH_NAME = "whole_dataset"


def quality_suite_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result of every configured rule."""
    dataset = Dataset(spark, folder)
    tables = {name: dataset.table(name) for name in VALIDATED_TABLES}
    reports_path = create_scratch_folder(spark, "reports")
    return configured.run_suites(
        dataset.rules, tables, reports_path, _BATCH_NAME, fail=False
    )


def raw_type_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run null and type checks on each raw catalog file."""
    return suites.build_raw_type_report(Dataset(spark, folder).lines)


def price_consistency_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each snapshot's prices, discounts and sale flags are consistent."""
    reports_path = create_scratch_folder(spark, "reports")
    return suites.check_prices(
        Dataset(spark, folder).products, reports_path, _BATCH_NAME, fail=False
    )


def kpi_rule_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each KPI export, release those that pass and return the report."""
    load_folder = create_scratch_folder(spark, "released")
    reports_path = create_scratch_folder(spark, "reports")
    return suites.release_exports(
        Dataset(spark, folder).staged, load_folder, reports_path, _BATCH_NAME
    )


def transactions_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish incoming transactions and return both the published and quarantined rows."""
    sales = create_scratch_table(spark, "sales", TRANSACTIONS_SCHEMA, named=True)
    quarantine = create_scratch_table(
        spark, "rejected_sales", publishing.REJECTED_TRANSACTIONS_SCHEMA
    )
    publishing.publish_transactions(
        Dataset(spark, folder).transactions, sales, quarantine
    )
    return quarantine.read().unionByName(sales.read(), allowMissingColumns=True)


def inventory_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish incoming inventory counts and return both the published and quarantined rows."""
    inventory = create_scratch_table(spark, "inventory", INVENTORY_SCHEMA, named=True)
    quarantine = create_scratch_table(
        spark, "rejected_inventory", publishing.REJECTED_INVENTORY_SCHEMA
    )
    publishing.publish_inventory(
        Dataset(spark, folder).inventory, inventory, quarantine
    )
    return quarantine.read().unionByName(inventory.read(), allowMissingColumns=True)


def referential_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales with no matching product or inventory record."""
    dataset = Dataset(spark, folder)
    return audits.referential_gaps(
        dataset.transactions, dataset.products, dataset.inventory
    )


def store_feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report feed completeness and timeliness per store and day."""
    dataset = Dataset(spark, folder)
    return deliveries.check_feed_completeness(dataset.transactions, dataset.inventory)


def delivery_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile transaction ingestion delays per store."""
    return deliveries.profile_ingestion_delays(Dataset(spark, folder).transactions)


def redelivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate and superseded rows overstate daily revenue."""
    return deliveries.reconcile_redeliveries(Dataset(spark, folder).transactions)


def catalog_snapshot_health(spark: SparkSession, folder: str) -> DataFrame:
    """Flag catalog snapshots with a large drop in total or priced SKUs."""
    return deliveries.check_snapshot_health(Dataset(spark, folder).products)


def transaction_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions whose unit price differs from the catalog price."""
    dataset = Dataset(spark, folder)
    return audits.audit_prices(dataset.transactions, dataset.products)


def daily_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily statistics for the catalog, inventory and sales measures."""
    dataset = Dataset(spark, folder)
    return audits.profile_columns_by_day(
        {name: dataset.table(name) for name in audits.MEASURE_COLUMNS}
    )
