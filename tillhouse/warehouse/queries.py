"""Warehouse load and dashboard queries over a dataset folder. Loads write to a scratch copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import utc_date
from tillhouse.scratch import create_scratch_folder
from tillhouse.sinks.named_files import export_rows
from tillhouse.sinks.table import copy_to_scratch_table, create_scratch_table
from tillhouse.sources.dataset import Dataset
from tillhouse.warehouse import changes, dashboards, loading


def warehouse_copy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after appending every staged file that is not loaded yet."""
    dataset = Dataset(spark, folder)
    stage = create_scratch_folder(spark, "stage")
    export_rows(dataset.staged, stage)
    warehouse_table = copy_to_scratch_table(dataset.warehouse, "warehouse")
    loading.copy_into(stage, warehouse_table)
    return warehouse_table.read()


def warehouse_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after upserting the staged rows by day, SKU and store."""
    dataset = Dataset(spark, folder)
    warehouse_table = copy_to_scratch_table(dataset.warehouse, "warehouse")
    loading.merge_into(dataset.staged, warehouse_table)
    return warehouse_table.read()


def warehouse_nightly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after running a nightly load for each file arrival date."""
    dataset = Dataset(spark, folder)
    arrival_dates_df = dataset.staged.groupBy("file_name").agg(
        utc_date(F.max("ingested_at")).alias("night")
    )
    staged_df = dataset.staged.join(arrival_dates_df, "file_name")
    batches_table = create_scratch_table(
        spark, "deliveries", staged_df.schema, ["night"]
    )
    stage = create_scratch_folder(spark, "stage")
    warehouse_table = copy_to_scratch_table(
        dataset.warehouse.selectExpr("*", "date(null) AS loaded_on"), "warehouse"
    )
    for load_date in batches_table.replace(staged_df).partitions:
        export_rows(batches_table.read([load_date]).drop("night"), stage)
        loading.load_nightly(stage, warehouse_table, load_date)
    return warehouse_table.read().withColumn(
        "units_sold", F.col("units_sold").cast("int")
    )


def stage_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes that the latest export of each staged day would apply."""
    dataset = Dataset(spark, folder)
    return changes.build_change_feed(dataset.staged, dataset.warehouse)


def warehouse_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each staged file is fully loaded into the fact table and unchanged."""
    dataset = Dataset(spark, folder)
    return changes.audit_loads(dataset.staged, dataset.warehouse)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return dashboards.top_products(Dataset(spark, folder).warehouse)


def store_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per store with day-over-day changes."""
    return dashboards.compute_sales_trend(Dataset(spark, folder).warehouse)


def category_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, SKU count and stock-out rate per category."""
    return dashboards.compute_category_insights(Dataset(spark, folder).warehouse)
