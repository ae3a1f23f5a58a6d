"""Run the daily pipelines on a dataset folder, each in a new scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.marts.kpis import CatalogJoinMode
from tillhouse.plans.daily import Lakehouse, run_full, run_gated, run_incremental
from tillhouse.plans.stages import RunFailed
from tillhouse.quality.gates import QualityGate
from tillhouse.quality.rules import ValidationError
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.dataset import Dataset


def daily_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse after a full run from the API log, joining sales to every snapshot."""
    data = Dataset(spark, folder)
    lake = Lakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    run_full(
        data.responses, data.transactions, data.inventory, lake, CatalogJoinMode.ALL
    )
    return lake.warehouse.read().drop("ingested_at", "source_file")


def daily_run_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop an incremental run after the mart stage, resume it and return the warehouse."""
    data = Dataset(spark, folder)
    lake = Lakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    lake.products.copy_in(data.products)
    lake.warehouse.copy_in(data.warehouse)
    inputs = data.lines, data.transactions, data.inventory
    run_incremental(*inputs, lake, run_id="daily", stop_after="mart")
    run_incremental(*inputs, lake, run_id="daily")
    return lake.warehouse.read().drop("ingested_at", "source_file")


def daily_run_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rule's result and the warehouse totals, with and without stopping on failure."""
    data = Dataset(spark, folder)
    return _run_with_quality_gate(spark, data, True).union(
        _run_with_quality_gate(spark, data, False)
    )


def _run_with_quality_gate(
    spark: SparkSession, data: Dataset, stop_on_failure: bool
) -> DataFrame:
    lake = Lakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    lake.products.copy_in(data.products)
    lake.warehouse.copy_in(data.warehouse)
    gate = QualityGate(data.rules, "daily", stop_on_failure)
    try:
        run_gated(data.lines, data.transactions, data.inventory, lake, gate)
    except RunFailed as error:
        if not isinstance(error.__cause__, ValidationError):
            raise
    row_count, units = (
        lake.warehouse.read().agg(F.count("*"), sum_or_zero("units_sold")).first()
    )
    return spark.read.parquet(lake.suite_reports).select(
        F.lit(stop_on_failure).alias("stop_on_failure"),
        *("stage", "suite", "rule", "checked", "failed", "success"),
        F.lit(row_count).cast("bigint").alias("warehouse_rows"),
        F.lit(units).cast("bigint").alias("warehouse_units"),
    )
