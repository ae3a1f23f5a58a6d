"""Incremental refresh of the KPI table for late-arriving sales and stock counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.kpis import build_kpis
from tillhouse.sinks.table import Table, WriteResult


def refresh_kpis(
    transactions: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    target: Table,
    before: datetime | None = None,
) -> WriteResult:
    """Rebuild only the dates with rows ingested since the last refresh.

    The first refresh is a full build. Rows ingested at or after ``before`` are deferred to a later
    run; pass a cutoff safely in the past while ingestion is in progress. The ``ingested_at``
    watermark is stored with the table after the write, so the next run redoes an interrupted one.
    """
    progress_dir = target.folder / "_progress"
    watermark_files = progress_dir.names()
    if before is not None:
        transactions = transactions.filter(F.col("ingested_at") < F.lit(before))
        inventory = inventory.filter(F.col("ingested_at") < F.lit(before))
    new_records = transactions.select("dt", "ingested_at").union(
        inventory.select("dt", "ingested_at")
    )
    if watermark_files:
        watermark = (progress_dir / watermark_files[-1]).read_json()["ingested_micros"]
        new_records = new_records.filter(
            F.col("ingested_at") > F.timestamp_micros(F.lit(watermark))
        )
    max_ingested_by_date = dict(
        new_records.groupBy("dt").agg(F.unix_micros(F.max("ingested_at"))).collect()
    )
    if not max_ingested_by_date:
        return WriteResult(0, ())

    is_affected = F.col("dt").isin(list(max_ingested_by_date))
    result = build_kpis(
        transactions.filter(is_affected),
        products,
        inventory.filter(is_affected),
        target,
    )
    watermark_path = progress_dir / f"{len(watermark_files):010d}.json"
    watermark_path.write_json({"ingested_micros": max(max_ingested_by_date.values())})
    return result
