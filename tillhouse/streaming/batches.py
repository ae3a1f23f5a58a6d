"""Building blocks for idempotent ``foreachBatch`` handlers."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.calendar import week_start
from tillhouse.operators.days import collect_dates
from tillhouse.operators.joins import join_null_safe
from tillhouse.schemas import BIGINT, DATE, schema
from tillhouse.scratch import cached
from tillhouse.sinks.table import Table

# Partitioning for append-only tables: a retried batch overwrites its own partition.
BATCH_PARTITION_COLUMNS = ["batch_id"]


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    target: Table,
    job_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each batch, checkpointed per job under ``target``.

    For a streaming aggregation, each batch contains only the groups that received new rows.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode("update")
        .option("checkpointLocation", f"{target.location}/_checkpoints/{job_name}")
        .trigger(**trigger)
        .start()
    )


def write_batch(df: DataFrame, batch_id: int, target: Table) -> None:
    """Write a batch's rows to a table that is partitioned by ``batch_id``."""
    if "batch_id" not in target.partition_by:
        raise ValueError(f"{target.location} must be partitioned by batch_id")
    target.replace(df.withColumn("batch_id", F.lit(batch_id)))


def append_new_rows(df: DataFrame, key_columns: Sequence[str], target: Table) -> None:
    """Append rows whose key is not yet in ``target``, scanning only their date partitions."""
    with cached(df):
        if days := collect_dates(df):
            existing_keys = target.read(days).select(*key_columns)
            target.append(join_null_safe(df, existing_keys, key_columns, "left_anti"))


class BatchLog:
    """A log of each batch's rows by date, from which any date can be recomputed at any time.

    Used instead of streaming state when late rows must not be dropped. That state would have to
    stay on the executors indefinitely, whereas the log is read only for the affected dates.
    """

    def __init__(
        self, target: Table, name: str, columns: StructType, date_column: str = "dt"
    ):
        log_schema = schema(columns, week=DATE, batch_id=BIGINT)
        self._table = target.companion(name, log_schema, ["week", "batch_id"])
        self._by = date_column

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows, which must include the log's date column, and read them back."""
        log_rows = df.withColumns(
            {"week": week_start(self._by), "batch_id": F.lit(batch_id)}
        )
        weeks = self._table.replace(log_rows, clustered=True).partitions
        return self._table.read(weeks).filter(F.col("batch_id") == batch_id)

    def on(self, days: Collection[date]) -> DataFrame:
        """Return the rows from all batches for the given dates."""
        weeks = {day - timedelta(days=day.weekday()) for day in days}
        return self._table.read(weeks).filter(F.col(self._by).isin(list(days)))

    def since(self, start_date: date) -> DataFrame:
        """Return the rows from all batches dated on or after ``start_date``."""
        weeks = [
            week
            for week in self._table.partitions()
            if week + timedelta(weeks=1) > start_date
        ]
        return self._table.read(weeks).filter(
            F.col(self._by) >= F.lit(str(start_date)).cast("date")
        )
