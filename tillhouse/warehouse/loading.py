"""Strategies for loading staged files into the fact table: append, or merge by key.

Use only one strategy per table, since each tracks only the files that it has processed.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.days import collect_dates
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.latest import get_max_rows
from tillhouse.operators.upsert import upsert
from tillhouse.schemas import BIGINT, DATE, GRAIN_KEYS, STRING
from tillhouse.session import session_settings
from tillhouse.sinks.table import Table, WriteResult
from tillhouse.sources.stage import stream_stage
from tillhouse.streaming.batches import for_each_batch

log = logging.getLogger(__name__)

LOAD_HISTORY_SCHEMA = schemas.schema(
    source_file=STRING, dt=DATE, row_count=BIGINT, load_no=BIGINT
)
NIGHTLY_KPIS = schemas.schema(schemas.WAREHOUSE_KPIS_SCHEMA, loaded_on=DATE)

FILES_PER_LOAD = 10_000

# Sentinel load number for files already in the table before its first load.
_ALREADY_LOADED = -1
# Deduplicate updates per key by keeping the latest export; ties go to the last file and row.
_DEDUP_ORDER_COLUMNS = ["ingested_at", "source_file", "row_no"]


@dataclass(frozen=True)
class LoadReport:
    """The number of files loaded from the stage and their total row count."""

    files: int = 0
    rows: int = 0


def load_history(target: Table) -> Table:
    """Return the table that tracks files loaded into ``target`` and their row counts per date."""
    return target.companion("load_history", LOAD_HISTORY_SCHEMA, ["load_no"])


def copy_into(stage: str, target: Table, files_per_load: int = FILES_PER_LOAD) -> int:
    """Append each Parquet file under ``stage`` exactly once and return the number of rows added.

    Previously processed files are skipped without being opened. Only the first call reads the
    target, to seed the load history from ``source_file``. Rows are not deduplicated by key, so a
    day that was exported twice appears twice.
    """

    def append_batch(batch_df: DataFrame, files_df: DataFrame, is_retry: bool) -> None:
        if is_retry:
            target.rewrite(
                collect_dates(files_df),
                lambda existing_df: _replace_rows_by_source_file(
                    existing_df, files_df, batch_df
                ),
            )
        else:
            target.append(batch_df)

    return _load_new_files(
        stage, target, append_batch, maxFilesPerTrigger=str(files_per_load)
    ).rows


def load_nightly(stage: str, target: Table, loaded_on: date) -> LoadReport:
    """Copy new files to a staging table, then upsert its rows into ``target`` by key.

    Files are tracked as in :func:`copy_into` and still count as loaded after all their rows have
    been replaced. An update is dropped if its key already has a row from a later export. Only
    dates with updates are read.
    """
    staging_schema = schemas.schema(NIGHTLY_KPIS, row_no=BIGINT)
    staging_table = target.companion("staging", staging_schema, ())

    def merge_batch(batch_df: DataFrame, files_df: DataFrame, _: bool) -> None:
        staging_table.replace(batch_df.withColumn("loaded_on", F.lit(loaded_on)))
        latest_updates_df = get_max_rows(
            staging_table.read(), GRAIN_KEYS, _DEDUP_ORDER_COLUMNS
        )
        target.rewrite(
            collect_dates(files_df),
            lambda existing_df: upsert(
                existing_df,
                _drop_stale_updates(latest_updates_df, existing_df),
                GRAIN_KEYS,
            ),
        )

    return _load_new_files(stage, target, merge_batch)


def merge_into(staged_df: DataFrame, target: Table) -> WriteResult:
    """Upsert staged rows by day, SKU and store, rewriting only the dates that have updates.

    The rows are first copied to a staging table, so the merge reads a consistent snapshot even if
    files arrive while it runs. The latest export per key is kept, with ties going to the last file
    and row. It overwrites existing rows even if they are newer.
    """
    staging_table = target.companion("staging", schemas.STAGED_KPIS_SCHEMA, ())
    staging_table.replace(staged_df)
    updates_df = staging_table.read().withColumnRenamed("file_name", "source_file")
    return target.rewrite(
        collect_dates(updates_df),
        lambda existing_df: upsert(
            existing_df, updates_df, GRAIN_KEYS, _DEDUP_ORDER_COLUMNS
        ),
    )


def merge_stage(stage: str, target: Table) -> None:
    """Apply :func:`merge_into` to the files under ``stage`` that have not been merged yet."""
    _process_new_files(
        stage, target, "merge", lambda batch_df, _: merge_into(batch_df, target)
    )


def _process_new_files(
    stage: str,
    target: Table,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
    **options: str,
) -> None:
    with session_settings(target.spark, {"spark.sql.caseSensitive": "false"}):
        staged_df = stream_stage(target.spark, stage, **options)
        for_each_batch(staged_df, process_batch, target, job_name).awaitTermination()


def _load_new_files(
    stage: str,
    target: Table,
    write_batch: Callable[[DataFrame, DataFrame, bool], None],
    **options: str,
) -> LoadReport:
    """Call ``write_batch`` with the new files' rows, their load history entries and a retry flag.

    Files are recorded in the history before their rows are written. If the entry already exists,
    an interrupted run may have written some or all of those rows.
    """
    history_table = load_history(target)
    batch_counts = [(0, 0)]

    def build_history_entries(df: DataFrame, load_no: int) -> DataFrame:
        files_df = df.groupBy("source_file", "dt").agg(F.count("*").alias("row_count"))
        return files_df.withColumn("load_no", F.lit(load_no))

    def load_batch(staged_df: DataFrame, load_no: int) -> None:
        batch_df = staged_df.withColumnRenamed("file_name", "source_file")
        is_retry = load_no in history_table.partitions()
        if not is_retry:
            new_files_df = build_history_entries(batch_df, load_no).join(
                history_table.read(), "source_file", "left_anti"
            )
            if not history_table.replace(new_files_df).rows:
                return
        files_df = history_table.read([load_no])
        write_batch(
            batch_df.join(files_df, "source_file", "left_semi"), files_df, is_retry
        )
        batch_counts.append(
            files_df.agg(
                F.count_distinct("source_file"), sum_or_zero("row_count")
            ).first()
        )

    target.prepare()
    seeded_marker = history_table.folder / "_seeded"
    if not seeded_marker.exists():
        history_table.replace(build_history_entries(target.read(), _ALREADY_LOADED))
        seeded_marker.touch()
    _process_new_files(stage, target, "copy", load_batch, **options)
    report = LoadReport(*map(sum, zip(*batch_counts)))
    log.info("loaded %s from %s into %s", report, stage, target.location)
    return report


def _replace_rows_by_source_file(
    existing_df: DataFrame, files_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    return existing_df.join(files_df, "source_file", "left_anti").unionByName(
        batch_df.select(*existing_df.columns)
    )


def _drop_stale_updates(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    last_ingested_df = existing_df.groupBy(*GRAIN_KEYS).agg(
        F.max("ingested_at").alias("newest")
    )
    joined_df = join_null_safe(updates_df, last_ingested_df, GRAIN_KEYS, "left")
    return joined_df.filter("newest IS NULL OR newest <= ingested_at")
