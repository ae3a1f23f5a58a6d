"""Compaction of the small files that repeated appends leave in date partitions."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.functions.file_names import parse_partition_date
from tillhouse.operators.days import max_date
from tillhouse.scratch import materialize
from tillhouse.sinks.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 64_000_000
LATE_ARRIVAL_DAYS = 7


def compact(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_age_days: int = LATE_ARRIVAL_DAYS,
) -> DataFrame:
    """Compact settled partitions that have more files than their size requires, changing no rows.

    A partition is settled once it is ``min_age_days`` older than the latest, when late arrivals are
    rare. Newer partitions, and those within the file limit, are left untouched. Returns one row per
    ``dt`` with ``settled``, ``files_before``, ``files_after`` and ``bytes_after``.
    """
    table.prepare()
    before = after = _get_partition_file_stats(table, min_age_days)
    target_files = F.ceil(F.col("bytes") / target_file_bytes)
    needs_compaction = F.col("settled") & (F.col("files") > target_files)
    # Compacted files compress better, so another pass may reduce the file count further.
    while file_counts := dict(
        after.filter(needs_compaction).select("dt", target_files).collect()
    ):
        table.rewrite(
            file_counts,
            lambda df: df,
            check=_require_same_rows,
            arrange=lambda df: _repartition_round_robin(df, file_counts),
        )
        log.info("compacted %d dates of %s", len(file_counts), table.location)
        previous = after
        after = _get_partition_file_stats(table, min_age_days)
        if (
            after.select("dt", "files")
            .exceptAll(previous.select("dt", "files"))
            .isEmpty()
        ):
            raise RuntimeError(
                "the session's limit on rows per file keeps files from growing"
            )
    return before.selectExpr("dt", "settled", "files AS files_before").join(
        after.selectExpr("dt", "files AS files_after", "bytes AS bytes_after"), "dt"
    )


def _get_partition_file_stats(table: Table, min_age_days: int) -> DataFrame:
    """Snapshot each partition's ``files`` and ``bytes`` using only the file listing."""
    listing = table.spark.read.format("binaryFile").load(table.location)
    dt = parse_partition_date(F.substring_index("path", "/", -2)).alias("dt")
    stats = listing.groupBy(dt).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
    age_days = F.date_diff(max_date(stats), "dt")
    return materialize(stats.withColumn("settled", age_days >= min_age_days))


def _repartition_round_robin(
    df: DataFrame, file_counts: Mapping[date, int]
) -> DataFrame:
    """Distribute each date's rows round-robin over one task per target file."""
    num_tasks, task_ranges = 0, {}
    for day, count in file_counts.items():
        task_ranges[str(day)], num_tasks = {
            "first": num_tasks,
            "count": count,
        }, num_tasks + count
    ranges_by_date = typed_literal(
        task_ranges, "map<string, struct<first: int, count: int>>"
    )
    task_range = ranges_by_date[F.col("dt").cast("string")]
    task_id = (
        task_range["first"] + F.monotonically_increasing_id() % task_range["count"]
    )
    return df.withColumn("task", task_id.cast("int")).repartitionById(num_tasks, "task")


def _require_same_rows(old: DataFrame, new: DataFrame) -> None:
    def get_checksums(df: DataFrame) -> set:
        row_hash = F.xxhash64(*old.columns, *map(F.isnull, old.columns))
        checksum = F.sum(row_hash.cast("decimal(38)"))
        return set(df.groupBy("dt").agg(F.count("*"), checksum).collect())

    if mismatched := sorted(
        {str(row.dt) for row in get_checksums(old) ^ get_checksums(new)}
    ):
        raise RuntimeError(
            f"the copy of {', '.join(mismatched)} differs; the old files are kept"
        )
