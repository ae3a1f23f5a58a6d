"""Read landed catalog files: every ``*.jsonl`` under a folder, recursively."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.file_names import (
    parse_partition_date,
    part_row_offset,
    source_file_name,
)
from tillhouse.schemas import STRING, schema
from tillhouse.sinks.table import Table
from tillhouse.sources import ANY_FILE_AGE_OPTIONS, ALL_FILES_OPTIONS
from tillhouse.storage import SharedPath

_SCHEMA = "value string"
_OPTIONS = {**ALL_FILES_OPTIONS, "pathGlobFilter": "*.jsonl", "lineSep": "\n"}


def read_lines(spark: SparkSession, root: str, since: date | None = None) -> DataFrame:
    """Read each line as ``raw_line``, with its ``file_path`` relative to ``root``.

    Large files are split across tasks, and files not dated ``since`` or later are never opened.
    """
    text_df = spark.read.schema(_SCHEMA).options(**_OPTIONS).text(root)
    file_path = source_file_name(SharedPath(spark, root).uri())
    if since:
        text_df = text_df.filter(parse_partition_date(file_path) >= since)
    return text_df.select(
        file_path.alias("file_path"), F.col("value").alias("raw_line")
    )


def read_numbered_lines(
    spark: SparkSession, root: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`read_lines`, with a 1-based ``line_no``, optionally limited to ``paths``.

    Each file split is numbered independently, then offset by the line count of preceding splits.
    """
    sources = root if paths is None else [f"{root}/{path}" for path in paths]
    text_df = spark.read.schema(_SCHEMA).options(**_OPTIONS).text(sources)
    lines = text_df.select(
        source_file_name(SharedPath(spark, root).uri()).alias("file_path"),
        part_row_offset().alias("part_start"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("raw_line"),
    )
    split_keys = ["file_path", "part_start", "split_start"]
    running_total = F.sum("count").over(
        Window.partitionBy(*split_keys[:2]).orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .withColumn("shift", running_total - F.col("count"))
    )
    split_line_no = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("place")
    )
    line_no = F.col("part_start") + F.col("shift") + split_line_no
    return lines.join(offsets, split_keys).select(
        "file_path", line_no.alias("line_no"), "raw_line"
    )


def get_landing_log(spark: SparkSession, root: str) -> Table:
    """Return the log table to which a file's ``path`` is appended each time it lands.

    A file stream reads each path only once, so it would miss a day whose files land again.
    """
    return Table(spark, f"{root}/_landings", schema(path=STRING), ())


def stream_landings(spark: SparkSession, root: str) -> DataFrame:
    """Stream the entries of :func:`get_landing_log` as they are appended."""
    log = get_landing_log(spark, root)
    log.prepare()
    return (
        spark.readStream.schema(log.schema)
        .options(**ANY_FILE_AGE_OPTIONS)
        .parquet(log.location)
    )
