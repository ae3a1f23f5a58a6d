"""Read the warehouse stage: exported KPI Parquet files, found recursively under a folder.

Columns are matched by name, regardless of order or case, and missing columns are null. Files from
a partitioned table have no ``dt`` column, so it is parsed from the partition path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.file_names import part_row_offset, source_file_name
from tillhouse.sources import ALL_FILES_OPTIONS
from tillhouse.storage import SharedPath


def read_stage(spark: SparkSession, root: str) -> DataFrame:
    """Read all staged rows, adding ``file_name`` relative to ``root`` and a 1-based ``row_no``."""
    reader = spark.read.schema(schemas.KPIS_SCHEMA).options(**ALL_FILES_OPTIONS)
    return _with_file_metadata(reader.parquet(root), root)


def stream_stage(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream rows from staged files as they arrive."""
    reader = spark.readStream.schema(schemas.KPIS_SCHEMA).options(
        **ALL_FILES_OPTIONS, **options
    )
    return _with_file_metadata(reader.parquet(root), root)


def _with_file_metadata(df: DataFrame, root: str) -> DataFrame:
    with_metadata = df.select(
        source_file_name(SharedPath(df.sparkSession, root).uri()).alias("file_name"),
        (part_row_offset() + F.col("_metadata.row_index") + 1).alias("row_no"),
        *schemas.KPIS_SCHEMA.names,
    )
    partition_date = F.substring(
        F.substring_index("file_name", "dt=", -1), 1, 10
    ).try_cast("date")
    return with_metadata.withColumn("dt", F.coalesce("dt", partition_date))
