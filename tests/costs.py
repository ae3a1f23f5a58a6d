"""Helpers for measuring a job's shuffle size."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df, make_sale
from tillhouse.schemas import TRANSACTIONS_SCHEMA

NUM_SALES = 60_000
ID_BYTES = NUM_SALES * 128


def sales_with_long_ids(spark: SparkSession) -> DataFrame:
    """Return two partitions of sales that differ only by transaction id.

    The ids are hashes, so they resist compression, and they total ``ID_BYTES`` bytes.
    """
    sales = spark.range(0, NUM_SALES, 1, 2).crossJoin(
        F.broadcast(create_df(spark, TRANSACTIONS_SCHEMA, [make_sale()]))
    )
    return sales.withColumn("transaction_id", F.expr("sha2(string(id), 512)")).drop(
        "id"
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total size of the shuffle files it writes.

    The files are polled while the job runs because Spark may clean them up soon after use.
    """
    existing_files, file_sizes, done = _get_shuffle_file_sizes(spark), {}, False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not done:
            done = wait([future], timeout=0.05).done
            file_sizes |= _get_shuffle_file_sizes(spark)
    future.result()
    return sum(size for path, size in file_sizes.items() if path not in existing_files)


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
