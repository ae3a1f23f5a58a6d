"""Spark sessions for the command line. The library itself runs on any session it is given."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets streaming queries, which run in cloned sessions, share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

_LOCAL_CONFIG = {
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Listing local files is faster on the driver than through a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``master``, defaulting to the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(map=_COMMON_CONFIG)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_CONFIG)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's codec, defaulting to Zstandard as Snappy cannot compress random IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream started inside the block keeps them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
