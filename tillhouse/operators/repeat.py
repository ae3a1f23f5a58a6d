"""Replicate rows according to a count column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_BUNDLE_SIZE = 256
_MAX_BUNDLES = 10_000


def replicate_rows(df: DataFrame, num_copies: Column, cluster_by: str) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least 1), for a write partitioned by ``cluster_by``.

    Only one row per bundle of copies is shuffled, and it is exploded after the shuffle. A row with
    a very high count is split into many bundles, which are distributed across tasks.
    """
    bundle_size = F.greatest(F.ceil(num_copies / _MAX_BUNDLES), F.lit(_MIN_BUNDLE_SIZE))
    bundles = df.withColumn("_size", bundle_size).select(
        "*",
        F.posexplode(F.sequence(num_copies, F.lit(1), -F.col("_size"))).alias(
            "_no", "_left"
        ),
    )
    return (
        bundles.withColumn("_spread", F.expr("_no div 64"))
        .hint("rebalance", cluster_by, "_spread")
        .withColumn("_copy", F.expr("explode(sequence(1, least(_left, _size)))"))
        .select(*df.columns)
    )
