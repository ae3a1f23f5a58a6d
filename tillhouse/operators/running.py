"""Running aggregates over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in each group, or null for the first row.

    ``chunk_col`` must be non-null and non-decreasing in ``order_by`` order. Each group is
    partitioned by chunk, and only one row per chunk is needed to propagate the maximum.
    """
    chunk_keys = [*keys, chunk_col]
    chunk_max = df.groupBy(*chunk_keys).agg(F.max(value).alias("_peak"))
    prior_chunks_max = chunk_max.select(
        *chunk_keys,
        F.max("_peak").over(_preceding_window(keys, [chunk_col])).alias("_carried")
    )
    preceding_max = F.greatest(
        F.max(value).over(_preceding_window(chunk_keys, order_by)), "_carried"
    )
    return (
        df.join(prior_chunks_max, chunk_keys)
        .withColumn(output_col, preceding_max)
        .drop("_carried")
    )


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
