"""Ranking and running totals that avoid shuffling a whole group or table into one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize


def get_top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``rank_col``.

    Spark pushes a limit on a single ``row_number`` below the shuffle, so a group's final task
    reads at most ``k`` rows per input partition regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with ``row_no`` and ``running_total`` columns, and the final value of each."""

    rows: DataFrame
    count: int
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column | None = None
) -> NumberedRows:
    """Add a global 1-based row number and a running total of the integer ``amount``.

    ``order_by`` must order the rows uniquely. The table is range-partitioned on it, then each
    partition is numbered independently and offset by the totals of the preceding partitions. The
    partitions are materialized first because their bounds are sampled and would change if the
    plan were recomputed.
    """
    amount = F.lit(0) if amount is None else amount
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_amount": amount}
        )
    )
    # One row per shuffle partition is collected here and broadcast below.
    stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.sum("_amount")).collect()
    )
    *row_offsets, count = accumulate((size for _, size, _ in stats), initial=0)
    *amount_offsets, total = accumulate(
        (subtotal for _, _, subtotal in stats), initial=0
    )
    offsets = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _, _ in stats], pa.int32()
            ),
            "row_no": pa.array(row_offsets, pa.int64()),
            "running_total": pa.array(amount_offsets, pa.int64()),
        }
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    numbered = joined.select(
        *df.columns,
        (F.col("row_no") + F.row_number().over(window)).alias("row_no"),
        (F.col("running_total") + F.sum("_amount").over(window)).alias("running_total"),
    )
    return NumberedRows(numbered, count, total)
