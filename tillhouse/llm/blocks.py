"""Split arbitrarily large groups into blocks small enough for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_join
from tillhouse.scratch import materialize


def assign_blocks(
    df: DataFrame, group_key: str, block_size: int, salt: Column, at_least: int = 1
) -> DataFrame:
    """Split each group into blocks of about ``block_size`` rows using the integer ``salt``.

    Adds ``members`` (group size), ``blocks`` (block count) and ``block`` (the row's block index).
    Drops rows with a null group key and groups with fewer than ``at_least`` rows. The join is
    salted so that a hot key is never shuffled to a single task.
    """
    sizes = materialize(
        df.groupBy(group_key).count().filter(F.col("count") >= at_least)
    )
    return (
        salted_join(
            df,
            sizes.toDF(group_key, "members"),
            [group_key],
            spread_by=salt,
            sizes=sizes,
        )
        .withColumn("blocks", F.ceil(F.col("members") / block_size))
        .withColumn("block", F.pmod(salt, "blocks"))
    )


def explode_block_pairs(blocked_df: DataFrame) -> DataFrame:
    """Replicate each :func:`assign_blocks` row to every block pair (``lower`` <= ``upper``) it is in.

    Any two rows of a group share a block pair, and no task needs more than two blocks.
    """
    return (
        blocked_df.withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"lower": F.least("block", "other"), "upper": F.greatest("block", "other")}
        )
        .drop("other")
    )
