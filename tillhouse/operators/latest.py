"""Deduplicate by key. Both functions aggregate, so duplicates are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_col: str = "ingested_at"
) -> DataFrame:
    """Return the latest row per key by ``order_col``. Rows that tie must be exact duplicates.

    Columns are aggregated individually, so numeric rows use a hash aggregate with no sort.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    agg_exprs = [F.max_by(name, order_col).alias(name) for name in value_cols]
    return (
        df.groupBy(*keys)
        .agg(F.max(order_col).alias(order_col), *agg_exprs)
        .select(*df.columns)
    )


def get_max_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``; nulls sort lowest and strings by bytes.

    The remaining columns break ties, so the result does not depend on input order.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(*df.columns)
