"""Shared helpers for deduplicating, filtering and aggregating transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, from_cents, sum_or_zero
from tillhouse.operators.latest import get_latest_rows


def current_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the latest version of each."""
    return get_latest_rows(transactions, ["transaction_id"])


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep rows that represent demand, excluding returns and zero quantities."""
    return transactions.filter("quantity > 0")


def aggregate_sales(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``transaction_rows``, ``units_sold`` and ``revenue_cents`` per group.

    Null totals count as 0. Reports aggregate before joining, so hot SKUs shuffle only a few rows.
    """
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("transaction_rows"),
        F.sum("quantity").alias("units_sold"),
        sum_or_zero(cents("total_price")).alias("revenue_cents"),
    )


def revenue() -> Column:
    """Convert ``revenue_cents`` to a ``revenue`` column in currency units."""
    return from_cents("revenue_cents").alias("revenue")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]
