"""Column expressions derived from a product's regular and sale prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_sale() -> Column:
    """Return whether ``sale_price`` is below ``regular_price``; null if either is null."""
    return F.col("sale_price") < F.col("regular_price")


def discount_pct() -> Column:
    """Return the percent discount: negative for a markup, 0 unless ``regular_price`` is positive."""
    regular_price = F.col("regular_price")
    return F.when(
        regular_price > 0, (regular_price - F.col("sale_price")) / regular_price * 100
    ).otherwise(0.0)
