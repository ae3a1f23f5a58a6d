"""Money is stored as doubles but summed as integer cents, so totals never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: str) -> Column:
    """Convert the double column ``amount`` to integer cents, rounding half away from zero.

    Casting a double to a decimal is slow, so it is only done where floating-point error could
    change the result: values close to half a cent, and very large ones. Returns null if the
    amount is null or the cents overflow 64 bits.
    """
    return F.expr(
        f"""CASE WHEN abs({amount}) < 1e11 AND abs({amount} * 100 - rint({amount} * 100)) < 0.49D
                 THEN bigint(rint({amount} * 100))
                 ELSE try_cast(try_cast({amount} AS DECIMAL(19, 2)) * 100 AS BIGINT) END"""
    )


def from_cents(value: Column | str) -> Column:
    """Convert cents to a currency amount as a double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double") / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
