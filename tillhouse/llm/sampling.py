"""Bounded, deterministic training samples: the rows with the smallest hashes (bottom-k sampling)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_sample_candidate(
    row_hash: Column, population_size: Column | int, sample_size: int
) -> Column:
    """Return whether a 64-bit hash could be among the population's ``sample_size`` smallest.

    About four times ``sample_size`` rows pass, or all rows of a small population. Without this
    pre-filter, a top-k would send ``sample_size`` rows from every input partition to a single task.
    """
    return (row_hash / 2.0**64 + 0.5) * population_size <= F.lit(4.0 * sample_size)
