"""Deterministic pseudorandom values derived from a seed and a row's keys.

``rand()`` depends on partitioning, so its values change when input is split differently or a
task is retried on different data. Hashing the keys gives each row the same value in every run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_RESOLUTION = 2**52


def uniform_int(
    low: Column | int, high: Column | int, seed: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), high - low + 1) + low


def uniform_fraction(seed: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double strictly between 0 and 1."""
    return uniform_int(1, _FRACTION_RESOLUTION - 1, seed, *keys) / _FRACTION_RESOLUTION
