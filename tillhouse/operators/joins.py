"""Null-safe joins, salted joins for skewed keys, and size-aware broadcast hints."""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

BROADCAST_ROW_LIMIT = 1_000_000

_SALTS_PER_SHARE = 4


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= BROADCAST_ROW_LIMIT else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join in which null keys match each other.

    Each side gets its own shuffle even if it was just grouped by ``keys``. Adaptive query
    execution needs this plan shape to split a skewed partition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys by the integer column ``spread_by``.

    A key is hot if it has more rows than an average shuffle partition. The choice of hot keys only
    affects load balancing, never the result. They are detected eagerly, in a separate Spark job,
    from ``sizes``: one row per key with its ``count``, computed from ``facts`` by default.
    """
    sizes = facts.groupBy(*keys).count() if sizes is None else sizes
    key_hash = F.xxhash64(*keys)
    hot_keys = _group_hot_keys_by_salt_count(sizes, key_hash)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    salt_count = F.coalesce(
        *(F.when(key_hash.isin(hot_keys[n]), n) for n in hot_keys), F.lit(1)
    )
    # Keep the salt non-nullable: nulls never match, and Spark would infer a filter recomputing it.
    salted_facts = facts.withColumn(
        "_salt", F.coalesce(F.pmod(spread_by, salt_count).cast("int"), F.lit(0))
    )
    all_salts = F.expr("explode(sequence(0, _salt - 1))")
    replicated_lookup = lookup.withColumn("_salt", salt_count).withColumn(
        "_salt", all_salts
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _group_hot_keys_by_salt_count(
    sizes: DataFrame, key_hash: Column
) -> dict[int, list[int]]:
    """Group hot key hashes by salt count. There are fewer hot keys than shuffle partitions.

    The salt count scales with the key's share of rows, giving a few salts per partition in total.
    It is rounded up to a power of two, so each key is checked against only a few sets.
    """
    num_partitions = get_shuffle_partitions(sizes.sparkSession)
    skew_ratio = F.col("count") * num_partitions / sizes.agg(F.sum("count")).scalar()
    hot_keys = defaultdict(list)
    for hash_value, ratio in sorted(
        sizes.select(key_hash, skew_ratio.alias("n")).filter("n > 1").collect()
    ):
        hot_keys[min(num_partitions, 1 << ceil(log2(_SALTS_PER_SHARE * ratio)))].append(
            hash_value
        )
    return hot_keys
