"""Use a Bloom filter to separate possible duplicates from rows whose key is definitely unique.

Grouping by a nearly unique key shuffles every row to find a few duplicates. Here only a hash per
row is shuffled, and rows are flagged map-side. An exact grouping of the flagged rows must then
remove false positives, so hash collisions affect performance but never correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each hash selects one of 2 ** 20 64-bit words and four bit positions in it (six hash bits each).
_WORD_BITS = 20
_MASK_BITS = 4 * 6


def build_duplicate_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the duplicate keys, for :func:`flag_possible_duplicates`.

    The filter has one row per non-zero word, so at most about a million. Beyond roughly ten
    million duplicate keys, its false positive rate becomes increasingly significant.
    """
    key_hash = F.col("_hash")
    duplicate_hashes = (
        rows.groupBy(_hash(rows, keys).alias("_hash")).count().filter("count > 1")
    )
    by_word = duplicate_hashes.groupBy(
        F.shiftright(key_hash, _MASK_BITS).alias("_word")
    )
    return by_word.agg(F.bit_or(_bloom_mask(key_hash)).alias("_bits"))


def flag_possible_duplicates(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add a ``may_repeat`` flag that is constant per key and always true for duplicate keys.

    ``bloom_filter`` must be :func:`build_duplicate_filter` of the same rows. Nulls compare equal.
    """
    key_hash = _hash(rows, keys)
    joined = rows.join(
        F.broadcast(bloom_filter),
        F.shiftright(key_hash, _MASK_BITS) == F.col("_word"),
        "left",
    )
    all_bits_set = (
        F.col("_bits")
        .bitwiseAND(_bloom_mask(key_hash))
        .eqNullSafe(_bloom_mask(key_hash))
    )
    return joined.withColumn("may_repeat", all_bits_set).drop("_word", "_bits")


def _hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Skip collated columns: strings that compare equal can have different bytes and hashes.
    hashable_cols = [
        name for name, dtype in rows.select(*keys).dtypes if "collate" not in dtype
    ]
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(0), *hashable_cols), 64 - _WORD_BITS - _MASK_BITS
    )


def _bloom_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, _MASK_BITS, 6)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
