"""Range-partition documents into size-balanced shards using a DataFrame-only histogram sort.

Splitters are computed from exact counts rather than a sample. Each pass counts the bytes below a
set of probe keys, and the next pass refines only the intervals whose splitter is not yet within
tolerance. These passes scan a narrow table of keys and sizes; the documents are shuffled once.
"""

from bisect import bisect_right
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.llm.columns import bisect
from tillhouse.llm.documents import document_id, pack_other_columns, document_text
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

_PROBES_PER_PASS = 4096


class _Splitter(NamedTuple):
    position: str
    rows_below: int


@dataclass(frozen=True, order=True)
class _Interval:
    """An inclusive position range ``[low, high]`` with byte and row counts within and below it."""

    low: str
    high: str
    size: int
    rows: int
    size_below: int = 0
    rows_below: int = 0

    @property
    def beyond(self) -> str:
        return f"{self.high}0"

    @property
    def has_one_key(self) -> bool:
        return self.low.partition("/")[0] == self.high.partition("/")[0]

    def miss(self, target: int) -> int:
        """Return the distance in bytes from cumulative size ``target`` to the nearer endpoint."""
        return min(target - self.size_below, self.size_below + self.size - target)

    def splitter(self, target: int) -> _Splitter:
        if self.miss(target) == target - self.size_below:
            return _Splitter(self.low, self.rows_below)
        return _Splitter(self.beyond, self.rows_below + self.rows)


def shard_documents(
    docs: DataFrame, shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Range-partition by ``key`` into balanced shards, adding ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 byte length of the text (0 if null or empty) plus one. ``slot`` is the
    consecutive zero-based row index within a shard, in key order. Each boundary is off by at most
    ``tolerance`` times the shard size or half the largest document, whichever is greater, so a
    shard may be empty when documents are few or very large.

    ``key`` must be string or binary, and null sorts as an empty key. It defaults to a hash of the
    text, which randomizes the corpus order and keeps duplicates adjacent. Rows with the same key
    are ordered by a hash of id and text, and are split across shards only if the bound above
    requires it; exact duplicate rows are never split. Existing columns with the output names are
    replaced and all others are preserved. Empty input yields empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = _hex_hash(document_text()) if key is None else F.hex(key.cast("binary"))
    # The slash sorts before every hex digit, so positions preserve key order.
    position = F.concat(
        F.coalesce(key, F.lit("")),
        F.lit("/"),
        _hex_hash(document_id(), document_text()),
    )
    size = F.coalesce(F.octet_length(document_text()).cast("long"), F.lit(0)) + 1
    keyed_df = docs.select(
        pack_other_columns(docs, "size", "shard", "slot"),
        position.alias("position"),
        size.alias("size"),
    )

    # Sort each shard across several partitions so it does not have to fit in a single task.
    parts_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // shards)
    tolerances = [
        0.25 / parts_per_shard if i % parts_per_shard else tolerance
        for i in range(1, shards * parts_per_shard)
    ]
    splitters = _find_splitters(
        materialize(keyed_df.select("position", "size")),
        [tol / shards for tol in tolerances],
    )
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % parts_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    partition_id = bisect(
        [splitter.position for splitter in splitters], "string", F.col("position")
    )
    row_index = F.row_number().over(Window.partitionBy("part").orderBy("position")) - 1
    return (
        keyed_df.withColumn("part", partition_id)
        .repartitionById(shards * parts_per_shard, "part")
        .select(
            "rest.*",
            "size",
            F.expr(f"int(part div {parts_per_shard})").alias("shard"),
            (
                typed_literal(slot_offsets, "array<long>")[F.col("part")] + row_index
            ).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``, each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _hex_hash(*cols: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(*cols)), 16, "0")


def _find_splitters(keys_df: DataFrame, tolerances: list[float]) -> list[_Splitter]:
    """Find splitters that divide the total size evenly.

    ``tolerances`` gives the allowed error of each splitter as a fraction of the total size.
    """
    *totals, max_row_size = keys_df.agg(*_interval_aggs(), F.max("size")).first()
    full_range = _Interval(*totals)
    if not full_range.rows:
        return []
    targets = [
        full_range.size * (i + 1) // (len(tolerances) + 1)
        for i in range(len(tolerances))
    ]

    def has_converged(interval: _Interval, target: int, tolerance: float) -> bool:
        is_indivisible = interval.low == interval.high
        is_small_group = interval.has_one_key and interval.size <= max_row_size
        return (
            is_indivisible
            or is_small_group
            or interval.miss(target) <= tolerance * full_range.size
        )

    enclosing = [full_range] * len(targets)
    while to_refine := {
        args[0]
        for args in zip(enclosing, targets, tolerances)
        if not has_converged(*args)
    }:
        intervals = sorted(
            {*enclosing} - to_refine | {*_probe(keys_df, sorted(to_refine))}
        )
        byte_offsets = [interval.size_below for interval in intervals]
        enclosing = [
            intervals[bisect_right(byte_offsets, target) - 1] for target in targets
        ]
    return [interval.splitter(target) for interval, target in zip(enclosing, targets)]


def _probe(keys_df: DataFrame, intervals: list[_Interval]) -> list[_Interval]:
    """Split each interval at evenly spaced probes in one pass and return non-empty subintervals.

    The probes are all values of the first hex digits at which the interval's endpoints differ.
    The driver collects at most ``_PROBES_PER_PASS`` rows or 16 per interval, whichever is greater.
    """
    num_digits = max(1, ((_PROBES_PER_PASS // len(intervals)).bit_length() - 1) // 4)
    prefix_lengths = [
        len(commonprefix([interval.low, interval.high])) + num_digits
        for interval in intervals
    ]
    bounds = [
        bound for interval in intervals for bound in (interval.low, interval.beyond)
    ]
    prefix_length = typed_literal(prefix_lengths, "array<int>")[F.col("parent")]
    histogram_df = (
        keys_df.withColumn("ends_below", bisect(bounds, "string", F.col("position")))
        .filter("ends_below % 2 = 1")
        .withColumn("parent", F.shiftright("ends_below", 1))
        .groupBy("parent", F.left("position", prefix_length).alias("probe"))
        .agg(*_interval_aggs())
    )
    subintervals, current_parent = [], None
    for parent, _, low, high, size, rows in sorted(histogram_df.collect()):
        if parent != current_parent:
            current_parent = parent
            size_below = intervals[parent].size_below
            rows_below = intervals[parent].rows_below
        subintervals.append(_Interval(low, high, size, rows, size_below, rows_below))
        size_below = size_below + size
        rows_below = rows_below + rows
    return subintervals


def _interval_aggs() -> list[Column]:
    return [F.min("position"), F.max("position"), F.sum("size"), F.count("*")]
