"""Bin packing of document pieces into sequences, using large-item matching and best fit.

A sequence can hold at most two pieces longer than a third of its capacity. These are paired
greedily, the longest with the longest that still fits. Shorter pieces are then placed by best-fit
decreasing: longest first, each into the smallest gap that fits it.

Pieces of equal length are interchangeable, so both steps are planned on the length histogram, whose
size depends only on the capacity. Each piece's position is then derived from its rank among pieces
of the same length. The result is the same as packing the whole corpus piece by piece.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.llm.columns import bisect
from tillhouse.llm.documents import pack_other_columns
from tillhouse.llm.tokens import tokenize_documents
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

SEQUENCE_CAPACITY = 1024
EOS_TOKEN_ID = 2


class Placement(NamedTuple):
    """A run of consecutive sequences, each with ``each`` pieces of ``length`` from ``offset``."""

    length: int
    each: int
    offset: int
    first_sequence: int
    sequences: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return the rows of :func:`tokenize_documents` with their ``sequence_id`` and ``offset``."""
    return pack_pieces(
        tokenize_documents(docs, tokenizer_path, capacity, eos_token_id), capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset``, both contiguous from 0.

    Every row gets its own position, including duplicates. Rows of equal length are ordered by a row
    hash. Existing columns with either output name are replaced and all others are preserved. Empty
    input gives empty output. Raises ``ValueError`` if a length is null or not in 1 to ``capacity``.
    """
    num_buckets = get_shuffle_partitions(pieces.sparkSession)
    passthrough = pack_other_columns(pieces, "sequence_id", "offset")
    # Salt each length into buckets ("lane") so that no single task has to rank all of its pieces.
    salted_pieces = materialize(
        pieces.select(passthrough, F.col("length").cast("int"))
        .withColumn("draw", F.xxhash64("rest"))
        .withColumn("lane", F.pmod("draw", F.lit(num_buckets)))
    )
    bucket_sizes = materialize(salted_pieces.groupBy("length", "lane").count())
    histogram = dict(bucket_sizes.groupBy("length").sum("count").take(capacity + 1))
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every length must be between 1 and {capacity}")

    plan = sorted(plan_sequences(histogram, capacity))
    *first_ranks, _ = accumulate(
        (step.each * step.sequences for step in plan), initial=0
    )
    length_offsets = list(
        accumulate((histogram.get(length, 0) for length in range(capacity)), initial=0)
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    rank_offset = (
        typed_literal(length_offsets, "array<long>")[F.col("length")]
        + running_count
        - F.col("count")
    )
    bucket_offsets = bucket_sizes.select("length", "lane", rank_offset.alias("before"))
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )

    fields = ", ".join(f"{name} long" for name in (*Placement._fields, "first_rank"))
    steps = [
        step._asdict() | {"first_rank": rank} for step, rank in zip(plan, first_ranks)
    ]
    step_index = bisect(first_ranks, "long", F.col("rank")) - 1
    return (
        salted_pieces.join(
            broadcast_if_small(bucket_offsets, len(histogram) * num_buckets),
            ["length", "lane"],
        )
        .withColumn("rank", F.col("before") + rank_in_bucket)
        .withColumn(
            "step", typed_literal(steps, f"array<struct<{fields}>>")[step_index]
        )
        .selectExpr(
            "rest.*",
            "step.first_sequence + (rank - step.first_rank) div step.each AS sequence_id",
            "step.offset + (rank - step.first_rank) % step.each * step.length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the packing plan from a histogram of piece lengths."""
    remaining = Counter(histogram)
    pool = _SequencePool(capacity)
    max_small_length = capacity // 3

    for length in range(capacity, max_small_length, -1):
        while remaining[length]:
            candidate_lengths = range(
                min(length, capacity - length), max_small_length, -1
            )
            paired_length = next(
                (
                    other
                    for other in candidate_lengths
                    if remaining[other] > (other == length)
                ),
                None,
            )
            pattern = Counter([length, paired_length] if paired_length else [length])
            num_sequences = min(
                remaining[size] // count for size, count in pattern.items()
            )
            pool.fill(capacity, pattern, num_sequences)
            remaining.subtract(
                {size: count * num_sequences for size, count in pattern.items()}
            )

    for length in range(max_small_length, 0, -1):
        while remaining[length]:
            # After receiving a piece, a sequence remains the best fit until another no longer fits.
            gap = pool.tightest_gap(length)
            per_sequence = min(gap // length, remaining[length])
            remaining[length] -= per_sequence * pool.fill(
                gap, {length: per_sequence}, remaining[length] // per_sequence
            )
    return pool.placements


class _SequencePool:
    """Runs of consecutive, equally filled sequences, keyed by remaining capacity (gap)."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._runs = defaultdict(list, {capacity: [range(1 << 62)]})

    def tightest_gap(self, length: int) -> int:
        return next(
            gap for gap in range(length, self._capacity + 1) if self._runs.get(gap)
        )

    def fill(
        self, gap: int, piece_counts: Mapping[int, int], max_sequences: int
    ) -> int:
        """Add the pieces to up to ``max_sequences`` sequences with this gap and return how many."""
        run = self._runs[gap].pop()
        allocated = run[:max_sequences]
        remainder = run[max_sequences:]
        if remainder:
            self._runs[gap].append(remainder)
        for length, count in piece_counts.items():
            offset = self._capacity - gap
            self.placements.append(
                Placement(length, count, offset, allocated.start, len(allocated))
            )
            gap -= length * count
        self._runs[gap].append(allocated)
        return len(allocated)
