"""Exact set similarity joins that avoid generating a row per pair and shared member.

Sets are numbered and assigned to blocks. Each member becomes one row per block, listing the
positions of the sets that contain it. The intersection sizes between two blocks are then a matrix
product over their common members. Only the selected pairs are emitted as rows.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import number_rows, get_top_k_per_group
from tillhouse.scratch import materialize

# Serialize this module's code with the tasks, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 512

# Number of hash buckets used to distribute the members of one block pair across tasks.
_LANES = 32


def find_similar_sets(
    members: DataFrame, threshold: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return overlapping set pairs, ``a`` < ``b``, with a Jaccard index of at least ``threshold``.

    ``members`` must contain distinct (integer set id, member) rows. The result also includes the
    exact ``size_a``, ``size_b``, ``shared`` and ``jaccard``.
    """
    return _compare_blocks(members, block_size, lambda jaccard: jaccard >= threshold)


def find_nearest_sets(
    members: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``k`` most similar sets for each set ``a``, breaking ties by id.

    Input and output columns are the same as for :func:`find_similar_sets`.
    """

    def top_k_mask(jaccard: np.ndarray) -> np.ndarray:
        ranks = (
            np.argsort(-jaccard, axis, kind="stable").argsort(axis) for axis in (0, 1)
        )
        return np.minimum(*ranks) < k

    symmetric_pairs = _compare_blocks(members, block_size, top_k_mask).selectExpr(
        "stack(2, a, b, size_a, size_b, b, a, size_b, size_a) AS (a, b, size_a, size_b)",
        "shared",
        "jaccard",
    )
    return get_top_k_per_group(
        symmetric_pairs, ["a"], [F.desc("jaccard"), "b"], k, "n"
    ).drop("n")


def _compare_blocks(
    members: DataFrame, block_size: int, mask_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the set pairs that ``mask_fn`` selects from each block pair's Jaccard matrix."""
    members = members.toDF("id", "member")
    sets = materialize(
        number_rows(members.groupBy("id").count(), ["id"]).rows.selectExpr(
            "id",
            "count",
            f"(row_no - 1) div {block_size} AS block",
            f"int((row_no - 1) % {block_size}) AS place",
        )
    )
    block_sets = sets.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("id", "count")))
    )
    inverted_index = (
        members.join(sets, "id").groupBy("member", "block").agg(F.collect_list("place"))
    )

    def count_intersections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shared = np.zeros((block_size, block_size), np.int64)
        for batch in batches:
            left, right = (
                _build_incidence_matrix(batch[side]) for side in ("left", "right")
            )
            shared[: left.shape[1], : right.shape[1]] += (left.T @ right).astype(
                np.int64
            )
        block_pair = batch.select(["lower", "upper"])[:1]
        yield block_pair.append_column(
            "shared", [np.trim_zeros(shared.ravel(), "b").tobytes()]
        )

    def select_pairs(partials: pa.Table) -> pa.Table:
        (ids_a, sizes_a), (ids_b, sizes_b) = (
            partials[side][0].values.flatten() for side in "ab"
        )
        shared = np.zeros(block_size**2, np.int64)
        for partial in partials["shared"]:
            counts = np.frombuffer(partial.as_buffer(), np.int64)
            shared[: len(counts)] += counts
        shared = shared.reshape(block_size, -1)[: len(ids_a), : len(ids_b)]
        shared[ids_a.to_numpy()[:, None] == ids_b.to_numpy()] = 0
        jaccard = shared / (sizes_a.to_numpy()[:, None] + sizes_b.to_numpy() - shared)
        is_ordered = ids_a.to_numpy()[:, None] < ids_b.to_numpy()
        a, b = np.nonzero(mask_fn(jaccard) & is_ordered & (shared > 0))
        ids = {"a": ids_a.take(a), "b": ids_b.take(b)}
        sizes = {"size_a": sizes_a.take(a), "size_b": sizes_b.take(b)}
        return pa.table(
            ids | sizes | {"shared": shared[a, b], "jaccard": jaccard[a, b]}
        )

    id_type = members.schema["id"].dataType.simpleString()
    schema = f"a {id_type}, b {id_type}, size_a long, size_b long, shared long, jaccard double"
    return (
        inverted_index.toDF("member", "lower", "left")
        .join(inverted_index.toDF("member", "upper", "right"), "member")
        .filter("lower <= upper")
        .withColumn("lane", F.pmod(F.xxhash64("member"), _LANES))
        .groupBy("lower", "upper", "lane")
        .applyInArrow(count_intersections, "lower long, upper long, shared binary")
        .join(block_sets.toDF("lower", "a"), "lower")
        .join(block_sets.toDF("upper", "b"), "upper")
        .groupBy("lower", "upper")
        .applyInArrow(select_pairs, schema)
    )


def _build_incidence_matrix(positions: pa.ListArray) -> np.ndarray:
    """Build a member-by-set matrix with a 1 wherever the set contains the member."""
    columns = positions.flatten().to_numpy()
    matrix = np.zeros((len(positions), columns.max() + 1), np.float32)
    matrix[np.repeat(np.arange(len(positions)), positions.value_lengths()), columns] = 1
    return matrix
