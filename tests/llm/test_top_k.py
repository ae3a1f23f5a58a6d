from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import counted, with_conflicting_columns
from tillhouse.llm import top_k
from tillhouse.llm.top_k import (
    IndexSettings,
    index_vectors,
    quantize_vector,
    search_top_k,
)

SMALL_INDEX_SETTINGS = IndexSettings(
    pivots=12, annulus_rows=16, leaf_rows=64, page_leaves=4, block_queries=16
)


def reference_top_k(rows, queries, k, skip_own=True):
    for query_id, query in queries:
        candidates = [row for row in rows if not (skip_own and row[0] == query_id)]
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def search(spark, rows, queries, k, **options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    queries_df = spark.createDataFrame(queries, "query_id long, vector array<long>")
    index = index_vectors(vectors_df, SMALL_INDEX_SETTINGS)
    return counted(
        search_top_k(index, with_conflicting_columns(queries_df), k, **options)
    )


def generate_vectors(kind):
    rng = np.random.default_rng(4)
    if kind == "unequal lengths":
        return rng.integers(-50, 50, (700, 6)) * rng.integers(0, 30, (700, 1))
    if kind == "ties and a hot vector":
        return rng.permutation(
            np.vstack([rng.integers(-1, 2, (400, 4)), np.ones((300, 4), int)])
        )
    return 2**29 + rng.integers(-3, 3, (700, 5))


@pytest.mark.parametrize(
    "kind", ["unequal lengths", "ties and a hot vector", "beyond doubles"]
)
def test_results_match_brute_force(spark, kind):
    rows = list(enumerate(generate_vectors(kind).tolist()))
    assert search(spark, rows, rows[::10], 20) == Counter(
        reference_top_k(rows, rows[::10], 20)
    )


def test_bounds_prune_most_leaves(spark, monkeypatch):
    visit_counts = []

    def record_visit_count(index, queries, visits, *args, original=top_k._visit):
        visit_counts.append(visits.count())
        return original(index, queries, visits, *args)

    monkeypatch.setattr(top_k, "_visit", record_visit_count)
    rng = np.random.default_rng(1)
    vectors = np.tile(1_000 * np.eye(8, dtype=int), (160, 1)) + rng.integers(
        -20, 20, (1_280, 8)
    )
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows, rows[:40], 5, skip_own=False)
    assert actual == Counter(reference_top_k(rows, rows[:40], 5, skip_own=False))
    assert sum(visit_counts) < 0.3 * 40 * (1_280 / SMALL_INDEX_SETTINGS.leaf_rows)


def test_handles_edge_cases_and_k_larger_than_leaf_size(spark):
    rows = [
        (1, []),
        (2, [0, 0]),
        (3, [5]),
        (4, [1, 2, 3]),
        (4, [1, 2, 3]),
        (4, [-9, 0, 0]),
    ]
    rows += [(n, [n % 7, -n]) for n in range(10, 110)]
    invalid_rows = [(None, [9]), (5, None), (6, [1, None]), (7, [2**62])]
    queries = [*rows[:6], (200, [1, 1, 1, 1, 1])]
    actual = search(spark, rows + invalid_rows, queries + invalid_rows, 150)
    assert actual == Counter(reference_top_k(rows, queries, 150))


def test_returns_no_results_when_index_has_no_other_vectors(spark):
    assert not search(spark, [(0, [1])], [(0, [1])], 3)
    assert not search(spark, [], [(0, [1])], 3)


def test_quantization_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.5, -0.001, 0.0156], [], None, [None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(list(enumerate(vectors)), "n int, x array<float>")
    actual = sorted(df.select("n", quantize_vector(F.col("x"), 64)).collect())
    assert [row[1] for row in actual] == [[32, -1, 0], [], None, None, None, None]
