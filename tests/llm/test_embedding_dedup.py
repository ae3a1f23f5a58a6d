from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import counted, reference_component_ids, with_conflicting_columns
from tillhouse.llm import embedding_dedup
from tillhouse.llm import proximity_graph as graphs
from tillhouse.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from tillhouse.llm.vectors import normalize_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clusters(sizes, noise, seed=0):
    """Generate unit vectors clustered around random centroids.

    A ``noise`` of 0.27 gives a within-cluster cosine similarity of about 0.93.
    """
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.normal(size=(len(sizes), 64)), sizes, axis=0)
    vectors = normalize_rows(centroids) + noise * normalize_rows(
        rng.normal(size=centroids.shape)
    )
    return normalize_rows(rng.permutation(vectors))


def search(spark, vectors, labels, **settings):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist())
    embeddings = spark.createDataFrame(list(rows), SCHEMA)
    groups = find_near_duplicate_vectors(embeddings, 0.93, GraphSettings(**settings))
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return groups, np.array(sorted(groups.rows.collect())), adjacency


def test_large_cluster_does_not_degrade_recall_for_other_pairs():
    vectors = np.vstack(
        [
            generate_clusters([700], 0.1),
            generate_clusters([2, 3, 5] * 60 + [1] * 600, 0.26, seed=1),
        ]
    )
    vectors = np.random.default_rng(2).permutation(vectors).astype(np.float32)
    medoids = graphs.find_medoids(vectors, 0.93)
    graph = graphs.build_graph(vectors, medoids, degree=24, beam=24, alpha=1.2)
    actual = graphs.range_search(vectors, graph, [medoids], 24, 0.93)
    expected = (vectors @ vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)
    in_large_cluster = expected.sum(axis=1) > 100
    assert actual[in_large_cluster].sum() == expected[in_large_cluster].sum()
    assert (
        expected[~in_large_cluster].sum()
        >= actual[~in_large_cluster].sum()
        >= 0.98 * expected[~in_large_cluster].sum()
    )


def test_recall_near_threshold_with_two_level_sharding(spark):
    vectors = generate_clusters([2, 2, 3, 6] * 100 + [1] * 1_200, 0.27)
    labels = np.arange(len(vectors)) % 5 == 0
    groups, actual, adjacency = search(
        spark, vectors, labels, shard_size=400, fanout=8, overlap=3
    )
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all()
    assert actual[:, 1].sum() >= 0.93 * adjacency.sum() > 1_000
    assert groups.recall == pytest.approx(
        actual[:, 1].sum() / adjacency.sum(), abs=0.03
    )
    expected_components = np.array(
        reference_component_ids(adjacency, list(range(len(vectors))))
    )
    assert (expected_components[actual[:, 2]] == expected_components).all()


def test_cluster_larger_than_shard_has_exact_link_counts(spark):
    vectors = generate_clusters([500, 40, 2] + [1] * 400, 0.1)
    vectors = np.vstack([vectors, vectors[:200], 3 * [vectors[0]]])
    _, actual, adjacency = search(
        spark, vectors, np.zeros(len(vectors)), shard_size=150
    )
    assert actual[:, 1].tolist() == adjacency.sum(axis=1).tolist()
    assert actual[:, 2].tolist() == reference_component_ids(
        adjacency, list(range(len(vectors)))
    )


def test_failed_recall_audit_retries_with_wider_search_or_raises(spark, monkeypatch):
    vectors = generate_clusters([2] * 300, 0.26)
    labels = np.zeros(600)
    low_recall_settings = {"shard_size": 100, "overlap": 1, "sample_size": 50}
    _, actual, adjacency = search(spark, vectors, labels, **low_recall_settings)
    assert actual[:, 1].sum() >= 0.95 * adjacency.sum()
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="audited links"):
        search(spark, vectors, labels, **low_recall_settings)


def test_handles_edge_case_vectors(spark):
    def unit_vector(degrees):
        return [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ]
    singletons = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (40, unit_vector(0), None),
        (41, unit_vector(0), None),
        (42, unit_vector(0), 2),
        (43, [1.0], 1),
    ]
    chain = [
        (3, unit_vector(0), 1),
        (2, unit_vector(20), 1),
        (1, unit_vector(40), 1),
        (4, unit_vector(62), 1),
    ]
    scaled = [(5, [-1e300, 0.0], 1), (6, [-1e-300, 0.0], 1), (None, [-1.0, 0.0], 1)]
    duplicates = [
        (7, unit_vector(270), 1),
        (7, unit_vector(270), 1),
        (None, None, None),
    ]
    df = spark.createDataFrame([*singletons, *chain, *scaled, *duplicates], SCHEMA)
    assert counted(
        find_near_duplicate_vectors(with_conflicting_columns(df)).rows
    ) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id, _, _ in singletons),
            *[(3, 1, 1, False), (2, 2, 1, False), (1, 1, 1, True), (4, 0, 4, True)],
            *[(5, 2, 5, True), (6, 2, 5, False), (None, 2, 5, False)],
            *[(7, 1, 7, True), (7, 1, 7, True), (None, 0, None, True)],
        ]
    )
