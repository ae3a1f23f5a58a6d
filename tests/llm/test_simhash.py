import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    reference_component_ids,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries, simhash
from tillhouse.llm.simhash import (
    find_simhash_groups,
    find_spanning_edges,
    remove_near_duplicates,
)

NEAR_DUPLICATE_ROWS = [
    (n, f"{generate_text(900, n % 7)} {generate_text(n % 5, n)}") for n in range(120)
]
SHORT_ROWS = [(200, "Two Words"), (201, " two\x0bWORDS\n"), (202, "É a"), (203, "é a")]
ROWS = [*NEAR_DUPLICATE_ROWS, *SHORT_ROWS, *EDGE_CASE_ROWS]


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_simhash_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = np.array([reference_fingerprint(row[1]) for row in rows], "u8")
    components = reference_component_ids(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, ids
    )
    return list(zip(ids, fingerprints.view(np.int64).tolist(), components))


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints by flipping a few random bits of earlier ones."""
    rng = np.random.default_rng(5)
    fingerprints = [0, 2**64 - 1, *rng.integers(0, 2**64, 4, np.uint64).tolist()]
    for _ in range(count):
        flip_mask = sum(
            1 << bit for bit in {*rng.integers(0, 64, rng.integers(1, 6)).tolist()}
        )
        fingerprints.append(
            fingerprints[rng.integers(min(len(fingerprints), 40))] ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_candidate_pairs_match_brute_force_pivot_filter():
    fingerprints = generate_clustered_fingerprints(1_500)
    cells = (fingerprints % 2).astype(np.int64)
    pivot_dists = np.bitwise_count(simhash._PIVOTS[:6, None] ^ fingerprints)
    lower_bounds = np.abs(
        pivot_dists[:, :, None].astype(np.int8) - pivot_dists[:, None].astype(np.int8)
    ).max(axis=0)
    expected = np.argwhere(np.triu((lower_bounds <= 2) & (cells[:, None] == cells), 1))
    actual = np.sort(
        np.hstack(list(simhash._find_candidate_pairs(cells, pivot_dists, 2))), axis=0
    ).T
    assert sorted(actual.tolist()) == expected.tolist()


@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 100), (1, 10_000), (2, 40), (4, 10_000)]
)
def test_spanning_edges_give_same_components_as_all_pairs(spark, distance, block_size):
    fingerprints = generate_clustered_fingerprints(1_200)
    signed = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    within_distance = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    adjacency = np.zeros_like(within_distance)
    index_by_fingerprint = {value: i for i, value in enumerate(signed)}
    for source, target in find_spanning_edges(
        fingerprints_df, distance, block_size
    ).collect():
        adjacency[index_by_fingerprint[source], index_by_fingerprint[target]] = True
    assert reference_component_ids(
        adjacency | adjacency.T, signed
    ) == reference_component_ids(within_distance, signed)


def test_groups_match_brute_force_on_edge_cases(spark):
    expected = reference_simhash_groups(ROWS)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    docs = with_conflicting_columns(documents(spark, ROWS))
    assert counted(find_simhash_groups(docs)) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, (doc_id, _, group_id) in zip(ROWS, reference_simhash_groups(ROWS))
        if doc_id == group_id
    }
    assert counted(deduplicated_df, "doc_id", "text", "stays") == Counter(
        (*row, "stays") for row in expected
    )


def test_query_matches_brute_force_on_sample(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    rows = queries.read_documents(spark, dataset_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{bits % 2**64:016x}", group_id)
        for doc_id, bits, group_id in reference_simhash_groups(rows)
    ]
    assert counted(queries.simhash_near_dedup(spark, dataset_dir)) == Counter(expected)
