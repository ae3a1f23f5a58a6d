import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import anchors, queries, suffix_dedup
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings


def reference_suffix_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(spark, rows, length, **options):
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), length, **options
    )
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept)
        for r in result.collect()
    ]
    assert Counter(actual) == Counter(reference_suffix_dedup(rows, length))


@given(st.lists(st.text("ab", max_size=70), min_size=1, max_size=6), st.integers(1, 20))
@settings(max_examples=300, deadline=None, database=None)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, window):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_TILE", 16)
        runs = anchors.find_anchor_runs(np.frombuffer(data, np.uint8), offsets, window)
    positions, anchor_by_window = [], {}
    for text_index, start, num_windows, anchor_offset, anchor in zip(*runs):
        for i in range(start, start + num_windows):
            positions.append((text_index, i - offsets[text_index]))
            window_anchor = anchor, anchor_offset - (i - start)
            assert (
                anchor_by_window.setdefault(data[i : i + window], window_anchor)
                == window_anchor
            )
    assert positions == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - window + 1)
    ]


def test_minimum_duplicate_length_is_inclusive(spark):
    long, short, repeated = (
        generate_text(90, seed).encode("ascii", "ignore").decode() for seed in (1, 2, 3)
    )
    rows = [
        (1, f"<{long[:200]}> <{short[:199]}>"),
        (2, f"({short[:199]}) ({long[:200]})"),
        (3, f"{repeated[:250]}|{repeated[:250]}"),
        (4, long[:100]),
        (5, long[100:200]),
        (6, "z" * 200),
        (7, "y" * 201),
    ]
    result = sorted(remove_duplicate_substrings(documents(spark, rows, 1)).collect())
    spans = [list(map(tuple, row.spans)) for row in result]
    assert spans == [
        [(1, 201)],
        [(203, 403)],
        [(0, 250), (251, 501)],
        [],
        [],
        [],
        [(0, 201)],
    ]


def test_edge_cases_and_shared_passages_match_brute_force(spark):
    rng = random.Random(2)
    passages = [
        generate_text(rng.randint(5, 90), rng.randrange(150)) for _ in range(600)
    ]
    rows = [(n, " ".join(passages[n::150])) for n in range(150)]
    assert_matches_reference(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            (-9, EDGE_CASE_ROWS[-2][1][150_000:151_000]),
            (-10, "é🙂" * 90),
        ],
        200,
    )


@pytest.mark.parametrize("length", [1, 9, 16, 21])
def test_custom_minimum_lengths_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(100)]
    assert_matches_reference(spark, [*rows, (100, "c")], length)


def test_phrase_shared_by_all_documents_is_split_across_buckets(spark, monkeypatch):
    max_bucket_sizes = []

    def record_max_bucket_size(segments, length, original=suffix_dedup._unique_windows):
        max_bucket_sizes.append(max(counted(segments, "bucket").values()))
        return original(segments, length)

    monkeypatch.setattr(suffix_dedup, "_unique_windows", record_max_bucket_size)
    phrase = generate_text(40, 0).encode("ascii", "ignore").decode()[:190]
    rows = [
        (
            n,
            f"{generate_text(30, n % 190 + 1)}{phrase}{generate_text(30, n % 170 + 500)}",
        )
        for n in range(200)
    ]
    assert_matches_reference(spark, rows, 200, bucket_segments=8)
    assert max_bucket_sizes[0] <= 8


def test_query_matches_brute_force_on_sample(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    rows = queries.read_documents(spark, dataset_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_suffix_dedup(rows, 200)
    ]
    assert counted(queries.suffix_array_dedup(spark, dataset_dir)) == Counter(expected)
