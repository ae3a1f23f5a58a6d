import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.sharding import shard_documents, write_shards
from tillhouse.session import session_settings

VARIABLE_LENGTH_ROWS = [(n, generate_text(n % 13, n)) for n in range(3_000)]


def assert_balanced(rows, num_shards, tolerance=0.001):
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * num_shards
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = sum(shard_sizes) / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2) + 1
    for shard_number, cumulative_size in enumerate(accumulate(shard_sizes), 1):
        assert abs(cumulative_size - shard_number * target_size) <= max_deviation


@pytest.mark.parametrize(
    ("shards", "tolerance"), [(1, 0.001), (3, 0), (16, 0.001), (50, 0.05)]
)
def test_shard_boundaries_are_within_tolerance(spark, shards, tolerance):
    rows = shard_documents(
        documents(spark, VARIABLE_LENGTH_ROWS), shards, tolerance=tolerance
    ).collect()
    assert sorted(row[:2] for row in rows) == VARIABLE_LENGTH_ROWS
    assert_balanced(rows, shards, tolerance)


def test_splits_hot_key_but_not_small_duplicate_groups(spark):
    hot_key_rows = [(n, "the same text again") for n in range(1_500)]
    duplicate_pairs = [(n, f"text {n // 2}") for n in range(1_500, 4_500)]
    rows = shard_documents(
        documents(spark, [*hot_key_rows, *duplicate_pairs, (-1, "x" * 30)]), 16
    ).collect()
    assert_balanced(rows, 16)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("the same text again") > 6
    assert set(shards_per_text.values()) == {1}


def test_shards_are_sorted_by_custom_key_regardless_of_partitioning(spark):
    def collect_sharded_rows(num_partitions):
        sort_key = F.when(
            F.col("doc_id") > 5, F.concat(F.lit("https://example.org/"), "text")
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            rows = shard_documents(
                documents(spark, VARIABLE_LENGTH_ROWS, num_partitions), 4, sort_key
            ).collect()
        return sorted(rows, key=lambda row: (row.shard, row.slot))

    baseline_rows = collect_sharded_rows(2)
    repartitioned_rows = collect_sharded_rows(23)
    keys = [
        (row.doc_id > 5, row.text.encode() * (row.doc_id > 5))
        for row in repartitioned_rows
    ]
    assert keys == sorted(keys)
    assert [row.doc_id for row in baseline_rows] == [
        row.doc_id for row in repartitioned_rows
    ]
    assert_balanced(repartitioned_rows, 4)


def test_edge_case_rows_keep_their_columns_and_are_written_in_order(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sharded = shard_documents(docs, 16)
    assert sorted(sharded.columns) == sorted(docs.columns)
    assert_balanced(sharded.collect(), 16)

    write_shards(sharded, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = Counter(
        (*row, len((row[1] or "").encode()) + 1, "position") for row in EDGE_CASE_ROWS
    )
    assert counted(written_df, "doc_id", "text", "size", "position") == expected
    file_positions = written_df.select(
        "_metadata.file_path", "_metadata.row_index", "slot"
    ).collect()
    assert sorted(file_positions) == sorted(
        file_positions, key=lambda row: (row.file_path, row.slot)
    )


def test_query_shuffles_documents_once_without_python_udfs(spark, data_dir):
    result = queries.histogram_sharding(spark, f"{data_dir}/sf0.01")
    plan = get_executed_plan(result)
    assert plan.count("Exchange") == 1
    assert not [node for node in ("Python", "Arrow", "Pandas") if node in plan]

    rows = result.collect()
    assert_balanced(rows, 16)
    docs = queries.read_documents(spark, f"{data_dir}/sf0.01").collect()
    expected = {doc.doc_id: zlib.crc32((doc.text or "").encode()) for doc in docs}
    assert {row.doc_id: row.text_crc32 for row in rows} == expected
