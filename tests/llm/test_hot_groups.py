"""Test that hot keys are distributed across tasks with AQE and auto-broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from tillhouse.llm.blocks import assign_blocks
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.simhash import find_simhash_groups
from tillhouse.session import session_settings

ROWS, HOT = 1_200, 1_000


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def assert_no_skew(df, hot_key_condition):
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr(hot_key_condition))
    )
    counts = [count for _, count in partition_counts.collect()]
    assert sum(counts) == HOT
    assert max(counts) < 0.6 * HOT


def test_assign_blocks_distributes_hot_key(spark):
    df = spark.range(ROWS).selectExpr("id", f"if(id < {HOT}, 0, id) AS cell")
    assert_no_skew(assign_blocks(df, "cell", 100, F.xxhash64("id")), f"members = {HOT}")


def test_duplicate_texts_do_not_cause_skew(spark):
    text_expr = f"if(id < {HOT}, 'the same words again', sha2(string(id), 256)) AS text"
    docs = spark.range(ROWS).selectExpr("id AS doc_id", text_expr)
    assert_no_skew(find_simhash_groups(docs), "component_id = 0")


def test_duplicate_vectors_with_signed_zeros_do_not_cause_skew(spark):
    duplicate_expr = "array(1D, 1D, double(if(id % 2 = 0, '0', '-0')))"
    vector_expr = (
        f"if(id < {HOT}, {duplicate_expr}, array(-1D, sin(id), cos(id))) AS embedding"
    )
    embeddings = spark.range(ROWS).selectExpr("id AS vec_id", vector_expr, "0 AS label")
    is_duplicate = f"component_id = 0 AND n_links = {HOT - 1}"
    assert_no_skew(find_near_duplicate_vectors(embeddings).rows, is_duplicate)
