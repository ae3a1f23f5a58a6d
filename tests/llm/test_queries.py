"""Tests for behavior shared by all corpus queries."""

import inspect

import duckdb
import pytest

from tests.llm.corpus import get_executed_plan
from tillhouse.llm import queries
from tillhouse.statements import load_statement

TABLES = ("documents", "embeddings")
QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("read_")
]


@pytest.fixture(scope="module", params=["no rows", "only nulls"])
def barren_folder(request, spark, data_dir, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("barren")
    row_count = 0 if request.param == "no rows" else 2
    for name in TABLES:
        schema = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").schema
        df = spark.createDataFrame([[None] * len(schema)] * row_count, schema)
        df.write.parquet(str(dataset_dir / f"{name}.parquet"))
    return str(dataset_dir), row_count


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_and_all_null_tables(spark, barren_folder, query):
    dataset_dir, row_count = barren_folder
    result = query(spark, dataset_dir)
    assert len(result.collect()) == (0 if query is queries.exact_top_k else row_count)
    assert not [
        node
        for node in ("Cartesian", "BatchEvalPython")
        if node in get_executed_plan(result)
    ]


@pytest.mark.parametrize("name", ["line_dedup", "exact_top_k", "embedding_near_dedup"])
def test_query_matches_duckdb_reference_sql(spark, data_dir, name):
    dataset_dir = f"{data_dir}/sf0.01"
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{dataset_dir}/{table}.parquet").create_view(table)
        actual = connection.from_arrow(
            getattr(queries, name)(spark, dataset_dir).toArrow()
        )
        expected = connection.sql(load_statement("llm", name))
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert sorted(actual.fetchall()) == sorted(expected.fetchall())
