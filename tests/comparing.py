"""Helpers for comparing Spark results against DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(dataset_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, dataset_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    with connect(dataset_dir) as connection:
        actual, expected = connection.from_arrow(result_df.toArrow()), connection.sql(
            sql
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-11, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            assert [(got, want) for got, want in row_pairs if got[name] != want[name]][
                :3
            ] == []


def _to_sorted_table(relation: duckdb.DuckDBPyRelation) -> pa.Table:
    columns = list(zip(relation.columns, relation.types))
    exact_keys = [f'"{name}"' for name, dtype in columns if dtype != "DOUBLE"]
    rounded_keys = [
        f'round("{name}", 6)' for name, dtype in columns if dtype == "DOUBLE"
    ]
    return pa.table(relation.order(", ".join(exact_keys + rounded_keys)))
