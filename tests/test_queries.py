"""Test the built-in queries against their reference SQL and on empty tables."""

from importlib import resources

import pytest

from tests import awkward
from tests.comparing import assert_matches_sql
from tillhouse.queries import PACKAGES, get_all_queries, get_package_queries
from tillhouse.statements import load_statement

# Streaming queries are compared with their reference SQL in test_streaming, with stops and restarts.
QUERY_CASES = [
    pytest.param(package, name, id=name)
    for package in PACKAGES
    for name in get_package_queries(package)
    if package != "streaming"
    and (resources.files(f"tillhouse.{package}") / "sql" / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def empty_folder(data_dir, tmp_path_factory):
    return awkward.write_empty_dataset(
        f"{data_dir}/sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.mark.parametrize(("package", "name"), QUERY_CASES)
def test_query_matches_reference_sql(spark, awkward_folder, package, name, capsys):
    result_df = get_package_queries(package)[name](spark, awkward_folder)
    assert_matches_sql(result_df, load_statement(package, name), awkward_folder)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name != "daily_run_gated"]
)
def test_query_returns_no_rows_on_empty_tables(spark, empty_folder, name):
    assert get_all_queries()[name](spark, empty_folder).collect() == []


def test_built_in_rules_pass_on_empty_tables(spark, empty_folder):
    report = get_all_queries()["daily_run_gated"](spark, empty_folder).collect()

    assert [row[4:] for row in report] == 2 * 9 * [(0, 0, True, 0, 0)]
