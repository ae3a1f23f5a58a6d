"""Validation suites defined in a configuration table, so rules can change without a release."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tillhouse.quality import rules
from tillhouse.quality.rules import Rule, UniqueRule

# Rules compile to expressions in a single query plan, which limits how many are practical.
MAX_RULES = 10_000


def build_suite_report(
    rule_config: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per configured rule with its counts and whether its table's suite passed.

    A rule that cannot be applied (e.g. to a misspelled column) fails with null counts. Skipping
    it would silently leave the column unvalidated.
    """
    config_rows = rule_config.take(MAX_RULES + 1)
    if len(config_rows) > MAX_RULES:
        raise ValueError(
            f"more than {MAX_RULES} rules; validate the tables in separate runs"
        )
    suites = defaultdict(list)
    for row in config_rows:
        if row.table_name in tables and (
            rule := _parse_rule(row, tables[row.table_name].schema)
        ):
            suites[row.table_name].append(rule)

    empty_counts = rule_config.limit(0).selectExpr(
        "rule_id", "0L AS checked", "0L AS failed"
    )
    counts = [
        rules.evaluate_rules(tables[name], suite).selectExpr(
            "bigint(rule)", "checked", "failed"
        )
        for name, suite in suites.items()
    ]
    return (
        rule_config.select("rule_id", "table_name", "column_name", "kind")
        .join(
            F.broadcast(reduce(DataFrame.union, counts, empty_counts)),
            "rule_id",
            "left",
        )
        .withColumn("success", F.col("failed").eqNullSafe(0))
        .withColumn(
            "suite_passed", F.bool_and("success").over(Window.partitionBy("table_name"))
        )
    )


def run_suites(
    rule_config: DataFrame,
    tables: Mapping[str, DataFrame],
    reports_path: str,
    batch: str,
    fail: bool = True,
) -> DataFrame:
    """Write the suite report to ``reports_path``; by default, raise if any suite failed."""
    report = build_suite_report(rule_config, tables)
    return rules.enforce(report, F.col("table_name"), reports_path, batch, fail)


def _parse_rule(row: Row, table_schema: StructType) -> Rule | UniqueRule | None:
    """Parse a configuration row into a rule, or return None if it is invalid for the schema."""
    column_types = {field.name: field.dataType for field in table_schema}
    name, column = str(row.rule_id), row.column_name
    match row.kind, column_types.get(column), column_types.get(row.other_column):
        case _, None, _:
            return None
        case "not_null", _, _:
            return rules.not_null(name, column)
        case "unique", _, _:
            return UniqueRule(name, [column], skip_nulls=True)
        case "between", NumericType(), _:
            return rules.between(name, column, row.min_value, row.max_value)
        case "not_above", NumericType(), NumericType():
            return rules.not_above(name, column, row.other_column)
        case "in_set", StringType(), _ if row.allowed_values is not None:
            return rules.in_set(name, column, row.allowed_values)
    return None
