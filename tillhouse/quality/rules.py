"""Define, evaluate and enforce data validation rules."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.duplicates import (
    flag_possible_duplicates,
    build_duplicate_filter,
)
from tillhouse.schemas import STRING, schema
from tillhouse.sinks.table import Table


class ValidationError(ValueError):
    """Raised when data fails the named validation suites."""

    def __init__(self, suites: Iterable[str]):
        self.suites = sorted(suites)
        super().__init__(f"validation failed for {', '.join(self.suites)}")


@dataclass(frozen=True)
class Rule:
    """A row-level predicate. Rows for which it evaluates to null are skipped."""

    name: str
    holds: Column


@dataclass(frozen=True)
class UniqueRule:
    """Fails every row that has a duplicate on ``columns``. Nulls compare equal unless skipped."""

    name: str
    columns: Sequence[str]
    skip_nulls: bool = False


def not_null(name: str, column: str) -> Rule:
    return Rule(name, F.col(column).isNotNull())


def between(
    name: str, column: str, low: float | None = None, high: float | None = None
) -> Rule:
    """Build an inclusive range rule. A bound of None leaves that side unbounded."""
    low = float("-inf") if low is None else low
    high = float("inf") if high is None else high
    return Rule(name, F.col(column).between(low, high))


def in_set(name: str, column: str, allowed_values: Iterable[str | None]) -> Rule:
    values = [value for value in allowed_values if value is not None]
    return Rule(name, F.when(F.col(column).isNotNull(), F.col(column).isin(values)))


def not_above(name: str, column: str, other_column: str) -> Rule:
    return Rule(name, F.col(column) <= F.col(other_column))


def build_cast_rule(name: str, column: str, data_type: str) -> Rule:
    """Build a rule requiring non-null values to be castable to the SQL type ``data_type``."""
    return Rule(
        name,
        F.when(
            F.col(column).isNotNull(), F.col(column).try_cast(data_type).isNotNull()
        ),
    )


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule | UniqueRule], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``checked`` and ``failed`` row counts and a ``success`` flag per group and ``rule``.

    All row-level rules share one scan and one aggregation; each uniqueness rule needs its own.
    Without ``group_keys``, empty input passes every rule.
    """
    row_rules = [rule for rule in rules if isinstance(rule, Rule)]
    results = [
        _count_duplicates(df, rule, group_keys)
        for rule in rules
        if isinstance(rule, UniqueRule)
    ]
    if row_rules:
        results.append(_count_failures(df, row_rules, group_keys))
    return reduce(DataFrame.unionByName, results).withColumn(
        "success", F.col("failed") == 0
    )


def enforce(
    report: DataFrame,
    suite_col: Column,
    reports_path: str,
    batch: str,
    fail: bool = True,
) -> DataFrame:
    """Write a report to its ``batch`` partition and return it; raise on failures if ``fail``.

    The error lists the ``suite_col`` values that have a failed rule. The report is written
    first so that it is available for troubleshooting.
    """
    reports_table = Table(
        report.sparkSession,
        reports_path,
        schema(report.schema, batch=STRING),
        ["batch"],
    )
    reports_table.replace(report.withColumn("batch", F.lit(batch)))
    stored_report = reports_table.read().filter(F.col("batch") == batch).drop("batch")
    if fail:
        failed_suites = (
            stored_report.filter("NOT success").select(suite_col).distinct().collect()
        )
        if failed_suites:
            raise ValidationError(name for (name,) in failed_suites)
    return stored_report


def _count_failures(
    df: DataFrame, rules: Sequence[Rule], group_keys: Sequence[str]
) -> DataFrame:
    results = df.select(
        *group_keys, *(rule.holds.alias(f"_{i}") for i, rule in enumerate(rules))
    )
    counts = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.expr(f"count(_{i}) AS checked"),
            F.expr(f"count_if(NOT _{i}) AS failed"),
        )
        for i, rule in enumerate(rules)
    ]
    return (
        results.groupBy(*group_keys)
        .agg(F.array(*counts).alias("rules"))
        .select(*group_keys, F.inline("rules"))
    )


def _count_duplicates(
    df: DataFrame, rule: UniqueRule, group_keys: Sequence[str]
) -> DataFrame:
    if rule.skip_nulls:
        df = df.dropna(subset=list(rule.columns))
    keys = list(dict.fromkeys([*group_keys, *rule.columns]))
    df, value = df.select(*keys), F.struct(*rule.columns)
    if any(field.dataType == STRING for field in df.select(*rule.columns).schema):
        # Strings are much larger than their hashes, so avoid shuffling values known to be unique.
        df = flag_possible_duplicates(df, keys, build_duplicate_filter(df, keys))
        value = F.when(F.col("may_repeat"), value)
    value_counts = df.groupBy(*group_keys, value.alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    return value_counts.groupBy(*group_keys).agg(
        F.lit(rule.name).alias("rule"),
        sum_or_zero("_rows").alias("checked"),
        sum_or_zero(F.expr("if(_rows > 1 AND _value IS NOT NULL, _rows, 0)")).alias(
            "failed"
        ),
    )
