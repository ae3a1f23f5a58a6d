"""Quality gates for the daily pipeline, producing one validation report per stage."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.quality import suites
from tillhouse.quality.configured import build_suite_report
from tillhouse.quality.rules import enforce, evaluate_rules

# Built-in suites by table name, run in addition to the table's configured rules.
_BUILT_IN_SUITES = {
    "product_snapshots": ("prices", suites.price_rules),
    "staged_kpis": ("kpis", suites.kpi_rules),
}


@dataclass(frozen=True)
class QualityGate:
    """Validates tables against ``rules``, reports under ``batch`` and optionally fails the run."""

    rules: DataFrame
    batch: str
    stop_on_failure: bool = True

    def check(self, tables: Mapping[str, DataFrame], reports_path: str) -> DataFrame:
        """Validate each table against its configured rules and its built-in suite, if any.

        The report has ``suite``, ``rule``, ``checked``, ``failed`` and ``success`` columns. It is
        written to ``reports_path`` before any validation error is raised.
        """
        configured_report = build_suite_report(
            self.rules.filter(F.col("table_name").isin(*tables)), tables
        )
        report = configured_report.selectExpr(
            "table_name AS suite",
            "string(rule_id) AS rule",
            "checked",
            "failed",
            "success",
        )
        for table_name in tables.keys() & _BUILT_IN_SUITES.keys():
            suite_name, build_rules = _BUILT_IN_SUITES[table_name]
            counts = evaluate_rules(tables[table_name], build_rules())
            report = report.unionByName(counts.withColumn("suite", F.lit(suite_name)))
        return enforce(
            report, F.col("suite"), reports_path, self.batch, self.stop_on_failure
        )
