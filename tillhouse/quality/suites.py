"""Built-in validation suites for raw catalog files, catalog prices and KPI exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.records import has_content, is_committed_file
from tillhouse.functions import json_values, prices
from tillhouse.quality.rules import (
    Rule,
    UniqueRule,
    between,
    enforce,
    evaluate_rules,
    not_above,
)
from tillhouse.schemas import GRAIN_KEYS
from tillhouse.sinks.named_files import export_rows

# Maximum difference between the stored and computed discount, in percentage points.
DISCOUNT_TOLERANCE = 0.01

EXPORT_KEYS = ["dt", "ingested_at"]


def build_raw_type_report(lines: DataFrame) -> DataFrame:
    """Report, per raw file, whether its lines are JSON objects with valid SKU and price types."""

    def is_castable(field: str, cast_value: Column) -> Column:
        return F.when(json_values.field(field).isNotNull(), cast_value.isNotNull())

    suite = [
        Rule("json_object", F.when(has_content(), json_values.is_object())),
        Rule(
            "sku_not_null",
            F.when(json_values.is_object(), json_values.field("sku").isNotNull()),
        ),
        Rule("sku_bigint", is_castable("sku", json_values.get_integer("sku"))),
        Rule(
            "regular_price_double",
            is_castable("regularPrice", json_values.number("regularPrice")),
        ),
        Rule(
            "sale_price_double",
            is_castable("salePrice", json_values.number("salePrice")),
        ),
    ]
    parsed = json_values.parse_objects(lines.filter(is_committed_file()), "raw_line")
    return evaluate_rules(parsed, suite, ["file_path"])


def price_rules() -> list[Rule]:
    """Return the consistency rules for a product's prices, discount and sale flag."""
    has_prices = F.col("sale_price").isNotNull() & F.col("regular_price").isNotNull()
    discount_error = F.abs(F.col("discount_pct") - prices.discount_pct())
    return [
        Rule(
            "sale_in_range",
            F.when(has_prices, F.expr("sale_price BETWEEN 0 AND regular_price")),
        ),
        between("discount_in_range", "discount_pct", 0, 100),
        Rule("flag_matches", F.col("on_sale") == prices.on_sale()),
        Rule(
            "discount_matches", F.when(has_prices, discount_error <= DISCOUNT_TOLERANCE)
        ),
    ]


def build_price_report(products: DataFrame) -> DataFrame:
    """Evaluate :func:`price_rules` for each snapshot date."""
    return evaluate_rules(products, price_rules(), ["dt"])


def check_prices(
    products: DataFrame, reports_path: str, batch: str, fail: bool = True
) -> DataFrame:
    """Write the price report to ``reports_path``; by default, raise if any rule failed."""
    suite_col = F.concat(F.lit("price_consistency."), "rule")
    return enforce(build_price_report(products), suite_col, reports_path, batch, fail)


def kpi_rules() -> list[Rule | UniqueRule]:
    """Return the KPI sanity checks and a uniqueness rule on date, SKU and store."""
    return [
        Rule("units_positive", F.col("units_sold") > 0),
        between("revenue_not_negative", "revenue", 0),
        Rule("stock_out_flag", F.col("stock_out_rate").isin(0.0, 1.0)),
        not_above("reserved_within_stock", "stock_reserved", "stock_on_hand"),
        UniqueRule("unique_grain", GRAIN_KEYS),
    ]


def build_export_report(staged_kpis: DataFrame) -> DataFrame:
    """Return validation counts per KPI export and rule, and whether the export passed all rules."""
    all_passed = F.bool_and("success").over(Window.partitionBy(*EXPORT_KEYS))
    return evaluate_rules(staged_kpis, kpi_rules(), EXPORT_KEYS).withColumn(
        "released", all_passed
    )


def release_exports(
    staged_kpis: DataFrame, load_folder: str, reports_path: str, batch: str
) -> DataFrame:
    """Write the export report and copy each passing export in full to ``load_folder``.

    Files are read back under the same names, including long names that are stored in parts, so
    re-releasing an export does not cause a duplicate load.
    """
    report = enforce(
        build_export_report(staged_kpis), F.col("rule"), reports_path, batch, fail=False
    )
    passed_exports = report.filter("released").select(*EXPORT_KEYS)
    export_rows(staged_kpis.join(passed_exports, EXPORT_KEYS, "left_semi"), load_folder)
    return report
