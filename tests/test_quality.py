from collections import Counter
from math import inf

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.costs import ID_BYTES, NUM_SALES, measure_shuffle_bytes, sales_with_long_ids
from tests.rows import (
    at,
    to_multiset,
    day,
    create_df,
    make_kpi,
    make_product,
    records,
    make_sale,
    stock,
)
from tillhouse import schemas
from tillhouse.quality import configured, publishing, queries, rules, suites
from tillhouse.quality.rules import ValidationError
from tillhouse.sinks.quarantine import PublishReport
from tillhouse.sources.stage import read_stage


def reference_rule_results(rule, table):
    """Return a pass/fail flag for each checked row, or None if the rule cannot be applied."""
    numeric_columns = {
        f.name for f in table.schema if f.type in (pa.int32(), pa.int64(), pa.float64())
    }
    column = rule["column_name"]
    other_column = rule["other_column"]
    allowed_values = rule["allowed_values"]
    if column not in table.schema.names:
        return None
    all_values = table[column].to_pylist()
    non_null_values = [value for value in all_values if value is not None]
    match rule["kind"]:
        case "not_null":
            return [value is not None for value in all_values]
        case "unique":
            counts = Counter(non_null_values)
            return [counts[value] == 1 for value in non_null_values]
        case "between" if column in numeric_columns:
            min_value = -inf if rule["min_value"] is None else rule["min_value"]
            max_value = inf if rule["max_value"] is None else rule["max_value"]
            return [min_value <= value <= max_value for value in non_null_values]
        case "not_above" if {column, other_column} <= numeric_columns:
            pairs = zip(all_values, table[other_column].to_pylist())
            return [a <= b for a, b in pairs if None not in (a, b)]
        case "in_set" if (
            table[column].type == pa.string() and allowed_values is not None
        ):
            return [value in allowed_values for value in non_null_values]
    return None


def test_configured_rules_match_reference_implementation(spark, awkward_folder, data):
    tables = {
        n: pq.read_table(f"{awkward_folder}/{n}.parquet")
        for n in queries.VALIDATED_TABLES
    }
    expected = []
    for rule in records(data.rules):
        results = reference_rule_results(
            rule, tables.get(rule["table_name"], pa.table({}))
        )
        counts = (
            (None, None) if results is None else (len(results), results.count(False))
        )
        expected.append((*list(rule.values())[:4], *counts, counts[1] == 0))
    failed_suites = {row[1] for row in expected if not row[-1]}

    report_df = queries.quality_suite_gate(spark, awkward_folder)

    assert to_multiset(report_df) == to_multiset(
        (*row, row[1] not in failed_suites) for row in expected
    )


def test_failed_suite_writes_report_before_raising(spark, tmp_path):
    rules_df = create_df(
        spark,
        schemas.QUALITY_RULES_SCHEMA,
        [(1, "good", "id", "not_null"), (2, "bad", "id", "unique")],
    )
    tables = {"good": spark.range(0), "bad": spark.range(2).union(spark.range(1))}
    configured.run_suites(rules_df.limit(1), tables, str(tmp_path), "earlier")

    with pytest.raises(ValidationError) as exc_info:
        configured.run_suites(rules_df, tables, str(tmp_path), "night 1/2")

    assert exc_info.value.suites == ["bad"]
    assert to_multiset(
        spark.read.parquet(str(tmp_path)), "batch", "failed", "suite_passed"
    ) == to_multiset(
        [("earlier", 0, True), ("night 1/2", 0, True), ("night 1/2", 2, False)]
    )


def test_cast_rule_skips_nulls(spark):
    df = create_df(spark, "text string", [("1",), ("one",), (None,)])

    report_df = rules.evaluate_rules(
        df, [rules.build_cast_rule("is_number", "text", "int")]
    )

    assert to_multiset(report_df) == to_multiset([("is_number", 2, 1, False)])


def test_inconsistent_prices_raise_by_default(spark, tmp_path):
    products_df = create_df(
        spark, schemas.PRODUCTS_SCHEMA, [make_product(on_sale=True)]
    )

    with pytest.raises(ValidationError, match="for price_consistency.flag_matches$"):
        suites.check_prices(products_df, str(tmp_path), "tonight")


def test_export_is_released_only_if_all_files_pass_validation(spark, tmp_path):
    rows = [
        make_kpi(1, 1, file_name="good-0", row_no=1),
        make_kpi(1, 2, file_name="good-1", row_no=1),
        make_kpi(1, 1, file_name="bad-0", row_no=1, ingested_at=at(5)),
        make_kpi(1, 2, 0, file_name="bad-1", row_no=1, ingested_at=at(5)),
    ]
    staged_df = create_df(spark, schemas.STAGED_KPIS_SCHEMA, rows)
    release_dir = str(tmp_path / "released")

    for batch in ("first", "again"):
        suites.release_exports(staged_df, release_dir, str(tmp_path / "reports"), batch)

    assert to_multiset(read_stage(spark, release_dir)) == to_multiset(
        create_df(spark, schemas.STAGED_KPIS_SCHEMA, rows[:2])
    )


def test_corrected_sale_replaces_published_or_quarantined_version(spark, table):
    sales = table("sales", schemas.TRANSACTIONS_SCHEMA)
    quarantine = table("quarantine", publishing.REJECTED_TRANSACTIONS_SCHEMA)

    def publish(*rows):
        batch_df = create_df(spark, schemas.TRANSACTIONS_SCHEMA, rows)
        return publishing.publish_transactions(batch_df, sales, quarantine)

    invalid = make_sale(1, total_price=1.0)
    misdated = make_sale(2)
    assert publish(invalid, invalid, misdated, make_sale(9)) == PublishReport(4, 2, 1)
    price_correction = {**invalid, "total_price": 10.0, "ingested_at": at(5)}
    date_correction = {**misdated, "dt": day(3), "ingested_at": at(5)}
    assert publish(
        invalid, price_correction, misdated, date_correction
    ) == PublishReport(4, 2, 0)

    assert to_multiset(sales.read(), "dt") == to_multiset(
        [(day(1),), (day(3),), (day(9),)]
    )
    assert quarantine.read().isEmpty()


def test_date_correction_deduplicates_against_partitions_outside_batch(spark, table):
    sales = table("sales", schemas.TRANSACTIONS_SCHEMA)
    quarantine = table("quarantine", publishing.REJECTED_TRANSACTIONS_SCHEMA)
    valid = make_sale(1, 1)
    invalid = make_sale(1, 2, total_price=1.0)
    unchanged = make_sale(1, 3)
    date_update = {"dt": day(2), "ingested_at": at(5)}
    originals = [valid, invalid, unchanged]
    corrections = [
        {**valid, **date_update, "quantity": 0},
        {**invalid, **date_update, "total_price": 10.0},
    ]

    publishing.publish_transactions(
        create_df(spark, schemas.TRANSACTIONS_SCHEMA, originals), sales, quarantine
    )
    for rows in (corrections, originals):
        publishing.publish_transactions(
            create_df(spark, schemas.TRANSACTIONS_SCHEMA, rows), sales, quarantine
        )

        assert to_multiset(sales.read(), "dt", "sku") == to_multiset(
            [(day(1), 3), (day(2), 2)]
        )
        assert to_multiset(quarantine.read(), "dt", "sku") == to_multiset([(day(2), 1)])


def test_large_mismatched_amounts_are_rejected_without_overflow(spark):
    rows = [
        make_sale(sku=1, total_price=1e17),
        make_sale(sku=2, unit_price=1e300),
        make_sale(sku=3, quantity=2**31 - 1, price=1e15, total_price=1.0),
        make_sale(sku=4, price=1e15),
    ]

    checked_df = publishing.check_transactions(
        create_df(spark, schemas.TRANSACTIONS_SCHEMA, rows)
    )

    expected = [(1, "wrong_total"), (2, "wrong_total"), (3, "wrong_total"), (4, None)]
    assert to_multiset(checked_df, "sku", "reject_reason") == to_multiset(expected)


def test_publish_inventory_registers_table_and_is_idempotent(spark, table):
    inventory = table("inventory", schemas.INVENTORY_SCHEMA, name="published_counts")
    quarantine = table("quarantine", publishing.REJECTED_INVENTORY_SCHEMA)
    rows = [stock(1, 1), stock(1, 2), stock(1, 2, -1, ingested_at=at(2))]

    for _ in range(2):
        publishing.publish_inventory(
            create_df(spark, schemas.INVENTORY_SCHEMA, rows), inventory, quarantine
        )

    assert to_multiset(spark.table("published_counts"), "sku") == to_multiset([(1,)])
    assert to_multiset(quarantine.read(), "sku", "reject_reason") == to_multiset(
        [(2, "negative_stock")]
    )


def test_publishing_does_not_shuffle_non_duplicate_sales(spark, table):
    sales = table("sales", schemas.TRANSACTIONS_SCHEMA)
    quarantine = table("quarantine", publishing.REJECTED_TRANSACTIONS_SCHEMA)
    misdated = make_sale(1)
    duplicates = [misdated, misdated, {**misdated, "dt": day(2), "ingested_at": at(5)}]
    df = sales_with_long_ids(spark).union(
        create_df(spark, schemas.TRANSACTIONS_SCHEMA, duplicates)
    )

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: publishing.publish_transactions(df, sales, quarantine)
    )

    assert to_multiset(sales.read(), "dt") == {(day(1),): NUM_SALES, (day(2),): 1}
    assert shuffle_bytes < ID_BYTES / 4


def test_unique_rule_does_not_shuffle_non_duplicate_strings(spark):
    duplicates = [
        make_sale(transaction_id=txn_id)
        for txn_id in ("twice", "twice", None, None, None)
    ]
    df = sales_with_long_ids(spark).union(
        create_df(spark, schemas.TRANSACTIONS_SCHEMA, duplicates)
    )
    suite = [
        rules.UniqueRule(str(skip_nulls), ["transaction_id"], skip_nulls)
        for skip_nulls in (False, True)
    ]
    report_df = rules.evaluate_rules(df, suite).select("rule", "checked", "failed")

    shuffle_bytes = measure_shuffle_bytes(spark, report_df.collect)

    assert to_multiset(report_df) == to_multiset(
        [("False", NUM_SALES + 5, 5), ("True", NUM_SALES + 2, 2)]
    )
    assert shuffle_bytes < ID_BYTES / 4


def test_rows_read_from_target_tables_can_be_republished(spark, table):
    sales = table("sold 100%", schemas.TRANSACTIONS_SCHEMA)
    quarantine = table("held back", publishing.REJECTED_TRANSACTIONS_SCHEMA)
    initial_df = create_df(
        spark,
        schemas.TRANSACTIONS_SCHEMA,
        [make_sale(1, 1), make_sale(1, 2, total_price=20.0)],
    )
    publishing.publish_transactions(initial_df, sales, quarantine)

    combined_df = sales.read().union(quarantine.read().drop("reject_reason"))
    publishing.publish_transactions(
        combined_df.replace(1, 2, "quantity"), sales, quarantine
    )

    assert to_multiset(sales.read(), "sku") == to_multiset([(2,)])
    assert to_multiset(quarantine.read(), "sku") == to_multiset([(1,)])
