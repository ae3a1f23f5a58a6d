"""Tests for the KPI, revision history and compaction jobs on the published sales table."""

from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    SimulatedCrash,
    at,
    to_multiset,
    get_file_mtimes,
    day,
    create_df,
    make_product,
    records,
    make_sale,
    stock,
)
from tillhouse.plans.daily import Lakehouse
from tillhouse.sales import queries
from tillhouse.sales.revisions import get_revisions_as_of, build_revision_history
from tillhouse.schemas import INVENTORY_SCHEMA, PRODUCTS_SCHEMA, TRANSACTIONS_SCHEMA
from tillhouse.sinks.compaction import compact
from tillhouse.sinks.table import Table


@pytest.fixture
def mart(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path)).published


def test_revenue_excludes_duplicate_superseded_and_quarantined_rows(spark, mart):
    duplicate = make_sale(quantity=2)
    corrected = make_sale(quantity=30)
    quarantined = make_sale(quantity=400)
    late_arrival = {"ingested_at": at(2)}
    sales = [
        *[duplicate, duplicate, {**duplicate, **late_arrival}],
        *[corrected, {**corrected, **late_arrival, "quantity": 3, "total_price": 30.0}],
        *[
            quarantined,
            {**quarantined, **late_arrival, "ts": None},
            make_sale(quantity=5000, total_price=1.0),
        ],
    ]
    inventory = [stock(on_hand=1), stock(on_hand=-1, **late_arrival)]

    mart.publish(
        create_df(spark, TRANSACTIONS_SCHEMA, sales),
        create_df(spark, INVENTORY_SCHEMA, inventory),
    )
    mart.build(create_df(spark, PRODUCTS_SCHEMA, [make_product(price=8.0)]))

    metric_columns = (
        "units_sold",
        "revenue",
        "margin_pct",
        "stock_on_hand",
        "stock_out_rate",
    )
    assert to_multiset(mart.kpis.read(), *metric_columns) == to_multiset(
        [(5, 50.0, 20.0, None, 0.0)]
    )


def test_redated_sale_is_removed_from_old_partition_when_run_restarts_after_publish(
    spark, mart
):
    sale = make_sale(1)
    inventory_df = create_df(spark, INVENTORY_SCHEMA, [])
    products_df = create_df(spark, PRODUCTS_SCHEMA, [])
    mart.publish(
        create_df(spark, TRANSACTIONS_SCHEMA, [sale, make_sale(5)]), inventory_df
    )
    mart.build(products_df)
    unaffected_mtimes = get_file_mtimes(mart.kpis.location, f"dt={day(5)}/*.parquet")

    correction_df = create_df(
        spark, TRANSACTIONS_SCHEMA, [{**sale, "dt": day(2), "ingested_at": at(3)}]
    )
    mart.publish(correction_df, inventory_df)
    mart.publish(correction_df, inventory_df)
    mart.build(products_df)

    assert to_multiset(mart.kpis.read(), "dt", "revenue") == to_multiset(
        [(day(2), 10.0), (day(5), 10.0)]
    )
    assert unaffected_mtimes.items() < get_file_mtimes(mart.kpis.location).items()


def test_each_change_to_daily_store_totals_creates_a_revision(spark):
    first_sale = make_sale(1, quantity=2)
    late_sale = make_sale(1, total_price=None, ingested_at=at(3))
    rows = [first_sale, first_sale, {**first_sale, "ingested_at": at(2)}, late_sale]
    rows += [
        {**row, "store_id": 2, "ingested_at": at(5, 23.99)}
        for row in (first_sale, late_sale)
    ]
    rows += [{**first_sale, "quantity": 99, "ingested_at": at(5)}]

    history_df = build_revision_history(create_df(spark, TRANSACTIONS_SCHEMA, rows))

    assert to_multiset(history_df.drop("dt")) == to_multiset(
        [
            (1, day(1), day(3), 1, 1, 2, 20.0, 20.0),
            (1, day(3), day(5), 2, 2, 3, 20.0, 0.0),
            (1, day(5), None, 3, 0, 0, 0.0, -20.0),
            (2, day(5), None, 1, 2, 3, 20.0, 20.0),
        ]
    )
    assert to_multiset(
        get_revisions_as_of(history_df, day(3)), "store_id", "revision"
    ) == to_multiset([(1, 2)])


@pytest.fixture
def scattered(spark, table):
    """Return a sales table with three files in each of the partitions for days 1, 2 and 8."""
    sales_table = table("sales", TRANSACTIONS_SCHEMA)
    df = create_df(
        spark,
        TRANSACTIONS_SCHEMA,
        [make_sale(day_num, ts=None) for day_num in (1, 2, 8) for _ in range(900)],
    )
    for _ in range(3):
        sales_table.append(df)
    return sales_table


def test_compaction_merges_only_settled_partitions_and_is_idempotent(scattered):
    rows_before = to_multiset(scattered.read())
    recent_mtimes = get_file_mtimes(scattered.location, "dt=*-0[28]/*.parquet")

    report_df = compact(scattered)
    compacted_mtimes = get_file_mtimes(scattered.location)
    compact(scattered)

    assert to_multiset(report_df.drop("bytes_after")) == to_multiset(
        [(day(1), True, 3, 1), (day(2), False, 3, 3), (day(8), False, 3, 3)]
    )
    assert (
        recent_mtimes.items()
        < compacted_mtimes.items()
        == get_file_mtimes(scattered.location).items()
    )
    assert to_multiset(scattered.read()) == rows_before


def test_compaction_limits_file_count_based_on_compacted_size(scattered):
    target_file_bytes = scattered.size([day(1)]) * 2 // 3

    first_partition, *_ = records(compact(scattered, target_file_bytes).orderBy("dt"))

    assert (
        first_partition["files_after"]
        <= ceil(first_partition["bytes_after"] / target_file_bytes)
        < 3
    )


def test_compaction_loses_no_data_on_corrupt_copy_or_crash(scattered, monkeypatch):
    rows_before = to_multiset(scattered.read())
    mtimes_before = get_file_mtimes(scattered.location)
    read_pending_rows = Table._pending_rows

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="2025-12-01 differs"
    ):
        patch.setattr(
            Table,
            "_pending_rows",
            lambda *args: read_pending_rows(*args).withColumn("sku", F.lit(2)),
        )
        compact(scattered)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_write", simulate_crash)
        compact(scattered)
    assert get_file_mtimes(scattered.location) == mtimes_before

    assert to_multiset(
        compact(scattered).filter("settled"), "files_after"
    ) == to_multiset([(1,)])
    assert to_multiset(scattered.read()) == rows_before


def test_compaction_query_starts_with_a_file_per_ingestion_date(
    spark, awkward_folder, data
):
    report = records(queries.sales_table_compaction(spark, awkward_folder))

    assert {(row["dt"],): row["row_count"] for row in report} == to_multiset(
        data.transactions, "dt"
    )
    assert all(row["files_before"] >= row["arrival_days"] for row in report)
    latest_date = max(row["dt"] for row in report)
    for row in report:
        assert row["settled"] == ((latest_date - row["dt"]).days >= 7)
        assert row["files_after"] == (1 if row["settled"] else row["files_before"])
