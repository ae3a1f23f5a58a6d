"""Test reports on small inputs against hand-calculated results."""

import pytest

from tests.rows import (
    at,
    to_multiset,
    day,
    create_df,
    make_kpi,
    make_product,
    make_sale,
    stock,
)
from tillhouse.catalog.hierarchy import category_levels
from tillhouse.inventory import positions
from tillhouse.marts.kpis import CatalogJoinMode, compute_daily_kpis
from tillhouse.pricing import levels
from tillhouse.quality import deliveries
from tillhouse.schemas import (
    CATALOG_LINES_SCHEMA,
    INVENTORY_SCHEMA,
    PRODUCTS_SCHEMA,
    STAGED_KPIS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    WAREHOUSE_KPIS_SCHEMA,
)
from tillhouse.warehouse import changes, dashboards


@pytest.fixture
def counts(spark):
    rows = [
        stock(sku=1, on_hand=12, stock_reserved=2),
        *2 * [stock(sku=2, on_hand=12, stock_reserved=3)],
        stock(sku=3, on_hand=50),
        stock(sku=3, on_hand=1, stock_reserved=4, ingested_at=at(2)),
        stock(sku=4, on_hand=None),
    ]
    return create_df(spark, INVENTORY_SCHEMA, rows)


@pytest.fixture
def facts(spark):
    rows = [
        make_kpi(
            1,
            1,
            2,
            revenue=0.1,
            product_name="Old",
            category="Toys",
            stock_out_rate=1.0,
        ),
        make_kpi(
            2,
            1,
            3,
            revenue=0.2,
            product_name="New",
            category="Toys",
            stock_out_rate=0.0,
        ),
        make_kpi(2, 2, 4, revenue=0.3, product_name="Tied"),
        make_kpi(4, 3, 1),
        make_kpi(4, None, 1, revenue=0.4),
    ]
    return create_df(spark, WAREHOUSE_KPIS_SCHEMA, rows)


def test_category_levels_include_parent_category(spark):
    json_lines = [
        '{"sku": 1, "categoryPath": [{"name": "All"}, {"name": "Toys"}, {"name": "Kites"}]}',
        '{"sku": 2, "categoryPath": []}',
    ]
    rows = [
        (f"dt={day(1)}/a.jsonl", line_no, text)
        for line_no, text in enumerate(json_lines, 1)
    ]

    levels_df = category_levels(create_df(spark, CATALOG_LINES_SCHEMA, rows))

    expected = [(1, "All", None), (1, "Toys", "All"), (1, "Kites", "Toys")]
    assert to_multiset(levels_df, "sku", *levels_df.columns[-2:]) == to_multiset(
        expected
    )


def test_low_stock_flags_latest_counts_below_ten_available_units(counts):
    low_stock_df = positions.find_low_stock(counts)

    assert to_multiset(low_stock_df, "sku", "available", "shortfall") == to_multiset(
        [(2, 9, 1), (3, -3, 13)]
    )


def test_inventory_health_counts_null_stock_separately_from_low_stock(counts):
    assert to_multiset(positions.inventory_health(counts)) == to_multiset(
        [(day(1), 1, 4, 1, 2, 10 + 9 - 3, 0.5)]
    )


def test_valuation_uses_price_as_of_inventory_date(spark, counts):
    prices = [
        make_product(0, 1, 2.5),
        make_product(2, 1, 99.0),
        make_product(1, 2, 0.0),
    ]

    valuation_df = positions.compute_valuation(
        counts, create_df(spark, PRODUCTS_SCHEMA, prices)
    )

    assert to_multiset(valuation_df.drop("dt", "store_id")) == to_multiset(
        [("Kitchen", 24, 30.0, 12), (None, 1, 0.0, 1)]
    )


def test_daily_grid_forward_fills_missing_stock(spark):
    rows = [
        stock(1, on_hand=7),
        stock(3, on_hand=None),
        stock(4, on_hand=5),
        stock(4, 2, 1),
    ]

    grid_df = positions.build_daily_grid(
        create_df(spark, INVENTORY_SCHEMA, rows), days=3
    )

    assert sorted(to_multiset(grid_df, "sku", "dt", "stock_on_hand")) == [
        *[(1, day(2), 7), (1, day(3), 7), (1, day(4), 5)],
        *[(2, day(2), None), (2, day(3), None), (2, day(4), 1)],
    ]


def test_pricing_kpis_average_over_rows_and_count_distinct_skus(spark):
    rows = 3 * [make_product(sku=1, on_sale=True, discount_pct=20.0)]
    rows += [
        make_product(sku=None, on_sale=False, discount_pct=0.0),
        make_product(sku=2),
    ]

    kpis_df = levels.compute_pricing_kpis(create_df(spark, PRODUCTS_SCHEMA, rows))

    assert to_multiset(kpis_df) == to_multiset([(day(1), "Kitchen", 2, 0.75, 15.0)])


def test_price_index_is_unaffected_by_new_product(spark):
    rows = [
        make_product(1, 1, 1.0),
        make_product(2, 1, 4.0),
        make_product(1, 2),
        make_product(2, 2),
    ]
    rows += [make_product(2, 3, 1e6)]

    index_rows = (
        levels.price_index(create_df(spark, PRODUCTS_SCHEMA, rows))
        .orderBy("dt")
        .collect()
    )

    assert [row.price_index for row in index_rows] == pytest.approx([100, 200])


def test_top_products_sum_revenue_in_cents_and_break_ties_by_sku(facts):
    assert to_multiset(dashboards.top_products(facts)) == to_multiset(
        [(1, 1, "New", 5, 0.3), (2, 2, "Tied", 4, 0.3), (3, 3, None, 1, 0.0)]
    )


def test_sales_trend_compares_only_with_previous_calendar_day(facts):
    assert to_multiset(
        dashboards.compute_sales_trend(facts).drop("store_id")
    ) == to_multiset(
        [
            (day(1), 2, 0.1, None, None),
            (day(2), 7, 0.5, 5, 0.4),
            (day(4), 2, 0.4, None, None),
        ]
    )


def test_category_insights_include_null_category(facts):
    assert to_multiset(dashboards.compute_category_insights(facts)) == to_multiset(
        [("Toys", 5, 0.3, 1, 0.3, 0.5), (None, 6, 0.7, 2, 0.7, None)]
    )


def test_snapshot_health_flags_consecutive_bad_snapshots(spark):
    snapshots = {
        1: (10, 1.0),
        2: (1, None),
        3: (1, None),
        4: (10, None),
        5: (10, None),
        6: (8, 1.0),
    }
    rows = [
        make_product(day_no, sku, price)
        for day_no, (num_skus, price) in snapshots.items()
        for sku in range(num_skus)
    ]

    health_rows = (
        deliveries.check_snapshot_health(create_df(spark, PRODUCTS_SCHEMA, rows))
        .orderBy("dt")
        .collect()
    )

    assert [row.status for row in health_rows] == [
        "ok",
        *2 * ["shrunk"],
        *2 * ["unpriced"],
        "ok",
    ]


def test_ingestion_delay_profile_counts_rows_above_each_threshold(spark):
    rows = [
        make_sale(ts=at(1), ingested_at=at(1, hours))
        for hours in (-1, 1, 2, 24, 25, 73)
    ]

    profile_df = deliveries.profile_ingestion_delays(
        create_df(spark, TRANSACTIONS_SCHEMA, [*rows, make_sale(ts=None)])
    )

    assert to_multiset(profile_df) == to_multiset([(1, 7, 1, 1, 4, 2, 1, 73.0)])


def test_reconciliation_reports_overstatement_from_duplicates_and_misdated_sales(spark):
    duplicate = make_sale(1)
    misdated = make_sale(1, quantity=2)
    rows = [
        duplicate,
        duplicate,
        misdated,
        {**misdated, "dt": day(2), "ingested_at": at(3)},
    ]

    assert to_multiset(
        deliveries.reconcile_redeliveries(create_df(spark, TRANSACTIONS_SCHEMA, rows))
    ) == to_multiset(
        [(day(1), 3, 1, 40.0, 10.0, 30.0), (day(2), 1, 1, 20.0, 20.0, 0.0)]
    )


def test_load_audit_reports_status_per_file(spark):
    staged = [make_kpi(file_name=name) for name in ("same", "edited", "waiting")]
    loaded = [
        make_kpi(source_file="same"),
        make_kpi(units=2, source_file="edited"),
        make_kpi(source_file="gone"),
    ]

    audit_df = changes.audit_loads(
        create_df(spark, STAGED_KPIS_SCHEMA, staged),
        create_df(spark, WAREHOUSE_KPIS_SCHEMA, loaded),
    )

    assert sorted(to_multiset(audit_df)) == [
        ("edited", 1, 1, "differs"),
        ("gone", 0, 1, "left_stage"),
        ("same", 1, 1, "loaded"),
        ("waiting", 1, 0, "pending"),
    ]


@pytest.mark.parametrize("match", CatalogJoinMode)
def test_kpi_plan_uses_only_equi_joins_and_prunes_transaction_id(data, match, capsys):
    compute_daily_kpis(data.transactions, data.products, data.inventory, match).explain(
        "formatted"
    )

    plan = capsys.readouterr().out
    assert "store_transactions" in plan and "partial_sum" in plan
    forbidden_terms = ("Cartesian", "NestedLoop", "Python", "transaction_id")
    assert not [term for term in forbidden_terms if term in plan]
