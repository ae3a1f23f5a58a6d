"""Test stock, sales and promotion reports on small datasets against hand-calculated results."""

import pytest

from tests.rows import (
    at,
    to_multiset,
    day,
    make_kpi,
    make_product,
    make_sale,
    stock,
    write_dataset,
)
from tillhouse.queries import get_all_queries


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on a dataset built from the given rows."""

    def run_query(name, sales=(), inventory=(), products=(), **extra_tables):
        tables = {
            "store_transactions": sales,
            "store_inventory": inventory,
            **extra_tables,
        }
        folder = write_dataset(tmp_path, product_snapshots=products, **tables)
        return to_multiset(get_all_queries()[name](spark, folder))

    return run_query


def levels(*on_hand):
    return [stock(day_no, on_hand=units) for day_no, units in enumerate(on_hand, 1)]


def make_discounted_product(day_no, sale_price):
    return make_product(day_no, sale_price=sale_price)


def test_null_on_hand_ends_stock_out_episode(report):
    assert report(
        "stock_out_episodes", inventory=levels(0, -1, 3, 0, None, 0)
    ) == to_multiset(
        [
            (1, 1, day(1), day(2), 2, "restocked"),
            (1, 1, day(4), day(4), 1, "unknown"),
            (1, 1, day(6), day(6), 1, "ongoing"),
        ]
    )


def test_dead_stock_is_flagged_after_exactly_four_weeks_without_sales(report):
    inventory = [
        stock(day_no, on_hand=3, store_id=store)
        for day_no in (1, 29)
        for store in (1, 2)
    ]
    sales = [make_sale(1), make_sale(20, quantity=-1), make_sale(2, store_id=2)]

    assert report(
        "dead_stock", sales, inventory, [make_product(price=2.5)]
    ) == to_multiset([(1, 1, 3, day(1), 1, 7.5)])


def test_replenishment_covers_two_weeks_of_trailing_demand_excluding_today(report):
    sales = [
        make_sale(0, quantity=99),
        make_sale(1, quantity=7),
        make_sale(29, quantity=99),
    ]
    inventory = [stock(28, on_hand=3, stock_reserved=2), stock(29, on_hand=None)]

    assert report("replenishment_needs", sales, inventory) == to_multiset(
        [(1, 1, day(28), 1, 7, 4.0, 3)]
    )


def test_stock_changes_not_explained_by_sales_count_as_receipts_or_shrinkage(report):
    sales = [
        make_sale(1, quantity=2),
        make_sale(2, quantity=1),
        make_sale(3, quantity=9),
    ]

    balance = report("stock_movement_balance", sales, levels(10, 7, 12))

    assert balance == to_multiset([(1, 1, 2, 3, 6, 1, 2)])


def test_stock_ageing_uses_fifo(report):
    assert report("stock_ageing", inventory=levels(5, 9, None, 3, 10)) == to_multiset(
        [(1, 1, day(2), 3, 3), (1, 1, day(5), 7, 0)]
    )


def test_transfers_fill_largest_shortage_from_largest_surplus_first(report):
    inventory = [
        stock(on_hand=units, store_id=store)
        for store, units in enumerate((26, 25, 0, 4, 15), 1)
    ]

    assert report("stock_transfer_plan", inventory=inventory) == to_multiset(
        [(1, 1, 3, 6), (1, 2, 3, 4), (1, 2, 4, 1)]
    )


def test_lost_sales_equal_baseline_demand_minus_actual_sales(report):
    sales = [make_sale(1, quantity=6), make_sale(3, quantity=1)]

    assert report("lost_sales_estimate", sales, levels(9, 3, 0)) == to_multiset(
        [(1, 1, 2, 1, 6, 1, 2.0, 20.0)]
    )


def test_return_delays_sellout(report):
    sales = [
        make_sale(quantity=units, ts=at(1, hour))
        for hour, units in enumerate((4, -2, 2, 3, 1), 9)
    ]

    assert report("intraday_sellout", sales, levels(5)) == to_multiset(
        [(day(1), 1, 1, 5, at(1, 12), 7, 1)]
    )


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(report):
    sales = [
        make_sale(sku=sku, price=price)
        for sku, price in enumerate((80.0, 15.0, 5.0, -3.0), 1)
    ]

    assert report("abc_classes", sales) == to_multiset(
        [
            (1, 80.0, 1, 0.8, "A"),
            (2, 15.0, 2, 0.95, "B"),
            (3, 5.0, 3, 1.0, "C"),
            (4, -3.0, 4, None, "C"),
        ]
    )


def test_sale_drops_out_of_seven_day_window_on_eighth_day(report):
    demand = report(
        "rolling_sku_demand",
        [make_sale(1, quantity=2), make_sale(8, quantity=3, store_id=2)],
    )

    assert sorted(demand)[-2:] == [(1, day(7), 0, 2, 2, 1), (1, day(8), 3, 3, 5, 1)]


def test_revenue_bridge_splits_weekly_change_into_four_effects(report):
    sales = [
        make_sale(1, 1, 2, 10.0),
        make_sale(8, 1, 3, 12.0),
        make_sale(7, 2, 1, 5.0),
        make_sale(14, 3, 1, 7.0),
    ]

    assert report("weekly_revenue_bridge", sales) == to_multiset(
        [(1, day(8), 25, 43, 6, 10, 7, -5)]
    )


def test_peak_hour_tie_resolves_to_earlier_hour(report):
    sales = [
        make_sale(ts=at(7, 23.5)),
        make_sale(quantity=2, ts=at(7, 9)),
        make_sale(ts=None),
    ]

    assert report("store_hour_profile", sales) == to_multiset(
        [(1, 7, 9, 1, 2, 20.0, 0.5, True), (1, 7, 23, 1, 1, 10.0, 0.5, False)]
    )


def test_revenue_beyond_six_median_absolute_deviations_is_anomalous(report):
    monday_sales = [
        make_sale(1, price=9.0),
        make_sale(8, price=10.0),
        make_sale(15, price=17.0),
    ]

    assert [
        row[3:] for row in sorted(report("store_revenue_anomalies", monday_sales))
    ] == [
        (10, 1, -1, "none"),
        (10, 1, 0, "none"),
        (10, 1, 7, "high"),
    ]


def test_promotion_episode_spans_days_without_a_snapshot(report):
    products = [
        make_product(1),
        make_discounted_product(2, 7.5),
        make_discounted_product(5, 5.0),
        make_product(6),
        make_discounted_product(7, 7.5),
    ]

    assert report("promotion_episodes", products=products) == to_multiset(
        [
            (1, day(2), day(5), 2, 5, 50, 10, False),
            (1, day(7), day(7), 1, 7.5, 25, 5, True),
        ]
    )


def test_uplift_counts_listed_days_without_sales(report):
    sales = [
        make_sale(1, quantity=4),
        make_sale(3, quantity=6),
        make_sale(4, quantity=99),
    ]
    products = [make_product(1), make_product(2), make_discounted_product(3, 5.0)]

    assert report("promotion_uplift", sales, products=products) == to_multiset(
        [(1, 1, 2, 6.0, 2.0, 3.0)]
    )


def test_change_feed_compares_only_latest_export_per_day(report):
    staged = [
        make_kpi(1, 1),
        make_kpi(1, None, 2),
        make_kpi(1, 3),
        make_kpi(1, 4, ingested_at=at(1)),
    ]
    loaded = [make_kpi(1, 1), make_kpi(1, None), make_kpi(1, 4), make_kpi(2, 5)]

    changes = report("stage_change_feed", staged_kpis=staged, warehouse_kpis=loaded)

    assert {row[1]: row[3] for row in changes} == {
        None: "update",
        3: "insert",
        4: "delete",
    }


def test_sale_can_have_both_product_and_inventory_gaps(report):
    gaps = report(
        "referential_gaps",
        [make_sale(1, 1), make_sale(1, 2)],
        [stock(1, 1)],
        [make_product(2, 1)],
    )

    assert {row[:3:2] for row in gaps} == {
        (1, "not_yet_listed"),
        (2, "unknown_sku"),
        (2, "no_stock_row"),
    }


def test_overcharge_uses_catalog_price_as_of_sale_date(report):
    sales = [
        make_sale(2, quantity=3, price=10.1),
        make_sale(2),
        make_sale(0, price=1.0),
    ]

    mismatches = report(
        "transaction_price_audit",
        sales,
        products=[make_product(1), make_product(3, price=10.1)],
    )

    assert [row[-4:] for row in mismatches] == [(day(1), 10.0, 0.3, True)]


def test_rows_ingested_at_or_after_6am_next_day_are_late(report):
    sales = [
        make_sale(1, ingested_at=at(2, 5.99)),
        make_sale(2, ingested_at=at(3, 6)),
        make_sale(5),
    ]

    completeness = sorted(report("store_feed_completeness", sales, levels(1, 1, 1)))

    assert [row[-1] for row in completeness] == [
        "complete",
        "late",
        "no_sales",
        "missing",
        "no_inventory",
    ]
