"""Test sketch estimates against exact results on inputs that exceed sketch capacity."""

from itertools import combinations
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tests.rows import to_multiset, create_df, make_product, records
from tillhouse.functions.calendar import week_start
from tillhouse.sales import categories, queries, sketches
from tillhouse.schemas import PRODUCTS_SCHEMA


@pytest.fixture(scope="module")
def many_sales(spark):
    """Generate skewed sales for three stores: one dominant SKU, some near 2%, and a long tail."""
    return spark.range(0, 240_000, 1, 6).selectExpr(
        """CASE WHEN id % 1000 < 330 THEN 1 WHEN id % 1000 < 351 THEN 2 WHEN id % 1000 < 360 THEN 3
            ELSE 4 + pmod(xxhash64(id), 100000) END AS sku""",
        "int(id div 1000 % 3) AS store_id",
        "date_add(DATE '2025-12-01', int(id % 13)) AS dt",
        "if(id % 17 = 0, -1, 1) AS quantity",
        "quantity * pow(1.0001D, pmod(xxhash64(id, 1), 90000)) AS total_price",
    )


def test_distinct_counts_are_within_five_percent_at_every_grouping_level(many_sales):
    purchases_df = many_sales.where("quantity > 0").withColumn(
        "week_start", week_start()
    )
    exact_df = purchases_df.cube("store_id", "week_start").agg(
        F.count("*"), F.count_distinct("sku")
    )
    expected = {
        (store, week, num_rows): num_skus
        for store, week, num_rows, num_skus in to_multiset(exact_df)
    }

    estimates = to_multiset(
        sketches.estimate_distinct_skus(sketches.range_summaries(many_sales))
    )

    assert {row[:3]: row[3] for row in estimates} == pytest.approx(expected, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, many_sales):
    catalog_df = create_df(
        spark,
        PRODUCTS_SCHEMA,
        [make_product(1, 1, category="Old"), make_product(2, 1, category="New")],
    )
    sales_pdf = (
        many_sales.where("total_price > 0").withColumn("week", week_start()).toPandas()
    )

    estimates = records(categories.compute_ticket_quantiles(many_sales, catalog_df))

    assert to_multiset(row["category"] for row in estimates) == {"New": 2, None: 2}
    for row in estimates:
        group_mask = (sales_pdf.week == row["week_start"]) & (
            (sales_pdf.sku == 1) == bool(row["category"])
        )
        values = sorted(sales_pdf.total_price[group_mask])
        n = row["transaction_rows"]
        assert n == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                values[floor((q - 0.005) * n)]
                <= row[name]
                <= values[ceil((q + 0.005) * n)]
            )


def test_frequent_skus_include_all_above_two_percent_and_none_below_one(many_sales):
    actual = to_multiset(sketches.find_frequent_skus(many_sales))

    shares = {
        (store, sku, num_rows): estimate / num_rows
        for store, sku, num_rows, estimate in actual
    }
    expected = {
        (store, sku, 80_000): s
        for store in range(3)
        for sku, s in ((1, 0.33), (2, 0.021))
    }
    assert shares == pytest.approx(expected, abs=0.005)


def test_stored_sketches_estimate_distinct_counts_on_edge_case_data(
    spark, awkward_folder, data
):
    purchases_df = data.transactions.where("quantity > 0").withColumn(
        "week_start", week_start()
    )
    exact_df = purchases_df.cube("store_id", "week_start").agg(
        F.count("*"), F.count_distinct("sku")
    )

    estimates = to_multiset(queries.approx_distinct_skus(spark, awkward_folder))

    expected = {row[:3]: row[3] for row in to_multiset(exact_df)}
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(expected, abs=2)


def test_frequent_skus_count_duplicates_and_returns_on_edge_case_data(
    spark, awkward_folder, data
):
    store_sku_counts = to_multiset(data.transactions, "store_id", "sku")
    store_counts = to_multiset(data.transactions, "store_id")

    def get_exact_frequent_skus(min_share):
        rows = (
            (store, sku, store_counts[store,], n)
            for (store, sku), n in store_sku_counts.items()
        )
        return {row for row in rows if row[3] >= min_share * row[2]}

    actual = set(to_multiset(queries.approx_frequent_skus(spark, awkward_folder)))

    assert get_exact_frequent_skus(0.02) <= actual <= get_exact_frequent_skus(0.01)


def assert_overlaps_correct(result_df, skus_by_store):
    actual = {(a, b): rest for a, b, *rest in to_multiset(result_df)}
    for a, b in combinations(sorted(skus_by_store), 2):
        jaccard = len(skus_by_store[a] & skus_by_store[b]) / len(
            skus_by_store[a] | skus_by_store[b]
        )
        if jaccard >= 0.2 or (a, b) in actual:
            assert jaccard >= 0.1
            sizes = [len(skus_by_store[a]), len(skus_by_store[b])]
            assert actual.pop((a, b)) == [*sizes, pytest.approx(jaccard, abs=0.05)]
    assert not actual


def test_store_overlap_handles_large_and_small_sku_sets(spark):
    sku_ranges = [
        (0, 30_000),
        (20_000, 50_000),
        (45_000, 75_000),
        (0, 30_000),
        (0, 6000),
    ]
    sku_ranges += [(29_990, 30_010), (-1, 0), (-5, 0), (-3, 0), (-15, 0)]
    sku_ranges += [(-85, 0), (-17, 0), (-900, -800)]
    rows = [(store_id, *bounds) for store_id, bounds in enumerate(sku_ranges)]
    stores_df = create_df(spark, "store_id int, low bigint, high bigint", rows)
    sales_df = stores_df.selectExpr(
        "store_id", "explode(sequence(low, high - 1)) sku", "1 quantity"
    )

    skus_by_store = {
        store_id: set(range(*bounds)) for store_id, bounds in enumerate(sku_ranges)
    }
    assert_overlaps_correct(sketches.compute_store_overlap(sales_df), skus_by_store)


def test_store_overlap_ignores_returns_and_duplicates(spark, awkward_folder, data):
    skus_by_store = {}
    for store_id, sku in to_multiset(
        data.transactions.where("quantity > 0"), "store_id", "sku"
    ):
        skus_by_store.setdefault(store_id, set()).add(sku)

    assert_overlaps_correct(
        queries.approx_store_overlap(spark, awkward_folder), skus_by_store
    )
