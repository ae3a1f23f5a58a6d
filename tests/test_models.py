from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.rows import (
    at,
    to_multiset,
    day,
    create_df,
    make_product,
    records,
    make_sale,
    stock,
)
from tillhouse.models import (
    assortment,
    categories,
    dayparts,
    demand,
    factors,
    stock_outs,
)
from tillhouse.pricing.markdowns import DISCOUNT_STEPS, plan_markdowns
from tillhouse.schemas import INVENTORY_SCHEMA, PRODUCTS_SCHEMA, TRANSACTIONS_SCHEMA
from tillhouse.sources.dataset import Dataset


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Dataset(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def large_sample(spark, data_dir):
    return Dataset(spark, f"{data_dir}/sf0.1")


def collect_purchases(transactions_df):
    return (
        transactions_df.where("quantity > 0")
        .select("sku", "store_id", "dt", "quantity")
        .toPandas()
    )


@pytest.mark.parametrize("iterations", [1, 10])
def test_demand_factors_match_pandas_reference(data, iterations):
    units = (
        collect_purchases(data.transactions).groupby(["sku", "store_id"]).quantity.sum()
    )

    def sum_by(values, level):
        return values.groupby(level).transform("sum")

    store_factor = units * 0.0 + 1
    for _ in range(iterations):
        sku_factor = sum_by(units, "sku") / sum_by(store_factor, "sku")
        store_factor = sum_by(units, "store_id") / sum_by(sku_factor, "store_id")
    fitted = sku_factor * store_factor

    result_pdf = factors.fit_demand_factors(data.transactions, iterations).toPandas()

    expected_pdf = pd.concat(
        [units, sku_factor, store_factor, fitted, units / fitted], axis=1
    )
    np.testing.assert_allclose(
        result_pdf.set_index(["sku", "store_id"]).sort_index(), expected_pdf, 1e-10
    )


def test_forecast_covers_known_sku_store_pairs_with_actual_units(data):
    units = (
        collect_purchases(data.transactions)
        .groupby(["sku", "store_id", "dt"])
        .quantity.sum()
        .to_dict()
    )
    known_pairs = {(sku, store_id) for sku, store_id, dt in units if dt < day(29)}

    forecast = to_multiset(demand.forecast_week(data.transactions))

    assert to_multiset(row[:5] for row in forecast) == to_multiset(
        (
            *pair,
            day(day_num),
            units.get((*pair, day(day_num)), 0),
            units.get((*pair, day(day_num - 7)), 0),
        )
        for pair in known_pairs
        for day_num in range(29, 36)
    )
    assert all(0 <= row[5] < np.inf for row in forecast)


def test_forecast_beats_naive_and_zero_baselines_without_leakage(sample):
    forecast_df = demand.forecast_week(sample.transactions)
    errors = demand.evaluate_forecast(forecast_df)
    zero_baseline_errors = demand.evaluate_forecast(
        forecast_df.withColumn("forecast_units", F.lit(0.0))
    )
    masked_quantity = F.when(F.col("dt") >= day(29), 0).otherwise(F.col("quantity"))
    masked_forecast_df = demand.forecast_week(
        sample.transactions.withColumn("quantity", masked_quantity)
    )

    assert errors.forecast <= min(0.9 * errors.naive, zero_baseline_errors.forecast)
    assert to_multiset(masked_forecast_df.drop("actual_units")) == to_multiset(
        forecast_df.drop("actual_units")
    )


@pytest.mark.parametrize("dataset", ["sample", "data"])
def test_clusters_converge_and_are_independent_of_partitioning(request, dataset):
    input_data = request.getfixturevalue(dataset)
    sales_pdf = (
        input_data.transactions.select("sku", "ts").dropna().toArrow().to_pandas()
    )
    hourly_counts = pd.crosstab(sales_pdf.sku, sales_pdf.ts.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)

    clusters_df = dayparts.cluster_by_daypart(input_data.transactions)

    result_pdf = clusters_df.toPandas().set_index("sku").sort_index()
    assert result_pdf.transaction_rows.to_dict() == hourly_counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(result_pdf.cluster_id).mean()
    assert [group.index.min() for _, group in result_pdf.groupby("cluster_id")] == list(
        centroids.index
    )
    assert len(centroids) == 4
    assigned_sq_dist = (
        (profiles.values - centroids.loc[result_pdf.cluster_id].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    np.testing.assert_allclose(
        result_pdf.squared_distance, assigned_sq_dist, atol=1e-14
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.98
    assert to_multiset(
        dayparts.cluster_by_daypart(input_data.transactions.repartition(7))
    ) == to_multiset(clusters_df)


def test_fewer_profiles_than_clusters(spark):
    hour_by_sku = {1: 9, 2: 9, 3: 20}
    sales = [
        make_sale(sku=sku, ts=at(1, hour))
        for sku, hour in hour_by_sku.items()
        for _ in range(20)
    ]
    sales += 19 * [make_sale(sku=4)] + 30 * [make_sale(sku=4, ts=None)]

    clusters_df = dayparts.cluster_by_daypart(
        create_df(spark, TRANSACTIONS_SCHEMA, sales)
    )

    assert to_multiset(clusters_df) == to_multiset(
        [(1, 20, 1, 0.0), (2, 20, 1, 0.0), (3, 20, 3, 0.0)]
    )


def test_stock_out_risk_meets_auc_threshold_without_leakage(sample):
    def score_risk(inventory_df, transactions_df):
        scores_pdf = stock_outs.predict_stock_out_risk(
            inventory_df, transactions_df
        ).toPandas()
        return scores_pdf.set_index(["dt", "sku", "store_id"]).sort_index()

    result_pdf = score_risk(sample.inventory, sample.transactions)
    masked_stock = F.when(F.col("dt") > day(26), 0).otherwise(1) * F.col(
        "stock_on_hand"
    )
    masked_result_pdf = score_risk(
        sample.inventory.withColumn("stock_on_hand", masked_stock),
        sample.transactions.where(F.col("dt") < day(26)),
    )

    n_pos = result_pdf.ran_out.sum()
    n_neg = (~result_pdf.ran_out).sum()
    auc = (
        result_pdf.risk.rank()[result_pdf.ran_out].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.7 and result_pdf.risk.between(0, 1).all()
    np.testing.assert_allclose(
        masked_result_pdf.risk, result_pdf.risk.loc[[day(26)]], atol=1e-6
    )


def test_stock_out_risk_scores_only_recent_in_stock_positions_with_labels(data):
    inventory = sorted(records(data.inventory), key=lambda row: row["ingested_at"])
    on_hand = {
        (row["dt"], row["sku"], row["store_id"]): row["stock_on_hand"]
        for row in inventory
    }
    expected = []
    for (dt, *pair), units in on_hand.items():
        future_units = on_hand.get((dt + (day(4) - day(1)), *pair))
        if dt >= day(26) and (units or 0) > 0 and future_units is not None:
            expected.append((dt, *pair, units, future_units <= 0))

    result_df = stock_outs.predict_stock_out_risk(data.inventory, data.transactions)

    assert to_multiset(
        result_df.where("risk BETWEEN 0 AND 1").drop("risk")
    ) == to_multiset(expected)


def test_category_imputation_meets_holdout_accuracy_threshold(large_sample):
    holdout_pdf = (
        categories.impute_categories(large_sample.products)
        .where("role = 'test'")
        .toPandas()
    )

    assert (holdout_pdf.predicted_category == holdout_pdf.known_category).mean() >= 0.7


def test_category_imputation_uses_training_labels_and_ignores_case_and_whitespace(
    spark,
):
    cases = [
        (1, "Red Kettle", "Kitchen", "train", "Kitchen"),
        (2, "Red Lamp", "Home", "train", "Home"),
        (3, "Blue Lamp", "Home", "train", "Home"),
        (-5, " KETTLE ", "Garden", "test", "Kitchen"),
        (10, "Rake", "Garden", "test", "Home"),
        (15, "kettle", None, "missing", "Kitchen"),
        (16, None, None, "missing", "Home"),
    ]
    products = [
        make_product(2, sku, name=name, category=category)
        for sku, name, category, *_ in cases
    ]
    products += [make_product(1, 15, category="Outdated"), make_product(2, None)]

    assert to_multiset(
        categories.impute_categories(create_df(spark, PRODUCTS_SCHEMA, products))
    ) == to_multiset(cases)


def test_recommendations_beat_popularity_baseline_on_holdout(large_sample):
    sold_pairs = set(
        to_multiset(large_sample.transactions.where("quantity > 0"), "store_id", "sku")
    )
    holdout_pairs = {
        (store_id, sku) for store_id, sku in sold_pairs if store_id * sku % 997 < 200
    }
    train_pairs = sold_pairs - holdout_pairs
    stores = {store_id for store_id, _ in train_pairs}
    popularity = Counter(sku for _, sku in train_pairs)
    ranked_skus = sorted(popularity, key=lambda sku: (-popularity[sku], sku))
    baseline = [
        [(s, sku) for sku in ranked_skus if (s, sku) not in train_pairs][:10]
        for s in stores
    ]

    recommendations = sorted(
        to_multiset(assortment.backtest(large_sample.transactions))
    )

    assert [row[:2] for row in recommendations] == [
        (s, n) for s in sorted(stores) for n in range(1, 11)
    ]
    assert recommendations == sorted(
        recommendations, key=lambda row: (row[0], -row[3], row[2])
    )
    for store_id, _, sku, _, is_holdout in recommendations:
        assert sku in popularity and (store_id, sku) not in train_pairs
        assert is_holdout == ((store_id, sku) in holdout_pairs)
    assert sum(row[4] for row in recommendations) > sum(
        len(holdout_pairs.intersection(top_k)) for top_k in baseline
    )


def test_neighbour_selection_compares_full_assortments(spark):
    # Out of thousands of SKUs, store 2 shares just one more with store 1 than store 3 does.
    sku_ranges = [
        (1, 0, 4999),
        (2, 0, 3000),
        (3, 2000, 4999),
        (2, 9001, 9001),
        (3, 9000, 9000),
    ]
    sku_ranges_df = create_df(
        spark, "store_id int, low bigint, high bigint", sku_ranges
    )
    assortments_df = sku_ranges_df.selectExpr(
        "store_id", "explode(sequence(low, high)) AS sku"
    )

    recommendations_df = assortment.recommend(assortments_df, picks=1, neighbours=1)

    assert to_multiset(recommendations_df.where("store_id = 1"), "sku") == to_multiset(
        [(9001,)]
    )


def test_store_without_neighbours_falls_back_to_popular_unstocked_skus(spark):
    store_skus = [
        (1, 10),
        (1, 11),
        (2, 11),
        (2, 12),
        (3, 11),
        (3, 12),
        (3, 13),
        (9, 90),
    ]

    recommendations_df = assortment.recommend(
        create_df(spark, "store_id int, sku bigint", store_skus), picks=3
    )

    actual = to_multiset(
        recommendations_df.where("store_id > 2"), "store_id", "pick_rank", "sku"
    )
    assert actual == to_multiset(
        [(9, 1, 11), (9, 2, 12), (9, 3, 10), (3, 1, 10), (3, 2, 90)]
    )


def test_markdown_plan_selects_smallest_discount_that_clears_stock(spark):
    # Historically, halving the price quadrupled sales. Recent sales are one unit per store per day at a price of 100.
    products = [
        make_product(day_num, price=50.0 if day_num % 2 else 100.0)
        for day_num in range(-200, -100)
    ]
    sales = [
        make_sale(day_num, quantity=4 if day_num % 2 else 1, store_id=9)
        for day_num in range(-200, -100)
    ]
    products += [make_product(29, price=100.0), make_product(29, 2, None)]
    sales += [
        make_sale(day_num, store_id=store_id)
        for day_num in range(1, 29)
        for store_id in (1, 2, 3)
    ]
    inventory = [
        stock(29, on_hand=units, store_id=n)
        for n, units in ((1, 28), (2, 43), (3, 9000))
    ]
    tables = (
        (TRANSACTIONS_SCHEMA, sales),
        (INVENTORY_SCHEMA, [*inventory, stock(29, 2)]),
        (PRODUCTS_SCHEMA, products),
    )

    plan_df = plan_markdowns(
        *(create_df(spark, schema, rows) for schema, rows in tables)
    )

    assert plan_df.first().elasticity == pytest.approx(-2, abs=0.02)
    assert to_multiset(
        plan_df, "sku", "store_id", "discount_pct", "clears_stock"
    ) == to_multiset([(1, 2, 20, True), (1, 3, max(DISCOUNT_STEPS), False)])
    assert to_multiset(
        plan_df.where("clears_stock"), "markdown_price", "expected_revenue"
    ) == {(80, 3440): 1}


def test_markdown_plan_is_complete_and_valid_for_edge_case_data(data):
    plan_pdf = plan_markdowns(
        data.transactions, data.inventory, data.products
    ).toPandas()

    assert len(plan_pdf) > 0 and not plan_pdf.duplicated(["sku", "store_id"]).any()
    assert plan_pdf.drop(columns="category").notna().all().all()
    assert (plan_pdf.elasticity < 0).all() and (
        plan_pdf.expected_units <= plan_pdf.available
    ).all()
