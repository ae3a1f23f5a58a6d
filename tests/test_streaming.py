from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.costs import ID_BYTES, NUM_SALES, measure_shuffle_bytes, sales_with_long_ids
from tests.pulls import EMPTY, ERROR, create_responses_df, pull
from tests.rows import (
    at,
    to_multiset,
    get_file_mtimes,
    day,
    create_df,
    make_kpi,
    make_sale,
    stock,
)
from tillhouse import schemas
from tillhouse.catalog.landing import land_pulls
from tillhouse.queries import get_package_queries
from tillhouse.session import session_settings
from tillhouse.sinks.table import Table
from tillhouse.sources.replay import TableReplay, run_replays
from tillhouse.statements import load_statement
from tillhouse.streaming import alerts, queries, tables, trading
from tillhouse.streaming.batches import BATCH_PARTITION_COLUMNS


def create_replay(spark, schema, *batches):
    rows = [
        {**row, "batch": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return TableReplay(
        create_df(spark, schemas.schema(schema, batch=schemas.INT), rows),
        F.col("batch"),
    )


def test_date_correction_updates_kpis_and_redelivery_does_not_rewrite_partition(
    spark, table
):
    unchanged, misdated = make_sale(1), make_sale(2)
    newer = {"ingested_at": at(9)}
    sales = create_replay(
        spark,
        schemas.TRANSACTIONS_SCHEMA,
        [unchanged, misdated],
        [{**unchanged, **newer}, {**misdated, **newer, "dt": day(3)}],
        [{**unchanged, "quantity": 50, "ingested_at": at(8)}],
    )
    kpis = table("kpis", schemas.KPIS_SCHEMA)
    static_dfs = create_df(spark, schemas.PRODUCTS_SCHEMA, []), create_df(
        spark, schemas.INVENTORY_SCHEMA, []
    )

    day1_mtimes = []
    while sales.deliver():
        tables.start_kpi_table(sales.stream(), *static_dfs, kpis).awaitTermination()
        day1_mtimes.append(get_file_mtimes(kpis.location, f"dt={day(1)}/*.parquet"))

    assert to_multiset(kpis.read(), "dt", "units_sold") == to_multiset(
        [(day(1), 1), (day(3), 1)]
    )
    assert day1_mtimes[0] == day1_mtimes[1] == day1_mtimes[2]


def test_non_duplicate_sales_are_shuffled_only_for_state_update(spark, table):
    sales = TableReplay(
        sales_with_long_ids(spark), F.pmod(F.crc32("transaction_id"), 2)
    )
    kpis = table("kpis", schemas.KPIS_SCHEMA)
    static_dfs = create_df(spark, schemas.PRODUCTS_SCHEMA, []), create_df(
        spark, schemas.INVENTORY_SCHEMA, []
    )
    start_query = partial(tables.start_kpi_table, sales.stream(), *static_dfs, kpis)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: run_replays(start_query, sales)
        )

    assert to_multiset(kpis.read(), "units_sold") == to_multiset([(NUM_SALES,)])
    assert shuffle_bytes < 1.5 * ID_BYTES


def test_sale_is_counted_once_across_duplicates_and_date_corrections(spark, table):
    original = make_sale(1)
    redated = {**original, "dt": day(20), "quantity": 2, "ingested_at": at(21)}
    date_restored = {**original, "quantity": 3, "ingested_at": at(22)}
    sales = create_replay(
        spark,
        schemas.TRANSACTIONS_SCHEMA,
        [original],
        [original],
        [redated],
        [original],
        [date_restored],
    )
    kpis = table("kpis", schemas.KPIS_SCHEMA)
    static_dfs = create_df(spark, schemas.PRODUCTS_SCHEMA, []), create_df(
        spark, schemas.INVENTORY_SCHEMA, []
    )

    for expected in (original, original, redated, redated, date_restored):
        sales.deliver()
        tables.start_kpi_table(sales.stream(), *static_dfs, kpis).awaitTermination()

        assert to_multiset(kpis.read(), "dt", "units_sold") == to_multiset(
            [(expected["dt"], expected["quantity"])]
        )


def test_restatement_combines_export_across_batches_and_ignores_stale_export(
    spark, table
):
    newer = {"ingested_at": at(5)}
    older = {"ingested_at": at(4)}
    batches = (
        [make_kpi(1, 1, **newer)],
        [make_kpi(1, 2, **newer)],
        [make_kpi(1, 3, **older)],
    )
    staged = create_replay(spark, schemas.STAGED_KPIS_SCHEMA, *batches)
    warehouse = table("warehouse", schemas.WAREHOUSE_KPIS_SCHEMA)
    warehouse.replace(
        create_df(
            spark, warehouse.schema, [make_kpi(1, 8, ingested_at=at(9)), make_kpi(2, 9)]
        )
    )

    mtimes = []
    while staged.deliver():
        tables.start_restatement(staged.stream(), warehouse).awaitTermination()
        mtimes.append(get_file_mtimes(warehouse.location))

    assert to_multiset(warehouse.read(), "sku") == to_multiset([(1,), (2,), (9,)])
    assert mtimes[0] != mtimes[1] == mtimes[2]


def test_late_sale_merges_two_sessions_across_midnight(spark, table):
    def make_sale_at(hour):
        return make_sale(ts=at(1, hour), ingested_at=at(3))

    batches = [make_sale_at(23.75), make_sale_at(24.75), make_sale_at(26)], [
        make_sale_at(24.25)
    ]
    sales = create_replay(spark, schemas.TRANSACTIONS_SCHEMA, *batches)
    sessions = table("sessions", trading.SESSIONS_SCHEMA)

    while sales.deliver():
        trading.start_trading_sessions(sales.stream(), sessions).awaitTermination()

    assert to_multiset(
        sessions.read(), "first_ts", "last_ts", "revenue"
    ) == to_multiset([(at(1, 23.75), at(1, 24.75), 30.0), (at(1, 26), at(1, 26), 10.0)])


def test_oversell_is_detected_when_inventory_lags_sales_by_days(spark, table):
    sales = create_replay(
        spark,
        schemas.TRANSACTIONS_SCHEMA,
        [make_sale(1, quantity=3)],
        [make_sale(9, quantity=3)],
    )
    inventory = create_replay(
        spark, schemas.INVENTORY_SCHEMA, [stock(1, on_hand=2), stock(9, on_hand=3)]
    )
    alerts_table = table("alerts", alerts.OVERSELL_ALERTS_SCHEMA)

    query = alerts.start_oversell_alerts(
        sales.stream(), inventory.stream(), alerts_table, "0 seconds"
    )
    while sales.deliver() or inventory.deliver():
        query.processAllAvailable()
    query.stop()

    assert to_multiset(
        alerts_table.read(), "dt", "quantity", "available"
    ) == to_multiset([(day(1), 3, 2)])


@pytest.mark.parametrize("name", ["stream_low_stock_alerts", "stream_oversell_alerts"])
def test_alerts_are_independent_of_arrival_order(
    spark, awkward_folder, monkeypatch, name
):
    def create_out_of_order_replay(df):
        return TableReplay(df, F.pmod(F.xxhash64(*df.columns), 3))

    monkeypatch.setattr(TableReplay, "in_arrival_order", create_out_of_order_replay)
    result_df = get_package_queries("streaming")[name](spark, awkward_folder)

    assert_matches_sql(result_df, load_statement("streaming", name), awkward_folder)


def test_in_order_inventory_appends_alerts_and_late_record_revises_alert_date(
    spark, table
):
    batches = [stock(1), stock(1, 2, 0)], [stock(3, on_hand=5)], [stock(2, on_hand=4)]
    inventory = create_replay(
        spark,
        schemas.INVENTORY_SCHEMA,
        *batches,
        [stock(4, 2, 1), stock(4, on_hand=10)],
    )
    alerts_table = table("alerts", alerts.LOW_STOCK_ALERTS_SCHEMA)

    alerts_by_batch, day1_mtimes = [], []
    while inventory.deliver():
        alerts.start_low_stock_alerts(
            inventory.stream(), alerts_table
        ).awaitTermination()
        alerts_by_batch.append(
            sorted(to_multiset(alerts_table.read().filter("sku = 1"), "dt", "alert"))
        )
        day1_mtimes.append(
            get_file_mtimes(alerts_table.location, f"dt={day(1)}/*.parquet")
        )

    revised_alert = (day(2), "low")
    assert alerts_by_batch == [
        [],
        [(day(3), "low")],
        [revised_alert],
        [revised_alert, (day(4), "recovered")],
    ]
    assert day1_mtimes[0] == day1_mtimes[-1] and alerts_table.read().count() == 3


def test_inventory_batch_processes_only_affected_keys_and_recent_dates(
    spark, table, monkeypatch
):
    def make_inventory_batch(day_no):
        return [
            stock(1, sku, ingested_at=at(day_no))
            for sku in range(1 if day_no > 1 else 50)
        ]

    def spy_low_stock_alerts(
        inventory_df, threshold, original_fn=alerts._low_stock_alerts
    ):
        row_counts.append(inventory_df.count())
        return original_fn(inventory_df, threshold)

    monkeypatch.setattr(alerts, "_low_stock_alerts", spy_low_stock_alerts)
    inventory = create_replay(
        spark, schemas.INVENTORY_SCHEMA, *map(make_inventory_batch, range(1, 5))
    )
    row_counts = []
    alerts_table = table("alerts", alerts.LOW_STOCK_ALERTS_SCHEMA)

    run_replays(
        partial(alerts.start_low_stock_alerts, inventory.stream(), alerts_table),
        inventory,
    )

    assert row_counts == [50, 2, 3, 3]


def test_retried_pull_updates_current_catalog(spark, table, tmp_path):
    landing_dir = str(tmp_path / "landing")
    catalog = table("now", tables.CURRENT_CATALOG_SCHEMA, ["layer"])

    def ingest_pull(*pages, **pull_kwargs):
        land_pulls(create_responses_df(spark, pull(*pages, **pull_kwargs)), landing_dir)
        tables.start_current_catalog(landing_dir, catalog).awaitTermination()
        current_df = tables.get_current_products(catalog.read()).filter("sku < 3")
        return sorted(to_multiset(current_df, "sku", "sale_price"))

    other_products = [{"sku": sku, "name": f"Product {sku}"} for sku in range(3, 3000)]
    assert ingest_pull([*other_products, {"sku": 1, "salePrice": 9}], ERROR, on=2) == [
        (1, 9.0)
    ]
    base_layer_mtimes = get_file_mtimes(catalog.location, "layer=0/*.parquet")
    retry_page = [{"sku": 1, "salePrice": 8}, {"sku": 2, "salePrice": 7}]
    assert ingest_pull(retry_page, EMPTY, on=2, attempt=2) == [(1, 8.0), (2, 7.0)]
    assert ingest_pull([{"sku": 1, "salePrice": 6}], EMPTY, on=1) == [
        (1, 8.0),
        (2, 7.0),
    ]
    assert get_file_mtimes(catalog.location, "layer=0/*.parquet") == base_layer_mtimes


def test_aggregated_and_late_row_counts_sum_to_input_count(spark, table, data):
    sales = TableReplay.in_arrival_order(data.transactions)
    hourly_sales = table("hours", trading.HOURLY_SALES_SCHEMA)
    late_sales = table(
        "set_aside", trading.LATE_TRANSACTIONS_SCHEMA, BATCH_PARTITION_COLUMNS
    )

    run_replays(
        partial(trading.start_hourly_sales, sales.stream(), hourly_sales, late_sales),
        sales,
    )

    (aggregated_count,) = hourly_sales.read().agg(F.sum("transaction_rows")).first()
    assert aggregated_count + late_sales.read().count() == data.transactions.count()
    assert late_sales.partitions() == [0, 1, 2]
