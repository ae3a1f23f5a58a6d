import os
import time
from unittest.mock import Mock

import pytest

from tests.pulls import EMPTY, create_responses_df, pull
from tests.rows import (
    SimulatedCrash,
    at,
    to_multiset,
    get_file_mtimes,
    day,
    create_df,
    make_kpi,
    make_sale,
    stock,
    write_dataset,
)
from tillhouse import schemas
from tillhouse.plans import lease, queries
from tillhouse.plans.daily import Lakehouse, run_full, run_gated, run_incremental
from tillhouse.plans.lease import exclusive_run
from tillhouse.plans.stages import StageResult, RunFailed, RunPolicy, Stage, run_stages
from tillhouse.quality.gates import QualityGate
from tillhouse.storage import SharedPath


def get_statuses(results):
    return [result.status for result in results]


def test_failing_stage_is_retried_once_then_blocks_downstream_stages():
    downstream_task, notifications = Mock(), []
    stages = [
        Stage("flaky", Mock(side_effect=[SimulatedCrash(), 3])),
        Stage("broken", Mock(side_effect=SimulatedCrash("disk full"))),
        Stage("later", downstream_task),
    ]

    with pytest.raises(RunFailed, match="stage broken failed: disk full") as exc_info:
        run_stages(stages, RunPolicy(notify=notifications.append))

    assert notifications == [
        StageResult("flaky", "succeeded", rows=3, attempts=2),
        StageResult("broken", "failed", attempts=2, error="disk full"),
    ]
    assert exc_info.value.outcomes == [*notifications, StageResult("later", "not_run")]
    downstream_task.assert_not_called()


def test_lease_is_held_until_holder_exits(spark, tmp_path):
    lease_dir = SharedPath(spark, str(tmp_path))

    with pytest.raises(SimulatedCrash), exclusive_run(
        lease_dir, lease_seconds=2
    ) as first_lease:
        time.sleep(2.5)
        with exclusive_run(lease_dir, lease_seconds=2) as second_lease:
            raise SimulatedCrash
    with exclusive_run(lease_dir) as third_lease:
        assert first_lease and second_lease is None and third_lease


def test_lease_of_killed_run_expires(spark, tmp_path):
    (tmp_path / "1").touch()
    os.utime(tmp_path / "1", (1e9, 1e9))
    lease_dir = SharedPath(spark, str(tmp_path))

    with exclusive_run(lease_dir) as new_lease, exclusive_run(
        lease_dir
    ) as concurrent_lease:
        assert new_lease and concurrent_lease is None


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    lake.warehouse.replace(
        create_df(
            spark,
            schemas.WAREHOUSE_KPIS_SCHEMA,
            [make_kpi(1, 1, 99), make_kpi(1, None, 5)],
        )
    )
    return lake


@pytest.fixture
def run(spark, lake):
    catalog_line = f"dt={day(1)}/a.jsonl", 1, '{"sku": 1, "name": "N"}'
    catalog_df = create_df(spark, schemas.CATALOG_LINES_SCHEMA, [catalog_line])
    sales_df = create_df(
        spark, schemas.TRANSACTIONS_SCHEMA, [make_sale(1, 1, 2), make_sale(2, 1, 3)]
    )
    inventory_df = create_df(spark, schemas.INVENTORY_SCHEMA, [])
    return lambda **kwargs: run_incremental(
        catalog_df, sales_df, inventory_df, lake, "2025-12-02T03:00", **kwargs
    )


def test_stopped_run_resumes_after_last_completed_stage(lake, run):
    assert get_statuses(run(stop_after="curate")) == ["succeeded"] + 3 * ["not_run"]
    assert get_statuses(run(stop_after="mart")) == ["done_earlier", "succeeded"] + 2 * [
        "not_run"
    ]
    kpi_mtimes = get_file_mtimes(lake.kpis.location)
    assert get_statuses(run()) == 2 * ["done_earlier"] + 2 * ["succeeded"]
    rerun_results = run()

    assert [(r.status, r.rows) for r in rerun_results] == [
        ("done_earlier", n) for n in (1, 2, 2, 3)
    ]
    assert get_file_mtimes(lake.kpis.location) == kpi_mtimes
    assert to_multiset(
        lake.warehouse.read(), "dt", "sku", "product_name", "units_sold"
    ) == to_multiset(
        [(day(1), 1, "N", 2), (day(1), None, None, 5), (day(2), 1, "N", 3)]
    )


def test_kpi_reconciliation_failure_blocks_warehouse_load(spark, lake, run):
    mtimes_before = get_file_mtimes(lake.warehouse.location)
    run(stop_after="mart")
    lake.kpis.append(
        create_df(spark, schemas.KPIS_SCHEMA, [make_kpi(1, 1, revenue=0.01)])
    )

    with pytest.raises(
        RunFailed, match="revenue_matches_sales, unique_grain"
    ) as exc_info:
        run()

    assert get_statuses(exc_info.value.outcomes)[2:] == ["failed", "not_run"]
    assert get_file_mtimes(lake.warehouse.location) == mtimes_before


def test_concurrent_run_is_skipped(lake, run):
    concurrent_results = []

    run(
        stop_after="curate",
        policy=RunPolicy(notify=lambda _: concurrent_results.extend(run())),
    )

    assert get_statuses(concurrent_results) == 4 * ["not_run"]
    assert lake.kpis.read().isEmpty()


def test_expired_lease_blocks_remaining_stages(lake, run, monkeypatch):
    def expire_lease(_):
        monkeypatch.setattr(
            lease, "time", Mock(time=lambda: time.time() + lease.LEASE_SECONDS)
        )

    with pytest.raises(RunFailed, match="stage mart failed: .* has lapsed"):
        run(policy=RunPolicy(notify=expire_lease))

    assert lake.kpis.read().isEmpty()


def test_full_run_is_idempotent(spark, lake):
    sales_df = create_df(
        spark, schemas.TRANSACTIONS_SCHEMA, [make_sale(2, 1, 2), make_sale(3, 1, 3)]
    )
    input_dfs = (
        create_responses_df(spark, pull(1, EMPTY)),
        sales_df,
        create_df(spark, schemas.INVENTORY_SCHEMA, []),
    )

    for _ in range(2):
        run_full(*input_dfs, lake)
        assert to_multiset(lake.warehouse.read(), "dt", "units_sold") == to_multiset(
            [(day(1), 99), (day(1), 5), (day(2), 2), (day(3), 3)]
        )
    loaded_files = to_multiset(lake.warehouse.read([day(2), day(3)]), "source_file")
    assert {name for (name,) in loaded_files} == get_file_mtimes(
        lake.kpis.location
    ).keys()


def test_quality_gate_reports_failures_and_blocks_partitions_until_fixed(spark, lake):
    max_quantity_rule = 7, "store_transactions", "quantity", "between", None, 10.0
    rules_df = create_df(
        spark,
        schemas.QUALITY_RULES_SCHEMA,
        [max_quantity_rule, (8, "elsewhere", "sku", "not_null")],
    )
    mtimes_before = get_file_mtimes(lake.warehouse.location)
    bulk_sale = make_sale(2, quantity=50)

    def run_batch(batch_id, *sales):
        inputs = (
            (schemas.CATALOG_LINES_SCHEMA, []),
            (schemas.TRANSACTIONS_SCHEMA, sales),
            (schemas.INVENTORY_SCHEMA, []),
        )
        run_gated(
            *(create_df(spark, *table) for table in inputs),
            lake,
            QualityGate(rules_df, batch_id),
        )

    def make_correction(day_num, quantity, ingestion_day):
        overrides = {
            "transaction_id": bulk_sale["transaction_id"],
            "ingested_at": at(ingestion_day),
        }
        return make_sale(day_num, quantity=quantity, **overrides)

    with pytest.raises(RunFailed, match="check_silver .* for store_transactions$"):
        run_batch("first", bulk_sale, make_sale(9))
    assert lake.kpis.read().isEmpty()
    with pytest.raises(RunFailed, match="check_gold .* for kpis$"):
        run_batch("second", make_correction(2, -5, ingestion_day=3))
    assert get_file_mtimes(lake.warehouse.location) == mtimes_before
    failures_df = spark.read.parquet(lake.suite_reports).filter("NOT success")
    assert to_multiset(
        failures_df, "batch", "stage", "rule", "checked", "failed"
    ) == to_multiset(
        [
            ("first", "silver", "7", 2, 1),
            ("second", "gold", "units_positive", 2, 1),
            ("second", "gold", "revenue_not_negative", 2, 1),
        ]
    )

    run_batch("third", make_correction(2, 5, ingestion_day=4))
    run_batch("fourth", make_correction(3, 5, ingestion_day=5))
    assert to_multiset(lake.warehouse.read(), "dt", "units_sold") == to_multiset(
        [(day(1), 99), (day(1), 5), (day(3), 5), (day(9), 1)]
    )


def test_gated_query_reports_runs_with_and_without_stop_on_failure(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        store_transactions=[make_sale(1, 1, 2), make_sale(1, 2, 0)],
        store_inventory=[stock(1, 1)],
        warehouse_kpis=[make_kpi(1, 1, 40), make_kpi(1, 3, 4)],
        quality_rules=[(1, "store_inventory", "absent", "not_null")],
    )

    report_df = queries.daily_run_gated(spark, dataset_dir)

    assert to_multiset(
        report_df, "stop_on_failure", "stage", "suite", "warehouse_units"
    ) == {
        (True, "silver", "prices", 44): 4,
        (True, "silver", "store_inventory", 44): 1,
        (False, "silver", "prices", 6): 4,
        (False, "silver", "store_inventory", 6): 1,
        (False, "gold", "kpis", 6): 5,
    }
    assert to_multiset(report_df.filter("NOT success"), "rule", "checked") == {
        ("1", None): 2
    }
