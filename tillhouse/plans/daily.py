"""Daily pipelines from the catalog to the warehouse.

Each stage reads the persisted output of the previous one, so it can be rerun independently.
"""

import logging
from collections.abc import Mapping
from datetime import date
from functools import cache, partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.catalog.curation import curate_folder, update_products
from tillhouse.catalog.landing import land_pulls
from tillhouse.catalog.pulls import MAX_PAGES
from tillhouse.functions.file_names import source_file_name
from tillhouse.marts.kpis import CatalogJoinMode, build_kpis
from tillhouse.marts.published import PendingDates, PublishedMart
from tillhouse.marts.reconciliation import reconcile
from tillhouse.operators.days import collect_dates
from tillhouse.operators.upsert import upsert
from tillhouse.plans.lease import Lease, exclusive_run
from tillhouse.plans.stages import StageResult, RunPolicy, Stage, run_stages
from tillhouse.quality.gates import QualityGate
from tillhouse.quality.publishing import (
    REJECTED_INVENTORY_SCHEMA,
    REJECTED_TRANSACTIONS_SCHEMA,
)
from tillhouse.quality.rules import enforce
from tillhouse.sinks.table import Table
from tillhouse.sources.dataset import InputError
from tillhouse.storage import SharedPath

log = logging.getLogger(__name__)

LAKE_TABLES = {
    "products": schemas.PRODUCTS_SCHEMA,
    "sales": schemas.TRANSACTIONS_SCHEMA,
    "rejected_sales": REJECTED_TRANSACTIONS_SCHEMA,
    "inventory": schemas.INVENTORY_SCHEMA,
    "rejected_inventory": REJECTED_INVENTORY_SCHEMA,
    "kpis": schemas.KPIS_SCHEMA,
    "warehouse": schemas.WAREHOUSE_KPIS_SCHEMA,
}

# Merged rows have no source file, so their source_file is this prefix followed by the run ID.
_MERGE_SOURCE_PREFIX = "tillhouse run "


class Lakehouse:
    """The folders and tables used by the daily pipelines, under one root.

    ``targets`` overrides the location of any of the ``LAKE_TABLES`` with another folder or a
    catalog table given as ``table:NAME``.
    """

    def __init__(
        self, spark: SparkSession, root: str, targets: Mapping[str, str] | None = None
    ):
        locations = {name: f"{root}/{name}" for name in LAKE_TABLES} | dict(
            targets or {}
        )
        if unknown := locations.keys() - LAKE_TABLES.keys():
            raise InputError(
                f"a lakehouse has no table called {', '.join(sorted(unknown))}"
            )
        tables = {
            name: Table.at(spark, loc, LAKE_TABLES[name])
            for name, loc in locations.items()
        }
        self.root = SharedPath(spark, root)
        self.landing = f"{root}/landing"
        self.reports = f"{root}/validation_reports"
        self.suite_reports = f"{root}/suite_reports"
        self.products = tables.pop("products")
        self.warehouse = tables.pop("warehouse")
        self.published = PublishedMart(**tables)
        self.kpis = self.published.kpis


def run_full(
    responses: DataFrame,
    transactions: DataFrame,
    inventory: DataFrame,
    lake: Lakehouse,
    join_mode: CatalogJoinMode = CatalogJoinMode.AS_OF,
    max_pages: int = MAX_PAGES,
    policy: RunPolicy = RunPolicy(),
    gate: QualityGate | None = None,
) -> list[StageResult]:
    """Land and curate the API pulls, build the KPIs and load their files into the warehouse.

    The load overwrites each date's warehouse partition, so reruns are idempotent. If ``gate`` is
    given, the products and the KPIs must each pass their validation suites.
    """
    written_partitions = []

    def curate() -> int:
        first_pull_date = min(collect_dates(responses), default=None)
        return curate_folder(lake.landing, lake.products, since=first_pull_date)

    def build_mart() -> int:
        result = build_kpis(
            transactions, lake.products.read(), inventory, lake.kpis, join_mode
        )
        written_partitions[:] = result.partitions
        return result.rows

    def load() -> int:
        if not written_partitions:
            return 0
        df = lake.kpis.read(written_partitions).withColumn(
            "source_file", source_file_name(lake.kpis.folder.uri())
        )
        return lake.warehouse.replace(df, clustered=True).rows

    stages = [
        Stage("land", lambda: land_pulls(responses, lake.landing, max_pages)),
        Stage("curate", curate),
        *_build_validation_stages(
            lake, gate, "silver", product_snapshots=lake.products
        ),
        Stage("mart", build_mart),
        *_build_validation_stages(lake, gate, "gold", staged_kpis=lake.kpis),
        Stage("load", load),
    ]
    return _run_exclusively(lake, stages, policy)


def run_incremental(
    lines: DataFrame,
    transactions: DataFrame,
    inventory: DataFrame,
    lake: Lakehouse,
    run_id: str,
    stop_after: str | None = None,
    policy: RunPolicy = RunPolicy(),
    gate: QualityGate | None = None,
) -> list[StageResult]:
    """Curate new pulls, then rebuild, validate and merge the KPIs for the transaction dates.

    Restarting with the same ``run_id`` skips completed stages. After fixing input that failed
    validation, use a new ``run_id`` so that the KPIs are rebuilt. If ``gate`` is given, the
    products and the KPIs must also pass their validation suites.
    """
    get_dates = cache(lambda: collect_dates(transactions))

    def build_mart() -> int:
        return build_kpis(transactions, lake.products.read(), inventory, lake.kpis).rows

    def validate() -> int:
        report = reconcile(lake.kpis.read(get_dates()), transactions)
        saved_report = enforce(report, F.col("rule"), lake.reports, run_id)
        return saved_report.filter("rule = 'unique_grain'").first().checked

    stages = [
        Stage("curate", lambda: update_products(lines, lake.products).written),
        *_build_validation_stages(
            lake, gate, "silver", product_snapshots=lake.products
        ),
        Stage("mart", build_mart),
        Stage("validate", validate),
        *_build_validation_stages(lake, gate, "gold", staged_kpis=lake.kpis),
        Stage("merge", lambda: _upsert_kpis(lake, get_dates(), run_id)),
    ]
    checkpoint_dir = lake.root / "_runs" / quote(run_id, safe="")
    return _run_exclusively(lake, stages, policy, checkpoint_dir, stop_after)


def run_gated(
    lines: DataFrame,
    transactions: DataFrame,
    inventory: DataFrame,
    lake: Lakehouse,
    gate: QualityGate,
    policy: RunPolicy = RunPolicy(),
) -> list[StageResult]:
    """Publish products, sales and inventory (silver), then build their KPIs (gold) and merge them.

    Each stage's tables are validated in full before the next begins. Dates that an interrupted run
    did not write to the KPIs or the warehouse stay pending until the next successful run.
    """
    mart = lake.published
    to_merge = PendingDates(lake.kpis, "to_merge")

    def publish_silver() -> int:
        return update_products(lines, lake.products).written + mart.publish(
            transactions, inventory
        )

    def build_gold() -> int:
        to_merge.add(mart.to_build.all())
        return mart.build(lake.products.read()).rows

    def merge() -> int:
        row_count = _upsert_kpis(lake, to_merge.all(), gate.batch)
        to_merge.clear()
        return row_count

    published = {"store_transactions": mart.sales, "store_inventory": mart.inventory}
    stages = [
        Stage("silver", publish_silver),
        *_build_validation_stages(
            lake, gate, "silver", product_snapshots=lake.products, **published
        ),
        Stage("gold", build_gold),
        *_build_validation_stages(lake, gate, "gold", staged_kpis=lake.kpis),
        Stage("merge", merge),
    ]
    return _run_exclusively(lake, stages, policy)


def _build_validation_stages(
    lake: Lakehouse, gate: QualityGate | None, stage: str, **tables: Table
) -> list[Stage]:
    """Return a list with one stage that validates ``tables``, or an empty list without a gate.

    The keyword names must match the table names in the gate's rules.
    """

    def validate() -> int:
        dfs = {name: table.read() for name, table in tables.items()}
        return gate.check(dfs, f"{lake.suite_reports}/stage={stage}").count()

    return [Stage(f"check_{stage}", validate)] if gate else []


def _upsert_kpis(lake: Lakehouse, dates: list[date], run_id: str) -> int:
    """Upsert the KPIs for ``dates``, deleting previously merged keys that no longer exist."""
    updates = lake.kpis.read(dates).withColumn(
        "source_file", F.lit(f"{_MERGE_SOURCE_PREFIX}{run_id}")
    )
    is_other_source = (
        ~F.col("source_file").startswith(_MERGE_SOURCE_PREFIX).eqNullSafe(True)
    )

    def apply_updates(target: DataFrame) -> DataFrame:
        return upsert(target.filter(is_other_source), updates, schemas.GRAIN_KEYS)

    return lake.warehouse.rewrite(dates, apply_updates).rows


def _run_exclusively(
    lake: Lakehouse,
    stages: list[Stage],
    policy: RunPolicy,
    checkpoint_dir: SharedPath | None = None,
    stop_after: str | None = None,
) -> list[StageResult]:
    with exclusive_run(lake.root / "_lease") as lease:
        if lease:
            guarded = [
                Stage(stage.name, partial(_run_with_lease, lease, stage))
                for stage in stages
            ]
            return run_stages(guarded, policy, checkpoint_dir, stop_after)
    log.warning("another run is active in %s; this one is skipped", lake.root.location)
    return [StageResult(stage.name, "not_run") for stage in stages]


def _run_with_lease(lease: Lease, stage: Stage) -> int:
    lease.require_valid()
    return stage.run()
