"""CLI commands. Each function is a thin wrapper that passes options to a library job."""

import os
from collections.abc import Callable
from datetime import datetime, timezone

from tillhouse import schemas
from tillhouse.catalog import curation, history
from tillhouse.catalog.api import ProductSource
from tillhouse.catalog.landing import land_pulls
from tillhouse.catalog.pulls import require_no_failures
from tillhouse.cli.options import Job
from tillhouse.inventory import positions
from tillhouse.marts import kpis, refresh
from tillhouse.marts.star import StarSchema
from tillhouse.marts.stock_positions import STOCK_POSITIONS_SCHEMA, stock_positions
from tillhouse.plans import daily
from tillhouse.quality import configured, publishing, suites
from tillhouse.quality.gates import QualityGate
from tillhouse.queries import get_all_queries
from tillhouse.sales import revisions
from tillhouse.sinks.compaction import compact
from tillhouse.sources.dataset import TABLE_SCHEMAS, read_table
from tillhouse.sources.landed import read_numbered_lines
from tillhouse.sources.product_api import HttpTransport
from tillhouse.sources.stage import read_stage, stream_stage
from tillhouse.streaming import alerts, tables, trading
from tillhouse.streaming.batches import BATCH_PARTITION_COLUMNS
from tillhouse.warehouse import loading

Command = Callable[[Job], None]

COMMANDS: list[tuple[Command, list[str]]] = []


def command(option_names: str) -> Callable[[Command], Command]:
    """Register a function as a CLI command that takes the given space-separated options."""

    def register(func: Command) -> Command:
        COMMANDS.append((func, option_names.split()))
        return func

    return register


@command(
    "url api-key-variable feeds date attempt max-requests page-cap responses landing guard"
)
def pull(job: Job) -> None:
    """Fetch feeds from the live product API, log the responses and write them to the landing zone."""
    transport = HttpTransport(job.url, os.environ[job.api_key_variable])
    feeds = job.spark.createDataFrame(
        [(feed_id,) for feed_id in job.feeds], "feed_id bigint"
    )
    response_log = job.table(schemas.CATALOG_RESPONSES_SCHEMA, option="responses")
    source = ProductSource(transport, job.max_requests)
    responses = source.pull(feeds, job.date, job.attempt, response_log, job.page_cap)
    land_pulls(responses, job.landing, job.page_cap, guard=job.guard)
    require_no_failures(responses, job.page_cap)


@command("responses landing page-cap guard")
def land(job: Job) -> None:
    """Write logged API responses to the landing zone as JSON Lines files per feed and day."""
    land_pulls(job.read("responses"), job.landing, job.page_cap, guard=job.guard)


@command("landing since target name")
def curate(job: Job) -> None:
    """Load all landing zone records into the curated product table."""
    curation.curate_folder(
        job.landing, job.table(schemas.PRODUCTS_SCHEMA), since=job.since
    )


@command("landing target name quarantine")
def curate_screened(job: Job) -> None:
    """Curate valid landing zone records and quarantine the rest."""
    lines = read_numbered_lines(job.spark, job.landing)
    quarantine = job.table(curation.REJECTED_LINES_SCHEMA, option="quarantine")
    curation.curate_screened(lines, job.table(schemas.PRODUCTS_SCHEMA), quarantine)


@command("products since target name")
def merge_history(job: Job) -> None:
    """Merge catalog snapshots into the product version history."""
    products = job.within_dates(job.read("products"))
    versions = job.table(history.VERSIONS_SCHEMA, history.VERSIONS_PARTITIONING)
    history.merge_snapshots(products, versions)


@command("transactions since until target name quarantine")
def publish_sales(job: Job) -> None:
    """Publish valid transactions to the sales table and quarantine the rest."""
    target = job.table(schemas.TRANSACTIONS_SCHEMA)
    quarantine = job.table(publishing.REJECTED_TRANSACTIONS_SCHEMA, option="quarantine")
    publishing.publish_transactions(job.read("transactions"), target, quarantine)


@command("inventory since until target name quarantine")
def publish_inventory(job: Job) -> None:
    """Publish valid stock counts to the inventory table and quarantine the rest."""
    quarantine = job.table(publishing.REJECTED_INVENTORY_SCHEMA, option="quarantine")
    publishing.publish_inventory(
        job.read("inventory"), job.table(schemas.INVENTORY_SCHEMA), quarantine
    )


@command("transactions products inventory since until match target name")
def build_kpis(job: Job) -> None:
    """Build the daily KPI table."""
    kpis.build_kpis(*job.mart_inputs(), job.table(schemas.KPIS_SCHEMA), job.match)


@command("transactions products inventory since until lakehouse targets")
def publish_kpis(job: Job) -> None:
    """Publish incoming sales and stock counts, then rebuild KPIs for the affected dates."""
    transactions, products, inventory = job.mart_inputs()
    mart = job.lake().published
    mart.publish(transactions, inventory)
    mart.build(products)


@command("transactions products inventory before target name")
def refresh_kpis(job: Job) -> None:
    """Rebuild KPIs for dates with new rows since the last refresh."""
    refresh.refresh_kpis(*job.mart_inputs(), job.table(schemas.KPIS_SCHEMA), job.before)


@command("transactions inventory since until target name")
def build_positions(job: Job) -> None:
    """Build the table that combines daily sales and stock levels."""
    positions_df = stock_positions(job.read("transactions"), job.read("inventory"))
    job.table(STOCK_POSITIONS_SCHEMA).replace(positions_df)


@command("inventory until target name")
def build_grid(job: Job) -> None:
    """Build the dense 30-day grid of forward-filled stock counts."""
    job.table(positions.GRID_SCHEMA).replace(
        positions.build_daily_grid(job.read("inventory"))
    )


@command("transactions products target")
def build_star(job: Job) -> None:
    """Build the sales fact table and its dimensions."""
    StarSchema(job.spark, job.target).publish(
        job.read("transactions"), job.read("products")
    )


@command("transactions target name")
def build_revisions(job: Job) -> None:
    """Build the history of how each store's daily sales were revised as rows arrived."""
    job.table(revisions.REVISIONS_SCHEMA).replace(
        revisions.build_revision_history(job.read("transactions"))
    )


@command("target file-bytes settling-days")
def compact_sales(job: Job) -> None:
    """Compact small files in sales partitions that are past the late-arrival window."""
    read_table(job.spark, job.target, schemas.TRANSACTIONS_SCHEMA)
    full_schema = read_table(job.spark, job.target).schema
    compact(job.table(full_schema), job.file_bytes, job.settling_days)


@command("rules tables reports batch report-only")
def validate(job: Job) -> None:
    """Run the configured validation suites."""
    input_tables = {
        name: read_table(job.spark, source, TABLE_SCHEMAS.get(name))
        for name, source in job.tables
    }
    configured.run_suites(
        job.read("rules"), input_tables, job.reports, job.batch, not job.report_only
    )


@command("products reports batch report-only")
def check_prices(job: Job) -> None:
    """Check that each snapshot's prices, discounts and sale flags are consistent."""
    suites.check_prices(
        job.read("products"), job.reports, job.batch, not job.report_only
    )


@command("stage target reports batch")
def release(job: Job) -> None:
    """Copy KPI exports that pass all validation rules to the load directory."""
    suites.release_exports(
        read_stage(job.spark, job.stage), job.target, job.reports, job.batch
    )


@command("stage target name")
def copy(job: Job) -> None:
    """Append each staged KPI file to the warehouse exactly once."""
    loading.copy_into(job.stage, job.table(schemas.WAREHOUSE_KPIS_SCHEMA))


@command("stage target name")
def merge(job: Job) -> None:
    """Upsert rows from newly staged KPI files into the warehouse, regardless of age."""
    loading.merge_stage(job.stage, job.table(schemas.WAREHOUSE_KPIS_SCHEMA))


@command("stage date target name")
def load_nightly(job: Job) -> None:
    """Merge staged KPI files not yet loaded, never overwriting newer data with an older export."""
    loading.load_nightly(job.stage, job.table(loading.NIGHTLY_KPIS), job.date)


_DAILY_OPTIONS = "transactions inventory since until lakehouse targets retry-delay"


@command(f"responses {_DAILY_OPTIONS} match page-cap gate")
def run_full(job: Job) -> None:
    """Land and curate the catalog, build the KPIs and copy them to the warehouse."""
    inputs = [job.read(option) for option in ("responses", "transactions", "inventory")]
    gate = job.optional_gate(f"full run {datetime.now(timezone.utc):%Y-%m-%d %H%M%S}")
    daily.run_full(*inputs, job.lake(), job.match, job.page_cap, job.policy(), gate)


@command(f"landing {_DAILY_OPTIONS} run-id stop-after gate")
def run_incremental(job: Job) -> None:
    """Curate the catalog, then build, validate and merge KPIs into the warehouse (resumable)."""
    inputs = job.landed_inputs()
    gate = job.optional_gate(job.run_id)
    daily.run_incremental(
        *inputs, job.lake(), job.run_id, job.stop_after, job.policy(), gate
    )


@command(f"landing {_DAILY_OPTIONS} rules batch report-only")
def run_gated(job: Job) -> None:
    """Publish the inputs, then build and merge the KPIs, with quality gates between stages."""
    gate = QualityGate(job.read("rules"), job.batch, not job.report_only)
    daily.run_gated(*job.landed_inputs(), job.lake(), gate, job.policy())


@command("landing target name every")
def stream_catalog(job: Job) -> None:
    """Update the current product catalog as files arrive in the landing zone."""
    target = job.table(tables.CURRENT_CATALOG_SCHEMA, tables.LAYER_PARTITION_COLUMNS)
    tables.start_current_catalog(job.landing, target, job.every).awaitTermination()
    tables.compact_catalog(target)


@command("transactions target name every batch-mb")
def stream_sales(job: Job) -> None:
    """Deduplicate incoming transactions and append them to the sales table."""
    target = job.table(schemas.TRANSACTIONS_SCHEMA)
    tables.start_sales_table(
        job.stream("transactions"), target, job.every
    ).awaitTermination()


@command("transactions products inventory target name every batch-mb")
def stream_kpis(job: Job) -> None:
    """Update the KPI table from the transaction stream."""
    inputs = job.stream("transactions"), job.read("products"), job.read("inventory")
    tables.start_kpi_table(
        *inputs, job.table(schemas.KPIS_SCHEMA), job.every
    ).awaitTermination()


@command("stage target name every batch-mb")
def stream_warehouse(job: Job) -> None:
    """Overwrite a warehouse date partition whenever a newer KPI export arrives for it."""
    staged = stream_stage(job.spark, job.stage, **job.stream_options())
    target = job.table(schemas.WAREHOUSE_KPIS_SCHEMA)
    tables.start_restatement(staged, target, job.every).awaitTermination()


@command("transactions target name quarantine every batch-mb")
def stream_hourly(job: Job) -> None:
    """Aggregate hourly sales per store and quarantine rows that are more than a day late."""
    outputs = job.table(trading.HOURLY_SALES_SCHEMA), job.table(
        trading.LATE_TRANSACTIONS_SCHEMA, BATCH_PARTITION_COLUMNS, "quarantine"
    )
    trading.start_hourly_sales(
        job.stream("transactions"), *outputs, job.every
    ).awaitTermination()


@command("transactions target name every batch-mb")
def stream_trending(job: Job) -> None:
    """Track the best-selling products over sliding three-hour windows."""
    target = job.table(trading.TRENDING_SCHEMA)
    trading.start_trending(
        job.stream("transactions"), target, job.every
    ).awaitTermination()


@command("transactions target name every batch-mb")
def stream_sessions(job: Job) -> None:
    """Sessionize each store's transactions into periods of continuous trading."""
    target = job.table(trading.SESSIONS_SCHEMA)
    trading.start_trading_sessions(
        job.stream("transactions"), target, job.every
    ).awaitTermination()


@command("inventory target name every batch-mb")
def stream_low_stock(job: Job) -> None:
    """Alert when a product runs low in a store and when it recovers."""
    target = job.table(alerts.LOW_STOCK_ALERTS_SCHEMA)
    alerts.start_low_stock_alerts(
        job.stream("inventory"), target, job.every
    ).awaitTermination()


@command("transactions inventory target name every batch-mb")
def stream_oversell(job: Job) -> None:
    """Alert on sales that exceed the recently reported available stock."""
    streams = job.stream("transactions"), job.stream("inventory")
    target = job.table(alerts.OVERSELL_ALERTS_SCHEMA)
    alerts.start_oversell_alerts(*streams, target, job.every).awaitTermination()


@command("query data output")
def report(job: Job) -> None:
    """Run a predefined query on a dataset directory."""
    result = get_all_queries()[job.query](job.spark, job.data)
    if job.output:
        result.write.parquet(job.output)
    else:
        result.show()
