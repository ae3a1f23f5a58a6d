"""Streaming jobs that maintain the catalog, sales, KPI and warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillhouse.catalog.records import get_identified_products
from tillhouse.marts.kpis import compute_daily_kpis, filter_product_changes
from tillhouse.operators.days import collect_dates
from tillhouse.operators.duplicates import (
    flag_possible_duplicates,
    build_duplicate_filter,
)
from tillhouse.operators.latest import get_max_rows
from tillhouse.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TRANSACTIONS_SCHEMA,
    WAREHOUSE_KPIS_SCHEMA,
    schema,
)
from tillhouse.scratch import materialize, stored
from tillhouse.session import session_settings
from tillhouse.sinks.table import Table
from tillhouse.sources.landed import read_numbered_lines, stream_landings
from tillhouse.streaming.batches import BatchLog, append_new_rows, for_each_batch
from tillhouse.warehouse.changes import get_latest_exports

CURRENT_CATALOG_SCHEMA = schema(
    sku=BIGINT,
    dt=DATE,
    name=STRING,
    category=STRING,
    regular_price=DOUBLE,
    sale_price=DOUBLE,
    file_path=STRING,
    landing_no=BIGINT,
    line_no=BIGINT,
    layer=INT,
)
LAYER_PARTITION_COLUMNS = ["layer"]
_FOLDED, _APPENDED = 0, 1
_LANDING_ORDER = ["dt", "file_path", "landing_no", "line_no"]

# Deduplication key: rows that match on these columns are the same delivery.
DELIVERY_KEYS = [name for name in TRANSACTIONS_SCHEMA.names if name != "ingested_at"]

# Use RocksDB because state with one row per transaction is too large for the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_current_catalog(
    landing: str, target: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record per SKU as files arrive under ``landing``.

    Each row tracks its source file and line, so a late-arriving older file never overwrites newer
    data, while a redelivered file supersedes its previous version. Delisted SKUs are unchanged.

    Batches only append changes, so read the table with :func:`get_current_products`. Compaction
    runs once the changes are as large as the compacted data, which keeps the total rewrite cost
    proportional to the input size.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Collects one path per new file, which any scan of those files also holds on the driver.
        if paths := [row.path for row in batch.distinct().collect()]:
            products = get_identified_products(
                read_numbered_lines(target.spark, landing, paths)
            )
            updates = products.selectExpr(
                "*", f"{batch_id} AS landing_no", f"{_APPENDED} AS layer"
            )
            target.append(
                get_max_rows(
                    updates.to(CURRENT_CATALOG_SCHEMA), ["sku"], _LANDING_ORDER
                )
            )
            if target.size([_APPENDED]) >= target.size([_FOLDED]):
                compact_catalog(target)

    return for_each_batch(
        stream_landings(target.spark, landing), upsert_batch, target, "catalog", every
    )


def get_current_products(catalog: DataFrame) -> DataFrame:
    """Return the latest row per SKU from the table maintained by :func:`start_current_catalog`."""
    return get_max_rows(catalog, ["sku"], _LANDING_ORDER)


def compact_catalog(target: Table) -> None:
    """Merge the appended changes into the compacted layer, leaving one row per SKU."""
    layers = [_FOLDED, _APPENDED]
    compacted_layer = F.lit(_FOLDED)
    target.prepare()
    if not target.read([_APPENDED]).isEmpty():
        target.rewrite(
            layers,
            lambda df: get_current_products(df).withColumn("layer", compacted_layer),
        )


def start_sales_table(
    transactions: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated transactions, dropping redeliveries and keeping corrections.

    A duplicate has the same ``dt`` as its original, so checking that date partition is enough to
    detect it, however late it arrives.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        deduplicated = batch.groupBy(*DELIVERY_KEYS).agg(
            F.min("ingested_at").alias("ingested_at")
        )
        append_new_rows(deduplicated, DELIVERY_KEYS, target)

    return for_each_batch(transactions, process_batch, target, "sales_table", every)


def start_kpi_table(
    transactions: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the KPI table, counting only the latest version of each transaction.

    Each new version is written to a ledger, and the version it supersedes, which may have another
    date, is reversed. Only dates whose sales changed are recomputed, so an identical redelivery
    triggers no recomputation. Keyed state holds each ID's latest version and its dates, so a batch
    reads the ledger only for the dates of its own IDs, however old the corrected sale is.

    Versions are written directly from state to the ledger. Only those whose ID may already be in
    the ledger are shuffled again, to find the previous version and record it as a reversal.
    """
    entry_schema = schema(TRANSACTIONS_SCHEMA, sign=INT)
    ledger = BatchLog(target, "ledger", schema(entry_schema, days=ArrayType(DATE)))
    reversals = BatchLog(target, "reversals", entry_schema)
    catalog = materialize(filter_product_changes(products))
    latest_versions = transactions.groupBy("transaction_id").agg(
        F.max_by(F.struct(*TRANSACTIONS_SCHEMA.names), "ingested_at").alias("new"),
        F.collect_set("dt").alias("days"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_entries = batch.filter("new IS NOT NULL").selectExpr(
            "new.*", "1 AS sign", "days"
        )
        lookup_days = collect_dates(
            ledger.record(new_entries, batch_id), F.explode("days")
        )
        # Ledgers created by earlier releases also contain reversals, so filter them out.
        entries = ledger.on(lookup_days).filter("sign > 0")
        with stored(_find_superseded_versions(entries, batch_id)) as revisions:
            superseded = revisions.filter("old IS NOT NULL").selectExpr(
                "old.*", "-1 AS sign"
            )
            reversals.record(superseded, batch_id)
            changed_days = collect_dates(revisions, F.explode("changed_days"))
        if changed_days:
            sales = (
                ledger.on(changed_days)
                .drop("days")
                .unionByName(reversals.on(changed_days))
            )
            stock = inventory.filter(F.col("dt").isin(changed_days))
            target.replace(
                compute_daily_kpis(sales, catalog, stock, sign=F.col("sign")),
                changed_days,
            )

    with session_settings(target.spark, _ROCKSDB_STATE_CONFIG):
        return for_each_batch(
            latest_versions, process_batch, target, "kpi_table", every
        )


def _find_superseded_versions(entries: DataFrame, batch_id: int) -> DataFrame:
    """Return the ``old`` versions a batch supersedes and the ``changed_days`` of all its sales."""
    keys = ["transaction_id"]
    version = F.struct(*TRANSACTIONS_SCHEMA.names)
    is_new = F.col("batch_id") == batch_id
    is_old = F.col("batch_id") < batch_id
    flagged = flag_possible_duplicates(
        entries, keys, build_duplicate_filter(entries, keys)
    )
    version_pairs = (
        flagged.filter("may_repeat")
        .groupBy(*keys)
        .agg(
            F.max_by(version, F.when(is_new, F.col("ingested_at"))).alias("new"),
            F.max_by(version, F.when(is_old, F.col("ingested_at"))).alias("old"),
        )
        .filter("new IS NOT NULL")
    )
    new, old = (F.col(name).dropFields("ingested_at") for name in ("new", "old"))
    changed_days = F.when(
        ~new.eqNullSafe(old), F.array_compact(F.array("new.dt", "old.dt"))
    )
    insert_days = flagged.filter(is_new & ~F.col("may_repeat")).select("dt").distinct()
    return version_pairs.select("old", changed_days.alias("changed_days")).unionByName(
        insert_days.select(F.array("dt").alias("changed_days")),
        allowMissingColumns=True,
    )


def start_restatement(
    staged: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Load KPI exports as their files arrive, overwriting each date with its latest export.

    An export may span several batches. Files from an older export leave the target unchanged.
    """
    export_log = BatchLog(target, "exports", WAREHOUSE_KPIS_SCHEMA)
    export_keys = ["dt", "ingested_at"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = export_log.record(
            batch.withColumnRenamed("file_name", "source_file"), batch_id
        )
        logged_rows = export_log.on(collect_dates(new_rows))
        affected_exports = get_latest_exports(logged_rows).join(
            get_latest_exports(new_rows), export_keys, "left_semi"
        )
        target.replace(
            logged_rows.join(F.broadcast(affected_exports), export_keys, "left_semi")
        )

    return for_each_batch(staged, process_batch, target, "restatement", every)
