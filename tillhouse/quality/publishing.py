"""Deduplicate, validate and publish incoming transactions and inventory counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents
from tillhouse.inventory.positions import positions
from tillhouse.operators.duplicates import (
    flag_possible_duplicates,
    build_duplicate_filter,
)
from tillhouse.sales.facts import current_transactions
from tillhouse.schemas import (
    GRAIN_KEYS,
    INVENTORY_SCHEMA,
    STRING,
    TRANSACTIONS_SCHEMA,
    schema,
)
from tillhouse.scratch import materialize
from tillhouse.sinks.quarantine import PublishCallback, PublishReport, publish
from tillhouse.sinks.table import Table

REJECTED_TRANSACTIONS_SCHEMA = schema(TRANSACTIONS_SCHEMA, reject_reason=STRING)
REJECTED_INVENTORY_SCHEMA = schema(INVENTORY_SCHEMA, reject_reason=STRING)


def check_transactions(incoming: DataFrame) -> DataFrame:
    """Return the latest version of each transaction with its ``reject_reason``.

    Returns (negative quantities) are valid. A total that overflows in cents is a ``wrong_total``.
    """
    total_matches = cents("total_price") == F.try_multiply(
        cents("unit_price"), "quantity"
    )
    reason = (
        F.when(
            F.isnull("unit_price") | F.isnull("total_price") | F.isnull("ts"),
            "missing_value",
        )
        .when(F.col("quantity") == 0, "zero_quantity")
        .when(F.col("unit_price") < 0, "negative_price")
        .when(~total_matches.eqNullSafe(True), "wrong_total")
    )
    latest = _deduplicate_deliveries(incoming, ["transaction_id"], current_transactions)
    return latest.withColumn("reject_reason", reason)


def check_inventory(incoming: DataFrame) -> DataFrame:
    """Return the latest inventory count per date, SKU and store with its ``reject_reason``.

    Even an invalid recount supersedes the earlier count, because the store has retracted it.
    """
    on_hand = F.col("stock_on_hand")
    reserved = F.col("stock_reserved")
    reason = (
        F.when(on_hand.isNull() | reserved.isNull(), "missing_value")
        .when((on_hand < 0) | (reserved < 0), "negative_stock")
        .when(reserved > on_hand, "over_reserved")
    )
    return _deduplicate_deliveries(incoming, GRAIN_KEYS, positions).withColumn(
        "reject_reason", reason
    )


def publish_transactions(
    incoming: DataFrame,
    target: Table,
    quarantine: Table,
    callback: PublishCallback | None = None,
) -> PublishReport:
    """Overwrite the sales partitions for the incoming dates, quarantining invalid rows.

    A correction that changes a transaction's date also removes it from its previous partition.
    """
    validated = check_transactions(incoming)
    tables = (target, quarantine)
    return publish(
        incoming, validated, "reject_reason", *tables, "transaction_id", callback
    )


def publish_inventory(
    incoming: DataFrame,
    target: Table,
    quarantine: Table,
    callback: PublishCallback | None = None,
) -> PublishReport:
    """Overwrite the inventory partitions for the incoming dates, quarantining invalid rows."""
    validated = check_inventory(incoming)
    return publish(
        incoming, validated, "reject_reason", target, quarantine, announce=callback
    )


def _deduplicate_deliveries(
    incoming: DataFrame,
    keys: Sequence[str],
    get_latest: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows of ``get_latest(incoming)`` in a form that can be reread without a shuffle.

    Rows with a known-unique key and an ingestion time skip the shuffle. Only the rest are
    deduplicated and materialized. ``incoming`` must yield the same rows on every read.
    """
    flagged = flag_possible_duplicates(
        incoming, keys, materialize(build_duplicate_filter(incoming, keys))
    )
    skip_dedup = ~F.col("may_repeat") & F.col("ingested_at").isNotNull()
    deduplicated = get_latest(flagged.filter(~skip_dedup).drop("may_repeat")).hint(
        "rebalance", "dt"
    )
    return (
        flagged.filter(skip_dedup)
        .drop("may_repeat")
        .unionByName(materialize(deduplicated))
    )
