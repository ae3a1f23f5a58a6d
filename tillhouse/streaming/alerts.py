"""Streaming alerts on stock counts and sales.

Both jobs order events by ``ingested_at`` rather than by processing order. Results do not depend on
how a backlog is split into batches, and late rows are never dropped.
"""

import sys
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    period_index,
    utc_date,
)
from tillhouse.inventory.positions import LOW_STOCK_THRESHOLD, available
from tillhouse.operators.days import collect_dates
from tillhouse.operators.latest import get_max_rows
from tillhouse.operators.running import with_preceding_max
from tillhouse.schemas import (
    BIGINT,
    DATE,
    GRAIN_KEYS,
    INT,
    SKU_STORE_KEYS,
    STRING,
    TIMESTAMP,
    schema,
)
from tillhouse.scratch import cached, stored
from tillhouse.sinks.table import Table
from tillhouse.streaming.batches import (
    BATCH_PARTITION_COLUMNS,
    BatchLog,
    append_new_rows,
    for_each_batch,
)

_EVENT_SCHEMA = schema(sku=BIGINT, store_id=INT, dt=DATE, ingested_at=TIMESTAMP)
_STOCK_COUNT_SCHEMA = schema(_EVENT_SCHEMA, available=BIGINT)
_ARRIVAL_ORDER = ["ingested_at", "dt"]
_MATCH_KEYS = ["transaction_id", "sale_ingested_at", "count_ingested_at"]

LOW_STOCK_ALERTS_SCHEMA = schema(_EVENT_SCHEMA, alert=STRING, available=BIGINT)
OVERSELL_ALERTS_SCHEMA = schema(
    transaction_id=STRING,
    sale_ingested_at=TIMESTAMP,
    count_ingested_at=TIMESTAMP,
    dt=DATE,
    sku=BIGINT,
    store_id=INT,
    quantity=INT,
    available=BIGINT,
)


def start_low_stock_alerts(
    inventory: DataFrame,
    target: Table,
    every: str | None = None,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> StreamingQuery:
    """Alert once when a SKU's available stock in a store runs low, and once when it recovers.

    A count is skipped as stale if one with a later ``dt`` was ingested before it. Each batch
    recomputes alerts only for its own SKU-store pairs, from the start of its earliest ingestion
    date. In-order counts only append alerts; an out-of-order count can also retract existing ones.
    """
    history = _StockCountHistory(target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if (timeline := history.add(_counts(batch).distinct(), batch_id)) is None:
            return
        with stored(timeline) as counts, cached(
            _low_stock_alerts(counts, threshold)
        ) as alerts:
            events = counts.filter("ingested_at IS NOT NULL")
            existing = target.read(collect_dates(events)).join(
                events, _EVENT_SCHEMA.names, "left_semi"
            )
            retracted = existing.join(
                alerts, LOW_STOCK_ALERTS_SCHEMA.names, "left_anti"
            )
            if days := collect_dates(retracted):
                target.rewrite(
                    days,
                    lambda df: df.join(retracted, _EVENT_SCHEMA.names, "left_anti"),
                )
            append_new_rows(alerts, _EVENT_SCHEMA.names, target)

    target.prepare()
    return for_each_batch(inventory, process_batch, target, "low_stock_alerts", every)


def start_oversell_alerts(
    transactions: DataFrame,
    inventory: DataFrame,
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Alert on each sale that exceeds the available stock in a count from the preceding 24 hours.

    Sales and counts match only within a business day, so a batch is joined only to the logged rows
    for its own dates. Either stream may lag the other by any amount.
    """
    log = BatchLog(
        target,
        "events",
        schema(_STOCK_COUNT_SCHEMA, transaction_id=STRING, quantity=INT),
    )
    sales = transactions.filter("quantity > 0").select(
        *_EVENT_SCHEMA.names, "transaction_id", "quantity"
    )
    events = sales.unionByName(_counts(inventory), allowMissingColumns=True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = log.record(batch.distinct(), batch_id)
        all_events = log.on(collect_dates(new_events))
        prior_events = all_events.filter(F.col("batch_id") < batch_id)
        alerts = _detect_oversells(new_events, all_events).union(
            _detect_oversells(prior_events, new_events)
        )
        append_new_rows(alerts.distinct(), _MATCH_KEYS, target)

    return for_each_batch(events, process_batch, target, "oversell_alerts", every)


def _counts(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        *_EVENT_SCHEMA.names, available().alias("available")
    ).dropna()


def _detect_oversells(sales: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each sale to the counts from the preceding 24 hours whose available stock it exceeds.

    Both sides are read directly from files, so adaptive query execution can split skewed
    partitions on either side.
    """
    sale_events = sales.selectExpr(
        "transaction_id", "ingested_at AS sale_ingested_at", *GRAIN_KEYS, "quantity"
    )
    count_events = counts.selectExpr(
        "ingested_at AS count_ingested_at", *GRAIN_KEYS, "available"
    )
    age = micros_between("count_ingested_at", "sale_ingested_at")
    return (
        sale_events.join(count_events, GRAIN_KEYS)
        .filter(
            (F.col("quantity") > F.col("available"))
            & age.between(0, SECONDS_PER_DAY * MICROS_PER_SECOND)
        )
        .select(*OVERSELL_ALERTS_SCHEMA.names)
    )


def _low_stock_alerts(counts: DataFrame, threshold: int) -> DataFrame:
    """Compute low-stock and recovery alerts from deduplicated counts.

    A count with a null ``ingested_at`` is the initial state of its SKU-store pair.
    """
    minute = F.coalesce(
        period_index("ingested_at", SECONDS_PER_MINUTE), F.lit(-sys.maxsize)
    )
    timeline = counts.withColumn("minute", minute)
    with_max_dt = with_preceding_max(
        timeline, "newest", F.col("dt"), SKU_STORE_KEYS, _ARRIVAL_ORDER, "minute"
    )
    accepted = with_max_dt.filter("newest IS NULL OR dt >= newest")
    count_struct = F.struct(*_ARRIVAL_ORDER, "available")
    is_low = F.col("available") < threshold
    was_low = (F.col("previous.available") < threshold).eqNullSafe(True)
    return (
        with_preceding_max(
            accepted, "previous", count_struct, SKU_STORE_KEYS, _ARRIVAL_ORDER, "minute"
        )
        .filter(F.col("ingested_at").isNotNull() & (is_low != was_low))
        .withColumn("alert", F.when(is_low, "low").otherwise("recovered"))
        .select(*LOW_STOCK_ALERTS_SCHEMA.names)
    )


class _StockCountHistory:
    """A log of stock counts by ingestion date, with start-of-day snapshots for some dates.

    A snapshot holds the last accepted count per SKU-store pair and is written by the first batch
    to reach a new date. Each batch records which snapshots are still valid: a count with an
    earlier ingestion date invalidates all snapshots after that date.
    """

    def __init__(self, target: Table):
        self._log = BatchLog(
            target,
            "counts",
            schema(_STOCK_COUNT_SCHEMA, ingested_on=DATE),
            "ingested_on",
        )
        self._openings = target.companion(
            "openings",
            schema(_STOCK_COUNT_SCHEMA, batch_id=BIGINT),
            BATCH_PARTITION_COLUMNS,
        )
        self._notes = self._openings.folder / "_valid"

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame | None:
        """Log a batch and return the counts for its SKU-store pairs since the last valid snapshot,
        plus their snapshot rows with a null ``ingested_at``. Return None for an empty batch.
        """
        dated_counts = counts.withColumn("ingested_on", utc_date("ingested_at"))
        new_counts = self._log.record(dated_counts, batch_id)
        valid_snapshots = (
            (self._notes / str(batch_id - 1)).read_json()
            if batch_id
            else {str(date.min): -1}
        )
        timeline = None
        if days := collect_dates(new_counts, "ingested_on"):
            valid_snapshots = {
                day: snapshot_id
                for day, snapshot_id in valid_snapshots.items()
                if day <= str(days[0])
            }
            snapshot = self._openings.read(
                [valid_snapshots[max(valid_snapshots)]]
            ).select(*_STOCK_COUNT_SCHEMA.names)
            recent_counts = self._log.since(date.fromisoformat(max(valid_snapshots)))
            if str(days[-1]) not in valid_snapshots:
                prior_counts = recent_counts.filter(
                    F.col("ingested_on") < days[-1]
                ).select(*_STOCK_COUNT_SCHEMA.names)
                new_snapshot = get_max_rows(
                    snapshot.union(prior_counts), SKU_STORE_KEYS, ["dt", "ingested_at"]
                )
                self._openings.replace(
                    new_snapshot.withColumn("batch_id", F.lit(batch_id)), clustered=True
                )
                valid_snapshots[str(days[-1])] = batch_id
            all_counts = recent_counts.select(*_STOCK_COUNT_SCHEMA.names).unionByName(
                snapshot.drop("ingested_at"), True
            )
            timeline = all_counts.join(
                new_counts.select(*SKU_STORE_KEYS).distinct(),
                SKU_STORE_KEYS,
                "left_semi",
            ).distinct()
        if not (self._notes / str(batch_id)).exists():
            (self._notes / str(batch_id)).write_json(valid_snapshots)
        return timeline
