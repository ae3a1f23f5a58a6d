"""Publish valid rows to their target table and rejected rows to a quarantine table."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.days import collect_dates
from tillhouse.scratch import materialize
from tillhouse.sinks.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Row counts for a published batch. Rows neither accepted nor rejected were superseded."""

    read: int
    accepted: int
    rejected: int


PublishCallback = Callable[[Collection[date]], None]


def publish(
    input_df: DataFrame,
    checked_df: DataFrame,
    reason_col: str,
    target: Table,
    quarantine: Table,
    dedup_key: str | None = None,
    announce: PublishCallback | None = None,
) -> PublishReport:
    """Write ``checked_df`` rows to ``target`` if ``reason_col`` is null, else to ``quarantine``.

    Every date in ``input_df`` is overwritten in both tables, even if one of them receives no rows.
    Otherwise a row that was corrected and resent would stay in quarantine.

    ``dedup_key`` names the ID column for rows that a correction can move to another date. If an
    incoming row matches a stored row on a date outside the batch, only the latest ingested is kept.
    ``announce`` is called with all dates that are about to change.

    ``checked_df`` is read several times, so the caller should materialize any expensive steps.
    """
    counts_by_date = dict(input_df.groupBy("dt").count().collect())
    if target.feeds(checked_df) or quarantine.feeds(checked_df):
        checked_df = materialize(checked_df)
    stale_dates = {}
    for table in (target, quarantine) if dedup_key else ():
        table.prepare()
        if other_dates := set(table.partitions()) - counts_by_date.keys():
            existing = table.read(other_dates).select(dedup_key, "dt", "ingested_at")
            incoming = checked_df.select(
                dedup_key, F.col("ingested_at").alias("delivered_at")
            )
            matched = materialize(existing.join(incoming, dedup_key))
            stale_dates[table] = collect_dates(
                matched.filter("ingested_at <= delivered_at")
            )
            checked_df = checked_df.join(
                matched.filter("ingested_at > delivered_at"), dedup_key, "left_anti"
            )
    if announce:
        announce(set(counts_by_date).union(*stale_dates.values()))

    accepted = target.copy_in(
        checked_df.filter(F.col(reason_col).isNull()), counts_by_date
    )
    rejected = quarantine.replace(
        checked_df.filter(F.col(reason_col).isNotNull()), counts_by_date
    )
    for table, dates in stale_dates.items():
        if dates:
            table.rewrite(dates, lambda df: df.join(checked_df, dedup_key, "left_anti"))
    report = PublishReport(sum(counts_by_date.values()), accepted.rows, rejected.rows)
    log.info("published %s: %s", target.location, report)
    return report
