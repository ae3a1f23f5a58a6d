"""KPIs built from the published tables, which exclude duplicate and quarantined rows."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.marts.kpis import compute_daily_kpis
from tillhouse.operators.days import collect_dates
from tillhouse.quality.publishing import publish_inventory, publish_transactions
from tillhouse.schemas import DATE, schema
from tillhouse.sinks.table import Table, WriteResult


class PendingDates:
    """A table's dates that await processing, persisted so that they survive an interrupted run."""

    def __init__(self, table: Table, label: str):
        self._days = table.companion(label, schema(dt=DATE), ())

    def add(self, dates: Collection[date]) -> None:
        date_column = F.explode(typed_literal([str(dt) for dt in dates], "array<date>"))
        self._days.append(
            self._days.spark.range(0, 1, 1, 1).select(date_column.alias("dt"))
        )

    def all(self) -> list[date]:
        return collect_dates(self._days.read())

    def clear(self) -> None:
        self._days.replace(
            self._days.spark.createDataFrame([], self._days.schema).limit(0)
        )


@dataclass(frozen=True)
class PublishedMart:
    """The sales and inventory tables, their quarantine tables, and the downstream KPI table."""

    sales: Table
    rejected_sales: Table
    inventory: Table
    rejected_inventory: Table
    kpis: Table

    @property
    def to_build(self) -> PendingDates:
        return PendingDates(self.kpis, "to_build")

    def publish(self, transactions: DataFrame, inventory: DataFrame) -> int:
        """Publish a batch and return the number of accepted rows.

        Affected dates, including the original date of a sale moved by a correction, are marked as
        pending before any data is modified.
        """
        mark_pending = self.to_build.add
        sales_result = publish_transactions(
            transactions, self.sales, self.rejected_sales, mark_pending
        )
        inventory_result = publish_inventory(
            inventory, self.inventory, self.rejected_inventory, mark_pending
        )
        return sales_result.accepted + inventory_result.accepted

    def build(
        self, products: DataFrame, ingested_at: datetime | None = None
    ) -> WriteResult:
        """Rebuild KPIs for the pending dates, emptying any partition that no longer has sales."""
        pending_dates = self.to_build.all()
        inputs = (
            self.sales.read(pending_dates),
            products,
            self.inventory.read(pending_dates),
        )
        write_result = self.kpis.replace(
            compute_daily_kpis(*inputs, ingested_at=ingested_at), pending_dates
        )
        self.to_build.clear()
        return write_result
