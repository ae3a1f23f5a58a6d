"""Shared CLI options and helpers that resolve them to DataFrames and tables."""

from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.catalog.pulls import MAX_PAGES
from tillhouse.marts.kpis import CatalogJoinMode
from tillhouse.plans.daily import LAKE_TABLES, Lakehouse
from tillhouse.plans.stages import RunPolicy
from tillhouse.quality.gates import QualityGate
from tillhouse.queries import get_all_queries
from tillhouse.sinks.compaction import TARGET_FILE_BYTES, LATE_ARRIVAL_DAYS
from tillhouse.sinks.table import Table
from tillhouse.sources import ANY_FILE_AGE_OPTIONS
from tillhouse.sources.dataset import read_table
from tillhouse.sources.landed import read_lines

_INPUTS = {
    "responses": (schemas.CATALOG_RESPONSES_SCHEMA, "table of logged API responses"),
    "products": (schemas.PRODUCTS_SCHEMA, "table of curated catalog snapshots"),
    "inventory": (schemas.INVENTORY_SCHEMA, "table of stock counts"),
    "transactions": (schemas.TRANSACTIONS_SCHEMA, "table of sales"),
    "rules": (schemas.QUALITY_RULES_SCHEMA, "table of validation rules"),
}


def key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _required_option(text: str, **kwargs: Any) -> dict[str, Any]:
    return {"required": True, "help": text, **kwargs}


def _optional_option(text: str, default: Any = None, **kwargs: Any) -> dict[str, Any]:
    return {
        "default": default,
        "help": f"{text} (default {default})" if default else text,
        **kwargs,
    }


OPTIONS = {
    **{name: _required_option(text) for name, (_, text) in _INPUTS.items()},
    "since": _optional_option(
        "work on the days from this date on", type=date.fromisoformat
    ),
    "until": _optional_option(
        "work on sales and stock up to this date", type=date.fromisoformat
    ),
    "landing": _required_option("folder of landed JSON-lines files"),
    "stage": _required_option("folder of exported KPI files"),
    "target": _required_option("folder to write to, or table:NAME"),
    "name": _optional_option("also register the target in the catalog under this name"),
    "quarantine": _required_option(
        "folder for the rows that are kept out of the target"
    ),
    "lakehouse": _required_option("folder that holds all tables of the daily runs"),
    "targets": _optional_option(
        f"other places, as TABLE=FOLDER or TABLE=table:NAME, for any of {', '.join(LAKE_TABLES)}",
        [],
        type=key_and_value,
        nargs="+",
    ),
    "gate": _optional_option(
        "table of validation rules that products and KPIs must pass"
    ),
    "file-bytes": _optional_option(
        "size that files are merged up to", TARGET_FILE_BYTES, type=int
    ),
    "settling-days": _optional_option(
        "age from which a date is compacted", LATE_ARRIVAL_DAYS, type=int
    ),
    "url": _required_option("address of the product API; may contain {feed_id}"),
    "api-key-variable": _required_option(
        "name of the environment variable that holds the API key"
    ),
    "feeds": _optional_option("ids of the feeds to pull", [1], type=int, nargs="+"),
    "date": _required_option("day of the pull or load", type=date.fromisoformat),
    "attempt": _optional_option(
        "number of this pull on that day; repeat one to resume it", 1, type=int
    ),
    "max-requests": _optional_option("most requests that may run at once", 4, type=int),
    "page-cap": _optional_option("most pages per pull", MAX_PAGES, type=int),
    "guard": _optional_option(
        "let no cut-short pull replace a fuller one", False, action="store_true"
    ),
    "match": _optional_option(
        "snapshots to use: as-of, latest or all", "as-of", type=CatalogJoinMode
    ),
    "before": _optional_option(
        "leave rows ingested from this UTC moment on for later", type=instant
    ),
    "tables": _required_option(
        "tables to check, as NAME=TABLE", type=key_and_value, nargs="+"
    ),
    "reports": _required_option("folder of validation reports"),
    "batch": _required_option("name under which the report is stored"),
    "report-only": _optional_option(
        "do not fail when a rule does", False, action="store_true"
    ),
    "run-id": _required_option("name of the run; repeat it to resume"),
    "stop-after": _optional_option("name of the last stage to run"),
    "retry-delay": _optional_option(
        "seconds before a failed stage is tried again", 300, type=float
    ),
    "every": _optional_option("keep running at this interval, such as '5 minutes'"),
    "batch-mb": _optional_option(
        "most megabytes of input per batch", 16384, type=float
    ),
    "query": _required_option(
        "one of: %(choices)s", choices=sorted(get_all_queries()), metavar="QUERY"
    ),
    "data": _required_option("folder that holds the input tables as <table>.parquet"),
    "output": _optional_option(
        "new folder for the result; without it, the first rows are shown"
    ),
}


class Job(Namespace):
    """The parsed options and SparkSession for a command."""

    def __init__(self, spark: SparkSession, **options: Any):
        super().__init__(**{"since": None, "until": None, "name": None, **options})
        self.spark = spark

    def read(self, option: str) -> DataFrame:
        """Read the table given by ``option``, filtering sales and inventory to the date range."""
        df = read_table(self.spark, getattr(self, option), _INPUTS[option][0])
        return self.within_dates(df) if option in ("transactions", "inventory") else df

    def within_dates(self, df: DataFrame) -> DataFrame:
        if self.since:
            df = df.filter(F.col("dt") >= self.since)
        if self.until:
            df = df.filter(F.col("dt") <= self.until)
        return df

    def mart_inputs(self) -> list[DataFrame]:
        return [
            self.read(option) for option in ("transactions", "products", "inventory")
        ]

    def landed_inputs(self) -> list[DataFrame]:
        lines = read_lines(self.spark, self.landing, self.since)
        return [lines, self.read("transactions"), self.read("inventory")]

    def stream_options(self) -> dict[str, str]:
        return {"maxBytesPerTrigger": str(ceil(self.batch_mb * 2**20))}

    def stream(self, option: str) -> DataFrame:
        """Stream Parquet files from the directory given by ``option``."""
        reader = self.spark.readStream.schema(_INPUTS[option][0]).options(
            **self.stream_options()
        )
        return reader.options(**ANY_FILE_AGE_OPTIONS).parquet(getattr(self, option))

    def table(
        self,
        schema: StructType,
        partition_by: Sequence[str] = ("dt",),
        option: str = "target",
    ) -> Table:
        name = self.name if option == "target" else None
        return Table.at(self.spark, getattr(self, option), schema, partition_by, name)

    def lake(self) -> Lakehouse:
        return Lakehouse(self.spark, self.lakehouse, dict(self.targets))

    def optional_gate(self, batch: str) -> QualityGate | None:
        if self.gate is None:
            return None
        return QualityGate(
            read_table(self.spark, self.gate, schemas.QUALITY_RULES_SCHEMA), batch
        )

    def policy(self) -> RunPolicy:
        return RunPolicy(retry_delay_seconds=self.retry_delay)
