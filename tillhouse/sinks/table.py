"""Partitioned Parquet tables whose writes can be retried safely."""

import json
import logging
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillhouse.scratch import create_scratch_folder
from tillhouse.session import get_parquet_codec
from tillhouse.sources.dataset import InputError
from tillhouse.storage import OwnedPath, SharedPath

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# To avoid a shuffle, a write may produce one file per partition plus one per this many rows.
_ROWS_PER_EXTRA_FILE = 20_000


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and their distinct values of the first partition column."""

    rows: int
    partitions: tuple[Any, ...]


class Table:
    """A Parquet folder with an explicit schema. Supports one writer at a time.

    If ``name`` is given, the table is also registered in the session's catalog, and written
    partitions become readable under that name. ``partitions`` arguments are values of the first
    partition column, which must then be dates or integers. ``clustered`` means that each task's
    rows already span few partitions, so no shuffle is needed to produce large files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = ("dt",),
        name: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self.name = name
        self.folder = SharedPath(spark, location)
        self.location = self.folder.location

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        target: str,
        schema: StructType,
        partition_by: Sequence[str] = ("dt",),
        name: str | None = None,
    ) -> "Table":
        """Return the table at a path, or the catalog table ``table:NAME``, created if missing.

        An existing catalog table keeps its column types. It must be Parquet, with the same columns
        and partitioning, and with its partitions in their default locations.
        """
        if not target.startswith("table:"):
            return cls(spark, target, schema, partition_by, name)
        params = {"name": target.removeprefix("table:")}
        spark.sql(_build_create_table_sql(schema, partition_by), args=params)
        (metadata_json,) = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args=params
        ).first()
        metadata = json.loads(metadata_json)
        types = {
            field.name.lower(): field.dataType
            for field in spark.table(params["name"]).schema
        }
        partition_cols = [
            column.lower() for column in metadata.get("partition_columns", [])
        ]
        actual = metadata.get("provider", "").lower(), set(types), partition_cols
        if actual != ("parquet", set(schema.names), list(partition_by)):
            raise InputError(
                f"{target} must be a Parquet table of {', '.join(schema.names)}, "
                f"partitioned by {', '.join(partition_by) or 'nothing'}"
            )
        table_schema = StructType(
            [StructField(column, types[column]) for column in schema.names]
        )
        return cls(
            spark, metadata["location"], table_schema, partition_by, params["name"]
        )

    def companion(
        self, label: str, schema: StructType, partition_by: Sequence[str]
    ) -> "Table":
        """Return a metadata table inside this table's folder, hidden from this table's readers."""
        return Table(self.spark, f"{self.location}/_{label}", schema, partition_by)

    def prepare(self) -> None:
        """Create the table if it does not exist and complete any interrupted rewrite."""
        self.folder.make_folder()
        if self.name and not self.spark.catalog.tableExists(self.name):
            self._register_table()
        pending_dir = self.folder / "_pending"
        for staging_dir in (pending_dir / name for name in pending_dir.names()):
            if (staging_dir / "ready").exists() and not (
                staging_dir / "applied"
            ).exists():
                log.warning("finishing an interrupted rewrite of %s", self.location)
                self._apply(staging_dir)
                (staging_dir / "applied").touch()

    def partitions(self) -> list[Any]:
        """List the existing partition values using only the folder names."""
        column = self.partition_by[0]
        parse = (
            date.fromisoformat if self.schema[column].dataType == DateType() else int
        )
        specs = [name.partition("=") for name in self.folder.names()]
        return [
            None if value == _NULL_PARTITION else parse(value)
            for key, _, value in specs
            if key == column
        ]

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, only their folders are listed."""
        if partitions is None:
            paths = [self.location] if self.folder.exists() else []
        else:
            names = self._folder_names(partitions).intersection(self.folder.names())
            paths = [f"{self.location}/{name}" for name in sorted(names)]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*paths).select(*self.schema.names)

    def size(self, partitions: Collection[Any]) -> int:
        """Return the total size of ``partitions`` in bytes."""
        return sum(
            (self.folder / name).size() for name in self._folder_names(partitions)
        )

    def feeds(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` are read from any of this table's files."""
        prefix = f"{unquote(urlsplit(self.folder.uri()).path)}/"
        return any(
            unquote(urlsplit(uri).path).startswith(prefix) for uri in rows.inputFiles()
        )

    def append(self, rows: DataFrame, *, clustered: bool = False) -> WriteResult:
        """Append rows. A caller that may be restarted must exclude rows already written."""
        self.prepare()
        return self._write(rows, "append", clustered)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Any] = (),
        *,
        clustered: bool = False,
    ) -> WriteResult:
        """Overwrite the partitions present in ``rows``, leaving all others untouched.

        Any of ``partitions`` that receive no rows are truncated. The rows must not be read from the
        partitions being overwritten; use :meth:`rewrite` for that.
        """
        self.prepare()
        return self._overwrite(rows, self._folder_names(partitions), clustered)

    def copy_in(self, rows: DataFrame, partitions: Collection[Any] = ()) -> WriteResult:
        """Like :meth:`replace`, for materialized rows that are cheap to read twice.

        They are counted first, and shuffled only if they would otherwise produce many small files.
        """
        return self.replace(rows, partitions, clustered=self._is_clustered(rows))

    def rewrite(
        self,
        partitions: Collection[Any],
        transform: Callable[[DataFrame], DataFrame],
        *,
        check: Callable[[DataFrame, DataFrame], None] | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> WriteResult:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        Parquet folders cannot be swapped atomically, and a failure partway through would lose
        data. The new rows are therefore staged first, so the next writer can complete the swap
        if this one fails. Before the swap, ``check`` receives the old and the staged rows and may
        raise. ``arrange`` repartitions the rows across the write tasks.
        """
        self.prepare()
        staging_dir = OwnedPath.new_folder(self.folder / "_pending", "rewrite")
        self._conform(transform(self.read(partitions))).write.parquet(
            (staging_dir / "rows").location
        )
        if check:
            check(self.read(partitions), self._pending_rows(staging_dir))
        (staging_dir / "ready").write_json(sorted(self._folder_names(partitions)))
        result = self._apply(staging_dir, arrange)
        (staging_dir / "ready").remove()
        staging_dir.remove()
        return result

    def _pending_rows(self, staging_dir: SharedPath) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            (staging_dir / "rows").location
        )

    def _apply(
        self,
        staging_dir: SharedPath,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> WriteResult:
        rows = self._pending_rows(staging_dir)
        folders = set((staging_dir / "ready").read_json())
        clustered = bool(arrange) or self._is_clustered(rows)
        return self._overwrite(arrange(rows) if arrange else rows, folders, clustered)

    def _is_clustered(self, rows: DataFrame) -> bool:
        with_task_id = rows.select(
            F.spark_partition_id().alias("_task"), *self.partition_by
        )
        rows_per_file = with_task_id.groupBy(*with_task_id.columns).agg(
            F.count("*").alias("_rows")
        )
        row_surplus = rows_per_file.groupBy(*self.partition_by).agg(
            (F.sum("_rows") - (F.count("*") - 1) * _ROWS_PER_EXTRA_FILE).alias("_spare")
        )
        return (row_surplus.agg(F.sum("_spare")).first()[0] or 0) >= 0

    def _overwrite(
        self, rows: DataFrame, folders: set[str], clustered: bool = False
    ) -> WriteResult:
        result = self._write(rows, "overwrite", clustered)
        for name in folders - self._folder_names(result.partitions):
            if (self.folder / name).exists():
                empty_df = self._no_rows().drop(*self.partition_by)
                empty_df.write.mode("overwrite").parquet((self.folder / name).location)
        return result

    def _write(
        self, rows: DataFrame, mode: str, clustered: bool = False
    ) -> WriteResult:
        rows = self._conform(rows)
        if self.partition_by and not clustered:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        partition_col = (
            F.col(self.partition_by[0])
            if self.partition_by
            else F.lit(None).cast("int")
        )
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.count(partition_col).alias("with_value"),
            F.collect_set(partition_col).alias("values"),
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "compression": get_parquet_codec(self.spark),
            # With a shared attempt ID, the commit would also publish a killed job's task output.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        observed_df.write.options(**options).parquet(
            self.location, mode, self.partition_by or None
        )
        metrics = observation.get
        values = sorted(metrics["values"])
        if self.partition_by and metrics["with_value"] < metrics["rows"]:
            values.append(None)
        if self.name:
            self._register_partitions(values)
        log.info(
            "wrote %d rows in %d partitions of %s",
            metrics["rows"],
            len(values),
            self.location,
        )
        return WriteResult(metrics["rows"], tuple(values))

    def _conform(self, rows: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
            for f in self.schema
        ]
        return rows.selectExpr(*casts)

    def _no_rows(self) -> DataFrame:
        nulls = self.spark.range(1).selectExpr(
            *(f"NULL `{name}`" for name in self.schema.names)
        )
        return self._conform(nulls).limit(0)

    def _folder_names(self, partitions: Collection[Any]) -> set[str]:
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        return {f"{self.partition_by[0]}={value}" for value in values}

    def _register_table(self) -> None:
        self.spark.sql(
            f"{_build_create_table_sql(self.schema, self.partition_by)} LOCATION :location",
            args={"name": self.name, "location": self.folder.absolute()},
        )
        if self.partition_by and self.folder.names():
            self.spark.catalog.recoverPartitions(self.name)

    def _register_partitions(self, values: Sequence[Any]) -> None:
        if len(self.partition_by) > 1:
            self.spark.catalog.recoverPartitions(self.name)
        elif values:
            params = {
                f"v{n}": str(value)
                for n, value in enumerate(values)
                if value is not None
            }
            markers = [f":{marker}" for marker in params] + ["NULL"] * (None in values)
            specs = " ".join(
                f"PARTITION ({self.partition_by[0]} = {marker})" for marker in markers
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {specs}",
                args={"name": self.name, **params},
            )
        self.spark.catalog.refreshTable(self.name)


def _build_create_table_sql(schema: StructType, partition_by: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    return f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {partition_clause}"


def create_scratch_table(
    spark: SparkSession,
    label: str,
    schema: StructType,
    partition_by: Sequence[str] = ("dt",),
    *,
    named: bool = False,
) -> Table:
    """Create a table in scratch storage, with a unique catalog name if ``named``."""
    name = f"scratch_{label}_{secrets.token_hex(6)}" if named else None
    return Table(spark, create_scratch_folder(spark, label), schema, partition_by, name)


def copy_to_scratch_table(rows: DataFrame, label: str) -> Table:
    """Copy ``rows`` into a new date-partitioned scratch table."""
    table = create_scratch_table(rows.sparkSession, label, rows.schema)
    table.replace(rows)
    return table
