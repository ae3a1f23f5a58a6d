"""Replay a stored table to a streaming job in micro-batches, for backfills and testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.scratch import create_scratch_folder
from tillhouse.session import get_parquet_codec
from tillhouse.sinks.named_files import export_lines
from tillhouse.sources import ALL_FILES_OPTIONS
from tillhouse.sources.landed import get_landing_log
from tillhouse.storage import SharedPath

SLICES = 3


class TableReplay:
    """A table split into numbered slices, which are delivered one at a time to a file stream."""

    def __init__(self, rows: DataFrame, slice_id: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        folder = SharedPath(self._spark, create_scratch_folder(self._spark, "replay"))
        self._held = folder / "held"
        self._inbox = (folder / "inbox").make_folder()
        writer = rows.withColumn("slice", slice_id).write.partitionBy("slice")
        writer.parquet(self._held.location, compression=get_parquet_codec(self._spark))
        partition_dirs = [
            name for name in self._held.names() if name.startswith("slice=")
        ]
        self._waiting = sorted(
            partition_dirs, key=lambda name: int(name.removeprefix("slice="))
        )

    @classmethod
    def in_arrival_order(cls, rows: DataFrame, num_slices: int = SLICES) -> TableReplay:
        """Split into roughly equal slices by ``ingested_at``, keeping equal timestamps together."""
        arrival_expr = "unix_micros(ingested_at)"
        quantiles = [n / num_slices for n in range(1, num_slices)]
        (bounds,) = rows.agg(
            F.percentile_approx(F.expr(arrival_expr), quantiles, 100 * num_slices)
        ).first()
        cases = (
            f"WHEN {arrival_expr} <= {bound} THEN {n}"
            for n, bound in enumerate(bounds or [0])
        )
        return cls(rows, F.expr(f"CASE {' '.join(cases)} ELSE {num_slices - 1} END"))

    @classmethod
    def by_file(
        cls, rows: DataFrame, file_column: str, num_slices: int = SLICES
    ) -> TableReplay:
        """Hash-partition on ``file_column`` into slices of whole files, in arbitrary order."""
        return cls(rows, F.pmod(F.xxhash64(file_column), num_slices))

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).options(
            **ALL_FILES_OPTIONS
        )
        return reader.parquet(self._inbox.location)

    def deliver(self) -> bool:
        """Make the next slice visible to the stream. Return False if no slices were left."""
        if not self._waiting:
            return False
        self._release(self._waiting.pop(0))
        return True

    def _release(self, name: str) -> None:
        (self._held / name).move_to(self._inbox / name)


class LandingReplay(TableReplay):
    """A replay of catalog lines that writes each slice as JSON Lines files under ``landing``."""

    @property
    def landing(self) -> str:
        return self._inbox.location

    def _release(self, name: str) -> None:
        lines = self._spark.read.schema(self._schema).parquet(
            (self._held / name).location
        )
        get_landing_log(self._spark, self.landing).append(
            export_lines(lines, self.landing)
        )


def run_replays(
    start_query: Callable[..., StreamingQuery], *replays: TableReplay
) -> None:
    """Start a query on the replays' streams, process each slice in turn, then stop the query."""
    query = start_query(every="0 seconds")
    try:
        while any([replay.deliver() for replay in replays]):
            query.processAllAvailable()
    finally:
        query.stop()
