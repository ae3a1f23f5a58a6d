"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage import OwnedPath, SharedPath


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _create_folder(spark: SparkSession, label: str) -> OwnedPath:
    folder = OwnedPath.new_folder(
        SharedPath(spark, _get_scratch_root(spark)), f"tillhouse-{label}"
    )
    folder.remove_at_exit()
    return folder


def _write_and_reload(rows: DataFrame, folder: OwnedPath) -> DataFrame:
    location = (folder / "rows").location
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    return _create_folder(spark, label).location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back to truncate the lineage.

    Unlike a cache, the copy survives executor loss. Unlike ``checkpoint()``, it is
    columnar and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(rows, _create_folder(rows.sparkSession, "step"))


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy on exit. Use for blocks that may run often."""
    folder = _create_folder(rows.sparkSession, "step")
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints the result of each loop iteration, retaining only the latest."""

    def __init__(self) -> None:
        self._latest: OwnedPath | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the previous result is deleted and can no longer be read."""
        previous, self._latest = self._latest, _create_folder(rows.sparkSession, "pass")
        result = _write_and_reload(rows, self._latest)
        if previous:
            previous.remove()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
