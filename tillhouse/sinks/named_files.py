"""Writers for files with exact names, which Spark's built-in writers cannot produce.

Tasks write each file directly under a hidden temporary name, then move it into place. Readers
never see a partial file, task retries are idempotent, and there is no final job commit
that would have to process every file sequentially.
"""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.file_names import part_number, encode_file_name
from tillhouse.storage import SharedPath, to_arrow_uri

# Serialize this module with the tasks, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 16


class _Destination:
    """An output folder that tasks access through Arrow's file system API."""

    def __init__(self, uri: str):
        self._uri = uri
        self._opened: tuple[FileSystem, str] | None = None

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file that is moved to ``path`` if the block succeeds."""
        self._opened = self._opened or FileSystem.from_uri(self._uri)
        fs, root = self._opened
        folder = posixpath.dirname(f"{root}/{path}")
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{path}")


def _create_destination(df: DataFrame, root: str) -> _Destination:
    return _Destination(
        to_arrow_uri(SharedPath(df.sparkSession, root).make_folder().uri())
    )


def _execute_writes(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def write_text_files(
    chunks: DataFrame,
    root: str,
    to_lines: Callable[[str], list[str]] = lambda text: [text],
) -> None:
    """Write (relative path, position, text) rows as text files, overwriting existing files.

    Each file's chunks are ordered and deduplicated by position. They are streamed through the task,
    so no file has to fit in memory.
    """
    destination = _create_destination(chunks, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, itemgetter(0)):
            with destination.create(path) as stream:
                for _, duplicates in groupby(file_rows, itemgetter(1)):
                    *_, text = next(duplicates)
                    stream.write(
                        "".join(f"{line}\n" for line in to_lines(text)).encode()
                    )
        yield from ()

    by_file = chunks.toDF("path", "position", "text").repartition("path")
    _execute_writes(
        by_file.sortWithinPartitions("path", "position").mapInArrow(
            write_partition, "path string"
        )
    )


def export_lines(lines: DataFrame, root: str) -> DataFrame:
    """Write ``file_path``, ``line_no`` and ``raw_line`` rows as files and return each ``path``."""
    # A line feed would split the record; a carriage return is equivalent to a JSON parser.
    text = F.replace("raw_line", F.lit("\n"), F.lit("\r"))
    parts_df = lines.withColumn("part", part_number("line_no"))
    path = encode_file_name("file_path", "part").alias("path")
    write_text_files(parts_df.select(path, "line_no", text), root)
    return parts_df.select("file_path", "part").distinct().select(path)


def export_rows(df: DataFrame, root: str) -> None:
    """Write rows to the Parquet files named by ``file_name``, ordered by ``row_no``."""
    destination = _create_destination(df, root)

    def write_part(part: pa.Table) -> pa.Table:
        with destination.create(part["path"][0].as_py()) as stream:
            pq.write_table(
                part.sort_by("row_no").drop_columns(["path", "row_no"]), stream
            )
        return part.select(["path"]).slice(0, 1)

    parts_df = df.withColumn("part", part_number("row_no"))
    parts_df = parts_df.withColumn("path", encode_file_name("file_name", "part")).drop(
        "file_name", "part"
    )
    _execute_writes(parts_df.groupBy("path").applyInArrow(write_part, "path string"))
