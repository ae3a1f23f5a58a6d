"""Helpers for resizing Arrow batches within a task and converting columns to and from NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import run_start_mask, chunk_slices, lengths_to_offsets

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 << 20


def map_text_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, limiting batches to about ``BATCH_BYTES``.

    Each task holds several off-heap copies of a batch, which is costly at Spark's default of 64 MB.
    The limit is read at execution time, so it is set on the session and not restored.
    """

    def map_and_release(batches: Batches) -> Batches:
        yield from function(batches)
        # Otherwise an idle worker would retain the freed memory in Arrow's pool.
        pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    return df.mapInArrow(map_and_release, schema)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def split_batches(
    batches: Batches, column: str = "text", limit: int = 2 * BATCH_BYTES
) -> Batches:
    """Split batches so ``column`` holds at most ``limit`` bytes (elements for lists), or a single row."""
    for batch in batches:
        for row_slice in chunk_slices(value_lengths(batch[column]), limit):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows already sorted by an integer ``key`` so that no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        if last_group_start := np.flatnonzero(run_start_mask(combined[key].to_numpy()))[
            -1
        ]:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def as_binary(texts: pa.Array) -> pa.Array:
    """Cast strings to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = as_binary(texts)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array split at ``offsets``, which count elements, not bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def propagate_nulls(values: pa.Array, source: pa.Array) -> pa.Array:
    """Return ``values`` with nulls wherever ``source`` is null."""
    null_mask = source.is_null().to_numpy(zero_copy_only=False)
    return (
        values.take(pa.array(np.arange(len(values)), mask=null_mask))
        if null_mask.any()
        else values
    )
