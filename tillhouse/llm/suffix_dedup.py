"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first ``length`` bytes (their window) with a most-significant-digit
radix sort. Singleton groups are dropped after each pass, so the groups that remain at full depth
are exactly the duplicate windows.

Shuffling every suffix would move the corpus ``length`` times. Instead, the first digit, which is
the partition key, is the window's anchor, and adjacent windows that share an anchor are shuffled
as one segment:

1. Count the anchors without shuffling text. If an anchor occurs once, clear its windows as unique.
2. Extract the remaining windows as segments, and deduplicate them into one row with a count.
3. Split oversized buckets on additional bytes that all of their windows cover.
4. Sort each task's buckets eight bytes at a time, and clear the windows in singleton groups.

Any window left uncleared is a duplicate. Hashes are used only for grouping; matches are always
confirmed by comparing bytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.anchors import anchor_length, find_anchor_runs
from tillhouse.llm.arrays import (
    run_start_mask,
    chunk_slices,
    merge_intervals,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from tillhouse.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    value_lengths,
    list_array,
    map_text_batches,
    split_batches,
    rebatch_by_key,
)
from tillhouse.llm.documents import DOCUMENT_KEY, document_key_columns, document_text
from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize

MIN_LENGTH = 200

_WINDOWS_SCHEMA = "doc_id long, digest long, start int, windows int"
_SEGMENTS_SCHEMA = (
    "doc_id long, digest long, start int, bucket long, lead int, bytes binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = MIN_LENGTH, bucket_segments: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A UTF-8 byte is removed if it falls in a ``length``-byte window that also occurs elsewhere, in
    the same row or another. All occurrences are removed, so duplicate rows lose their entire text,
    and the kept bytes may end mid-character. Spans are maximal removed byte ranges, end exclusive.
    Null texts are treated as empty, texts shorter than ``length`` are unchanged, null ids are
    passed through, and other columns are ignored. ``bucket_segments`` limits how much a task sorts
    at once and does not affect the result.
    """
    if not 1 <= length <= 1 << 16:
        raise ValueError("the length must be between 1 and 65,536 bytes")
    texts = docs.select(
        *document_key_columns(), document_text().cast("binary").alias("text")
    )
    cleared_by_anchor = materialize(
        _group_windows_by_document(_find_unique_anchor_windows(texts, length))
    )
    segments = _build_segments(_join_cleared_windows(texts, cleared_by_anchor), length)
    unique_windows = _unique_windows(
        _split_buckets(segments, length, bucket_segments), length
    )
    cleared_windows = (
        cleared_by_anchor.unionByName(
            materialize(_group_windows_by_document(unique_windows))
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.flatten(F.collect_list("cleared")).alias("cleared"))
    )

    def remove_spans(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            row_idx, starts, ends = _find_uncleared_spans(batch, offsets, length)
            # Offset each text by its row index so that spans cannot merge across texts.
            starts, ends = merge_intervals(starts + row_idx, ends + row_idx)
            row_idx = (
                np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
            )
            starts, ends = starts - row_idx, ends - row_idx
            keep_mask = np.ones(len(data), bool)
            keep_mask[concat_ranges(starts, ends - starts)] = False
            span_counts = np.bincount(row_idx, minlength=len(batch))
            removed_before = lengths_to_offsets(ends - starts)[
                lengths_to_offsets(span_counts)
            ]
            spans = pa.record_batch(
                {"start": starts - offsets[row_idx], "end": ends - offsets[row_idx]}
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": list_array(spans.to_struct_array(), span_counts),
                    "kept": binary_array(data[keep_mask], offsets - removed_before),
                }
            )

    return map_text_batches(
        _join_cleared_windows(texts, cleared_windows), remove_spans, _RESULT_SCHEMA
    )


def _build_record_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch from the document keys of the selected ``rows``, followed by ``columns``."""
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOCUMENT_KEY} | columns
    )


def _group_windows_by_document(windows: DataFrame) -> DataFrame:
    """Collect each document's window runs into ``cleared``, packed as ``start << 32 | windows``."""
    packed_run = F.expr("shiftleft(bigint(start), 32) | windows")
    return windows.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(packed_run)).alias("cleared")
    )


def _join_cleared_windows(texts: DataFrame, cleared_windows: DataFrame) -> DataFrame:
    return join_null_safe(texts, cleared_windows, DOCUMENT_KEY, "left")


def _find_uncleared_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and start and end offsets of each maximal run of uncleared windows."""
    packed_runs = batch["cleared"].flatten().to_numpy()
    run_starts = offsets[owners(value_lengths(batch["cleared"]))] + (packed_runs >> 32)
    tail_starts = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    starts = np.sort(np.concatenate([run_starts, tail_starts]))
    ends = np.sort(
        np.concatenate([[0], run_starts + (packed_runs & 0xFFFFFFFF), offsets[1:-1]])
    )
    is_gap = ends < starts
    return (
        np.searchsorted(offsets, ends[is_gap], "right") - 1,
        ends[is_gap],
        starts[is_gap] + length - 1,
    )


def _find_unique_anchor_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return the window runs whose anchor occurs in no other run."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            runs = find_anchor_runs(data, offsets, length)
            start = (runs.start - offsets[runs.text]).astype(np.int32)
            window_counts = runs.windows.astype(np.int32)
            yield _build_record_batch(
                batch, runs.text, start=start, windows=window_counts, anchor=runs.anchor
            )

    location_aggs = [
        F.first(name).alias(name) for name in (*DOCUMENT_KEY, "start", "windows")
    ]
    anchors = map_text_batches(
        texts, extract_anchors, f"{_WINDOWS_SCHEMA}, anchor long"
    )
    return (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("runs"), *location_aggs)
        .filter("runs = 1")
    )


def _build_segments(texts: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by each run of uncleared windows, bucketed by anchor."""

    def extract_segments(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            row_idx, starts, ends = _find_uncleared_spans(batch, offsets, length)
            span_bytes = data[concat_ranges(starts, ends - starts)]
            span_offsets = lengths_to_offsets(ends - starts)
            runs = find_anchor_runs(span_bytes, span_offsets, length)
            starts_in_text = (
                runs.start + (starts - offsets[row_idx] - span_offsets[:-1])[runs.text]
            )
            sizes = runs.windows + length - 1
            for chunk in chunk_slices(sizes, 2 << 20):
                segment_bytes = span_bytes[
                    concat_ranges(runs.start[chunk], sizes[chunk])
                ]
                yield _build_record_batch(
                    batch,
                    row_idx[runs.text[chunk]],
                    start=starts_in_text[chunk].astype(np.int32),
                    bucket=runs.anchor[chunk],
                    lead=runs.lead[chunk].astype(np.int32),
                    bytes=binary_array(segment_bytes, lengths_to_offsets(sizes[chunk])),
                )

    return map_text_batches(texts, extract_segments, _SEGMENTS_SCHEMA).withColumn(
        "copies", F.lit(1)
    )


def _split_buckets(segments: DataFrame, length: int, limit: int) -> DataFrame:
    """Deduplicate segments and split buckets until each holds at most ``limit`` of them.

    Only single-copy segments need their location, so duplicates keep an arbitrary one.

    Windows whose anchor is between ``near`` and ``far`` bytes from their start all cover the
    ``near`` bytes before the anchor and the ``length - far`` bytes starting at it. Those bytes form
    the next radix digit. Each pass narrows the band; at width one the digit is the whole window,
    and each bucket is a single row.
    """
    location_aggs = [F.first(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    band = max_lead = length - anchor_length(length)
    finalized = segments.limit(0)
    while True:
        grouped = segments.groupBy("bucket", "lead", "bytes")
        segments = materialize(
            grouped.agg(F.sum("copies").alias("copies"), *location_aggs)
        )
        bucket_sizes = segments.groupBy("bucket").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("count") > limit).select("bucket")
        )
        if not band or oversized_buckets.isEmpty():
            return finalized.unionByName(segments)
        finalized = finalized.unionByName(
            segments.join(oversized_buckets, "bucket", "left_anti")
        )
        band //= 4
        segments = (
            segments.join(oversized_buckets, "bucket", "left_semi")
            .withColumn("last", F.expr(f"lead - (length(bytes) - {length})"))
            .withColumn("width", F.lit(band + 1))
            .withColumn(
                "near", F.expr("explode(sequence(last - last % width, lead, width))")
            )
            .withColumn("far", F.expr(f"least(near + {band}, {max_lead})"))
            .withColumn("skipped", F.expr("greatest(lead - far, 0)"))
            .withColumn(
                "digit",
                F.expr(f"substr(bytes, lead - near + 1, near + {length} - far)"),
            )
            .selectExpr(
                *DOCUMENT_KEY,
                "start + skipped AS start",
                "xxhash64(bucket, near, digit) AS bucket",
                "lead - skipped AS lead",
                f"substr(bytes, skipped + 1, lead - skipped - near + {length}) AS bytes",
                "copies",
            )
        )


def _unique_windows(segments: DataFrame, length: int) -> DataFrame:
    """Radix sort each bucket and return the runs of windows that occur only once."""

    def sort_buckets(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "bucket"):
            data, offsets = flatten_bytes(batch["bytes"])
            window_counts = np.diff(offsets) - length + 1
            segment_idx = owners(window_counts)
            window_offset = concat_ranges(0, window_counts)
            bucket_ids = np.cumsum(run_start_mask(batch["bucket"].to_numpy()))
            first_digit = (bucket_ids * length + batch["lead"].to_numpy())[
                segment_idx
            ] - window_offset
            is_unique = (batch["copies"].to_numpy() == 1)[segment_idx]
            is_unique[
                _find_duplicate_suffixes(
                    data, offsets[segment_idx] + window_offset, first_digit, length
                )
            ] = False
            run_starts = np.flatnonzero(
                run_start_mask(is_unique) | (window_offset == 0)
            )
            run_lengths = np.diff(run_starts, append=len(is_unique))[
                is_unique[run_starts]
            ].astype(np.int32)
            run_starts = run_starts[is_unique[run_starts]]
            start = (
                batch["start"].to_numpy()[segment_idx[run_starts]]
                + window_offset[run_starts]
            ).astype(np.int32)
            yield _build_record_batch(
                batch, segment_idx[run_starts], start=start, windows=run_lengths
            )

    return (
        segments.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort_buckets, _WINDOWS_SCHEMA)
    )


def _find_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, first_digit: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of suffixes that match another on ``first_digit`` and ``depth`` bytes."""
    digits = np.ndarray(len(data), ">u8", np.pad(data, (0, 7)), strides=1)
    order = np.argsort(first_digit)
    is_group_start = run_start_mask(first_digit[order])
    for byte_offset in range(0, depth, 8):
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        order = order[is_tied]
        is_group_start = is_group_start[is_tied]
        digit = digits[starts[order] + byte_offset] >> 8 * max(
            0, byte_offset + 8 - depth
        )
        group = np.cumsum(is_group_start)
        unsorted_idx = np.flatnonzero(
            np.isin(group, group[run_start_mask(digit) & ~is_group_start], kind="table")
        )
        sorted_idx = unsorted_idx[
            np.lexsort((digit[unsorted_idx], group[unsorted_idx]))
        ]
        order[unsorted_idx], digit[unsorted_idx] = order[sorted_idx], digit[sorted_idx]
        is_group_start |= run_start_mask(digit)
    return order[~(is_group_start & np.roll(is_group_start, -1))]
