"""Line-level deduplication of boilerplate shared by many documents, such as notices and navigation.

The distinct lines of the corpus are counted by 128-bit hash and partitioned into shards. In each
shard, a minimal perfect hash indexes a fingerprint array and a count array, using about six bytes
per line. Each document's lines are then looked up in those arrays. Lines are shuffled only as
hashes, never as text.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import group_indices, lengths_to_offsets, owners
from tillhouse.llm.batches import (
    Batches,
    as_binary,
    value_lengths,
    list_array,
    map_text_batches,
    propagate_nulls,
    split_batches,
)
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    document_id,
    document_key_columns,
    pack_other_columns,
    document_text,
    restore_document_columns,
)
from tillhouse.llm.perfect_hash import PerfectHash
from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize
from tillhouse.storage import to_arrow_uri

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
MAX_RESIDENT_BYTES = 64 << 20

_NULL_ID_SENTINEL = -(1 << 63)
_PROBES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class LineIndex:
    """A materialized table of each ``shard`` and its ``arrays``, ``size`` bytes in total."""

    table: DataFrame
    shards: int
    size: int
    min_length: int


def index_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, lines_per_shard: int = 1 << 17
) -> LineIndex:
    """Index the document count and largest id for each key of at least ``min_length`` code points.

    Lines are split on ``\\n``. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. Rows with the same id count as one document, and null is the smallest id.
    """
    hashes = _hash_lines(docs.select(document_id(), document_text()), min_length)
    occurrences = hashes.select(
        "high", "low", F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)).alias("id")
    )
    line_stats = materialize(
        occurrences.distinct()
        .groupBy("high", "low")
        .agg(F.count("*").alias("documents"), F.max("id").alias("owner"))
    )
    num_shards = max(1, -(-line_stats.count() // lines_per_shard))

    def build_shard(lines: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": lines["shard"][:1], "arrays": [_IndexShard.pack(lines)]}
        )

    by_shard = line_stats.withColumn("shard", _shard_id(num_shards)).groupBy("shard")
    table = materialize(
        by_shard.applyInArrow(build_shard, "shard long, arrays binary").hint(
            "rebalance"
        )
    )
    size_bytes = table.agg(F.sum(F.length("arrays"))).first()[0] or 0
    return LineIndex(table, num_shards, size_bytes, min_length)


def dedup_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = MIN_DOCUMENTS,
    resident_bytes: int = MAX_RESIDENT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped`` per row.

    Lines whose key occurs in at least ``min_documents`` (two or more) documents are dropped, except
    in the document with the largest id. By default, the index is built from ``docs``. A null or
    empty text counts as one empty line and is unchanged; a text with all lines dropped becomes
    empty. Duplicate rows get the same result, and other columns are ignored.

    An index of up to ``resident_bytes`` is loaded by every task. If it is larger, or in storage
    that only Spark can read, the line hashes are shuffled to the index and the line numbers to drop
    are joined back to the documents. Both strategies give the same result.
    """
    passthrough = F.struct(document_id()).alias("rest")
    cleaned = _rewrite_documents(
        docs, passthrough, index or index_lines(docs), min_documents, resident_bytes
    )
    return cleaned.select("rest.doc_id", "text", "n_lines", "n_dropped")


def remove_duplicate_lines(
    docs: DataFrame, index: LineIndex | None = None, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with text deduplicated as in :func:`dedup_lines`."""
    passthrough = pack_other_columns(docs, "text")
    cleaned = _rewrite_documents(
        docs, passthrough, index or index_lines(docs), min_documents, MAX_RESIDENT_BYTES
    )
    return restore_document_columns(
        docs, cleaned.withColumn("changed", F.col("n_dropped") > 0)
    )


class _LineBatch:
    """A batch of texts split into lines. Only keys of at least ``min_length`` are hashed."""

    def __init__(self, texts: pa.Array, min_length: int):
        line_lists = pc.split_pattern(as_binary(texts), b"\n")
        self.texts = line_lists.flatten()
        self.counts = value_lengths(line_lists)
        self.rows, self.firsts = owners(self.counts), lengths_to_offsets(self.counts)
        self._min_length = min_length

    def keyed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of lines with a long enough key, and their hashes as int64 pairs."""
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.texts.view(pa.string())))
        line_indices = np.flatnonzero(
            pc.utf8_length(keys).to_numpy() >= self._min_length
        )
        digests = map(
            xxh3_128_digest, keys.take(line_indices).view(pa.binary()).to_pylist()
        )
        return line_indices, np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


class _IndexShard:
    """The lookup arrays of one shard. Owner ids are stored only for lines in multiple documents."""

    def __init__(self, serialized: bytes):
        arrays = np.load(io.BytesIO(serialized))
        self._hash = PerfectHash(arrays["words"], arrays["levels"])
        self._fingerprints = arrays["fingerprints"]
        self._counts = arrays["counts"]
        self._owned = np.flatnonzero(self._counts > 1)
        self._owners = arrays["owners"]

    @staticmethod
    def pack(lines: pa.Table) -> bytes:
        hashes = _extract_hashes(lines)
        perfect_hash = PerfectHash.of(hashes.view(np.uint64))
        slot_order = np.argsort(perfect_hash.slots(hashes.view(np.uint64)))
        counts = lines["documents"].to_numpy()[slot_order]
        buffer = io.BytesIO()
        np.savez(
            buffer,
            words=perfect_hash.words,
            levels=perfect_hash.levels,
            fingerprints=_fingerprints(hashes)[slot_order],
            counts=counts.astype(np.min_scalar_type(counts.max())),
            owners=lines["owner"].to_numpy()[slot_order][counts > 1],
        )
        return buffer.getvalue()

    def to_drop(
        self, hashes: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return the indices of lines that meet ``min_documents`` and another document owns."""
        slots = self._hash.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == _fingerprints(hashes))
        frequent = np.flatnonzero(is_indexed & (self._counts[slots] >= min_documents))
        owner_ids = self._owners[np.searchsorted(self._owned, slots[frequent])]
        return frequent[
            owner_ids != doc_ids.take(frequent).fill_null(_NULL_ID_SENTINEL).to_numpy()
        ]


def _extract_hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes[:, 0].astype(np.uint32)


def _shard_id(num_shards: int) -> Column:
    return F.pmod("low", F.lit(num_shards))


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Explode ``text`` into the ``line`` number and hash of each line with a long enough key."""

    def explode_lines(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            lines = _LineBatch(batch["text"], min_length)
            line_indices, hashes = lines.keyed()
            rows = lines.rows[line_indices]
            line_columns = {
                "line": line_indices - lines.firsts[rows],
                "high": hashes[:, 0],
                "low": hashes[:, 1],
            }
            passthrough = batch.drop_columns("text").take(rows)
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | line_columns
            )

    line_columns = dict.fromkeys(("line", "high", "low"), F.lit(None).cast("long"))
    return map_text_batches(
        texts, explode_lines, texts.drop("text").withColumns(line_columns).schema
    )


_MarkedBatches = Iterator[tuple[pa.RecordBatch, _LineBatch, np.ndarray]]


def _rewrite_documents(
    docs: DataFrame,
    passthrough: Column,
    index: LineIndex,
    min_documents: int,
    resident_bytes: int,
) -> DataFrame:
    if min_documents < 2:
        raise ValueError("a shared line is in at least two documents")
    is_resident = index.size <= resident_bytes and _is_arrow_readable(index.table)
    probe = _probe_map_side if is_resident else _probe_with_shuffle
    rows, mark_duplicates = probe(
        docs.select(passthrough, *document_key_columns(), document_text()),
        index,
        min_documents,
    )

    def drop_marked_lines(batches: Batches) -> Batches:
        for batch, lines, drop_indices in mark_duplicates(split_batches(batches)):
            keep_mask = np.ones(len(lines.texts), bool)
            keep_mask[drop_indices] = False
            n_dropped = np.bincount(lines.rows[drop_indices], minlength=len(batch))
            remaining_lines = list_array(
                lines.texts.filter(keep_mask), lines.counts - n_dropped
            )
            text = propagate_nulls(
                pc.binary_join(remaining_lines, b"\n").view(pa.string()), batch["text"]
            )
            columns = [batch["rest"], text, lines.counts, n_dropped]
            yield pa.record_batch(columns, ["rest", "text", "n_lines", "n_dropped"])

    count_columns = ("bigint(null) AS n_lines", "bigint(null) AS n_dropped")
    return map_text_batches(
        rows, drop_marked_lines, rows.selectExpr("rest", "text", *count_columns).schema
    )


def _is_arrow_readable(table: DataFrame) -> bool:
    """Return whether Arrow supports a materialized table's file system and can access it."""
    try:
        locations = (
            FileSystem.from_uri(to_arrow_uri(uri)) for uri in table.inputFiles()
        )
        return all(
            filesystem.get_file_info(path).is_file for filesystem, path in locations
        )
    except (OSError, pa.ArrowException):
        return False


def _probe_map_side(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> tuple[DataFrame, Callable[[Batches], _MarkedBatches]]:
    """Probe the index map-side. Tasks read the shards directly, bypassing the driver and JVM."""
    file_uris = [to_arrow_uri(uri) for uri in index.table.inputFiles()]
    num_shards = index.shards
    min_length = index.min_length

    def mark_duplicates(batches: Batches) -> _MarkedBatches:
        tables = (pq.ParquetFile(uri).read(use_threads=False) for uri in file_uris)
        shard_rows = (row for table in tables for row in table.to_pylist())
        shards = {row["shard"]: _IndexShard(row["arrays"]) for row in shard_rows}
        for batch in batches:
            lines = _LineBatch(batch["text"], min_length)
            line_indices, hashes = lines.keyed()
            drop_indices = [line_indices[:0]]
            for shard_id, probe_indices in group_indices(hashes[:, 1] % num_shards):
                if shard_id in shards:
                    doc_ids = batch["doc_id"].take(
                        lines.rows[line_indices[probe_indices]]
                    )
                    hits = shards[shard_id].to_drop(
                        hashes[probe_indices], doc_ids, min_documents
                    )
                    drop_indices.append(line_indices[probe_indices[hits]])
            yield batch, lines, np.concatenate(drop_indices)

    return rows.drop("digest"), mark_duplicates


def _probe_with_shuffle(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> tuple[DataFrame, Callable[[Batches], _MarkedBatches]]:
    """Probe the index with a shuffle, salting probes and replicating shards to spread hot keys."""
    min_length = index.min_length
    hashes = _hash_lines(rows.drop("rest"), min_length)
    probes = materialize(hashes.withColumn("shard", _shard_id(index.shards)))
    num_replicas = F.ceil(F.count("*") / _PROBES_PER_TASK).alias("copies")
    replica_counts = materialize(probes.groupBy("shard").agg(num_replicas))
    salted_probes = probes.join(replica_counts, "shard").withColumn(
        "copy", F.pmod(F.xxhash64(*DOCUMENT_KEY, "line"), "copies")
    )
    replicated_shards = index.table.join(replica_counts, "shard").selectExpr(
        "shard", "arrays", "explode(sequence(0, copies - 1)) AS copy"
    )

    def probe_shard(shard_probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        hits = np.empty(0, np.int64)
        if len(shard_probes) and len(shard_table):
            shard = _IndexShard(shard_table["arrays"][0].as_py())
            hits = shard.to_drop(
                _extract_hashes(shard_probes), shard_probes["doc_id"], min_documents
            )
        return shard_probes.select([*DOCUMENT_KEY, "line"]).take(hits)

    def mark_duplicates(batches: Batches) -> _MarkedBatches:
        for batch in batches:
            lines = _LineBatch(batch["text"], min_length)
            doc_offsets = lines.firsts[owners(value_lengths(batch["dropped"]))]
            yield batch, lines, doc_offsets + batch["dropped"].flatten().to_numpy()

    lines_to_drop = (
        salted_probes.groupBy("shard", "copy")
        .cogroup(replicated_shards.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "doc_id long, digest long, line long")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line").alias("dropped"))
    )
    return join_null_safe(rows, lines_to_drop, DOCUMENT_KEY, "left"), mark_duplicates
