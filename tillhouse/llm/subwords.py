"""SentencePiece BPE encoding and decoding with deterministic BPE-dropout.

Encoding starts from single characters and processes a priority queue of mergeable adjacent pairs,
highest score first and leftmost on ties. Whether a merge is dropped depends on a hash of the seed,
the document id and the pair's position (Provilkov et al., "BPE-Dropout", 2020). A word's
segmentation therefore varies by position and seed, but is reproducible across runs, partitionings
and task retries.
"""

import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges
from tillhouse.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    map_text_batches,
    propagate_nulls,
    split_batches,
)
from tillhouse.llm.documents import document_id, pack_other_columns, document_text

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_MERGE = 1 << 62
_POSITION_MASK = (1 << 32) - 1
_LONG_WORD = 64


def encode_documents(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Replace ``text`` with its piece ``ids``, skipping each merge with probability ``dropout``.

    The ids are packed into one binary value as little-endian uint32, which Spark transfers several
    times faster than an array. Without dropout they match SentencePiece's output, except that a
    literal U+2581 is encoded with byte fallback rather than treated as a space.

    Null text yields null and empty text yields no ids. Rows with the same document id and text are
    encoded identically, even if the id is null. An existing ``ids`` column is replaced and all
    other columns are preserved. ``model_path`` is read only on the driver.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode(batches: Batches) -> Batches:
        merges = _MergeTables(SentencePieceProcessor(model_proto=model.value))
        for batch in split_batches(batches, limit=1 << 16):
            texts = [f" {text}" if text else "" for text in batch["text"].to_pylist()]
            keys = batch["key"].to_numpy().view(np.uint64)
            ids = _Segmentation(merges, texts, keys, dropout).run()
            yield pa.record_batch(
                {"rest": batch["rest"], "ids": propagate_nulls(ids, batch["text"])}
            )

    keyed_df = docs.select(
        pack_other_columns(docs, "text", "ids"),
        F.make_valid_utf8(document_text()).alias("text"),
        F.xxhash64(F.lit(seed).cast("long"), document_id()).alias("key"),
    )
    schema = keyed_df.select("rest", F.lit(None).cast("binary").alias("ids")).schema
    return map_text_batches(keyed_df, encode, schema).select("rest.*", "ids")


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Null input yields null. Control ids decode to an empty string. Unknown or out-of-range ids and
    invalid UTF-8 bytes decode to U+FFFD. A truncated trailing id is dropped.
    """
    model = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode(batches: Batches) -> Batches:
        processor = SentencePieceProcessor(model_proto=model.value)
        vocab = pa.array(
            [_piece_to_bytes(processor, piece) for piece in range(len(processor))]
        )
        for batch in split_batches(batches, "ids"):
            data, offsets = flatten_bytes(batch["ids"])
            ids = data.view("<u4")
            piece_bytes = vocab.take(
                np.where(ids < len(vocab), ids, processor.unk_id())
            )
            joined = pc.binary_join(list_array(piece_bytes, np.diff(offsets) // 4), b"")
            texts = [
                raw.removeprefix(b" ").decode(errors="replace")
                for raw in joined.to_pylist()
            ]
            yield batch.append_column(
                "text", propagate_nulls(pa.array(texts), batch["ids"])
            )

    ids = F.expr("substr(ids, 1, length(ids) - length(ids) % 4) AS ids")
    packed_df = encoded_df.select(pack_other_columns(encoded_df, "text", "ids"), ids)
    schema = packed_df.withColumn("text", F.lit(None).cast("string")).schema
    return map_text_batches(packed_df, decode, schema).select("rest.*", "ids", "text")


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    sample = " A  \N{LATIN SMALL LIGATURE FI}\t "
    preserves_text = processor.normalize(sample) == f" {sample}".replace(
        " ", _SPACE_MARKER
    )
    if not preserves_text or not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError(
            f"{path} is lossy: it needs byte fallback and must not normalize text"
        )
    return spark.sparkContext.broadcast(model)


def _piece_to_bytes(processor: SentencePieceProcessor, piece: int) -> bytes:
    if processor.is_byte(piece):
        return bytes.fromhex(processor.id_to_piece(piece)[3:5])
    if processor.is_unknown(piece):
        return "\N{REPLACEMENT CHARACTER}".encode()
    if processor.is_control(piece):
        return b""
    return processor.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()


class _MergeTables:
    """Vocabulary and merge lookup tables. Id pairs are packed as ``left << 32 | right``."""

    def __init__(self, processor: SentencePieceProcessor):
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        all_ids = list(range(len(processor)))
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], 0)
        ).tolist()
        piece_texts = (
            text.replace(_SPACE_MARKER, " ")
            for text in processor.id_to_piece(normal_ids)
        )
        vocab = dict(zip(piece_texts, normal_ids))
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.character_ids = np.full(0x110000, self.unknown)
        code_point_to_id = {
            ord(text): piece for text, piece in vocab.items() if len(text) == 1
        }
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        self.pieces = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece
            for text, piece in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        scores = np.array(processor.get_score(all_ids))
        self.priorities = np.unique(-scores, return_inverse=True)[1] << 32
        self.priorities[self.unknown] = _NO_MERGE
        self._pairs = pd.Index(list(self.pieces))
        self._merged = np.array([*self.pieces.values(), self.unknown])
        bigrams = {pair for text in vocab for pair in pairwise(text)}
        self._inside = pd.Index(
            [vocab[a] << 32 | vocab[b] for a, b in bigrams if a in vocab and b in vocab]
        )
        self._first_merged = np.append(
            self._merged[self._pairs.get_indexer(self._inside)], -1
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or the unknown id if it has no merge."""
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def first_merged(self, char_ids: np.ndarray) -> np.ndarray:
        """Like :meth:`merged` for adjacent characters, but -1 if no piece contains the bigram."""
        return self._first_merged[
            self._inside.get_indexer(char_ids[:-1] << 32 | char_ids[1:])
        ]


class _Segmentation:
    """BPE segmentation of a batch of texts, stored as a linked list indexed by character position.

    A word is a span whose boundaries no piece can cross. Words are independent, so each has its own
    merge queue and all short words advance together in vectorized steps.
    """

    def __init__(
        self, merges: _MergeTables, texts: list[str], keys: np.ndarray, dropout: float
    ):
        lengths = np.array([len(text) for text in texts])
        self._merges = merges
        self._bounds = lengths_to_offsets(lengths)
        self._points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self._keys = np.repeat(keys, lengths) + (
            concat_ranges(0, lengths).view(np.uint64) << 32
        )
        self._skip_below = round(dropout * (1 << 32))

        self._pieces = merges.character_ids[self._points]
        self._formed = merges.first_merged(self._pieces)
        self._opens_word = np.ones(len(self._points) + 1, bool)
        self._opens_word[1:-1] = self._formed < 0
        self._opens_word[self._bounds] = True
        self._before = np.arange(-1, len(self._points))
        self._after = np.arange(1, len(self._points) + 2)

    def run(self) -> pa.Array:
        """Apply the merges and return the packed piece ids of each text."""
        boundaries = np.flatnonzero(self._opens_word)
        words = np.column_stack([boundaries[:-1], boundaries[1:]])
        lengths = np.diff(boundaries)
        self._merge_in_step(words[(lengths > 1) & (lengths <= _LONG_WORD)])
        for start, end in words[lengths > _LONG_WORD].tolist():
            self._merge_by_heap(start, end)

        unknown = np.flatnonzero(self._pieces == self._merges.unknown)
        counts = (self._pieces >= 0).astype(np.int64)
        counts[unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], self._points[unknown], "right"
        )
        fallback_bytes = self._points[unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(self._pieces, counts).astype("<u4")
        ids[ids == self._merges.unknown] = self._merges.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return binary_array(ids, lengths_to_offsets(counts)[self._bounds])

    def _is_taken(self, key, left, right, end):
        """Return whether dropout keeps the merge of ``[left, right)`` and ``[right, end)``."""
        return (
            splitmix64(key ^ (right - left) << 16 ^ (end - left)) >> 32
            >= self._skip_below
        )

    def _merge_in_step(self, words: np.ndarray) -> None:
        pieces = self._pieces
        candidates = self._formed
        prev_pos = self._before
        next_pos = self._after
        # Each entry packs a pair's priority and position. A word's entries are contiguous.
        queue = np.full(len(next_pos), _NO_MERGE)
        queue[:-2] = self._merges.priorities[candidates] | prev_pos[1:-1]
        queue[words[:, 1] - 1] = _NO_MERGE
        while len(words):
            best = np.minimum.reduceat(queue[: words[-1, 1] + 1], words.ravel())[::2]
            active = np.flatnonzero(best < _NO_MERGE)
            words, left = words.take(active, axis=0), best[active] & _POSITION_MASK
            queue[left] = _NO_MERGE
            right = next_pos[left]
            end = next_pos[right]
            positions = (pos.view(np.uint64) for pos in (left, right, end))
            accepted = np.flatnonzero(self._is_taken(self._keys[left], *positions))
            left, right, end = left[accepted], right[accepted], end[accepted]
            pieces[left], pieces[right], queue[right] = candidates[left], -1, _NO_MERGE
            next_pos[left], prev_pos[end] = end, left

            boundaries = np.concatenate([left, end])
            right = boundaries[np.flatnonzero(~self._opens_word[boundaries])]
            left = prev_pos[right]
            candidates[left] = merged = self._merges.merged(pieces[left], pieces[right])
            queue[left] = self._merges.priorities[merged] | left

    def _merge_by_heap(self, start: int, stop: int) -> None:
        """Apply merges in the same order using a heap, for a word too long to rescan each step."""
        pieces = self._pieces[start:stop].tolist()
        keys = self._keys[start:stop].tolist()
        prev_pos = list(range(-1, len(pieces)))
        next_pos = list(range(1, len(pieces) + 1))
        priorities = memoryview(self._merges.priorities)
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if 0 < right < len(pieces):
                merged = self._merges.pieces.get(pieces[left] << 32 | pieces[right])
                if merged is not None:
                    heapq.heappush(
                        heap, (priorities[merged], left, right, next_pos[right], merged)
                    )

        for right in range(len(pieces)):
            push_candidate(right - 1, right)
        while heap:
            _, left, right, end, merged = heapq.heappop(heap)
            is_valid = (
                pieces[left] >= 0 and next_pos[left] == right and next_pos[right] == end
            )
            if is_valid and self._is_taken(keys[left], left, right, end):
                pieces[left], pieces[right] = merged, -1
                next_pos[left], prev_pos[end] = end, left
                push_candidate(prev_pos[left], left)
                push_candidate(left, end)
        self._pieces[start:stop] = pieces
