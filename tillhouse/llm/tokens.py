"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.arrays import lengths_to_offsets, owners, concat_ranges
from tillhouse.llm.batches import (
    Batches,
    as_binary,
    binary_array,
    flatten_bytes,
    list_array,
    map_text_batches,
    split_batches,
)
from tillhouse.llm.documents import document_id, document_text

_REMEMBERED_BYTES = 8 << 20

_BYTES = np.arange(256)
_IS_ASCII_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_IS_ASCII_NON_LETTER = (_BYTES < 0x80) & ~_IS_ASCII_LETTER
_IS_ASCII_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# The four excluded bytes are the UTF-8 lead bytes of all non-ASCII whitespace.
_IS_VISIBLE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into chunks of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` as little-endian unsigned 32-bit integers. Only documents
    longer than ``capacity`` are split, and only their first chunk can be partial. A null or empty
    text yields just the EOS token. Duplicate rows yield duplicate chunks, null ids are passed
    through, and other columns are dropped. Special-token strings are encoded as ordinary text.
    Only the driver reads ``tokenizer_path``.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Batches) -> Batches:
        # Workers reuse the broadcast value across tasks, which also preserves the word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _build_encoder(
                tokenizer_bc.value["definition"]
            )
        for batch in split_batches(batches):
            ids, offsets = tokenizer_bc.value["encoder"](batch["text"])
            token_counts = np.diff(offsets).astype(np.int64) + 1
            chunk_counts = -(-token_counts // capacity)
            doc_idx = owners(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            end = (
                token_counts[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": binary_array(
                        np.insert(ids, offsets[1:], eos_token_id),
                        lengths_to_offsets(length),
                    ),
                }
            )

    texts = docs.select(document_id(), F.make_valid_utf8(document_text()).alias("text"))
    return map_text_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to their flattened token ids and per-text offsets."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    supports_word_cache = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return (
        _CachedWordEncoder(tokenizer).encode
        if supports_word_cache
        else partial(_encode, tokenizer)
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Encode one text at a time, because batch encoding would start one thread per CPU core.
    strings = as_binary(texts).cast(pa.string()).to_pylist()
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in strings]
    return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
        np.fromiter(map(len, ids), int)
    )


class _CachedWordEncoder:
    """A byte-level tokenizer wrapper that caches the token ids of each distinct word.

    BPE never merges across pre-tokenizer word boundaries, so a text's ids are the concatenated ids
    of its words. Tokens have one character per byte, so their lengths show where each word ends.
    """

    def __init__(self, tokenizer: Tokenizer):
        vocabulary = tokenizer.get_vocab()
        self._tokenizer = tokenizer
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded_words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(encoded_words.dictionary).take(encoded_words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, tokenizing and caching any misses.

        Cached words are looked up in ``words``, because it is the smaller set.
        """
        match_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(uncached_words)])
        return self._ids.take(cache_idx)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating those the pre-tokenizer is guaranteed to split again.

        This saves tokenizer calls, whose overhead exceeds the cost of encoding a word.
        """
        data, offsets = flatten_bytes(words)
        can_concat = _find_word_boundaries(data)[offsets]
        # Whether a single space is its own word depends on what follows, which may be in the next call.
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[0] = False
        ids, _ = _encode(self._tokenizer, binary_array(data, offsets[~can_concat]))
        token_counts = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        return list_array(ids, token_counts)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, end included, of guaranteed byte-level pre-tokenizer splits."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible, is_letter, is_non_letter = (
        np.frombuffer(data.tobytes().translate(table.tobytes()), bool)
        for table in (_IS_VISIBLE_START, _IS_ASCII_LETTER, _IS_ASCII_NON_LETTER)
    )
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_non_letter[1:]
    newline_idx = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    is_boundary[newline_idx + 1] |= (
        _IS_ASCII_VISIBLE[data[newline_idx - 1]] & is_visible[newline_idx + 1]
    )
    return is_boundary
