import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    counted,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries, tokens
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_sequences,
)


def load_encoder(name: str):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, capacity):
    encode = load_encoder(queries.BYTE_LEVEL_TOKENIZER)
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def reference_packing(lengths, capacity):
    """Pack pieces one at a time and return the sorted sequence lengths."""
    large_pieces = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    seq_lengths = []
    while large_pieces:
        seq_lengths.append(large_pieces.pop(0))
        if best_fit := next(
            (other for other in large_pieces if seq_lengths[-1] + other <= capacity), 0
        ):
            large_pieces.remove(best_fit)
            seq_lengths[-1] += best_fit
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        candidates = [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]
        if candidates:
            seq_lengths[seq_lengths.index(max(candidates))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def validate_sequence_lengths(placements):
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_histogram_plan_matches_reference_packing(case):
    capacity, lengths = case
    placements = [
        (
            step.first_sequence + sequence,
            step.offset + position * step.length,
            step.length,
        )
        for step in plan_sequences(Counter(lengths), capacity)
        for sequence in range(step.sequences)
        for position in range(step.each)
    ]
    assert Counter(length for _, _, length in placements) == Counter(lengths)
    assert validate_sequence_lengths(placements) == reference_packing(lengths, capacity)


@pytest.mark.parametrize("name", [queries.BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5_000)
    fragments = [
        *"  \n\n\t\r'stAé1.!\x00\x1c\x7f\x85\xa0 　 —漢🙂",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    reference_encoder = load_encoder(name)
    encoder = tokens._build_encoder(
        Path(tokens.resolve_tokenizer_path(name)).read_text("utf-8")
    )
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(200)
        ]
        ids, offsets = encoder(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(reference_encoder, texts))


def test_splits_and_packs_edge_case_rows_without_losing_tokens(spark):
    rows = [*EDGE_CASE_ROWS, (1, " the" * 63), (2, " the" * 64)]
    rows += [(n, generate_text(n % 29, n)) for n in range(3, 300)]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs, tokens.resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER), capacity=64
    )

    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(expected_pieces(rows, 64))
    seq_lengths = validate_sequence_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert seq_lengths == reference_packing([piece.length for piece in pieces], 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_pack_pieces_preserves_extra_columns(spark):
    pieces = with_conflicting_columns(spark.range(5)).withColumn(
        "length", F.col("id") + 1
    )
    packed_df = pack_pieces(pieces, capacity=5)
    assert set(packed_df.columns) == {"id", "sequence_id", *CONFLICTING_COLUMNS}
    assert counted(packed_df, "rank", "lane") == {("rank", "lane"): 5}
    assert validate_sequence_lengths(
        counted(packed_df, "sequence_id", "offset", "length")
    ) == [5, 5, 5]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            spark.range(1).select(F.lit(length).cast("long").alias("length")),
            capacity=8,
        )


def test_query_matches_reference_packing_on_sample_data(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.001"
    rows = queries.read_documents(spark, sf_dir).select("doc_id", "text").collect()
    pieces = queries.best_fit_packing(spark, sf_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 1024)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    seq_lengths = validate_sequence_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert seq_lengths == reference_packing([piece.length for piece in pieces], 1024)
