import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries, subwords
from tillhouse.llm.arrays import splitmix64
from tillhouse.llm.subwords import decode_documents, encode_documents
from tillhouse.llm.tokens import resolve_tokenizer_path

_RNG = random.Random(3)
_TEXT_FRAGMENTS = [
    *"    \n\tateinéß12.=-漢🙂\U0010ffff\x00",
    "the",
    "<s>",
    "<0x41>",
    "<unk>",
]
TEXTS = [
    *(
        "".join(_RNG.choices(_TEXT_FRAGMENTS, k=_RNG.randint(0, 30)))
        for _ in range(300)
    ),
    " " * 150 + "=" * 170,
    generate_text(40, 1).replace(" ", ""),
]


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_file=model)


def unpacked(ids):
    return None if ids is None else np.frombuffer(ids, "<u4").tolist()


def reference_bpe_segment(processor, text, key, dropout):
    """Yield BPE token IDs, applying the text's highest-scoring non-dropped merge until none remain."""
    text = text.replace(" ", "▁")
    boundaries = list(range(len(text) + 1))
    while True:
        merges = []
        for left, right, end in zip(boundaries, boundaries[1:], boundaries[2:]):
            piece = processor.piece_to_id(text[left:end])
            random_value = (
                splitmix64(key + (left << 32) ^ (right - left) << 16 ^ (end - left))
                / 2**64
            )
            if piece > processor.piece_to_id("<0xFF>") and random_value >= dropout:
                merges.append((-processor.get_score(piece), right))
        if not merges:
            break
        boundaries.remove(min(merges)[1])
    for piece in (text[start:end] for start, end in zip(boundaries, boundaries[1:])):
        in_vocab = processor.piece_to_id(piece) != processor.unk_id()
        tokens = [piece] if in_vocab else [f"<0x{byte:02X}>" for byte in piece.encode()]
        yield from processor.piece_to_id(tokens)


@pytest.mark.parametrize("long_word", [1, 64, 1000])
@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_hash_based_merge_dropout_matches_reference(
    processor, monkeypatch, long_word, dropout
):
    monkeypatch.setattr(subwords, "_LONG_WORD", long_word)
    keys = np.arange(len(TEXTS), dtype=np.uint64)
    ids = subwords._Segmentation(
        subwords._MergeTables(processor), TEXTS, keys, dropout
    ).run()
    expected = [
        list(reference_bpe_segment(processor, text, key, dropout))
        for key, text in enumerate(TEXTS)
    ]
    assert list(map(unpacked, ids.to_pylist())) == expected


def test_ids_match_sentencepiece_without_dropout(spark, model, processor):
    docs = documents(spark, [*enumerate(TEXTS), *EDGE_CASE_ROWS]).selectExpr(
        "*", "text AS original"
    )
    for _, text, ids in encode_documents(docs, model, dropout=0).collect():
        assert unpacked(ids) == (None if text is None else processor.encode(text))


def test_encode_decode_round_trips_edge_case_rows(spark, model, processor):
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS, (-9, "▁ a▁▁b ▁")]
    docs = with_conflicting_columns(documents(spark, rows))
    decoded = decode_documents(encode_documents(docs, model, dropout=0.3), model)
    assert sorted(decoded.columns) == sorted(docs.columns)
    results = decoded.select("doc_id", "text", "key", "ids").collect()
    assert Counter(row[:3] for row in results) == Counter((*row, "key") for row in rows)
    assert all(
        processor.decode(unpacked(row.ids)) == row.text for row in results if row.ids
    )


def test_batches_without_any_text_are_passed_through(spark, model):
    rows = [(1, None), (2, "")]
    decoded = decode_documents(
        encode_documents(documents(spark, rows, 8), model), model
    )
    assert sorted(decoded.collect()) == [(1, None, None), (2, b"", "")]


def test_segmentations_vary_with_seed_and_id_but_not_with_partitioning(
    spark, model, processor
):
    text = generate_text(200, 5)

    def encode(seed, num_partitions):
        docs = documents(spark, [(n, text) for n in range(20)], num_partitions)
        return dict(encode_documents(docs, model, 0.1, seed).collect())

    baseline = encode(7, 1)
    assert baseline == encode(7, 5)
    assert len({*baseline.values(), *encode(8, 1).values()}) == 40
    assert min(map(len, baseline.values())) > len(processor.encode(text))


def test_invalid_ids_decode_to_replacement_characters(spark, model, processor):
    word_id, lead_byte_id = processor.piece_to_id(["▁the", "<0xC3>"])
    packed = np.array(
        [1, word_id, 0, 2**32 - 1, 99999, lead_byte_id, 2], "<u4"
    ).tobytes()
    ids = spark.createDataFrame([(packed + b"\x07",)], "ids binary")
    assert decode_documents(ids, model).first().text == "the" + "�" * 4


def test_query_is_lossless_on_sample(spark, data_dir):
    result = queries.sentencepiece_dropout(spark, f"{data_dir}/sf0.01")
    assert counted(result, "lossless").keys() == {(True,)}
