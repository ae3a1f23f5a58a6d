from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.queries import BYTE_LEVEL_TOKENIZER
from tillhouse.llm.tokens import resolve_tokenizer_path
from tillhouse.scratch import materialize


def create_documents_table(spark, rows):
    metadata_columns = {
        "lang": F.when(F.col("doc_id") != 3, "xx"),
        "n_chars": F.length("text"),
    }
    return with_conflicting_columns(documents(spark, rows)).withColumns(
        metadata_columns
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = generate_text(8, 0)
    bodies = [generate_text(700, seed) for seed in range(1, 6)]
    rows = [
        (1, f"{bodies[0]}\n{footer}"),
        (2, f"{footer}\n{bodies[1]}"),
        (3, f"{bodies[2]}\n{footer}"),
        (4, bodies[3]),
        (5, bodies[3].replace(" ", "  ").replace("k", "K")),
        # Fake password used only for this test.
        (6, f"{bodies[4]} password = correct-horse end"),
        (7, "404 ..."),
        (8, None),
    ]
    create_documents_table(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {
        1: bodies[0],
        2: bodies[1],
        3: f"{bodies[2]}\n{footer}",
        4: bodies[3],
        6: f"{bodies[4]} [REDACTED] end",
    }


def test_every_stage_handles_edge_cases_and_empty_input(spark):
    docs = materialize(create_documents_table(spark, EDGE_CASE_ROWS))
    input_ids = Counter((doc_id,) for doc_id, _ in EDGE_CASE_ROWS)
    results = {name: stage(spark, docs, "") for name, stage in corpus_pipeline.STAGES}
    assert (
        counted(results.pop("best_fit_packing").filter("piece = 0"), "doc_id")
        == input_ids
    )
    assert all(result.dtypes == docs.dtypes for result in results.values())

    ids_by_stage = {name: counted(result, "doc_id") for name, result in results.items()}
    assert ids_by_stage["line_dedup"] == ids_by_stage["secret_scan"] == input_ids
    assert input_ids - ids_by_stage["language_id"] == Counter(
        [(-1,), (-2,), (-3,), (None,)]
    )
    assert input_ids - ids_by_stage["simhash_near_dedup"] == Counter(
        [(-1,), (-2,), (-6,), (None,)]
    )
    assert all(
        stage(spark, docs.limit(0), "").isEmpty() for _, stage in corpus_pipeline.STAGES
    )
