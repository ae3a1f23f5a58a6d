import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.line_dedup import (
    MAX_RESIDENT_BYTES,
    dedup_lines,
    index_lines,
    remove_duplicate_lines,
)
from tillhouse.llm.perfect_hash import PerfectHash

BOILERPLATE_LINE = "Read our notice before you go on"


def page(seed):
    rng = random.Random(seed)
    shared_lines = [
        BOILERPLATE_LINE,
        f" \t{BOILERPLATE_LINE.upper()}\x0b\r",
        f"\xa0{BOILERPLATE_LINE}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    lines = [
        *rng.choices(shared_lines, k=2),
        *(generate_text(6, rng.randrange(700)) for _ in range(4)),
    ]
    return "\n".join(rng.choices(lines, k=rng.randint(1, 8)))


ROWS = [
    *((n, page(n)) for n in range(400)),
    (7, page(7)),
    (8, page(900)),
    (None, page(9)),
    *EDGE_CASE_ROWS,
]


def reference_line_dedup(rows, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    ranked_rows = [
        (float("-inf") if doc_id is None else doc_id, doc_id, text)
        for doc_id, text in rows
    ]
    for rank, _, text in ranked_rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(rank)
    shared_lines = [
        line for line, ids in ids_by_line.items() if len(ids) >= min_documents
    ]
    max_id_by_line = {
        line: max(ids_by_line[line]) for line in shared_lines if len(line) >= 20
    }
    for rank, doc_id, text in ranked_rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if max_id_by_line.get(normalize(line), rank) == rank
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("count", [1, 2, 63, 64, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    # The hash must handle keys that differ in only one of their two 64-bit halves.
    keys = np.column_stack([np.arange(count) // 2, np.arange(count) % 2]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes <= 32 + count / 2
    assert perfect_hash.slots(keys + count).max() < count


@pytest.mark.parametrize("resident_bytes", [MAX_RESIDENT_BYTES, 0])
@pytest.mark.parametrize("min_documents", [2, 3])
def test_index_lookup_matches_brute_force(
    spark, resident_bytes, min_documents, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.line_dedup._PROBES_PER_TASK", 100)
    docs = with_conflicting_columns(documents(spark, ROWS))
    index = index_lines(docs, lines_per_shard=64)
    assert index.shards > 5
    deduped_df = dedup_lines(docs, index, min_documents, resident_bytes)
    assert ("Join" in get_executed_plan(deduped_df)) == (resident_bytes == 0)
    assert counted(deduped_df) == Counter(reference_line_dedup(ROWS, min_documents))


def test_supports_index_on_filesystem_only_spark_can_read(spark, tmp_path):
    docs = documents(spark, ROWS)
    index = index_lines(docs)
    index.table.write.parquet(str(tmp_path / "index"))
    viewfs_reader = spark.read.option(
        "fs.viewfs.mounttable.lines.link./shared", tmp_path.as_uri()
    )
    remote_index = replace(
        index, table=viewfs_reader.parquet("viewfs://lines/shared/index")
    )
    assert counted(dedup_lines(docs, remote_index)) == Counter(
        reference_line_dedup(ROWS)
    )


def test_largest_id_keeps_all_occurrences_and_duplicate_ids_count_once(spark):
    repeated_text = f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"
    rare_line = "Only two documents have this line"
    rows = [
        (1, repeated_text),
        (2, f"{BOILERPLATE_LINE}\nend"),
        (3, repeated_text),
        (4, rare_line),
        (4, rare_line),
        (5, rare_line),
    ]
    actual = sorted(
        dedup_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert actual == [(1, ""), (2, "end"), *rows[2:]]


@pytest.mark.parametrize("resident_bytes", [MAX_RESIDENT_BYTES, 0])
def test_fingerprints_prevent_false_positives_for_unindexed_lines(
    spark, resident_bytes
):
    index = index_lines(documents(spark, [(n, BOILERPLATE_LINE) for n in range(3)]))
    unseen_text = "\n".join(generate_text(8, seed) for seed in range(2_000))
    docs = documents(spark, [(9, f"{unseen_text}\n{BOILERPLATE_LINE}")])
    assert dedup_lines(docs, index, resident_bytes=resident_bytes).first() == (
        9,
        unseen_text,
        2_001,
        1,
    )


def test_remove_duplicate_lines_preserves_input_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS)).withColumn(
        "n_chars", F.length("text")
    )
    deduped_df = remove_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = Counter(
        (doc_id, text, "n_lines") for doc_id, text, _, _ in reference_line_dedup(ROWS)
    )
    valid_length_df = deduped_df.filter("n_chars <=> length(text)")
    assert counted(valid_length_df, "doc_id", "text", "n_lines") == expected
