from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    counted,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import language, queries
from tillhouse.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ak ol im ner sut ba ró en iv hcs uq od ap".split(),
    "cc": "да но ми ре ст ов ка ли".split(),
}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    # The classes are imbalanced: one language has far less training text than the others.
    doc_counts = {"aa": 200, "bb": 8, "cc": 50}
    rows = [
        (lang, generate_text(60, n, LANGUAGES[lang]))
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    invalid_rows = [
        (None, "unlabelled words"),
        ("dd", None),
        ("dd", ""),
        ("dd", "12 + 3"),
    ]
    return train_language_model(
        with_conflicting_columns(
            create_labelled_df(spark, [*rows, *rows[:5], *invalid_rows])
        )
    )


def reference_phrase_count(text, training_text):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in training_text:
            end += 1
        count, start = count + 1, end
    return count


@given(
    st.text("abé\n", min_size=1, max_size=60), st.lists(st.text("abcé\n", max_size=60))
)
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_automaton_finds_longest_matches(training_text, texts):
    texts = ["a", *texts]
    transitions = language._build_suffix_automaton(training_text.encode()).tobytes()
    (counts,) = language._count_phrases(pa.array(texts), [transitions])
    assert counts.tolist() == [
        sum(
            reference_phrase_count(line, training_text.encode())
            for line in text.encode().split(b"\n")
        )
        for text in texts
    ]


def test_identifies_unseen_texts_ignoring_case_punctuation_and_digits(spark, model):
    texts = [
        (lang, generate_text(12, 1000 + n, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(30)
    ]
    texts += [(lang, text.upper().replace(" ", "!! 42 ")) for lang, text in texts]
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(texts)])
    rows = sorted(identify_languages(docs, model).collect())
    assert [row.lang_pred for row in rows] == [lang for lang, _ in texts]
    assert all(0.65 < row.score <= 1 for row in rows)
    assert model.automata["lang"].to_pylist() == list(LANGUAGES)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(5_000, 1)} {generate_text(20_000, 2, LANGUAGES['bb'])}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_classifies_and_filters_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (-8, "12 + 3 🙂"), (-9, "漢字")])
    )
    rows = identify_languages(docs, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [*(row[0] for row in EDGE_CASE_ROWS), -8, -9]
    )
    assert {row.doc_id for row in rows if row[1:] == ("und", 0)} == {
        -1,
        -2,
        -3,
        -8,
        None,
    }

    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    counts = counted(filtered_df, "doc_id", "score")
    assert (
        counts[-6, "score"],
        counts[None, "score"],
        counts[2**63 - 1, "score"],
    ) == (3, 1, 1)
    assert not {-1, -2, -3, -8, -9} & {doc_id for doc_id, _ in counts}
    assert filter_by_language(docs, model, ["cc"]).isEmpty()


def test_unknown_script_gets_prediction_with_zero_confidence(spark, model):
    row = identify_languages(documents(spark, [(1, "漢字" * 500)]), model).first()
    assert row.lang_pred in LANGUAGES and row.score == 0


def test_filter_does_not_penalize_short_texts(spark):
    model = train_language_model(create_labelled_df(spark, [("x", "a word or two")]))
    docs = documents(spark, [(1, "a"), (2, "two"), (3, "ora"), (4, "漢")])
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        1,
        2,
        3,
    ]


def test_breaks_ties_by_language_name(spark):
    tied_model = train_language_model(
        create_labelled_df(spark, [("y", "same words"), ("x", "same words")])
    )
    assert identify_languages(documents(spark, [(1, "words")]), tied_model).first() == (
        1,
        "x",
        0.5,
    )


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = train_language_model(create_labelled_df(spark, [(None, "words")]))
    assert identify_languages(
        documents(spark, [(1, "words")]), empty_model
    ).first() == (1, "und", 0)


def test_training_enforces_sample_size_and_language_limits(spark):
    training_df = create_labelled_df(
        spark, [(f"l{n % 3}", generate_text(300, n)) for n in range(30)]
    )
    assert (
        train_language_model(training_df, sample_bytes=500).automata["size"].to_pylist()
        == [500] * 3
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(training_df, max_languages=2)


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = queries.read_documents(spark, f"{data_dir}/sf0.01")
    masked_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leaked', lang)")
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out_df = (
        queries.language_id(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    confusion_matrix = counted(held_out_df, "lang", "lang_pred")
    assert "leaked" not in {predicted for _, predicted in confusion_matrix}
    num_correct = sum(
        count
        for (label, predicted), count in confusion_matrix.items()
        if label == predicted
    )
    assert num_correct >= 0.97 * confusion_matrix.total() > 100
