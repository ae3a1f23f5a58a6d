"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training text, using a
suffix automaton of that text with one transition per byte. More similar languages produce longer
phrases. The phrase count times the log of the training text's length estimates the cross entropy,
and is comparable across languages with different amounts of training text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, zip_longest
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.llm.arrays import owners, concat_ranges
from tillhouse.llm.batches import (
    Batches,
    flatten_bytes,
    value_lengths,
    map_text_batches,
    split_batches,
)
from tillhouse.llm.documents import document_id, pack_other_columns, document_text
from tillhouse.llm.sampling import is_sample_candidate
from tillhouse.operators.ranking import get_top_k_per_group

UNDETERMINED = "und"
MIN_SCORE = 0.65

_LETTER_PATTERN = r"\p{L}"
_MAX_SEGMENT_BYTES = 1024
_ODDS_PER_PHRASE = 8.0
_BREAK, _SPACE = b"\n "
_BYTES = np.arange(256, dtype=np.uint8)
_IS_INFORMATIVE_BYTE = (
    (_BYTES >= 0x80) | (_BYTES >= ord("a")) & (_BYTES <= ord("z")) | (_BYTES == _BREAK)
)
_NORMALIZED_BYTES = np.where(_IS_INFORMATIVE_BYTE, _BYTES, _SPACE)


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automata, one row per language, sorted by ``lang``. ``size`` is the training text's
    length and ``edges`` holds the transitions as 32-bit (state, byte, next state) triples.
    """

    automata: pa.Table


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 512,
    sample_bytes: int = 1 << 16,
    max_languages: int = 256,
) -> LanguageModel:
    """Build a suffix automaton for each ``lang`` from labelled rows whose text contains a letter.

    For each language, the ``sample_rows`` distinct texts with the smallest hashes are sampled, and
    distinct lines are taken from them round-robin, up to ``sample_bytes``. An automaton has fewer
    than three edges per byte, which bounds the model size. Raises ``ValueError`` if there are more
    than ``max_languages`` languages.
    """

    def train_language(group: pa.Table) -> pa.Table:
        text = _build_training_text(
            group.sort_by("n")["text"].combine_chunks(), sample_bytes
        )
        edges = _build_suffix_automaton(text).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "size": [len(text)], "edges": [edges]}
        )

    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & document_text().rlike(_LETTER_PATTERN)
    )
    hashed = valid_docs.select(
        F.col("lang").cast("string"), document_text(), F.xxhash64("text").alias("draw")
    )
    text_counts = dict(
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    population_size = typed_literal(text_counts, "map<string, long>")[F.col("lang")]
    candidates = hashed.filter(
        is_sample_candidate(F.col("draw"), population_size, sample_rows)
    ).distinct()
    sample = get_top_k_per_group(candidates, ["lang"], ["draw"], sample_rows, "n")
    by_language = sample.select("lang", "n", _valid_text()).groupBy("lang")
    automata = by_language.applyInArrow(
        train_language, "lang string, size long, edges binary"
    )
    return LanguageModel(automata.toArrow().sort_by("lang"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    The score is the best language's normalized likelihood, where each extra phrase makes a language
    eight times less likely. It is near 1 for a clear match and at most 0.5 for a tie, which is
    broken by language name. It falls to 0 as the mean phrase length drops from two bytes to one, as
    it does for an unknown script.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is empty. Duplicate rows and null ids are scored like any other row. Other columns are ignored.
    """
    passthrough = F.struct(document_id()).alias("rest")
    return _predict(docs, model, passthrough).select(
        "rest.doc_id", "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows identified as one of ``languages`` with at least ``min_score``, unchanged.

    By default, all languages in the model are allowed. Undetermined texts are always dropped.
    """
    predictions = _predict(docs, model, pack_other_columns(docs))
    allowed_languages = (
        model.automata["lang"].to_pylist() if languages is None else languages
    )
    is_allowed = F.col("lang_pred").isin(
        [name for name in allowed_languages if name != UNDETERMINED]
    )
    return predictions.filter(is_allowed & (F.col("score") >= min_score)).select(
        "rest.*"
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(document_text()).alias("text")


def _predict(docs: DataFrame, model: LanguageModel, passthrough: Column) -> DataFrame:
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        model.automata.to_pydict()
    )

    def predict_batches(batches: Batches) -> Batches:
        automata = broadcast_automata.value
        labels = pa.array([*automata["lang"], UNDETERMINED])
        phrase_bits = np.log2(np.array(automata["size"]) + 1)[:, None]
        for batch in split_batches(batches):
            label_ids = np.full(len(batch), len(phrase_bits))
            scores = np.zeros(len(batch))
            has_letter = pc.match_substring_regex(
                batch["text"], _LETTER_PATTERN
            ).fill_null(False)
            rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
            if len(rows) and len(phrase_bits):
                scorable_texts = batch["text"].take(rows)
                phrase_counts = np.array(
                    list(_count_phrases(scorable_texts, automata["edges"]))
                )
                costs = phrase_counts * phrase_bits / phrase_bits.mean()
                fit = _goodness_of_fit(
                    value_lengths(scorable_texts), phrase_counts.min(axis=0)
                )
                label_ids[rows] = costs.argmin(axis=0)
                scores[rows] = fit / (
                    _ODDS_PER_PHRASE ** (costs.min(axis=0) - costs)
                ).sum(axis=0)
            yield pa.record_batch(
                {
                    "rest": batch["rest"],
                    "lang_pred": labels.take(label_ids),
                    "score": scores,
                }
            )

    texts = docs.select(passthrough, _valid_text())
    prediction_columns = ("string(null) AS lang_pred", "double(null) AS score")
    return map_text_batches(
        texts, predict_batches, texts.selectExpr("rest", *prediction_columns).schema
    )


def _goodness_of_fit(lengths: np.ndarray, phrase_counts: np.ndarray) -> np.ndarray:
    """Return 1 for a mean phrase length of two bytes or more, falling to 0 at one byte.

    The last phrase is excluded because it is truncated by the end of the text, not by a mismatch.
    """
    mean_length = (lengths - 1) / np.maximum(phrase_counts - 1, 1)
    return np.where(phrase_counts > 1, np.clip(mean_length - 1, 0, 1), 1.0)


def _segment_texts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes of ``texts`` and the row, start and length of each segment.

    Normalization lowercases the text and collapses each run of ASCII symbols and digits into one
    space. A segment is a line, or a chunk of a very long line. Phrases never span segments.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(_NORMALIZED_BYTES[data], offsets[1:], _BREAK)
    text_ends = offsets[1:] + np.arange(len(texts))
    line_rows = np.searchsorted(text_ends, np.flatnonzero(data == _BREAK))
    data = data[(data != _SPACE) | (np.roll(data, 1) > _SPACE)]
    line_ends = np.flatnonzero(data == _BREAK)
    line_lengths = np.diff(line_ends, prepend=-1) - 1
    segment_counts = -(-line_lengths // _MAX_SEGMENT_BYTES)
    line_ids = owners(segment_counts)
    starts = (line_ends - line_lengths)[line_ids] + concat_ranges(
        0, segment_counts
    ) * _MAX_SEGMENT_BYTES
    return (
        data,
        line_rows[line_ids],
        starts,
        np.minimum(line_ends[line_ids] - starts, _MAX_SEGMENT_BYTES),
    )


def _build_training_text(texts: pa.Array, max_bytes: int) -> bytes:
    """Join up to ``max_bytes`` of distinct segments, round-robin across texts, in hash order."""
    data, rows, starts, lengths = _segment_texts(texts)
    segments_by_text = [[] for _ in texts]
    for row, start, length in zip(rows.tolist(), starts.tolist(), lengths.tolist()):
        segments_by_text[row].append(data[start : start + length].tobytes())
    rounds = zip_longest(
        *(sorted(segments, key=crc32) for segments in segments_by_text)
    )
    return b"\n".join(dict.fromkeys(filter(None, chain.from_iterable(rounds))))[
        :max_bytes
    ]


def _build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton. Paths from state 0 are exactly the substrings."""
    edges = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(transitions: dict, suffix_link: int, depth: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    for byte in text:
        suffix = last
        last = add_state({}, 0, depths[last] + 1)
        while suffix >= 0 and byte not in edges[suffix]:
            edges[suffix][byte] = last
            suffix = suffix_links[suffix]
        if suffix < 0:
            continue
        suffix_links[last] = target = edges[suffix][byte]
        if depths[target] > depths[suffix] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(edges[target]), suffix_links[target], depths[suffix] + 1
            )
            while suffix >= 0 and edges[suffix][byte] == target:
                edges[suffix][byte] = suffix_links[target]
                suffix = suffix_links[suffix]
    triples = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(triples, "<i4")


def _build_transition_table(edges: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Return an automaton's flattened transition table, its byte-to-column map and its width.

    Entries are row offsets. The first rows, one per column, represent a new phrase starting with
    that byte, and all missing transitions point to them. Column 0 is reserved for unseen bytes.
    """
    state, byte, target = np.frombuffer(edges, "<i4").reshape(-1, 3).T
    from_start = state == 0
    width = int(from_start.sum()) + 1
    byte_to_column = np.zeros(256, np.uint8)
    byte_to_column[byte[from_start]] = np.arange(1, width)
    table = np.tile(
        np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
    )
    table[width + state, byte_to_column[byte]] = (width + target) * width
    table[1:width] = table[width + target[from_start]]
    return table.ravel(), byte_to_column, width


def _count_phrases(texts: pa.Array, automata: list[bytes]) -> Iterator[np.ndarray]:
    """Yield the phrase count per text for each automaton. Parsing is vectorized across segments."""
    data, rows, starts, lengths = _segment_texts(texts)
    longest_first = np.argsort(-lengths)
    rows, starts, lengths = (
        rows[longest_first],
        starts[longest_first],
        lengths[longest_first],
    )
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
    bytes_by_offset = [
        data[starts[:count] + offset] for offset, count in enumerate(active_counts)
    ]
    for edges in automata:
        table, byte_to_column, width = _build_transition_table(edges)
        state, phrase_counts = np.zeros((2, len(rows)), np.int32)
        for input_bytes in bytes_by_offset:
            state = table.take(
                state[: len(input_bytes)] + byte_to_column.take(input_bytes)
            )
            phrase_counts[: len(input_bytes)] += state < width * width
        yield np.bincount(rows, phrase_counts, len(texts))
