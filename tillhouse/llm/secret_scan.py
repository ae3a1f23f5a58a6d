"""Finding and masking credentials, by their known shapes and by their entropy.

Everything is a column expression of SQL functions, so a scan shuffles nothing and runs no Python.
Positions count code points from 0, and ends are exclusive.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.llm.columns import let, running
from tillhouse.llm.documents import (
    document_id,
    pack_other_columns,
    document_text,
    restore_document_columns,
)

REDACTION_MASK = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Entropy is summed in integers of this many parts, so that no error builds up along a string.
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class SecretPattern:
    """A credential's pattern. A match counts, whole, if its ``group`` has ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """ASCII ``characters``, of which ``window`` in a row look random from ``min_bits`` each on."""

    kind: str
    characters: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not 1 < self.window < 256:
            raise ValueError("a window must hold between 2 and 255 characters")


# Assignments to telling names, cloud access key ids and long hexadecimal tokens.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/=_-", window=24, min_bits=4.0),
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.0),
)

_WORD_OR_NUMBER = "(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++|[0-9]++)?+"

# Harmless strings that can look random: words, numbers and the names and paths made of them;
# UUIDs; content digests of web pages; and what declares itself a sample or spells an alphabet.
ALLOWLIST_PATTERNS = (
    f"^(?:{_WORD_OR_NUMBER}[+/=_-])*+{_WORD_OR_NUMBER}$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "^sha(?:256|384|512)-",
    "(?i)example|placeholder|abcdefghij|0123456789",
)


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """``doc_id`` and the :func:`secret_spans` of its text as ``spans``, for every row.

    A null or empty text has none. Repeated rows and null ids are answered like any other, and other
    columns are ignored.
    """
    spans = secret_spans(document_text(), shapes, classes, allowed)
    return docs.select(document_id(), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = REDACTION_MASK,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """All rows and columns, with ``mask`` for every secret; those that overlap or touch share one.

    Texts without a secret, null ones included, stay as they are.
    """
    spans = secret_spans(document_text(), shapes, classes, allowed).alias("spans")
    changed = F.size("spans") > 0
    text = F.when(changed, _mask_spans(F.col("text"), F.col("spans"), mask)).otherwise(
        F.col("text")
    )
    scanned = docs.select(pack_other_columns(docs, "text"), document_text(), spans)
    return restore_document_columns(
        docs, scanned.withColumns({"text": text, "changed": changed})
    )


def secret_spans(
    text: Column,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """``kind``, ``start`` and ``end`` of all findings, by start and then by kind as given.

    A shape is matched leftmost first, without overlaps of its own kind. A class takes every longest
    run of its characters as a candidate, unless an ``allowed`` pattern is found in that run, and
    reports the stretches covered by windows of high Shannon entropy. Shapes are never suppressed.
    """
    text = F.coalesce(text, F.lit(""))
    found = [(shape.kind, _find_pattern_spans(text, shape)) for shape in shapes]
    found += [
        (chars.kind, _find_high_entropy_spans(text, chars, allowed))
        for chars in classes
    ]

    def labelled(order: int, kind: str, spans: Column) -> Column:
        tags = F.lit(order).alias("order"), F.lit(kind).alias("kind")
        return F.transform(
            spans, lambda s: F.struct(s.start.alias("start"), *tags, _end(s))
        )

    every = F.sort_array(
        F.concat(*(labelled(order, *kind) for order, kind in enumerate(found)))
    )
    return F.transform(
        every, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), _end(s))
    )


def _end(span: Column) -> Column:
    return span.end.alias("end")


def _span(start: Column, end: Column, *more: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), *more)


def _find_matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``value`` of all matches, from their lengths and those of the gaps."""

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(running(strides, lambda a, b: a + b), 2, F.size(values))
        located = F.zip_with(
            values,
            ends,
            lambda value, end: _span(end - F.length(value), end, value.alias("value")),
        )
        return F.when(F.size(values) > 0, located).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def _find_pattern_spans(text: Column, shape: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        telling = F.regexp_extract(match.value, shape.pattern, shape.group)
        return F.length(telling if shape.group else match.value) >= shape.min_length

    return F.filter(_find_matches(text, shape.pattern), is_long_enough)


def _find_high_entropy_spans(
    text: Column, chars: CharacterClass, allowed: Sequence[str]
) -> Column:
    candidates = _find_matches(
        text, f"(?<![{chars.characters}])[{chars.characters}]{{{chars.window},}}"
    )
    if allowed:
        harmless = "|".join(f"(?:{pattern})" for pattern in allowed)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate.value.rlike(harmless)
        )

    def stretches(candidate: Column) -> Column:
        codes = F.transform(F.split(candidate.value, ""), lambda char: F.ascii(char))
        return let(
            codes, lambda bound: _scan_entropy_windows(bound, candidate.start, chars)
        )

    return F.flatten(F.transform(candidates, stretches))


def _scan_entropy_windows(
    codes: Column, origin: Column, chars: CharacterClass
) -> Column:
    """The spans covered by high-entropy windows over character ``codes`` that begin at ``origin``.

    A window of ``w`` characters has the entropy ``log2(w) - weight / w``, where the weight adds
    ``count * log2(count)`` over its distinct characters. A step changes two counts, which are kept
    as the characters of a string, and corrects the weight by their two terms.
    """
    window = chars.window
    terms = [
        round(count * log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    term = typed_literal(terms, "array<long>")
    max_weight = (
        round(window * (log2(window) - chars.min_bits) * _FIXED_POINT_SCALE) + window
    )

    def state_of(counts: Column, weight: Column, spans: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), spans.alias("spans")
        )

    def recount(state: Column, code: Column, change: int) -> Column:
        count = F.ascii(F.substr(state.counts, code + 1, F.lit(1)))
        counts = F.overlay(state.counts, F.char(count + change), code + 1)
        return state_of(
            counts, state.weight + term[count + change] - term[count], state.spans
        )

    def report(state: Column, end: Column) -> Column:
        last = F.try_element_at(state.spans, F.lit(-1))
        earlier = F.slice(state.spans, 1, F.size(state.spans) - 1)
        extended = F.concat(earlier, F.array(_span(last.start, end)))
        opened = F.concat(state.spans, F.array(_span(end - window, end)))
        spans = F.when(last.end >= end - window, extended).otherwise(opened)
        is_high = (end - origin >= window) & (state.weight <= max_weight)
        return F.when(is_high, state_of(state.counts, state.weight, spans)).otherwise(
            state
        )

    def step(state: Column, at: Column) -> Column:
        shrunk = F.when(at >= window, recount(state, codes[at - window], -1)).otherwise(
            state
        )
        moved = let(shrunk, lambda bound: recount(bound, codes[at], 1))
        return let(moved, lambda bound: report(bound, origin + at + 1))

    empty = state_of(
        F.repeat(F.char(F.lit(0)), 128),
        F.lit(0).cast("long"),
        typed_literal([], _SPANS_TYPE),
    )
    places = F.sequence(F.lit(0), F.size(codes) - 1)
    return F.aggregate(places, empty, step, lambda state: state.spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` in place of every run of ``spans``, which are ordered by start.

    The text is split into characters first, as each ``substring`` would walk it from its start.
    """

    def splice(letters: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            picked = F.transform(F.sequence(start, end - 1), lambda at: letters[at])
            return F.when(start < end, F.array_join(picked, "")).otherwise("")

        def up_to_mask(span: Column, at: Column) -> Column:
            opens_run = (at == 0) | (span.start > reach[at])
            return F.when(
                opens_run, F.concat(between(reach[at], span.start), F.lit(mask))
            )

        tail = between(F.element_at(reach, -1), F.size(letters))
        return F.concat(F.array_join(F.transform(spans, up_to_mask), ""), tail)

    reaches = running(spans.end, F.greatest)
    return let(
        F.split(text, ""), lambda letters: let(reaches, lambda r: splice(letters, r))
    )
