"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import CHARACTER_CLASSES, redact_secrets, scan_secrets

HIGH_ENTROPY_KEY = "q7Zp2XvK9mB4nR8tLw3YcF6hJd1G"
KINDS = ["assign", "access", "hex", "entropy_base64", "entropy_hex"]
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_pattern_spans(text):
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, *match.span()) for kind, match in matches]


def reference_entropy_spans(text):
    """Yield high-entropy spans, recomputing the entropy of each window from scratch."""
    for char_class in CHARACTER_CLASSES:
        mask = [" "] * len(text)
        for match in re.finditer(
            f"(?=([{char_class.characters}]{{{char_class.window}}}))", text
        ):
            probabilities = [
                count / char_class.window for count in Counter(match[1]).values()
            ]
            if -sum(p * log2(p) for p in probabilities) >= char_class.min_bits - 1e-9:
                mask[match.start(1) : match.end(1)] = "x" * char_class.window
        yield from (
            (char_class.kind, *run.span()) for run in re.finditer("x+", "".join(mask))
        )


def sort_spans(spans):
    return tuple(sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))))


def generate_fuzz_text(seed, num_fragments):
    rng = random.Random(seed)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    generators = [
        lambda: rng.choice(
            ["token", "PassWord", "api_key", "apikey", "ſecret", "secret"]
        ),
        lambda: rng.choice(["token:", "passwd = '", 'secret": "', "ApiKey=", "AKIA"]),
        lambda: rng.choice("🙂 \n"),
        lambda: random_string("0123456789abcdef", 50),
        lambda: random_string(string.ascii_uppercase + string.digits, 16),
        lambda: random_string(string.ascii_letters + string.digits + "+/", 60),
        lambda: random_string("ab", 40),
    ]
    return "".join(rng.choice(generators)() for _ in range(num_fragments))


ROWS = [
    *((n, generate_fuzz_text(n, n % 25)) for n in range(300)),
    (300, generate_fuzz_text(300, 6_000)),
    *EDGE_CASE_ROWS,
]


def collect_spans(spark, *texts):
    rows = sorted(scan_secrets(documents(spark, list(enumerate(texts)))).collect())
    return [list(map(tuple, row.spans)) for row in rows]


def test_spans_match_brute_force(spark):
    rows = scan_secrets(
        with_conflicting_columns(documents(spark, ROWS)), allowed=()
    ).collect()
    actual = Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in rows)
    texts = [(doc_id, text or "") for doc_id, text in ROWS]
    assert actual == Counter(
        (n, sort_spans([*reference_pattern_spans(t), *reference_entropy_spans(t)]))
        for n, t in texts
    )
    assert {span.kind for row in rows for span in row.spans} == set(KINDS)


def test_rejected_assignment_match_still_consumes_input(spark):
    assert collect_spans(
        spark, "token:secret: hunter2hunter2", "🙂 Secret: hunter2hunter2"
    ) == [
        [],
        [("assign", 2, 24)],
    ]


def test_allowlist_suppresses_entropy_matches_but_not_pattern_matches(spark):
    benign_texts = [
        "see org/articles/2031/the-quick-brown-fox-jumps_OVER/lazyDogsWithVigour",
        "id 3f2b8c1e-9a47-4d05-b6e2-7c81f0a5d934",
        f"integrity sha256-{HIGH_ENTROPY_KEY}",
        f"{HIGH_ENTROPY_KEY}EXAMPLE",
        "zwölfboxkämpferjagenviktorquerueberdensylterdeich",
        generate_text(500, 1),
    ]
    actual = collect_spans(
        spark, f"use {HIGH_ENTROPY_KEY}.", "AKIA0000000EXAMPLE", *benign_texts
    )
    assert actual == [
        [("entropy_base64", 4, 32)],
        [("access", 0, 18)],
        *[[]] * len(benign_texts),
    ]


def test_redaction_masks_exactly_the_detected_spans(spark):
    def reference_redact(text):
        chars = list(text)
        for _, start, end in [
            *reference_pattern_spans(text),
            *reference_entropy_spans(text),
        ]:
            chars[start:end] = "\x01" * (end - start)
        return re.sub("\x01+", "<?>", "".join(chars))

    docs = with_conflicting_columns(documents(spark, ROWS)).withColumn(
        "n_chars", F.length("text")
    )
    redacted = redact_secrets(docs, "<?>", allowed=())
    assert redacted.dtypes == docs.dtypes
    texts = [(doc_id, text and reference_redact(text)) for doc_id, text in ROWS]
    expected = [
        (n, text, None if text is None else len(text), "spans") for n, text in texts
    ]
    assert counted(redacted, "doc_id", "text", "n_chars", "spans") == Counter(expected)


def test_query_matches_reference_on_sample_without_python_udfs_or_shuffle(
    spark, data_dir
):
    result = queries.secret_scan(spark, f"{data_dir}/sf0.01")
    plan = get_executed_plan(result)
    assert not [
        node for node in ("Python", "Arrow", "Pandas", "Exchange") if node in plan
    ]

    docs = queries.read_documents(spark, f"{data_dir}/sf0.01")
    texts = dict(docs.select("doc_id", "text").collect())
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = sort_spans(reference_pattern_spans(texts[row.doc_id] or ""))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS[:3]
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
