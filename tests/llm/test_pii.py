"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from sigwatch.llm import pii, pii_examples, queries
from sigwatch.llm.pii_candidates import BASE_KINDS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    add_conflicting_columns,
)


def is_valid_card_number(digits: list[int]) -> bool:
    return (
        13 <= len(digits) <= 19
        and sum([*digits[::-2], *(sum(divmod(2 * d, 10)) for d in digits[-2::-2])]) % 10
        == 0
    )


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: is_valid_card_number([int(c) for c in value if c.isdigit()]),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
]


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(pii_examples.generate_examples(spark))


def test_base_spans_match_reference_regexes_on_edge_cases(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a_@.. -+(😀0",
        "b.c",
        "@d.e",
        "1.",
        "255.",
        "256",
        "0007.",
        "+49",
        "555 123",
        "4111 1111 1111 1111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(600)),
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)),
        "spans",
        "base_spans",
        "proposal",
    )
    rows = pii.scan(docs_df, model).collect()
    assert len(rows) == len(texts) and {
        span.kind for row in rows for span in row.base_spans
    } == set(BASE_KINDS)
    assert all(
        row.base_spans == reference_spans(row.text)
        and set(row.base_spans) <= set(row.spans)
        for row in rows
    )
    assert pii.scan(docs_df.limit(0), model).collect() == []


def test_scan_does_not_hang_or_overflow_on_long_repetitive_text(spark, model):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 150_000 + "z",
        "1 " * 50_000,
        "é a@b.org " * 10_000,
    ]
    span_counts_df = pii.scan(make_documents(spark, texts), model).selectExpr(
        "doc_id", "size(base_spans)", "size(spans)"
    )
    assert [row[1] for row in sorted(span_counts_df.collect())] == [0, 0, 1, 0, 10_000]


def test_recall_and_false_positive_rate_on_held_out_examples(spark, model):
    rows = pii.scan(
        pii_examples.generate_examples(spark, 2000, seed=1).withColumnRenamed(
            "spans", "truth"
        ),
        model,
    ).collect()
    positives = [row for row in rows if row.truth]
    negatives = [row for row in rows if not (row.truth or row.base_spans)]
    assert sum(row.truth[0] in row.spans for row in positives) >= 0.97 * len(positives)
    assert sum(bool(row.spans) for row in negatives) <= 0.03 * len(negatives)


def test_redacts_based_on_format_and_context(spark, model):
    expected = {
        "Please call 2025550143 after six.": "Please call [PII] after six.",
        "The desk is (202) 555-0143, I think.": "The desk is [PII], I think.",
        "😀 jo.doe [at] example [dot] org!": "😀 [PII]!",
        "My SSN is 987-65-4321.": "My SSN is [PII].",
        "Blocked 2001:db8::8a2e:370:7334 today": "Blocked [PII] today",
        "+1 (202) 555-0143 or jo@example.org": "[PII] or [PII]",
        "row: +1 (202) 555-0143 4111111111111111 192.0.2.7 end": "row: [PII] [PII] [PII] end",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped.",
        "Open 2021-03-04 at 12:30:45.",
        "More at example.com today",
    ]
    expected |= {
        text: text
        for text in [*non_pii_texts, "It holds 12 500 000 people.", *EDGE_CASE_TEXTS]
    }
    docs_df = add_conflicting_columns(
        make_documents(spark, list(expected), original=list(expected)),
        "_found",
        "spans",
    )
    redacted_df = pii.redact(docs_df, model)
    assert (
        dict(redacted_df.select("original", "text").collect()) == expected
        and redacted_df.columns == docs_df.columns
    )
    assert not re.search(
        "Python|Arrow|Pandas", redacted_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_calibrated_threshold_increases_with_target_probability(spark):
    positives_by_margin = {-1.0: 0, 0.0: 3, 1.0: 7, 2.0: 10}
    rows = [
        ("ip", margin, float(n < n_positives))
        for margin, n_positives in positives_by_margin.items()
        for n in range(10)
    ]
    scored_df = spark.createDataFrame(rows, "kind string, margin double, label double")
    assert [
        pii.calibrate_thresholds(scored_df, probability)["ip"]
        for probability in (0.2, 0.5, 0.9)
    ] == [-0.5, 0.5, 1.5]


def test_untrained_model_returns_only_base_spans(spark):
    untrained_model = pii.train(pii_examples.generate_examples(spark, 0))
    row = pii.scan(
        make_documents(spark, ["call (202) 555-0143 or a@b.org"]), untrained_model
    ).first()
    assert row.spans == row.base_spans == [("email", 23, 30)]


def test_pii_query_returns_base_span_counts_and_digests(spark, sample_dir):
    texts = read_column_by_key(sample_dir, "documents", "text")
    rows = queries.document_pii(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert list(row[1:6]) == [
            *counts,
            sha256(",".join(base_spans).encode()).hexdigest(),
        ]
        assert set(base_spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            base_spans
        )
