"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from sigwatch.llm import queries, randomness, secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_text,
    add_conflicting_columns,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
KEY = "q7ZpL2vXn9RkT4bWc8YdHs3JfA6mGe1U"


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_tail_probabilities(spark):
    tails = [randomness.normal_tail(F.lit(z)) for z in (-1.0, 0.0, 2.0, 5.0)]
    actual = (
        spark.range(1)
        .select(*tails, randomness.chi_squared_tail(F.lit(30.578), F.lit(15)))
        .first()
    )
    assert actual == pytest.approx(
        [*(NormalDist().cdf(-z) for z in (-1, 0, 2, 5)), 0.01], rel=0.02
    )


def test_randomness_tests_detect_symbol_bias_and_sequential_patterns(spark):
    token = F.col("text")
    alphabet = F.lit(randomness.ALPHABETS["hex"])
    products = randomness.lag1_products(token, alphabet)
    uniformity = randomness.symbol_uniformity_p_value(token, alphabet)
    p_values = (
        uniformity,
        randomness.runs_p_value(products),
        randomness.serial_correlation_p_value(products),
    )
    docs = make_documents(spark, ["0ff0" * 16, "0123456789abcdef" * 4])
    biased, sequential = (
        docs.orderBy("doc_id")
        .select(*(p_value < 1e-4 for p_value in p_values))
        .collect()
    )
    assert (biased, sequential) == ((True, False, False), (False, True, True))


def test_base_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "x",
        "😀",
        "\n",
        "-",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    texts += [
        "token=12345 token=123456",
        "é😀 passwd=hunter22 " * 20_000,
        "f" * 300_000,
        "secret" + " " * 300_000,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "spans", "whole", "step"
    )
    rows = secret_scan.scan(docs).collect()
    assert len(rows) == len(texts)
    assert all(
        [span for span in row.spans if span.kind != "random"]
        == reference_spans(row.text)
        for row in rows
    )


def test_detects_random_tokens_with_few_false_positives(spark):
    rng = random.Random(1)
    alphabets = randomness.ALPHABETS.values()
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sorted((22, 40, 90) * 15)
    ]
    words = "user account manager request handler internal settings service connection result".split()
    non_secrets = [
        "".join(map(str.title, rng.sample(words, 4))) + str(n % 3) for n in range(150)
    ]
    non_secrets += [
        rng.choice("_/-").join([*rng.sample(words, 4), "v2"]) for _ in range(150)
    ]
    non_secrets += [generate_text(n, 6).replace(" ", "") for n in range(50)] + [
        "1234567890" * 3,
        "Ab1" * 10,
    ]
    scanned_df = secret_scan.scan(
        make_documents(spark, [f"é {token}." for token in keys + non_secrets])
    )
    spans_by_token = {row.text[2:-1]: row.spans for row in scanned_df.collect()}
    assert sum(
        ("random", 2, 2 + len(key)) in spans_by_token[key] for key in keys
    ) >= 0.98 * len(keys)
    assert sum(bool(spans_by_token[token]) for token in non_secrets) <= 0.02 * len(
        non_secrets
    )
    assert not re.search(
        "Python|Arrow|Pandas", scanned_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        f'\ufeff😀 token = "{sha256(b"").hexdigest()}"\ufeff end': '\ufeff😀 [SECRET]"\ufeff end',
        f"{KEY} and {KEY}": "[SECRET] and [SECRET]",
        f"see /internal/services/settings/essentials/{KEY}": "see /internal/services/settings/essentials/[SECRET]",
    }
    docs = make_documents(spark, list(expected), original=list(expected))
    assert (
        dict(secret_scan.redact(docs).select("original", "text").collect()) == expected
    )
    assert secret_scan.fit_cutoffs(docs.limit(0)) == {}


def test_query_counts_and_hashes_base_spans(spark, sample_dir):
    texts = read_column_by_key(sample_dir, "documents", "text")
    rows = queries.document_secrets(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        counts = [
            sum(span.startswith(kind) for span in base_spans)
            for kind in secret_scan.BASE_KINDS
        ]
        assert list(row[1:5]) == [
            *counts,
            sha256(",".join(base_spans).encode()).hexdigest(),
        ]
        assert set(base_spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            base_spans
        )
