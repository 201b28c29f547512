"""Tests for language identification, evaluated on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from sigwatch.llm import language, queries
from sigwatch.llm.byte_network import ByteCNN, extract_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_text,
    add_conflicting_columns,
)

# Synthetic languages. The first two share the same letters, so only kernels wider than one byte can distinguish them.
SYLLABLES = {
    "aa": ("kat", "tor", "mik"),
    "bb": ("tak", "rot", "kim"),
    "cc": ("ño", "ül", "é"),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    texts, langs = zip(
        *rows, *[rows[0]] * 100, (None, "zz"), ("123", "zz"), ("unlabelled", None)
    )
    return add_conflicting_columns(
        make_documents(spark, texts, lang=langs), "draw", "place", "excerpt"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train(labelled, max_documents=30, steps=150)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(
        *(weight.astype(np.float64) for weight in ByteCNN.initial(3, rng))
    )
    windows = extract_windows(
        rng.integers(256, size=400).astype(np.uint8),
        np.array([0, 100]),
        np.array([400, 120]),
    )
    labels = np.array([2, 0])

    def compute_loss(weights: ByteCNN) -> float:
        return -np.log(weights.probabilities(windows)[[0, 1], labels]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        perturbed = network._replace(**{name: getattr(network, name) + 1e-7 * gradient})
        assert (
            compute_loss(perturbed) - compute_loss(network)
        ) / 1e-7 == pytest.approx(np.square(gradient).sum(), rel=1e-3)


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained = language.train(
        labelled.repartition(7).drop("doc_id"), max_documents=30, steps=150
    )
    assert retrained.languages == ("aa", "bb", "cc") and all(
        map(np.array_equal, retrained.network, model.network)
    )


def test_detection_uses_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    expected = {
        generate_text(999, 20, syllables): lang for lang, syllables in SYLLABLES.items()
    }
    expected[
        f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 60_000, SYLLABLES['bb'])}"
    ] = "bb"
    expected |= dict.fromkeys([None, "", " ", "12 + 3 😀"], "und")
    texts = [*expected, *EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "score", "lang_pred"
    )
    rows = language.detect_language(docs_df, model).collect()
    assert {row.text: row.lang_pred for row in rows if row.text in expected} == expected
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    filtered_df = language.filter_by_language_score(docs_df, model, min_score=0.9)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        row.text for row in rows if row.score >= 0.9
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark, model
):
    docs_df = make_documents(spark, ["some words", "123"], lang=[None, None])
    empty_model = language.train(docs_df)
    assert [
        row.lang_pred
        for row in language.detect_language(docs_df, empty_model).collect()
    ] == ["und", "und"]
    assert [
        row.text
        for row in language.filter_by_language_score(docs_df, empty_model).collect()
    ] == ["some words"]
    assert language.detect_language(docs_df.limit(0), model).collect() == []


def test_language_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_langs = read_column_by_key(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
