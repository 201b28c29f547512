"""Tests comparing trie-based token counts with brute-force segmentation and an independent tokenizer."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from sigwatch.llm import queries, token_counts
from sigwatch.llm.token_counts import (
    UnigramModel,
    build_trie,
    count_tokens,
    load_sentencepiece_vocab,
    segment_pretokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    add_conflicting_columns,
)

PIECES = {
    " ": -3.0,
    "a": -2.0,
    "b": -2.5,
    "ab": -3.25,
    " a": -4.0,
    "bab": -4.125,
    "aaaa": -9.0,
    "éb": -1.0,
}
MODEL = UnigramModel.from_pieces(PIECES)


def segmentations(word: str) -> list[tuple[float, int]]:
    """Return the score and token count of every possible segmentation of a word."""
    if not word:
        return [(0.0, 0)]
    prefixes = [
        (len(piece), score, 1)
        for piece, score in PIECES.items()
        if word.startswith(piece)
    ]
    if word[0] not in PIECES:
        prefixes.append((1, MODEL.unknown_log_prob, len(word[0].encode())))
    return [
        (score + suffix_score, count + n)
        for size, score, count in prefixes
        for suffix_score, n in segmentations(word[size:])
    ]


def test_trie_shares_nodes_for_common_prefixes(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TAILS", 0)
    levels = list(build_trie(pa.array(["abab", "abba", "ab", "b"])))
    assert [len(level.symbols) for level in levels] == [2, 1, 2, 2]
    assert [level.ending.tolist() for level in levels] == [[3], [2], [], [0, 1]]


@settings(deadline=None)
@given(st.lists(st.text(" abé😀", min_size=1, max_size=9), unique=True))
def test_pretoken_segmentation_is_optimal(words):
    for word, count, score in zip(
        words, *segment_pretokens(pa.array(words, pa.string()), MODEL)
    ):
        assert score == max(segmentations(word))[0] and (score, count) in segmentations(
            word
        )


def test_handles_edge_cases_and_conflicting_columns(spark):
    texts = [
        "abab b",
        "é😀",
        "abab " * 1_000_000 + "b",
        "b" * 200_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "n_tokens", "_fields"
    )
    rows = count_tokens(docs, MODEL).collect()
    actual = {row.text: (row.n_pretokens, row.n_tokens, row.log_prob) for row in rows}
    assert actual["abab b"] == (2, 4, -4 - 4.125 - 3 - 2.5)
    assert actual["é😀"][:2] == (1, 1 + 2 + 4)
    assert actual[texts[2]][:2] == (1_000_001, 2_000_002)
    assert actual[texts[3]][:2] == (1, 200_001)
    assert actual[None] == actual[""] == (0, 0, 0.0)
    assert len(rows) == len(texts) and {
        (row["_fields"], row["odd.name"]) for row in rows
    } == {("mine", "mine")}
    assert count_tokens(docs.limit(0), MODEL).collect() == []


def test_query_matches_reference_unigram_tokenizer(spark, tiny_dir):
    pieces = load_sentencepiece_vocab(
        queries.get_tokenizer_path(queries.UNIGRAM_MODEL_FILE)
    )
    reference = Unigram(list(pieces.items()), 0, False)
    texts = read_column_by_key(tiny_dir, "documents", "text")
    rows = queries.document_token_counts(spark, tiny_dir).collect()
    assert len(rows) == len(texts)
    unknown_log_prob = UnigramModel.from_pieces(pieces).unknown_log_prob
    for row in rows:
        words = re.split(r"(?= \S)", f" {texts[row.doc_id]}")
        tokens = [token.value for word in words for token in reference.tokenize(word)]
        assert row.n_tokens == sum(
            1 if token in pieces else len(token.encode()) for token in tokens
        )
        assert row.log_prob == pytest.approx(
            sum(pieces.get(token, unknown_log_prob * len(token)) for token in tokens)
        )
