"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sigwatch.llm import byte_bpe, queries
from sigwatch.llm.byte_bpe import SegmentTrees, Vocabulary
from sigwatch.llm.words import CachedWordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_segment_tree_minimum_reflects_point_updates():
    rng = np.random.default_rng(0)
    leaves = rng.integers(100, size=(5, 16))
    rows = np.arange(5)
    trees = SegmentTrees(leaves)
    for _ in range(200):
        positions = rng.integers(16, size=5)
        values = rng.integers(100, size=5)
        leaves[rows, positions] = values
        trees.update(rows, positions, values)
        assert trees.minimum(rows).tolist() == leaves.min(axis=1).tolist()


@pytest.mark.parametrize("copies", [1, 20])
def test_merges_lowest_rank_first_and_leftmost_on_ties(copies):
    small_vocabulary = Vocabulary.from_ranks(
        {bytes([b]): b for b in range(256)} | {b"ab": 256, b"aa": 257, b"xyz": 258}
    )
    pieces = pa.array([b"aaa", b"aab", b"xyz", b"xyzx"] * copies, pa.large_binary())
    expected = [[257, 97], [97, 256], [258], list(b"xyzx")]
    assert (
        byte_bpe.encode_pieces(pieces, small_vocabulary).to_pylist()
        == expected * copies
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(" \n\t\u00a0\u2003\x1c'sta1.é漢—😀", max_size=30),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_across_cache_resets(vocabulary, expected_ids, texts):
    encoder = CachedWordEncoder(
        lambda words: byte_bpe.encode_words(words, vocabulary), max_bytes=200
    )
    for batch in (texts, texts[1:], texts):
        assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == list(
            map(expected_ids, batch)
        )


def test_round_trip_preserves_edge_case_and_long_texts(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 1000) * 700, "=" * 5000, "ab" * 50_000]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    rows = (
        byte_bpe.decode(byte_bpe.encode(docs_df, vocabulary), vocabulary)
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts)
    assert all(row["ids"] == expected_ids(row["text"]) for row in rows)
    assert all(row["decoded"].decode() == (row["text"] or "") for row in rows)
    assert (
        byte_bpe.decode(
            byte_bpe.encode(docs_df.limit(0), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_lists_with_unknown_ids_decode_to_null(spark, vocabulary, expected_ids):
    id_lists = [None, [1, None], [-1], [1, 10**6], [], expected_ids("fine")]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>"),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        None,
        None,
        None,
        None,
        b"",
        b"fine",
    ]


def test_round_trip_query_returns_token_counts_and_digests(
    spark, tiny_dir, expected_ids
):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_column_by_key(tiny_dir, "documents", "text").items()
        for ids in [expected_ids(text)]
    ]
    assert sorted(queries.byte_bpe_round_trip(spark, tiny_dir).collect()) == sorted(
        expected
    )
