"""Tests for sequence packing, compared with a sequential reference implementation and full-text tokenization."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sigwatch.llm import packing, queries
from sigwatch.llm.word_tokenizer import WordTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER_FILE)


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def tokenizers(request):
    tokenizer_json = Path(queries.get_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return WordTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    sorted_lengths = sorted(lengths, reverse=True)
    loads = []
    large_lengths = [length for length in sorted_lengths if 3 * length > capacity]
    small_lengths = sorted_lengths[len(large_lengths) :]
    while large_lengths:
        longest = large_lengths.pop(0)
        candidates = [
            i for i, length in enumerate(large_lengths) if longest + length <= capacity
        ]
        loads.append(longest + (large_lengths.pop(candidates[0]) if candidates else 0))
    for length in small_lengths:
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def expected_pieces(tokenizer_file: str, docs, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def check_contiguous_bin_loads(placements) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_reference_bin_packing(histogram):
    placements = [
        (
            placement.first + sequence_index,
            placement.offset + copy_index * placement.length,
            placement.length,
        )
        for placement in packing.plan_placements(histogram, 30)
        for sequence_index in range(placement.sequences)
        for copy_index in range(placement.copies)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert check_contiguous_bin_loads(placements) == reference_bin_loads(
        list(Counter(histogram).elements()), 30
    )


def test_plan_stays_small_for_billions_of_chunks():
    assert (
        len(
            packing.plan_placements(
                {length: 10**10 // length for length in range(1, 4097)}, 4096
            )
        )
        < 100_000
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.plan_placements({9: 1}, 8)


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.sampled_from(" \n.,-|'aBsÉßÿµ1<") | st.characters(max_codepoint=0x17F),
        max_size=12,
    )
)
def test_plain_word_fast_path_matches_reference_tokenizer(tokenizers, word):
    word_tokenizer, reference_tokenizer = tokenizers
    assert word_tokenizer.encode_words([word]).to_pylist() == [
        reference_tokenizer.encode(word, add_special_tokens=False).ids
    ]


def test_packs_edge_case_rows_without_losing_tokens(spark, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        "a " * 63,
        "a " * 64,
        *(generate_text(n, n) for n in range(40)),
        *["same"] * 300,
    ]
    ids = [None, None, *range(len(texts) - 52), *[7] * 50]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts, ids), "piece", "length", "ids"
    )
    chunks_df = add_conflicting_columns(
        packing.tokenize_and_chunk(docs_df, tokenizer_file, 64),
        "offset",
        "sequence_id",
        "_group",
        "count",
    )
    packed_df = packing.pack(chunks_df, 64)
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(tokenizer_file, zip(ids, texts), 64)
    )
    loads = check_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert (
        loads == reference_bin_loads([row.length for row in rows], 64)
        and rows[0]["_group"] == "mine"
    )
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_pack_returns_no_rows_for_empty_input_or_empty_chunks(spark, tokenizer_file):
    assert (
        packing.pack(
            packing.tokenize_and_chunk(make_documents(spark, []), tokenizer_file)
        ).collect()
        == []
    )
    empty_chunks_df = spark.createDataFrame(
        [(1, 0, None), (2, 0, 0)], "doc_id long, piece int, length int"
    )
    assert packing.pack(empty_chunks_df).collect() == []


def test_packing_query_uses_near_optimal_sequence_count(
    spark, tiny_dir, tokenizer_file
):
    rows = queries.packed_documents(spark, tiny_dir).collect()
    expected = expected_pieces(
        tokenizer_file, read_column_by_key(tiny_dir, "documents", "text").items(), 4096
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    loads = check_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(loads) <= 4096 and len(loads) <= sum(loads) // 4096 + 2
