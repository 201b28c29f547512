"""Byte-level BPE encoding and decoding, using a segment tree to select the next merge.

Each pre-tokenized piece has a tree with one leaf per byte position. A leaf packs the rank of the pair starting there
(high bits) and its position (low bits), so the root is the leftmost pair of minimum rank. A merge updates three leaves:
the merged token, the removed token and the preceding token. A batch's distinct pieces are vectorized with numpy.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.llm import batches
from sigwatch.llm.frames import expand_struct
from sigwatch.llm.words import CachedWordEncoder

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = (1 << 31) - 1
_NO_PAIR = _NO_TOKEN << 32
_IDS_PER_SLICE = 1 << 20
_LEAVES_PER_GROUP = 1 << 16
# Below this many pieces (e.g. a single very long one), vectorization overhead outweighs the speedup.
_MIN_GROUP = 16


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by rank (also the token id), and the rank of every mergeable token pair."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(
            tokens, byte_ids, *np.array(merges, np.int64).reshape(-1, 2).T.copy()
        )

    @classmethod
    def read(cls, rank_file: str) -> Vocabulary:
        """Load a vocabulary from a file with one base64 token and its rank per line."""
        entries = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        """Mapping from packed token pair to merge rank, for scalar lookups."""
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_TOKEN`` if it cannot be merged."""
        return batches.lookup_sorted(
            self.pairs, self.pair_ranks, left << 32 | right, _NO_TOKEN
        )


class SegmentTrees:
    """A batch of min segment trees of equal, power-of-two width. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, leaves: np.ndarray):
        self._width = level = leaves.shape[1]
        self._nodes = np.concatenate([leaves, leaves], axis=1)
        while level > 1:
            children = self._nodes[:, level : 2 * level]
            self._nodes[:, level // 2 : level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level //= 2

    def minimum(self, tree_ids: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each given tree."""
        return self._nodes[tree_ids, 1]

    def update(
        self, tree_ids: np.ndarray, positions: np.ndarray, values: np.ndarray
    ) -> None:
        """Set leaf values and propagate each change upward, stopping at the first unchanged ancestor."""
        flat = self._nodes.reshape(-1)
        offsets = tree_ids * (2 * self._width)
        nodes = positions + self._width
        flat[offsets + nodes] = values
        while len(nodes) and nodes[0] > 1:
            flat_idx, nodes = offsets + nodes, nodes >> 1
            values = np.minimum(flat[flat_idx], flat[flat_idx ^ 1])
            changed = flat[offsets + nodes] != values
            offsets, nodes = offsets[changed], nodes[changed]
            flat[offsets + nodes] = values[changed]


def merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> None:
    """Apply BPE merges to each row in place until none remain. Every row must end in at least one padding position."""
    num_rows, width = ids.shape
    positions = np.arange(width, dtype=np.int32)
    # The linked list is circular, so the first token's predecessor is the trailing padding position.
    prev_pos = np.tile(np.roll(positions, 1), (num_rows, 1))
    next_pos = np.tile(np.roll(positions, -1), (num_rows, 1))
    trees = SegmentTrees(
        vocabulary.joined(ids, np.roll(ids, -1, axis=1)) << 32 | positions
    )
    rows = np.arange(num_rows)
    while len(rows := rows[trees.minimum(rows) < _NO_PAIR]):
        token, pos = np.divmod(trees.minimum(rows), 1 << 32)
        left = prev_pos[rows, pos]
        removed = next_pos[rows, pos]
        right = next_pos[rows, removed]
        ids[rows, pos], ids[rows, removed] = token, _NO_TOKEN
        next_pos[rows, pos], prev_pos[rows, right] = right, pos
        dirty_rows = np.concatenate([rows] * 3)
        dirty_pos = np.concatenate([left, pos, removed])
        ranks = vocabulary.joined(
            ids[dirty_rows, dirty_pos], ids[dirty_rows, next_pos[dirty_rows, dirty_pos]]
        )
        trees.update(dirty_rows, dirty_pos, ranks << 32 | dirty_pos)


def merge_row(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a single row. Scalar version of :func:`merge_rows`."""
    width = len(ids)
    get_rank = vocabulary.rank_of_pair.get
    prev_pos = [width - 1, *range(width - 1)]
    next_pos = [*range(1, width), 0]

    def compute_leaf(pos: int) -> int:
        return get_rank(ids[pos] << 32 | ids[next_pos[pos]], _NO_TOKEN) << 32 | pos

    tree = list(map(compute_leaf, range(width))) * 2
    for node in reversed(range(1, width)):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < _NO_PAIR:
        token, pos = divmod(tree[1], 1 << 32)
        removed = next_pos[pos]
        ids[pos], ids[removed] = token, _NO_TOKEN
        next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
        for dirty_pos in (prev_pos[pos], pos, removed):
            node = width + dirty_pos
            value = compute_leaf(dirty_pos)
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])
    return ids


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each byte string as a list of token ids. Strings already in the vocabulary skip merging."""
    data, offsets = batches.flatten_bytes(pieces)
    lengths = np.diff(offsets)
    exact_ids = (
        pc.index_in(pieces, value_set=vocabulary.tokens).fill_null(-1).to_numpy()
    )
    widths = np.where(exact_ids < 0, 1 << np.frexp(lengths)[1].astype(np.int64), 0)
    groups = [np.flatnonzero(exact_ids >= 0)]
    encoded = [
        batches.unflatten_lists(exact_ids[groups[0]], np.arange(len(groups[0]) + 1))
    ]
    for width in np.unique(widths[exact_ids < 0]):
        same_width_idx = np.flatnonzero(widths == width)
        for chunk in batches.iter_bounded_slices(
            widths[same_width_idx], _LEAVES_PER_GROUP
        ):
            group = same_width_idx[chunk]
            ids = np.full((len(group), width), _NO_TOKEN, np.int64)
            group_bytes = data[batches.concat_ranges(offsets[group], lengths[group])]
            ids[np.arange(width) < lengths[group, None]] = vocabulary.byte_ids[
                group_bytes
            ]
            if len(group) < _MIN_GROUP:
                ids[:] = [merge_row(row, vocabulary) for row in ids.tolist()]
            else:
                merge_rows(ids, vocabulary)
            is_token = ids != _NO_TOKEN
            groups.append(group)
            encoded.append(
                batches.unflatten_lists(
                    ids[is_token].astype(np.int32),
                    batches.lengths_to_offsets(is_token.sum(axis=1)),
                )
            )
    return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(groups)))


def encode_words(words: list[str], vocabulary: Vocabulary) -> pa.Array:
    """Encode each string as a list of token ids, handling each ``SPLIT_PATTERN`` match separately."""
    matches = list(map(regex.compile(SPLIT_PATTERN).findall, words))
    pieces = pa.array(
        chain.from_iterable(matches), pa.large_binary()
    ).dictionary_encode()
    ids, offsets = batches.flatten_lists(
        encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    )
    return batches.unflatten_lists(
        ids,
        offsets[
            batches.lengths_to_offsets([len(word_matches) for word_matches in matches])
        ],
    )


def decode_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes. Null lists and lists with a null or unknown id decode to null."""
    offsets = batches.lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, byte_offsets = batches.flatten_bytes(token_bytes)
    has_invalid_id = batches.segment_sums(
        token_bytes.is_null().to_numpy(zero_copy_only=False), offsets
    )
    return pc.if_else(
        pc.or_(has_invalid_id, id_lists.is_null()),
        None,
        batches.unflatten_bytes(data, byte_offsets[offsets]),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column of token ids for each full text, without a shuffle. No special tokens are used.

    Null and empty texts produce an empty list. Rows are encoded independently, including duplicates. Empty input
    produces empty output, and an existing ``output_col`` column is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = CachedWordEncoder(lambda words: encode_words(words, vocabulary))
        return map(encoder.encode, batches.iter_text_chunks(arrays))

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each downstream use of the ids.
    return docs.withColumn(
        output_col, encode_udf.asNondeterministic()(batches.sanitize_text(text_col))
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes. Null lists and lists with a null or unknown id decode to null."""
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in arrays:
            for chunk in batches.iter_bounded_slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), _IDS_PER_SLICE
            ):
                yield decode_ids(id_lists[chunk], tokens)

    return docs.withColumn(output_col, decode_udf(ids_col))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` as :func:`encode` followed by :func:`decode` would, in one Python worker per task.

    Use this or materialize the ids first: tasks that chain the two workers have been seen to hang on large inputs.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = CachedWordEncoder(lambda words: encode_words(words, vocabulary))
        for ids in map(encoder.encode, batches.iter_text_chunks(arrays)):
            decoded = decode_ids(ids, vocabulary.tokens).cast(pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return expand_struct(docs, round_trip_udf(batches.sanitize_text(text_col)))
