"""Sets of word shingles, and their comparison inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sigwatch.llm.batches import (
    unflatten_lists,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Sets of 64-bit hashes. Each is an ascending stretch of ``values``."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> ShingleSets:
        """The sets in a column of sorted lists."""
        values, offsets = flatten_lists(lists)
        return cls(values, offsets[:-1], np.diff(offsets))

    def to_lists(self) -> pa.Array:
        """The sets as a column of sorted lists."""
        return unflatten_lists(
            self.values[concat_ranges(self.starts, self.sizes)],
            lengths_to_offsets(self.sizes),
        )

    def lowest(self, counts: np.ndarray) -> ShingleSets:
        """Each set's prefix under the ascending order of hashes."""
        return ShingleSets(self.values, self.starts, counts)

    def highest(self, counts: np.ndarray) -> ShingleSets:
        """Each set's prefix under the descending order of hashes."""
        return ShingleSets(self.values, self.starts + self.sizes - counts, counts)

    def fingerprints(self) -> pa.Array:
        """A 128-bit digest of each set."""
        stretches = (
            self.values[start : start + size]
            for start, size in zip(self.starts, self.sizes)
        )
        return pa.array(map(xxhash.xxh3_128_digest, stretches), pa.binary())

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many values a non-empty set shares with each of some others."""
        own = self.values[self.starts[one] : self.starts[one] + self.sizes[one]]
        theirs = self.values[concat_ranges(self.starts[others], self.sizes[others])]
        shared = own.take(np.searchsorted(own, theirs), mode="clip") == theirs
        return segment_sums(
            shared.astype(np.int64), lengths_to_offsets(self.sizes[others])
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """The distinct runs of ``width`` words in each text, hashed. A shorter text is one run; a blank text has none.

    A to Z are lower-cased, and words are separated by ASCII white space.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    filled = pc.greater(pc.binary_length(split.flatten()), 0)
    counts = np.bincount(
        pc.list_parent_indices(split).filter(filled).to_numpy(), minlength=len(texts)
    )
    words = split.flatten().filter(filled).cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )

    # Zeros after each text complete the shingle of a short one.
    starts = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(starts[-1], np.uint64)
    for place in range(width):
        hashes += padded[place : place + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    runs = np.where(counts > 0, np.maximum(1, counts - width + 1), 0)
    values = hashes[concat_ranges(starts[:-1], runs)].view(np.int64)
    offsets = lengths_to_offsets(runs)
    for start, stop in zip(offsets, offsets[1:]):
        values[start:stop].sort()
    new = values != np.roll(values, 1)
    new[offsets[:-1][runs > 0]] = True
    offsets = lengths_to_offsets(new)[offsets]
    return ShingleSets(values[new], offsets[:-1], np.diff(offsets))


def min_required_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set of each size must share with any set that it links to."""
    return -(-sizes * percent // 100)


class JaccardMatcher:
    """Finds the links among rows that have their ``shingles`` and the ``rare`` ones of their prefix by rarity."""

    def __init__(self, rows: pa.Table, percent: int):
        self._sets = ShingleSets.from_lists(rows["shingles"])
        self._percent = percent
        lengths = self._sets.sizes - min_required_overlap(self._sets.sizes, percent) + 1
        self._orders = (
            ShingleSets.from_lists(rows["rare"]),
            self._sets.lowest(lengths),
            self._sets.highest(lengths),
        )

    def candidates(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that are close enough in size and share a prefix shingle under every order."""
        size = self._sets.sizes[one]
        sizes = self._sets.sizes[others]
        others = others[
            100 * np.minimum(size, sizes) >= self._percent * np.maximum(size, sizes)
        ]
        for prefixes in self._orders:
            if len(others):
                others = others[prefixes.overlaps(one, others) > 0]
        return others

    def partners(self, one: int, others: np.ndarray) -> np.ndarray:
        """The candidates whose whole sets reach the similarity."""
        others = self.candidates(one, others)
        if not len(others):
            return others
        shared = self._sets.overlaps(one, others)
        return others[
            100 * shared
            >= self._percent
            * (self._sets.sizes[one] + self._sets.sizes[others] - shared)
        ]

    def roots(self, trials: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
        """The first row that each row reaches by links among the given trials. Connected rows are not compared."""
        roots = np.arange(len(self._sets.sizes))
        for one, others in trials:
            linked = self.partners(one, others[roots[others] != roots[one]])
            if len(linked):
                merged = roots[np.append(linked, one)]
                roots[np.isin(roots, merged)] = merged.min()
        return roots
