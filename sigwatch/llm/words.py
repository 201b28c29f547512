"""Split texts into words so that expensive tokenization runs only once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sigwatch.llm.batches import unflatten_bytes, unflatten_lists, flatten_bytes

# Bytes that cannot begin a whitespace character in UTF-8.
_IS_VISIBLE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)

MAX_CACHE_BYTES = 48 << 20


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is the concatenation of ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts losslessly before each space that is followed by a visible character.

    Tokenizers that attach a space to the next word, or drop whitespace, never merge across these boundaries.
    """
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[spaces[_IS_VISIBLE_BYTE[data[spaces + 1]]]] = True
    # Don't split on a trailing space: the byte after it belongs to the next text.
    is_word_start[offsets - 1] = False
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    encoded = unflatten_bytes(data, word_offsets).dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary.cast(pa.large_string()),
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


class CachedWordEncoder:
    """Encodes texts word by word, caching each word's token ids. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.Array],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        words = split_words(texts)
        cache_indices = np.array(
            pc.index_in(words.distinct, value_set=self._words).fill_null(-1)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.distinct.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.to_pylist())]
        )
        ids_per_word = self._ids.take(cache_indices[words.index])
        return unflatten_lists(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[words.bounds]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
