"""Single-threaded encoding of individual words with a ``tokenizers`` tokenizer."""

from __future__ import annotations

import re
from string import ascii_letters

import pyarrow as pa
from tokenizers import Tokenizer

_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = '!"#$%&()*,./:;?|-'
_PLAIN_TEXT_PATTERN = re.compile(f"[ \n{_LETTERS}{_PUNCTUATION}]*")
_PRETOKEN_PATTERN = re.compile(f"[{_LETTERS}]+|[{_PUNCTUATION}]+")
_PROBE_TEXT = (
    f" {_LETTERS}{_PUNCTUATION}\n{_LETTERS[::-1]}  {_PUNCTUATION[::-1]} "
    + " ".join(f"a{mark}B{mark}" for mark in _PUNCTUATION)
)


class WordTokenizer:
    """Encodes each word to the same token ids as the wrapped tokenizer, without adding special tokens.

    Normalisation and pre-tokenization track offsets, which makes them several times slower than the model itself. If
    a probe shows that they only split plain Latin text into runs of letters or punctuation and map each character
    independently, such words take a fast path straight to the model. Other words and tokenizers use the full pipeline.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        if hasattr(self._model, "_resize_cache"):
            # Disable the library's cache: callers send each word once, and it outlives the tokenizer in a reused worker.
            self._model._resize_cache(0)
        self._spelling = {
            ord(character): "".join(self._pretokens(character))
            for character in _LETTERS + _PUNCTUATION
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe_matches = self._pretokens(_PROBE_TEXT) == [
            run.translate(self._spelling)
            for run in _PRETOKEN_PATTERN.findall(_PROBE_TEXT)
        ]
        self.has_shortcut = probe_matches and not any(
            _PLAIN_TEXT_PATTERN.fullmatch(token.content) for token in added_tokens
        )

    def encode_words(self, words: list[str]) -> pa.Array:
        """Return a list of token ids for each word."""
        return pa.array([self._encode(word) for word in words], pa.list_(pa.int32()))

    def _encode(self, word: str) -> list[int]:
        if self.has_shortcut and _PLAIN_TEXT_PATTERN.fullmatch(word):
            tokenize = self._model.tokenize
            char_map = self._spelling
            return [
                token.id
                for run in _PRETOKEN_PATTERN.findall(word)
                for token in tokenize(run.translate(char_map))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _pretokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
