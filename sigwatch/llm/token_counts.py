"""Count tokens under a unigram model, using dynamic programming on a trie of the distinct pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts the distinct
pre-tokens of a batch into a trie, computes one forward score per node, and reads the counts from the terminal nodes.
No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sigwatch.llm.batches import (
    flatten_bytes,
    limit_arrow_batch_size,
    lookup_sorted,
    lengths_to_offsets,
    segment_sums,
    iter_text_chunks,
    sanitize_text,
)
from sigwatch.llm.frames import expand_struct
from sigwatch.llm.words import split_words

_CODE_POINT_BITS = 21
_DEAD, _START = 0, 1
# Subtracted from the rarest piece's log-probability to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
# With this few pre-tokens left, vectorization no longer pays off, so each remaining suffix becomes a single trie edge.
MAX_TAILS = 4


@dataclass(frozen=True)
class UnigramModel:
    """Vocabulary pieces and their log-probabilities, stored as a character-level finite automaton."""

    moves: np.ndarray
    targets: np.ndarray
    log_probs: np.ndarray
    longest: int
    unknown_log_prob: float

    @classmethod
    def from_pieces(cls, pieces: Mapping[str, float]) -> UnigramModel:
        """Build a model from a mapping of pieces to log-probabilities."""
        states, transitions = {"": _START}, {}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                target = states.setdefault(piece[:end], len(states) + _START)
                transitions[
                    states[piece[: end - 1]] << _CODE_POINT_BITS | ord(piece[end - 1])
                ] = target
        log_probs = np.full(len(states) + _START, -np.inf)
        log_probs[[states[piece] for piece in pieces]] = list(pieces.values())
        keys, targets = map(np.array, zip(*sorted(transitions.items())))
        return cls(
            keys,
            targets,
            log_probs,
            max(map(len, pieces)),
            min(pieces.values()) - UNKNOWN_PENALTY,
        )

    @cached_property
    def target_of(self) -> dict[int, int]:
        """The transition table as a dictionary, for single-character lookups."""
        return dict(zip(self.moves.tolist(), self.targets.tolist()))

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next states after each row of ``states`` consumes that row's symbol."""
        rows, columns = np.nonzero(states)
        next_states = np.full_like(states, _DEAD)
        transition_keys = states[rows, columns] << _CODE_POINT_BITS | symbols[rows]
        next_states[rows, columns] = lookup_sorted(
            self.moves, self.targets, transition_keys, _DEAD
        )
        return next_states


def load_sentencepiece_vocab(model_file: str) -> dict[str, float]:
    """Load a SentencePiece model's non-special pieces and log-probabilities, replacing the U+2581 marker with a space.

    A BPE model stores merge ranks instead of probabilities, so its pieces are assigned Zipf probabilities in file order.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(processor.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(weights / weights.sum())
    return {
        processor.id_to_piece(piece_id).replace("▁", " "): float(score)
        for piece_id, score in zip(piece_ids, scores)
    }


class TrieLevel(NamedTuple):
    """The trie nodes at one depth, with each node's parent and character, and the pre-tokens that end at each node.

    The last level may have ``tails``: tuples of (pre-token index, current node, remaining suffix).
    """

    parents: np.ndarray
    symbols: np.ndarray
    ending: np.ndarray
    terminals: np.ndarray
    tails: list[tuple[int, int, str]]


def build_trie(pretokens: pa.Array) -> Iterator[TrieLevel]:
    """Bulk-insert non-empty strings into a trie and yield its levels from the root down."""
    text = flatten_bytes(pretokens)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(pretokens).to_numpy())
    active, cursors, nodes = (
        np.arange(len(pretokens)),
        offsets[:-1],
        np.zeros(len(pretokens), np.int64),
    )
    while len(active):
        edges, nodes = np.unique(
            nodes << _CODE_POINT_BITS | code_points[cursors], return_inverse=True
        )
        is_terminal = cursors + 1 == offsets[active + 1]
        level = TrieLevel(
            *np.divmod(edges, 1 << _CODE_POINT_BITS),
            active[is_terminal],
            nodes[is_terminal],
            [],
        )
        active, cursors, nodes = (
            active[~is_terminal],
            cursors[~is_terminal] + 1,
            nodes[~is_terminal],
        )
        if len(active) <= MAX_TAILS:
            level.tails.extend(
                zip(
                    active,
                    nodes,
                    (
                        text[start:end]
                        for start, end in zip(cursors, offsets[active + 1])
                    ),
                )
            )
            active = active[:0]
        yield level


def segment_pretokens(
    pretokens: pa.Array, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log-probability of each pre-token's best (Viterbi) segmentation.

    Column ``k`` of a node's row describes its ancestor ``k`` levels up: that ancestor's forward score and token count,
    and the automaton state after consuming the path from it to the node. Ties go to the shortest final piece.
    """
    n_tokens = np.zeros(len(pretokens), np.int64)
    log_probs = np.zeros(len(pretokens))
    scores, counts, states = (
        np.zeros((1, 1)),
        np.zeros((1, 1), np.int64),
        np.full((1, 1), _START),
    )
    for level in build_trie(pretokens):
        scores, counts, states = (
            table[level.parents, : model.longest] for table in (scores, counts, states)
        )
        states = model.step(states, level.symbols)
        last_piece_scores = model.log_probs[states]
        is_unknown = np.isinf(last_piece_scores[:, 0])
        last_piece_scores[is_unknown, 0] = model.unknown_log_prob
        nodes = np.arange(len(states))
        best_ancestor = (scores + last_piece_scores).argmax(axis=1)
        utf8_lengths = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], level.symbols, side="right"
        )
        score = scores[nodes, best_ancestor] + last_piece_scores[nodes, best_ancestor]
        count = counts[nodes, best_ancestor] + np.where(
            is_unknown & (best_ancestor == 0), utf8_lengths, 1
        )
        n_tokens[level.ending], log_probs[level.ending] = (
            count[level.terminals],
            score[level.terminals],
        )
        scores, counts = np.column_stack([score, scores]), np.column_stack(
            [count, counts]
        )
        states = np.column_stack([np.full(len(states), _START), states])
        for pretoken_index, node, tail in level.tails:
            ancestors = list(
                zip(states[node].tolist(), scores[node].tolist(), counts[node].tolist())
            )
            n_tokens[pretoken_index], log_probs[pretoken_index] = _segment_tail(
                tail, ancestors, model
            )
    return n_tokens, log_probs


def _segment_tail(
    tail: str, ancestors: list[tuple[int, float, int]], model: UnigramModel
) -> tuple[int, float]:
    """Continue the Viterbi recurrence over a suffix, given (state, score, count) for its first character's ancestors."""
    for character in tail:
        ancestors = [
            (
                model.target_of.get(state << _CODE_POINT_BITS | ord(character), _DEAD),
                score,
                count,
            )
            for state, score, count in ancestors
            if state != _DEAD
        ]
        candidates = [
            (score + model.log_probs[state], count + 1)
            for state, score, count in ancestors
        ]
        if candidates[0][0] == -np.inf:
            _, score, count = ancestors[0]
            candidates[0] = score + model.unknown_log_prob, count + len(
                character.encode()
            )
        ancestors.insert(0, (_START, *max(candidates, key=itemgetter(0))))
    _, score, count = ancestors[0]
    return count, score


def count_tokens(docs: DataFrame, model: UnigramModel, text: str = "text") -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_prob`` for the most likely segmentation of each full text.

    A space is prepended to each text, and a pre-token is a word with its leading space. An out-of-vocabulary character
    counts as one token per UTF-8 byte. Null and empty texts give zeros. Duplicate rows are counted independently.
    Empty input gives empty output, and existing columns with the same names are replaced.
    """

    @F.arrow_udf("n_pretokens long, n_tokens long, log_prob double")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            words = split_words(texts)
            totals = [
                segment_sums(metric[words.index], words.bounds)
                for metric in segment_pretokens(words.distinct, model)
            ]
            yield pa.StructArray.from_arrays(
                [np.diff(words.bounds), *totals],
                ["n_pretokens", "n_tokens", "log_prob"],
            )

    limit_arrow_batch_size(docs.sparkSession)
    prefixed_text = F.when(
        F.octet_length(text) > 0, F.concat(F.lit(" "), sanitize_text(text))
    ).otherwise("")
    return expand_struct(docs, count_tokens_udf(prefixed_text))
