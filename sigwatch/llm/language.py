"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Inference runs on every fixed-length window of each
text and requires no shuffle. A text's probabilities are the mean over its windows, weighted by window length in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.llm import batches, byte_network
from sigwatch.llm.byte_network import WINDOW, WINDOWS_PER_STEP, ByteCNN
from sigwatch.llm.frames import expand_struct

UNDETERMINED = "und"
EXCERPT_BYTES = 1024
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the trained classifier. Both are empty if there was no labelled training data."""

    languages: tuple[str, ...] = ()
    network: ByteCNN | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        if self.languages and len(valid_indices):
            probabilities = self._shares(texts.take(valid_indices))
            label_ids[valid_indices], scores[valid_indices] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _shares(self, texts: pa.Array) -> np.ndarray:
        data, offsets = batches.flatten_bytes(texts)
        window_counts = -(-np.diff(offsets) // WINDOW)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW * batches.concat_ranges(
            0, window_counts
        )
        ends = offsets[text_indices + 1]
        weights = np.minimum(WINDOW, ends - starts)[:, None]
        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + WINDOWS_PER_STEP)
            windows = byte_network.extract_windows(data, starts[batch], ends[batch])
            np.add.at(
                weighted_sums,
                text_indices[batch],
                self.network.probabilities(windows) * weights[batch],
            )
        return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)


def train(
    labelled_docs: DataFrame, max_documents: int = 8000, steps: int = 800, seed: int = 0
) -> LanguageModel:
    """Train the network on the ``text`` and ``lang`` columns. No other column is read.

    Training uses a stratified sample of at most ``max_documents`` distinct texts, with an equal quota per language.
    Each text contributes one excerpt of ``EXCERPT_BYTES`` at a random offset. The sample is independent of row order
    and partitioning. Rows with a null language or no letters are excluded.
    """
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    text_bytes = F.col("text").cast("binary")
    text_hash = F.xxhash64(F.lit(seed), "text")
    lang_counts = dict(
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct(text_hash))
        .limit(max_documents + 1)
        .collect()
    )
    if not lang_counts:
        return LanguageModel()
    if len(lang_counts) > max_documents:
        raise ValueError("max_documents must allow one document for each language")

    quota = max_documents // len(lang_counts)
    # Downsample to about twice the quota first, so the shuffle and window partitions stay small at any corpus size.
    fractions = F.map_from_arrays(
        F.lit(list(lang_counts)),
        F.lit([(2 * quota + 20) / max(1, count) for count in lang_counts.values()]),
    )
    start = 1 + F.pmod(
        F.hash(text_hash),
        F.greatest(F.lit(1), F.length(text_bytes) - EXCERPT_BYTES + 1),
    )
    downsampled = valid_docs.where(
        text_hash / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    )
    excerpts = downsampled.select(
        "lang",
        text_hash.alias("draw"),
        F.substring(text_bytes, start, EXCERPT_BYTES).alias("excerpt"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        excerpts.distinct()
        .withColumn("place", rank)
        .where(F.col("place") <= quota)
        .toArrow()
    )
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])

    labels = sample["lang"].combine_chunks().dictionary_encode()
    data, offsets = batches.flatten_bytes(sample["excerpt"].combine_chunks())
    network = byte_network.fit(data, offsets, labels.indices.to_numpy(), steps, seed)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def detect_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no languages. Ties are
    broken alphabetically. Rows are scored independently, including duplicates. Empty input produces empty output, and
    existing columns with the output names are overwritten.
    """
    return expand_struct(docs, _predict_language(docs, model, text_col))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that have no letters or whose top language score is below ``min_score``. The schema is unchanged.

    The default threshold only requires a majority language, so a text that quotes a long foreign passage is kept. If
    the model has no languages, scoring is skipped and every text containing a letter is kept.
    """
    valid_docs = docs.where(F.col(text_col).rlike(_LETTER_PATTERN))
    return (
        valid_docs.where(_predict_language(docs, model, text_col)["score"] >= min_score)
        if model.languages
        else valid_docs
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.predict, batches.iter_text_chunks(arrays))

    batches.limit_arrow_batch_size(docs.sparkSession)
    return predict(batches.sanitize_text(text_col))
