"""Bin packing of tokenized documents into fixed-capacity sequences.

A sequence holds at most two chunks longer than a third of its capacity, so those are paired first by greedy matching.
The smaller chunks are then placed by best-fit decreasing. Both steps depend only on the histogram of chunk lengths,
whose size is bounded by the capacity. The plan is therefore computed once from that histogram, and each chunk looks up
its placement from its rank by length. The result matches a single sequential pass at any scale.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.functions.expressions import get_unique_column_name
from sigwatch.llm import batches
from sigwatch.llm.frames import expand_struct
from sigwatch.llm.word_tokenizer import WordTokenizer
from sigwatch.llm.words import CachedWordEncoder
from sigwatch.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (token ids as little-endian uint32). Null or empty text yields only the EOS token. Rows with a null or
    duplicate ``doc_id`` are processed as usual. The tokenizer must not merge across word boundaries. Only ``doc_id``
    and ``text`` are read, and empty input produces empty output.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedWordEncoder(WordTokenizer(tokenizer_definition).encode_words)
        for batch in record_batches:
            for row_slice in batches.iter_text_slices(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    encoder.encode(batch["text"][row_slice]),
                    capacity,
                    eos_token_id,
                )
        del encoder
        batches.release_memory()

    batches.limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), batches.sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    values, offsets = batches.flatten_lists(token_ids)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = batches.concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - chunk_indices * capacity
    )
    data = np.insert(values, offsets[1:], eos_token_id).astype("<u4").view(np.uint8)
    payloads = batches.unflatten_bytes(
        data, 4 * batches.lengths_to_offsets(chunk_lengths)
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        chunk_indices * capacity,
        chunk_lengths,
        payloads,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


class Placement(NamedTuple):
    """Places ``copies`` chunks of ``length`` at ``offset`` in each of ``sequences`` sequences, from id ``first``."""

    length: int
    first: int
    sequences: int
    copies: int
    offset: int


class _OpenSequences:
    """Tracks open sequences as runs of consecutive ids with equal free space, sorted by free space."""

    def __init__(self, capacity: int):
        self.fills: list[Placement] = []
        self._capacity, self._opened = capacity, 0
        self._runs: list[tuple[int, int, int]] = []

    def open(self, count: int, *lengths: int) -> None:
        """Open ``count`` sequences, each holding one chunk of every given length."""
        for i, length in enumerate(lengths):
            self.fills.append(
                Placement(length, self._opened, count, 1, sum(lengths[:i]))
            )
        self._keep(self._capacity - sum(lengths), self._opened, count)
        self._opened += count

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` chunks by best fit. A chosen sequence remains the best fit as long as another chunk fits."""
        while count:
            if not self._runs or self._runs[-1][0] < length:
                self.open(-(-count // (self._capacity // length)))
            free_space, first_id, num_available = self._runs.pop(
                bisect_left(self._runs, (length,))
            )
            chunks_per_sequence = min(count, free_space // length)
            num_used = min(num_available, count // chunks_per_sequence)
            self.fills.append(
                Placement(
                    length,
                    first_id,
                    num_used,
                    chunks_per_sequence,
                    self._capacity - free_space,
                )
            )
            self._keep(free_space - chunks_per_sequence * length, first_id, num_used)
            self._keep(free_space, first_id + num_used, num_available - num_used)
            count -= num_used * chunks_per_sequence

    def _keep(self, free_space: int, first_id: int, count: int) -> None:
        if free_space and count:
            insort(self._runs, (free_space, first_id, count))


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of chunk lengths. Runtime does not grow with the counts."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold between 1 and {capacity} tokens")
    sequences = _OpenSequences(capacity)
    remaining = dict(histogram)
    large_lengths = sorted(length for length in remaining if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths.pop()
        if 2 * longest <= capacity and remaining[longest] > 1:
            sequences.open(remaining[longest] // 2, longest, longest)
            remaining[longest] %= 2
        while remaining[longest] and (
            num_fitting := bisect_right(large_lengths, capacity - longest)
        ):
            paired_length = large_lengths[num_fitting - 1]
            num_pairs = min(remaining[longest], remaining[paired_length])
            sequences.open(num_pairs, longest, paired_length)
            remaining[longest] -= num_pairs
            remaining[paired_length] -= num_pairs
            if not remaining[paired_length]:
                del large_lengths[num_fitting - 1]
        if remaining[longest]:
            sequences.open(remaining[longest], longest)
    for length in sorted(
        (length for length in remaining if 3 * length <= capacity), reverse=True
    ):
        sequences.best_fit(length, remaining[length])
    return sequences.fills


def pack(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length`` columns.

    Each sequence is filled contiguously from offset 0. Chunks of equal length, including duplicate rows, each get a
    distinct position. Rows with a null or zero length are dropped, and empty input produces empty output. Other
    columns are passed through, except that existing columns with the output names are overwritten.
    """
    chunks = materialize(chunks.where(F.col("length") != 0))
    histogram = dict(
        chunks.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    placements = np.array(
        sorted(plan_placements(histogram, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    first_ranks = batches.lengths_to_offsets(
        Placement(*placements.T).sequences * Placement(*placements.T).copies
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(ranks: pa.Array) -> pa.Array:
        indices = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        placement = Placement(*placements[indices].T)
        sequence_index, slot_index = np.divmod(
            ranks.to_numpy() - first_ranks[indices], placement.copies
        )
        columns = [
            placement.first + sequence_index,
            placement.offset + slot_index * placement.length,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return expand_struct(
        _rank_by_length(chunks, histogram, "offset"), assign_positions("offset")
    )


def _rank_by_length(
    chunks: DataFrame, histogram: Mapping[int, int], output_col: str
) -> DataFrame:
    """Assign each chunk a unique zero-based rank, ordered by length.

    Frequent lengths are salted into groups that each fill a fraction of a shuffle partition. The two broadcast tables
    have at most one row per length plus four per shuffle partition.
    """
    spark = chunks.sparkSession
    salt_col = get_unique_column_name(chunks, "_group")
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    target_groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = np.ceil(counts * (target_groups / max(1, counts.sum()))).astype(
        np.int64
    )
    salted = chunks.join(
        F.broadcast(
            spark.createDataFrame(pa.table({"length": lengths, salt_col: salt_counts}))
        ),
        "length",
    )
    salted = salted.withColumn(
        salt_col, F.pmod(F.xxhash64("doc_id", "piece"), F.col(salt_col))
    )

    group_sizes = (
        salted.groupBy("length", salt_col)
        .count()
        .toArrow()
        .sort_by([("length", "ascending"), (salt_col, "ascending")])
    )
    group_offsets = group_sizes.drop_columns("count").append_column(
        output_col, [batches.lengths_to_offsets(group_sizes["count"].to_numpy())[:-1]]
    )
    rank_in_group = (
        F.row_number().over(
            Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
        )
        - 1
    )
    with_offsets = salted.drop(output_col).join(
        F.broadcast(spark.createDataFrame(group_offsets)), ["length", salt_col]
    )
    return with_offsets.select(
        chunks.drop(output_col)["*"],
        (F.col(output_col) + rank_in_group).alias(output_col),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``doc_ids``, ``lengths`` and the concatenated ``ids``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
