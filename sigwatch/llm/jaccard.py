"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Two sets that meet the similarity threshold must share a prefix shingle under *any* global ordering of shingles. The
join intersects that filter across three orderings (ascending frequency, ascending hash and descending hash) before
verifying each candidate pair on the full sets. No step introduces false negatives:

1. Deduplicate rows with identical shingle sets, keeping one representative.
2. Count the shingles of an extended, hash-ordered prefix across the corpus. A set with too few shared prefix shingles
   cannot have a match, so it is pruned without shuffling its remaining shingles.
3. Order the shingles of the remaining sets by frequency. Sets that share a prefix shingle are assigned to the *cell* of
   the one with the highest mean shingle frequency, so a set is shuffled once per cell, not once per shingle or pair.
4. Split cells into blocks of bounded size, then intersect the filters and verify the candidates block by block.

Shingles are compared by 64-bit hashes and full sets by 128-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.functions.expressions import get_unique_column_name
from sigwatch.llm.batches import limit_arrow_batch_size, iter_text_chunks, sanitize_text
from sigwatch.llm.components import connected_components
from sigwatch.llm.frames import checkpoint_step, expand_struct
from sigwatch.llm.shingles import (
    JaccardMatcher,
    min_required_overlap,
    build_shingle_sets,
)
from sigwatch.llm.tiles import map_tiles
from sigwatch.operators.lookup import fits_broadcast, join_lookup
from sigwatch.sources.scratch import materialize

_EDGE_SCHEMA = "set_id long, partner long"
_SKEW_SAMPLE_SETS = 4096
_MAX_HOT_SHINGLES = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``block_sets`` and ``block_shingles`` limit how much a task compares at once. They do not affect results.
    """

    words: int = 5
    percent: int = 80
    block_sets: int = 256
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive and percent between 1 and 100")


def find_similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Text is lowercased (A to Z only) and split on ASCII whitespace. A text shorter than the shingle size yields one
    shingle. Null or blank text yields none and never matches. Duplicate rows each get an output row. Rows with a null
    id are matched as usual, but ``component_id`` is null only if every member's id is null. Texts are never truncated,
    only ``doc_id`` and ``text`` are read, and empty input produces empty output.
    """
    components = _assign_components(docs, config)
    return components.select(
        "row_key.doc_id", "n_shingles", F.col("first_key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Rows with the same id and text are deduplicated. Null and blank texts never match, so they are all kept.
    """
    key_col, keep_col, salt_col = (
        get_unique_column_name(docs, prefix) for prefix in ("_key", "_stays", "_spread")
    )
    duplicates = _assign_components(docs, config).where(
        "n_shingles > 0 AND (row_key != first_key OR repeated)"
    )
    keep_flags = duplicates.select(
        F.col("row_key").alias(key_col),
        (F.col("row_key") == F.col("first_key")).alias(keep_col),
    )
    keyed = docs.withColumns({key_col: _row_key(), salt_col: F.spark_partition_id()})
    flagged = join_lookup(
        keyed, materialize(keep_flags.distinct()), [key_col], spread_by=salt_col
    )
    deduplicated = flagged.where(F.col(keep_col).isNull())
    if not duplicates.where("repeated").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(F.col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col, salt_col)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs of distinct sets (``doc_id``, ``partner_id``) and each row's ``representative_id``.

    Each set is represented by its smallest document id, and each pair is listed once. The number of pairs is quadratic
    in the size of a near-duplicate cluster; :func:`find_similarity_components` avoids enumerating them.
    """
    rows, sets, members = _prepare_candidates(docs, config)

    def match_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        combined = pa.concat_tables([left, right], promote_options="default")
        ids = combined["set_id"].to_numpy()
        matcher = JaccardMatcher(combined, config.percent)
        right_indices = np.arange(len(left), len(combined))
        matches = [
            (i, j)
            for i in range(len(left))
            for j in matcher.partners(i, right_indices[ids[right_indices] > ids[i]])
        ]
        return pa.table(
            list(ids[np.array(matches, int).reshape(-1, 2)].T), ["set_id", "partner"]
        )

    tile_input = members.selectExpr(
        "cell", "set_id", "rare", "blocks AS left_parts", "blocks AS right_parts"
    )
    tile_input = _join_shingle_sets(tile_input, sets)
    edges = materialize(
        map_tiles(
            tile_input, tile_input, ["cell"], "set_id", match_tile, _EDGE_SCHEMA
        ).distinct()
    )
    doc_id_lookup = rows.where("suspect").select("set_id", "row_key.doc_id")
    edges = join_lookup(
        edges, doc_id_lookup.toDF("set_id", "a"), ["set_id"], spread_by="partner"
    )
    edges = join_lookup(
        edges, doc_id_lookup.toDF("partner", "b"), ["partner"], spread_by="set_id"
    )
    pairs = edges.selectExpr(
        "if(b < a, b, a) AS doc_id", "if(b < a, a, b) AS partner_id"
    )
    return pairs, rows.select(
        "row_key.doc_id", F.col("set_key.doc_id").alias("representative_id")
    )


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes rows with null or duplicate ids by text hash."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _prepare_candidates(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their set ids, the full shingle sets of the candidates, and the members of each cell."""
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(_row_key().alias("row_key"), "text")
    rows = checkpoint_step(
        spark, lambda: _flag_candidates(_assign_set_representatives(texts, config))
    )

    @F.arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            build_shingle_sets(chunk, config.words).to_lists()
            for chunk in iter_text_chunks(batches)
        )

    candidates = rows.where("suspect").select("row_key", "set_id", "repeated")
    candidate_texts = join_lookup(
        texts.withColumn("split", F.spark_partition_id()),
        candidates,
        ["row_key"],
        "inner",
        "split",
    )
    if not candidates.where("repeated").isEmpty():
        candidate_texts = candidate_texts.dropDuplicates(["set_id"])
    sets = materialize(
        candidate_texts.select(
            "set_id", compute_shingles(sanitize_text("text")).alias("shingles")
        )
    )
    return (
        rows,
        sets,
        checkpoint_step(
            spark,
            lambda: _assign_cells(_build_rare_prefixes(sets, config.percent), config),
        ),
    )


def _assign_set_representatives(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add each row's extended prefix, and the id and key of the first row with an identical shingle set."""

    def get_prefix_extension(sizes: np.ndarray) -> np.ndarray:
        return sizes // 8 + 4

    @F.arrow_udf(
        "n_shingles long, fingerprint binary, prefix array<long>, may_be_unique long"
    )
    def summarize_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(chunk, config.words)
            min_overlap = min_required_overlap(sets.sizes, config.percent)
            prefix_length = np.minimum(
                sets.sizes, sets.sizes - min_overlap + get_prefix_extension(sets.sizes)
            )
            # Prefixes extended by k and l share at least min(k, l) shingles, and no match is smaller than min_overlap.
            min_shared = np.minimum(min_overlap, get_prefix_extension(min_overlap))
            columns = [
                sets.sizes,
                sets.fingerprints(),
                sets.lowest(prefix_length).to_lists(),
                prefix_length - min_shared,
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_shingles", "fingerprint", "prefix", "may_be_unique"]
            )

    summaries = expand_struct(texts, summarize_sets(sanitize_text("text"))).drop("text")
    rows = materialize(summaries.withColumn("row_no", F.monotonically_increasing_id()))
    # The first and last rows with the smallest key differ only if that key is duplicated.
    duplicates = (
        rows.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("row_key", "row_no")).alias("first"),
            F.min(F.struct("row_key", (-F.col("row_no")).alias("negated"))).alias(
                "last"
            ),
        )
    )
    duplicates = materialize(
        duplicates.where("copies > 1").selectExpr(
            "fingerprint", "first", "-last.negated AS last_no"
        )
    )
    return join_lookup(
        rows, duplicates, ["fingerprint"], spread_by="row_no"
    ).withColumns(
        {
            "set_id": F.coalesce("first.row_no", "row_no"),
            "set_key": F.coalesce("first.row_key", "row_key"),
            "repeated": F.coalesce(
                F.col("first.row_no") != F.col("last_no"), F.lit(False)
            ),
        }
    )


def _flag_candidates(rows: DataFrame) -> DataFrame:
    """Set ``suspect`` on representatives that share enough prefix shingles with other prefixes to possibly match."""
    is_representative = (F.col("set_id") == F.col("row_no")) & (F.col("n_shingles") > 0)
    postings = rows.where(is_representative).select(
        "row_no", F.explode("prefix").alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("sets")
    )
    unique_counts = (
        shingle_counts.where("sets = 1")
        .groupBy("row_no")
        .agg(F.count("*").alias("unique"))
    )
    is_candidate = is_representative & (
        F.coalesce("unique", F.lit(0)) <= F.col("may_be_unique")
    )
    with_counts = rows.join(unique_counts, "row_no", "left")
    return with_counts.select(
        "row_key",
        "n_shingles",
        "set_id",
        "set_key",
        "repeated",
        is_candidate.alias("suspect"),
    )


def _build_rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the shingles in each set's rarest-first prefix that also occur in another set.

    ``remaining`` counts the shingle and all more frequent ones in its set. ``typicality`` is the set's mean shingle
    frequency.
    """
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("sets"), F.xxhash64("shingle"), "shingle"
    )
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Repartition first to keep the tie-breaking hash out of the shuffled rows.
    shared_shingles = _with_frequencies(sets).where("sets > 1").repartition("set_id")
    ranked = shared_shingles.withColumns(
        {
            "remaining": F.row_number().over(frequency_window).cast("long"),
            "typicality": F.sum("sets").over(full_set_window) / F.col("size"),
        }
    )
    return materialize(
        ranked.where(100 * F.col("remaining") >= percent * F.col("size")).drop("sets")
    )


def _with_frequencies(sets: DataFrame) -> DataFrame:
    """Explode sets into ``set_id``, ``size`` and ``shingle`` rows, with each shingle's exact frequency in ``sets``.

    Hot shingles are counted by partial aggregation and their counts are broadcast; the rest are counted in one shuffle.
    Sampling only determines which shingles are treated as hot, so it does not affect the counts.
    """

    def explode_shingles(df: DataFrame) -> DataFrame:
        with_size = df.withColumn("size", F.size("shingles").cast("long"))
        return with_size.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )

    def count_by_shingle(df: DataFrame) -> DataFrame:
        return df.groupBy("shingle").agg(F.count("*").alias("sets"))

    sample = sets.sample(min(1.0, _SKEW_SAMPLE_SETS / max(1, sets.count())), seed=0)
    hot_keys = materialize(
        count_by_shingle(explode_shingles(sample))
        .where("sets > 3")
        .orderBy(F.desc("sets"))
        .limit(_MAX_HOT_SHINGLES)
    )
    hot_rows, cold_rows = (
        explode_shingles(sets).join(F.broadcast(hot_keys), "shingle", how)
        for how in ("semi", "anti")
    )
    cold_with_counts = cold_rows.withColumn(
        "sets", F.count("*").over(Window.partitionBy("shingle"))
    )
    return cold_with_counts.unionByName(
        explode_shingles(sets).join(F.broadcast(count_by_shingle(hot_rows)), "shingle")
    )


def _assign_cells(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``cell``, ``set_id``, ``size`` and ``rare`` per member, with its cell's ``hub`` and ``blocks`` count."""
    percent = config.percent
    max_by_typicality = F.max(F.struct("typicality", "set_id"))
    # Matching sets fall in the same or adjacent size bands, so a shingle's sets can be split at any empty band.
    banded = prefixes.withColumn(
        "band", F.floor(F.log("size") / (math.log(100 / percent) + 0.001))
    )
    bands = banded.groupBy("shingle", "band").agg(
        F.count("*").alias("sets"),
        max_by_typicality.alias("leader"),
        F.min("size").alias("smallest"),
    )
    bands = bands.withColumn(
        "run",
        F.col("band")
        - F.row_number().over(Window.partitionBy("shingle").orderBy("band")),
    )
    run_window = Window.partitionBy("shingle", "run")
    cell_lookup = bands.select(
        "shingle",
        "band",
        F.max("leader").over(run_window)["set_id"].alias("cell"),
        F.min("smallest").over(run_window).alias("smallest"),
        F.sum("sets").over(run_window).alias("sets"),
    )
    cell_lookup = materialize(cell_lookup.where("sets > 1").drop("sets"))

    # Positional filter: both sets must have enough shingles remaining from their first shared shingle onwards.
    can_match = (100 + percent) * F.col("remaining") >= percent * (
        F.col("size") + F.col("smallest")
    )
    postings = join_lookup(
        banded, cell_lookup, ["shingle", "band"], "inner", spread_by="set_id"
    ).where(can_match)
    rare_shingles = F.sort_array(F.collect_list("shingle")).alias("rare")
    members = materialize(
        postings.groupBy("cell", "set_id", "size", "typicality").agg(rare_shingles)
    )
    cells = members.groupBy("cell").agg(
        F.count("*").alias("sets"),
        max_by_typicality["set_id"].alias("hub"),
        _block_count(config).alias("blocks"),
    )
    cells = materialize(cells.where("sets > 1").drop("sets"))
    return join_lookup(
        members.drop("typicality"), cells, ["cell"], "inner", spread_by="set_id"
    )


def _block_count(config: SimilarityConfig) -> Column:
    return F.ceil(
        F.greatest(
            F.count("*") / config.block_sets, F.sum("size") / config.block_shingles
        )
    )


def _join_shingle_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each member's ``shingles``. A large cell's hub is replicated to every block, making it a hot join key."""
    if fits_broadcast(members):
        return sets.join(F.broadcast(members), "set_id")
    return join_lookup(
        members.withColumn("copy", F.hash("*")), sets, ["set_id"], "inner", "copy"
    ).drop("copy")


def _find_spanning_edges(
    sets: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a sparse edge list with the same connected components as the full similarity graph.

    Every block of a cell includes the cell's hub. Members connected to the hub are transitively connected to each
    other, which resolves most of a large near-duplicate cluster in linear time. Only the unresolved members are
    compared against all blocks.
    """

    def match_within_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_hub", "descending")])
        ids = block["set_id"].to_numpy()
        indices = np.arange(len(block))
        roots = JaccardMatcher(block, config.percent).roots(
            (i, indices[i + 1 :]) for i in indices[:-1]
        )
        is_unresolved = (roots != 0) & (block["blocks"].to_numpy() > 1)
        return pa.table(
            {
                "cell": block["cell"],
                "set_id": ids,
                "partner": ids[roots],
                "unsettled": is_unresolved,
            }
        )

    def match_across_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        combined = pa.concat_tables([left, right], promote_options="default")
        ids = combined["set_id"].to_numpy()
        right_indices = np.arange(len(left), len(combined))
        roots = JaccardMatcher(combined, config.percent).roots(
            (i, right_indices) for i in range(len(left))
        )
        return pa.table({"set_id": ids, "partner": ids[roots]}).filter(
            ids != ids[roots]
        )

    is_hub = F.col("set_id") == F.col("hub")
    hashed_block = F.array(F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    block_ids = F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        hashed_block
    )
    block_members = members.withColumns(
        {"is_hub": is_hub, "block": F.explode(block_ids)}
    )
    block_members = _join_shingle_sets(block_members, sets)
    block_edges = materialize(
        block_members.groupBy("cell", "block").applyInArrow(
            match_within_block, f"cell long, {_EDGE_SCHEMA}, unsettled boolean"
        )
    )
    edges = block_edges.select("set_id", "partner")
    if block_edges.where("unsettled").isEmpty():
        return edges

    multi_block_members = members.where("blocks > 1")
    unresolved = materialize(
        multi_block_members.join(
            block_edges.where("unsettled"), ["cell", "set_id"], "semi"
        )
    )
    left_block_counts = materialize(
        unresolved.groupBy("cell").agg(_block_count(config).alias("left_parts"))
    )

    def build_tile_input(df: DataFrame) -> DataFrame:
        df = df.selectExpr("cell", "set_id", "rare", "blocks AS right_parts")
        return _join_shingle_sets(
            join_lookup(df, left_block_counts, ["cell"], "inner", spread_by="set_id"),
            sets,
        )

    return edges.union(
        map_tiles(
            build_tile_input(unresolved),
            build_tile_input(multi_block_members),
            ["cell"],
            "set_id",
            match_across_blocks,
            _EDGE_SCHEMA,
        )
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Label each row with ``first_key``, the smallest row key in its connected component."""

    def build_components() -> DataFrame:
        rows, sets, members = _prepare_candidates(docs, config)
        labels = connected_components(_find_spanning_edges(sets, members, config)).toDF(
            "set_id", "component"
        )
        labelled = join_lookup(rows, labels, ["set_id"], spread_by="row_key")
        matched = labelled.where(F.col("component").isNotNull())
        first_keys = materialize(
            matched.groupBy("component").agg(F.min("set_key").alias("first_key"))
        )
        with_first_key = join_lookup(
            labelled, first_keys, ["component"], spread_by="row_key"
        )
        return with_first_key.select(
            "row_key",
            "n_shingles",
            "repeated",
            F.coalesce("first_key", "set_key").alias("first_key"),
        )

    return checkpoint_step(docs.sparkSession, build_components)
