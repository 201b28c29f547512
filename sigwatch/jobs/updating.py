"""Incrementally train saved detectors on a newly labelled log by boosting additional trees."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.scores import LABEL, sigmoid
from sigwatch.model.boosting import Budget, Settings, extend_trees
from sigwatch.model.ensemble import Term
from sigwatch.model.layout import concurrently
from sigwatch.model.registry import NODE_SCHEMA, ModelRegistry
from sigwatch.operators.lookup import join_lookup
from sigwatch.operators.sampling import build_split_expr
from sigwatch.schema import require_columns
from sigwatch.sources.scratch import is_parquet_scan, materialize
from sigwatch.sources.versions import Version, latest_version, new_version

logger = logging.getLogger(__name__)

# The existing trees already capture most of the structure, so new trees are shallow and use a low learning rate.
UPDATE_SETTINGS = Settings(
    learning_rate=0.2,
    max_depth=4,
    subsample=1.0,
    colsample_bytree=1.0,
    scale_pos_weight=4.0,
)
# Node values are quantized to multiples of this step, so their sums do not depend on summation order.
VALUE_STEP = 2.0**-32


def update_detectors(
    registry: ModelRegistry,
    features_df: DataFrame,
    out_dir: str,
    budget: Budget = Budget(),
    settings: Settings = UPDATE_SETTINGS,
) -> DataFrame:
    """Add trees to every detector, with early stopping on validation loss, and publish the updated registry.

    Existing trees, feature names and category codes are preserved, and no trees are added unless they improve the loss.
    The version metadata records each detector's ``losses``, starting at round 0. Completed detectors are checkpointed in
    ``<out_dir>/added``, so a rerun on the same data does not retrain them.

    Returns each detector's ``p_before`` and ``p_after`` for every row, with the numbers of trees kept and trained.
    """
    if not 2 <= budget.patience < budget.max_trees:
        raise ValueError("patience must be at least 2 and below max_trees")
    require_columns(features_df.columns, ["row_id", "spoofed"])
    spark = features_df.sparkSession
    materialized_df = (
        features_df if is_parquet_scan(features_df) else materialize(features_df)
    )
    n_rows = materialized_df.count()
    if n_rows < 2:
        raise ValueError(f"training needs at least two valid rows, not {n_rows}")
    split_expr = build_split_expr(materialized_df)

    def score_features(models: ModelRegistry) -> DataFrame:
        return derive(
            models.score(models.inputs(materialized_df, ["spoofed", "row_id"])),
            spoofed=LABEL,
            subset=split_expr,
        )

    # Materialize one table per detector, so training a detector scans only its own rows.
    scored_by_model = {
        model_id: materialize(score_features(registry.only(model_id)))
        for model_id in registry.manifests
    }
    scored_df = (
        reduce(DataFrame.unionByName, scored_by_model.values())
        if scored_by_model
        else score_features(registry)
    )

    def update_model(model_id: int) -> Version:
        return _train_additional_trees(
            registry,
            model_id,
            scored_by_model[model_id],
            f"{out_dir}/added/{model_id}",
            budget,
            settings,
        )

    versions = dict(
        zip(
            registry.manifests,
            concurrently(spark, n_rows, update_model, registry.manifests),
        )
    )
    new_trees_df = spark.read.schema(NODE_SCHEMA).parquet(
        *(version.path for version in versions.values())
    )
    losses = {
        model_id: version.notes["losses"] for model_id, version in versions.items()
    }
    replace(
        registry,
        trees=registry.trees.unionByName(new_trees_df, allowMissingColumns=True),
    ).save(out_dir, losses=losses)

    tree_counts_df = spark.createDataFrame(
        [
            (model_id, version.notes["n_kept"], len(losses[model_id]) - 1)
            for model_id, version in versions.items()
        ],
        "model_id bigint, n_kept int, n_grown int",
    )
    rescored_df = replace(registry, trees=new_trees_df).score(
        scored_df.withColumnsRenamed({"log_odds": "saved", "p": "p_before"})
    )
    return join_lookup(rescored_df, tree_counts_df, ["model_id"]).select(
        *("model_id", "row_id", "spoofed", "subset", "p_before"),
        *to_aliased_columns(
            p_after=sigmoid("saved + log_odds"), n_kept="n_kept", n_grown="n_grown"
        ),
        *to_aliased_columns(
            patience=str(budget.patience), max_trees=str(budget.max_trees)
        ),
    )


def _train_additional_trees(
    registry: ModelRegistry,
    model_id: int,
    scored_df: DataFrame,
    checkpoint_dir: str,
    budget: Budget,
    settings: Settings,
) -> Version:
    """Boost one detector and publish the retained trees' nodes, or reuse the latest version if its fingerprint matches."""
    spark = scored_df.sparkSession
    feature_names = registry.manifests[model_id]
    last_tree_no = (
        registry.trees.where(F.col("model_id") == model_id)
        .agg(F.max("tree_no"))
        .first()[0]
    )
    n_rows, checksum = scored_df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    fingerprint = [
        n_rows,
        checksum,
        feature_names,
        last_tree_no,
        asdict(budget),
        asdict(settings),
    ]
    version = latest_version(spark, checkpoint_dir)
    if version and version.notes["made_from"] == fingerprint:
        logger.info("detector %d is up to date", model_id)
        return version

    # Training requires at least one feature, even if the detector's manifest is empty.
    feature_exprs = {
        f"input_{index}": f"coalesce(get(inputs, {index}), 0f)"
        for index in range(max(1, len(feature_names)))
    }
    training_df = scored_df.select(
        "row_id", "spoofed", "subset", "log_odds", *to_aliased_columns(**feature_exprs)
    )
    terms, losses = extend_trees(training_df, list(feature_exprs), settings, budget)
    for round_no, loss in enumerate(losses):
        logger.info(
            "detector %d, round %d: validation log loss %.6f", model_id, round_no, loss
        )

    nodes = [
        (model_id, tree_no, *node)
        for tree_no, term in enumerate(terms, last_tree_no + 1)
        for node in _nodes(term, feature_names)
    ]
    with new_version(
        spark, checkpoint_dir, made_from=fingerprint, n_kept=len(terms), losses=losses
    ) as version:
        spark.createDataFrame(nodes, NODE_SCHEMA).write.parquet(
            version.path, mode="append"
        )
    return version


def _nodes(term: Term, feature_names: Sequence[str | None]) -> Iterator[tuple]:
    """Yield the id, feature name, split threshold and weighted value of each tree node."""
    for node_id, node in term.tree.items():
        value = round(term.weight * node.value / VALUE_STEP) * VALUE_STEP
        if node.position is None:
            yield node_id, None, None, value
        else:
            yield node_id, feature_names[node.position], next_float32_above(
                node.threshold
            ), value


def next_float32_above(threshold: float) -> float:
    """Return the smallest float32 above ``threshold``. Training splits on ``<=``, whereas saved trees split on ``<``."""
    nearest = np.float32(threshold)
    return float(
        nearest
        if float(nearest) > threshold
        else np.nextafter(nearest, np.float32(np.inf))
    )
