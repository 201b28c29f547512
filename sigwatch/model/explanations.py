"""Per-row feature attributions for a detector's predictions.

At each split on a row's decision path, the difference between the child's value and the parent's is attributed to the
split feature. Over all trees, the contributions sum exactly to the row's log-odds minus the log-odds at the roots.
The tree nodes are broadcast and contributions are summed within each row, which avoids a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.functions.expressions import add_pushdown_barrier, derive, quoted
from sigwatch.functions.scores import FIXED_THRESHOLD, is_flagged
from sigwatch.model.boosting import input_array, predict
from sigwatch.model.detector import Detector
from sigwatch.operators.lookup import broadcast_limit
from sigwatch.sources.scratch import materialize, scratch_path

NUM_REASONS = 3
_NODE_BYTES = 36


def compute_contributions(
    detector: Detector, features: DataFrame, threshold: float = 0.0
) -> DataFrame:
    """Return ``row_id``, ``p`` and arrays of ``inputs``, ``texts`` and ``contributions`` for rows meeting the threshold.

    If the model's nodes exceed the broadcast limit, its trees are applied in batches over several passes.
    """
    spark = features.sparkSession
    feature_names = detector.feature_names
    text_cols = set(detector.text_inputs) & set(features.columns)
    text_exprs = ", ".join(
        f"string({quoted(name) if name in text_cols else 'NULL'})"
        for name in feature_names
    )
    scored = predict(
        detector.model,
        detector.encode(derive(features, _texts=f"array({text_exprs})")),
        feature_names,
    )
    flagged = add_pushdown_barrier(scored, "p").where(is_flagged(threshold))
    df = flagged.select(
        "row_id",
        "p",
        input_array(flagged, feature_names).alias("inputs"),
        F.col("_texts").alias("texts"),
        F.array_repeat(F.lit(0.0), len(feature_names)).alias("contributions"),
    )
    nodes = _nodes(spark, detector.model)
    max_tree_size = nodes.agg(F.max("id")).first()[0] + 1
    trees_per_pass = max(1, broadcast_limit(spark) // (_NODE_BYTES * max_tree_size))
    for start in range(0, detector.model.getNumTrees, trees_per_pass):
        tree_batch = nodes.where(
            F.col("tree").between(start, start + trees_per_pass - 1)
        )
        df = (materialize(df) if start else df).withColumn(
            "contributions", _add_tree_contributions(tree_batch)
        )
    return df


def explain(
    detector: Detector,
    features: DataFrame,
    threshold: float = FIXED_THRESHOLD,
    num_reasons: int = NUM_REASONS,
) -> DataFrame:
    """Return up to ``num_reasons`` features that increased each flagged row's log-odds, largest contribution first.

    Numeric features populate ``value`` and text features populate ``category``.
    """
    reason_structs = "transform(contributions, (credit, position) -> struct(-credit AS deficit, position))"
    top_reasons = f"slice(sort_array(filter({reason_structs}, reason -> reason.deficit < 0)), 1, {num_reasons})"
    flagged = compute_contributions(detector, features, threshold).withColumn(
        "names", F.lit(detector.feature_names)
    )
    return flagged.selectExpr(
        "*", f"posexplode({top_reasons}) AS (place, reason)"
    ).selectExpr(
        "row_id",
        "p",
        "place + 1 AS rank_no",
        "names[reason.position] AS feature",
        "if(texts[reason.position] IS NULL, inputs[reason.position], NULL) AS value",
        "texts[reason.position] AS category",
        "-reason.deficit AS contribution",
    )


def _nodes(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """Return the nodes of every tree, numbered from 0 at each root, with their values in log-odds."""
    # Saving the model and reading it back exposes its nodes without using private APIs.
    path = scratch_path(spark, "trees")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree", "nodeData.*"
    )
    # MLlib's margin is half the log-odds.
    value = 2 * F.lit(list(model.treeWeights))[F.col("tree")] * F.col("prediction")
    threshold = F.get("split.leftCategoriesOrThreshold", 0).alias("bound")
    return nodes.select(
        "tree",
        "id",
        value.alias("value"),
        "leftChild",
        "rightChild",
        "split.featureIndex",
        threshold,
    )


def _add_tree_contributions(nodes: DataFrame) -> Column:
    """Add these trees' attributions to ``contributions``, using a vectorized traversal for each batch of rows."""
    table = (
        nodes.toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
        .drop_columns("tree")
    )
    broadcast_nodes = nodes.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    @F.arrow_udf("array<double>")
    def accumulate_contributions(inputs: pa.Array, contributions: pa.Array) -> pa.Array:
        ids, values, lefts, rights, split_features, thresholds = broadcast_nodes.value
        matrix = inputs.flatten().to_numpy().reshape(len(inputs), -1)
        totals = contributions.flatten().to_numpy().reshape(matrix.shape).copy()
        for root in np.flatnonzero(ids == 0):
            rows = np.arange(len(matrix))
            node = np.full(len(matrix), root)
            while (is_internal := lefts[node] >= 0).any():
                rows, node = rows[is_internal], node[is_internal]
                child = root + np.where(
                    matrix[rows, split_features[node]] <= thresholds[node],
                    lefts[node],
                    rights[node],
                )
                totals[rows, split_features[node]] += values[child] - values[node]
                node = child
        return pa.FixedSizeListArray.from_arrays(totals.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return accumulate_contributions("inputs", "contributions")
