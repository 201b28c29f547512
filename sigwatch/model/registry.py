"""Model registry that stores detectors in three tables: input features, category codes and tree nodes.

Traversal starts at node 1 of each tree and moves from node n to 2n if the 32-bit input is below ``split_value``, else
to 2n + 1. It ends at a node that has no split or lacks that child. A row's log-odds is the sum of its terminal node
values. Nodes are broadcast in size-limited batches and summed within each row, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.functions.expressions import derive
from sigwatch.functions.scores import sigmoid
from sigwatch.model.forest import Change, Forest
from sigwatch.operators.encoding import build_inputs_per_model
from sigwatch.operators.lookup import broadcast_limit
from sigwatch.sources.scratch import materialize
from sigwatch.sources.tables import read_table
from sigwatch.sources.versions import Version, new_version, resolve_path

TABLES = ("saved_models", "saved_categories", "saved_trees")
NODE_SCHEMA = "model_id bigint, tree_no bigint, node_no bigint, feature string, split_value double, node_value double"
_NODE_BYTES = 40


@dataclass(frozen=True)
class ModelRegistry:
    """Saved detectors. Only those present in both ``models`` and ``trees`` are used for scoring."""

    models: DataFrame
    categories: DataFrame
    trees: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelRegistry:
        """Load the registry from a data directory, or from the latest version saved under ``path``."""
        directory, _ = resolve_path(spark, path)
        return cls(*(read_table(spark, directory, name) for name in TABLES))

    def save(self, root: str, **metadata: Any) -> Version:
        """Publish the three tables as a single version."""
        with new_version(self.models.sparkSession, root, **metadata) as version:
            for name, table in zip(TABLES, (self.models, self.categories, self.trees)):
                table.write.parquet(f"{version.path}/{name}.parquet")
        return version

    @cached_property
    def manifests(self) -> dict[int, list[str | None]]:
        """Feature names of each detector that has trees. Safe to collect: this metadata does not grow with the logs."""
        models_with_trees = self.models.join(
            self.trees.select("model_id").distinct(), "model_id"
        )
        return dict(
            sorted(models_with_trees.select("model_id", "feature_names").collect())
        )

    def only(self, model_id: int) -> ModelRegistry:
        """Return a registry that scores with only the given detector."""
        return replace(self, models=self.models.where(F.col("model_id") == model_id))

    def inputs(
        self, features: DataFrame, passthrough_cols: Sequence[str] = ("row_id",)
    ) -> DataFrame:
        """Return each row once per detector, with ``model_id``, ``passthrough_cols`` and that detector's ``inputs``."""
        return build_inputs_per_model(
            features, self.manifests, self.categories, passthrough_cols
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and the spoofing probability ``p`` to rows with a ``model_id`` and its ``inputs``."""
        return derive(
            self.score_changed(df, {}), log_odds="log_odds[0]", p=sigmoid("log_odds[0]")
        )

    def score_changed(
        self, df: DataFrame, overrides_by_model: Mapping[int, Sequence[Change]]
    ) -> DataFrame:
        """Add a ``log_odds`` array: the baseline first, then one entry per feature override, each applied separately.

        If the nodes exceed the broadcast limit, the trees are applied in batches over several passes.
        """
        lengths = [
            F.when(F.col("model_id") == model_id, 1 + len(overrides))
            for model_id, overrides in overrides_by_model.items()
        ]
        df = df.withColumn(
            "log_odds", F.array_repeat(F.lit(0.0), F.coalesce(*lengths, F.lit(1)))
        )
        nodes = self.trees.where(F.col("model_id").isin(list(self.manifests)))
        node_counts = dict(nodes.groupBy("tree_no").count().collect())
        trees_per_pass = max(
            1,
            broadcast_limit(df.sparkSession)
            // (_NODE_BYTES * max(node_counts.values(), default=1)),
        )
        for batch_idx, tree_nos in enumerate(
            batched(sorted(node_counts), trees_per_pass)
        ):
            tree_batch = nodes.where(
                F.col("tree_no").between(tree_nos[0], tree_nos[-1])
            )
            df = (materialize(df) if batch_idx else df).withColumn(
                "log_odds", self._advanced(tree_batch, overrides_by_model)
            )
        return df

    def _advanced(
        self, tree_batch: DataFrame, overrides_by_model: Mapping[int, Sequence[Change]]
    ) -> Column:
        """Return ``log_odds`` plus the output of this batch of trees."""
        nodes = tree_batch.collect()
        forests = {
            model_id: (
                len(names),
                tuple(
                    Forest.of(
                        [node for node in nodes if node.model_id == model_id], names
                    )
                ),
            )
            for model_id, names in self.manifests.items()
        }
        broadcast_forests = tree_batch.sparkSession.sparkContext.broadcast(forests)

        @F.arrow_udf("array<double>")
        def accumulate_log_odds(
            model_ids: pa.Array, inputs: pa.Array, log_odds: pa.Array
        ) -> pa.Array:
            totals = log_odds.values.to_numpy().copy()
            offsets = log_odds.offsets.to_numpy()
            for model_id, (num_features, arrays) in broadcast_forests.value.items():
                row_indices = np.flatnonzero(model_ids.to_numpy() == model_id)
                if not len(row_indices):
                    continue
                matrix = (
                    inputs.take(row_indices)
                    .flatten()
                    .to_numpy()
                    .reshape(len(row_indices), num_features)
                )
                increments = Forest(*arrays).log_odds(
                    matrix, overrides_by_model.get(model_id, ())
                )
                totals[
                    offsets[row_indices, None] + np.arange(increments.shape[1])
                ] += increments
            return pa.ListArray.from_arrays(offsets, totals)

        return accumulate_log_odds("model_id", "inputs", "log_odds")
