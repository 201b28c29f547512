"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.operators.lookup import join_lookup
from sigwatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge table with its ``component``, identified by a member node's id.

    Each iteration draws a new random node order and merges every node into the lowest-ordered node it is connected to
    within any single batch of edges. This shrinks any graph, including a long chain, by a constant factor on average,
    and by far more when related edges are co-located. Node ids are integers; self-loops and edges with a null endpoint
    are ignored. Every iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    edges = materialize(
        edges.toDF("a", "b").selectExpr("bigint(a)", "bigint(b)").where("a != b")
    )
    parent_mappings = []
    while not edges.isEmpty():
        parent_mappings.append(
            parents := _select_parents(edges, seed=len(parent_mappings))
        )
        for join_key, other_col in (("a", "b"), ("b", "a")):
            edges = join_lookup(
                edges,
                parents.toDF(join_key, f"new_{join_key}"),
                [join_key],
                "inner",
                spread_by=other_col,
            )
        edges = edges.where("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(edges.distinct())

    labels = (parent_mappings.pop() if parent_mappings else edges).toDF(
        "node", "component"
    )
    for parents in reversed(parent_mappings):
        labelled_parents = join_lookup(
            parents, labels.toDF("parent", "component"), ["parent"], spread_by="node"
        )
        labels = materialize(
            labelled_parents.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return labels


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    def find_candidate_parents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
            sort_keys, first_idx, local_ids = np.unique(
                _permute_node_ids(endpoints, seed),
                return_index=True,
                return_inverse=True,
            )
            nodes = endpoints[first_idx]
            roots = _label_local_components(*local_ids.reshape(2, -1), len(sort_keys))
            yield pa.record_batch(
                [nodes, nodes[roots], sort_keys[roots]], ["node", "parent", "place"]
            )

    candidates = edges.mapInArrow(
        find_candidate_parents, "node long, parent long, place long"
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("parent", "place").alias("parent"))
    )


def _permute_node_ids(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Map node ids through a seeded pseudorandom permutation of the 64-bit integers."""
    permuted = nodes.view(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        1 << 64, size=2, dtype=np.uint64
    ) | np.uint64(1):
        permuted = (permuted ^ (permuted >> np.uint64(32))) * multiplier
    return permuted.view(np.int64)


def _label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
