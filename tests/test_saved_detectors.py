"""Tests for scoring, perturbation analysis and updates of detectors saved as tables. All logs and trees are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from sigwatch.jobs import updating
from sigwatch.model import forest
from sigwatch.model.forest import Forest
from sigwatch.operators.features import engineer
from sigwatch.plans import inputs

Node = Row("model_id", "tree_no", "node_no", "feature", "split_value", "node_value")


def reference_probability(
    nodes: dict[tuple[int, int], Row], feature_values: dict[str, float]
) -> float:
    """Compute the predicted probability for one row by traversing each tree node by node."""
    log_odds = 0.0
    for tree_no, node_no in (key for key in nodes if key[1] == 1):
        while (tree_no, node_no) in nodes:
            node = nodes[tree_no, node_no]
            if node.feature is None or node.split_value is None:
                break
            node_no = 2 * node_no + (
                not feature_values.get(node.feature, 0.0) < node.split_value
            )
        log_odds += node.node_value
    return 1 / (1 + math.exp(-log_odds))


def log_loss(predictions, column: str) -> float:
    held_out = predictions[predictions.subset == "validation"]
    return -np.log(
        np.where(held_out.spoofed == 1, held_out[column], 1 - held_out[column])
    ).mean()


def test_traversal_stops_at_leaf_incomplete_split_or_missing_child():
    nodes = [Node(1, 0, 1, None, None, 0.5), Node(1, 1, 2, None, None, 1000.0)]
    nodes += [
        Node(1, 2, 1, "a", 3.0, 1.0),
        Node(1, 2, 2, "b", None, 2.0),
        Node(1, 2, 5, None, None, 1000.0),
    ]
    nodes += [
        Node(1, 3, 1, "b", math.nan, 0.0),
        Node(1, 3, 3, "unlisted", 1.0, 0.0),
        Node(1, 3, 6, None, None, 10.0),
    ]
    rows = np.array([[-math.inf, 0], [3, -math.inf]])
    assert Forest.of(nodes, ["a", "b"]).log_odds(
        rows, [(0, 2.0), (0, 3.0), (1, 7.0)]
    ).tolist() == [
        [12.5, 12.5, 11.5, 12.5],
        [11.5, 12.5, 11.5, 11.5],
    ]


def test_perturbation_retraverses_only_rows_whose_decision_path_changes(monkeypatch):
    calls, original_walk = [], forest._walk
    monkeypatch.setattr(
        forest,
        "_walk",
        lambda *args: calls.append(args[1].tolist()) or original_walk(*args),
    )
    nodes = [Node(1, 0, 1, "a", 0.0, 0.0), Node(1, 0, 3, "b", 0.0, 0.0)]
    nodes += [Node(1, 0, node_no, None, None, float(node_no)) for node_no in (2, 6, 7)]
    rows = np.array([[1.0, 1.0], [-1.0, -1.0]])
    perturbations = [(0, 5.0), (0, -5.0), (1, 5.0)]
    assert Forest.of(nodes, ["a", "b"]).log_odds(rows, perturbations).tolist() == [
        [7, 7, 2, 7],
        [2, 6, 2, 2],
    ]
    assert calls == [[0, 1], [1]]


@pytest.mark.parametrize("seed", range(5))
def test_perturbed_scores_match_reference_for_trees_with_missing_nodes(seed):
    rng = np.random.default_rng(seed)
    names = ["a", "b", "c"]
    split_features = [*names * 4, "unlisted", None]
    nodes = [
        Node(
            1,
            tree_no,
            int(node_no),
            rng.choice(split_features),
            float(rng.integers(-2, 3)),
            rng.normal(),
        )
        for tree_no in (2, 0, 1)
        for node_no in rng.permutation(63)[:57] + 1
    ]
    rows = rng.choice([-math.inf, -2, -1, 0, 1, 2, math.inf], (40, 3))
    perturbations = [(index, value) for index in range(3) for value in (-1.0, 0.5, 2.0)]
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes}
    expected = [
        [
            reference_probability(
                nodes_by_key, dict(zip(names, row)) | {names[index]: value}
            )
            for index, value in perturbations
        ]
        for row in rows
    ]
    actual = 1 / (
        1 + np.exp(-Forest.of(nodes, names).log_odds(rows, perturbations)[:, 1:])
    )
    assert actual == pytest.approx(np.array(expected), abs=1e-12)


@pytest.mark.parametrize("threshold", [0.0, 0.1, -0.1, 44.0, 20985473.0, -1.7e38])
def test_saved_split_is_equivalent_to_trained_split_for_float32(threshold):
    split_value = np.float32(updating.next_float32_above(threshold))
    assert (
        float(np.nextafter(split_value, np.float32(-np.inf)))
        <= threshold
        < float(split_value)
    )


def test_batch_fast_path_matches_traversal_for_small_trees_with_missing_nodes(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    names = ["a", "b", "c"]
    split_features = [*names * 4, "unlisted", None]
    split_values = [-1.0, 0.0, 0.1, 1.0, math.nan]
    nodes = [
        Node(
            1,
            tree_no,
            int(node_no),
            rng.choice(split_features),
            rng.choice(split_values),
            rng.normal(),
        )
        for tree_no in range(20)
        for node_no in rng.permutation(63)[:57] + 1
    ]
    rows = rng.choice([-math.inf, -1, 0, 0.1, 1, math.inf, math.nan], (9000, 3)).astype(
        "float32"
    )
    model = Forest.of(nodes, names)
    expected = model.log_odds(rows, [(0, 0.0)])[:, :1]
    monkeypatch.delattr(forest, "_walk")
    assert np.array_equal(model.log_odds(rows), expected)
