"""Vectorized batch inference for decision trees stored as one row per node."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row

# A feature override: (feature index, replacement value).
Change = tuple[int, float]
# Trees up to this size are faster to evaluate column-wise at every node, given at least ROWS_PER_NODE rows per node.
SMALL_TREE_NODES = 255
ROWS_PER_NODE = 32


class Forest(NamedTuple):
    """Nodes stored as parallel arrays, ordered by tree. A missing child is represented by a self-loop."""

    roots: np.ndarray
    tested: np.ndarray
    bounds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[Row], feature_names: Sequence[str | None]) -> Forest:
        """Build a forest from one model's nodes. Node 1 is a tree's root, and node n has children 2n and 2n + 1."""
        nodes = sorted(nodes, key=lambda node: (node.tree_no, node.node_no))
        node_indices = {
            (node.tree_no, node.node_no): idx for idx, node in enumerate(nodes)
        }
        feature_indices = {
            name: feature_names.index(name)
            for name in feature_names
            if name is not None
        }

        def get_child_index(node: Row, side: int) -> int:
            node_idx = node_indices[node.tree_no, node.node_no]
            is_leaf = node.feature is None or node.split_value is None
            return (
                node_idx
                if is_leaf
                else node_indices.get((node.tree_no, 2 * node.node_no + side), node_idx)
            )

        return cls(
            np.array(
                [idx for (_, node_no), idx in node_indices.items() if node_no == 1], int
            ),
            np.array(
                [
                    feature_indices.get(node.feature, len(feature_names))
                    for node in nodes
                ],
                int,
            ),
            np.array([node.split_value for node in nodes], float),
            *(
                np.array([get_child_index(node, side) for node in nodes], int)
                for side in (0, 1)
            ),
            np.array([node.node_value for node in nodes], float),
        )

    def log_odds(
        self, inputs: np.ndarray, overrides: Sequence[Change] = ()
    ) -> np.ndarray:
        """Return each row's log-odds summed over all trees: the baseline first, then one per individual override."""
        # Features that the model does not list map to the appended column of zeros.
        matrix = np.ascontiguousarray(np.column_stack([inputs, np.zeros(len(inputs))]))
        # No node splits on index -1, so that override is a no-op and gives the baseline.
        feature_indices, replacements = np.array([(-1, 0.0), *overrides]).T
        totals = np.zeros((len(matrix), len(feature_indices)))
        columns = None if overrides else np.ascontiguousarray(matrix.T)
        for root, end in pairwise([*self.roots, len(self.values)]):
            tree = self._tree(root, end)
            if overrides or end - root > min(
                SMALL_TREE_NODES, len(matrix) // ROWS_PER_NODE
            ):
                totals += tree._outcomes(matrix, feature_indices, replacements)
            else:
                totals[:, 0] += tree.values.take(tree._stops(columns))
        return totals

    def _tree(self, root: int, end: int) -> Forest:
        split_features, thresholds, lefts, rights, values = (
            array[root:end] for array in self[1:]
        )
        return Forest(
            np.zeros(1, int),
            split_features,
            thresholds,
            lefts - root,
            rights - root,
            values,
        )

    def _stops(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's terminal node in one small tree, selecting between child results from the bottom up."""
        terminals = list(np.arange(len(self.values), dtype=np.uint8)[:, None])
        nodes = zip(range(len(terminals)), *(array.tolist() for array in self[1:5]))
        for node_idx, feature_idx, threshold, left, right in reversed(list(nodes)):
            if left != right:
                goes_left = (columns[feature_idx] < threshold).view(np.uint8)
                terminals[node_idx] = terminals[right] ^ goes_left * (
                    terminals[left] ^ terminals[right]
                )
        return terminals[0]

    def _outcomes(
        self, matrix: np.ndarray, feature_indices: np.ndarray, replacements: np.ndarray
    ) -> np.ndarray:
        """Return one tree's output per row and override, re-traversing only from where a path leaves the baseline."""
        num_overrides = len(feature_indices)
        nodes = np.arange(len(self.values))
        children = np.column_stack([self.rights, self.lefts])
        terminals = _walk(
            matrix,
            np.arange(len(matrix)),
            np.zeros(len(matrix), int),
            self.tested,
            self.bounds,
            children,
        )
        if num_overrides == 1:
            return self.values[terminals, None]

        is_overridden = self.tested[:, None] == feature_indices
        forced_children = np.where(
            replacements < self.bounds[:, None],
            self.lefts[:, None],
            self.rights[:, None],
        )
        exits = self._exits(is_overridden, forced_children)
        has_child = (children != nodes[:, None]).any(axis=1)
        predictions = self.values[exits].take(terminals, axis=0)
        pending = np.flatnonzero(
            (has_child[exits] & (exits != nodes[:, None])).take(terminals, axis=0)
        )
        rows = pending // num_overrides
        override_idx = pending - rows * num_overrides

        # Copy the tree for each override, pointing both branches of any split on its feature at the forced child.
        tree_copies = np.where(
            is_overridden[..., None], forced_children[..., None], children[:, None]
        )
        tree_copies = tree_copies * num_overrides + np.arange(num_overrides)[:, None]
        start_nodes = (
            exits.take(terminals.take(rows) * num_overrides + override_idx)
            * num_overrides
            + override_idx
        )
        end_nodes = _walk(
            matrix,
            rows,
            start_nodes,
            self.tested.repeat(num_overrides),
            self.bounds.repeat(num_overrides),
            tree_copies,
        )
        predictions.ravel()[pending] = self.values.take(end_nodes // num_overrides)
        return predictions

    def _exits(
        self, is_overridden: np.ndarray, forced_children: np.ndarray
    ) -> np.ndarray:
        """Return, per node and override, the first node reached off the path to that node, or the node itself if none."""
        exits = np.zeros(forced_children.shape, int)
        level = self.roots
        while len(level):
            parents = np.concatenate([level, level])
            children = np.concatenate([self.lefts[level], self.rights[level]])
            parents, level = parents[children != parents], children[children != parents]
            next_nodes = np.where(
                is_overridden[parents], forced_children[parents], level[:, None]
            )
            exits[level] = np.where(
                exits[parents] == parents[:, None], next_nodes, exits[parents]
            )
        # If a row stopped because one child is missing, an override may route it to the other child.
        return np.where(
            is_overridden & (exits == np.arange(len(exits))[:, None]),
            forced_children,
            exits,
        )


def _walk(
    matrix: np.ndarray,
    rows: np.ndarray,
    at: np.ndarray,
    tested: np.ndarray,
    bounds: np.ndarray,
    children: np.ndarray,
) -> np.ndarray:
    """Return each row's terminal node, starting from the nodes in ``at``. ``children`` holds (right, left) per node."""
    active = np.arange(len(at))
    offsets = rows * matrix.shape[1]
    terminals = at.copy()
    while len(active):
        # Step twice per iteration: filtering out finished rows costs as much as a step, and extra steps are no-ops.
        for _ in range(2):
            previous = at
            at = children.take(
                2 * at + (matrix.take(offsets + tested.take(at)) < bounds.take(at))
            )
        terminals[active] = at
        moved = np.flatnonzero(at != previous)
        active = active.take(moved)
        offsets = offsets.take(moved)
        at = at.take(moved)
    return terminals
