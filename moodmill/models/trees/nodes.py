"""Array representation of trained trees, and class probability prediction.

A forest is a list of levels, each an array of nodes sorted by tree. The children of a level's n-th split are nodes
2n and 2n + 1 of the next level; a row goes to the left child if its `feature` value is at most `threshold`.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from moodmill.arrays import (
    SparseRows,
    lengths_to_offsets,
    slice_by_cost,
    sorted_distinct,
)

LEAF = -1
UNLIMITED_DEPTH = 2**31 - 1
NODE_VISITS_PER_BATCH = 2**17
FEATURE_VALUES_PER_BATCH = 2**24

TreeLevels = list[np.ndarray]
# The maximum depth, and the minimum number of training rows required to split a node.
PruningLimits = tuple[int, int]


def create_leaf_nodes(tree_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Create leaf nodes with the given training class counts."""
    fields = [
        ("tree", np.int32),
        ("feature", np.int32),
        ("threshold", float),
        ("counts", np.int64, counts.shape[1:]),
    ]
    nodes = np.zeros(len(tree_ids), np.dtype(fields, align=True))
    nodes["tree"], nodes["counts"], nodes["feature"] = tree_ids, counts, LEAF
    return nodes


def slice_trees(levels: TreeLevels, start: int, stop: int) -> TreeLevels:
    """Return trees `start` to `stop - 1`, renumbered from 0."""
    sliced_levels = [
        nodes[
            bisect_left(nodes["tree"], start) : bisect_left(nodes["tree"], stop)
        ].copy()
        for nodes in levels
    ]
    for level in sliced_levels:
        level["tree"] -= start
    return [level for level in sliced_levels if len(level)]


def prune_trees(levels: TreeLevels, max_depth: int, min_split: int) -> TreeLevels:
    """Prune trees to match those that training with a stricter `max_depth` and `min_split` would produce."""
    pruned_levels = []
    is_reachable = np.ones(len(levels[0]), dtype=bool)
    for depth, level in enumerate(levels):
        can_split = (depth < max_depth) & (level["counts"].sum(axis=1) >= min_split)
        pruned_levels.append(level[is_reachable])
        pruned_levels[-1]["feature"][~can_split[is_reachable]] = LEAF
        is_reachable = np.repeat(can_split[level["feature"] != LEAF], 2)
    return [level for level in pruned_levels if len(level)]


def left_child_indices(levels: TreeLevels) -> np.ndarray:
    """Return the index of each node's left child in the concatenated levels. Leaves point to themselves."""
    is_split = np.concatenate(levels)["feature"] != LEAF
    return np.where(
        is_split,
        len(levels[0]) + 2 * lengths_to_offsets(is_split)[:-1],
        np.arange(len(is_split)),
    )


def iter_row_batches(n_rows: int, levels: TreeLevels) -> Iterator[slice]:
    """Yield row slices small enough to densify all the features that the trees split on."""
    return slice_by_cost(
        np.full(n_rows, len(_get_split_features(levels)) + 1), FEATURE_VALUES_PER_BATCH
    )


def _get_split_features(levels: TreeLevels) -> np.ndarray:
    return sorted_distinct(
        np.concatenate([level["feature"][level["feature"] != LEAF] for level in levels])
    )


class _SplitFeatureValues(NamedTuple):
    """The sparse `columns` of the split `features`, with a dense lookup table.

    `places` has shape (features, rows) and indexes into `values`, whose first element is the implicit zero.
    """

    features: np.ndarray
    columns: SparseRows
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows, features: np.ndarray) -> _SplitFeatureValues:
        feature_idx = features.searchsorted(rows.indices)
        is_split_feature = np.append(features, LEAF)[feature_idx] == rows.indices
        projected_rows = SparseRows(
            lengths_to_offsets(is_split_feature)[rows.offsets],
            feature_idx[is_split_feature],
            rows.values[is_split_feature],
        )
        columns = projected_rows.transposed(len(features))
        value_indices = np.zeros(
            (len(features), rows.n_rows), dtype=np.min_scalar_type(len(columns.values))
        )
        value_indices[columns.entry_rows(), columns.indices] = np.arange(
            1, len(columns.values) + 1
        )
        return cls(features, columns, value_indices, np.append(0.0, columns.values))


def _find_leaf_indices(
    feature_values: _SplitFeatureValues, levels: TreeLevels
) -> np.ndarray:
    """Return the leaf index for each tree and row.

    Most sparse rows reach the same leaf as an all-zero row, so only rows that diverge from that path are traversed.
    """
    nodes = np.concatenate(levels)
    left_child = left_child_indices(levels)
    n_rows = feature_values.places.shape[1]
    is_split = nodes["feature"] != LEAF
    thresholds = nodes["threshold"].copy()
    feature_idx = feature_values.features.searchsorted(nodes["feature"])
    zero_path = [np.arange(len(levels[0]))]
    for _ in levels[1:]:
        node_idx = zero_path[-1]
        zero_path.append(
            left_child[node_idx] + (is_split[node_idx] & (thresholds[node_idx] < 0))
        )

    path_splits = np.concatenate(
        [node_idx[is_split[node_idx]] for node_idx in zero_path]
    )
    leaves = np.repeat(zero_path[-1], n_rows)
    if feature_values.columns.lengths[feature_idx[path_splits]].sum() < len(leaves):
        path_columns = feature_values.columns.take(feature_idx[path_splits])
        entry_nodes = np.repeat(path_splits, path_columns.lengths)
        start_nodes = leaves.copy()
        diverges = (path_columns.values > thresholds[entry_nodes]) != (
            thresholds[entry_nodes] < 0
        )
        np.minimum.at(
            start_nodes,
            nodes["tree"][entry_nodes[diverges]] * n_rows
            + path_columns.indices[diverges],
            entry_nodes[diverges],
        )
    else:
        start_nodes = np.repeat(zero_path[0], n_rows)

    active = np.flatnonzero(start_nodes != leaves)
    node_idx, rows, feature_offsets = (
        start_nodes[active],
        active % n_rows,
        feature_idx * n_rows,
    )
    while len(active):
        values = feature_values.values.take(
            feature_values.places.take(feature_offsets.take(node_idx) + rows)
        )
        node_idx = left_child.take(node_idx) + (values > thresholds.take(node_idx))
        if len(remaining := np.flatnonzero(is_split.take(node_idx))) < len(node_idx):
            leaves[active] = node_idx
            active, node_idx, rows = (
                active.take(remaining),
                node_idx.take(remaining),
                rows.take(remaining),
            )
    return leaves.reshape(len(levels[0]), n_rows)


def _node_class_probabilities(
    levels: TreeLevels, pruning_limits: Sequence[PruningLimits]
) -> np.ndarray:
    """Return class probabilities per node and pruning limit. Pruned nodes inherit from their last retained ancestor."""
    max_depth, min_split = np.array(pruning_limits).T
    probs = []
    is_reachable = np.ones((len(levels[0]), len(pruning_limits)), dtype=bool)
    parent_probs = 0.0
    for depth, level in enumerate(levels):
        sizes = level["counts"].sum(axis=1, keepdims=True)
        node_probs = level["counts"] / np.maximum(sizes, 1)
        probs.append(
            np.where(is_reachable[:, :, None], node_probs[:, None], parent_probs)
        )
        parents = np.repeat(np.flatnonzero(level["feature"] != LEAF), 2)
        is_reachable = (depth < max_depth) & (sizes[parents] >= min_split)
        parent_probs = probs[-1][parents]
    return np.concatenate(probs)


def accumulate_probabilities(
    rows: SparseRows, levels: TreeLevels, pruning_limits: Sequence[PruningLimits]
) -> Iterator[np.ndarray]:
    """Yield the running sum of class probabilities after each tree, with shape (rows, pruning limits, classes)."""
    feature_values = _SplitFeatureValues.of(rows, _get_split_features(levels))
    total = np.zeros((rows.n_rows, len(pruning_limits), levels[0]["counts"].shape[1]))
    for tree_slice in slice_by_cost(
        np.full(len(levels[0]), rows.n_rows), NODE_VISITS_PER_BATCH
    ):
        trees = slice_trees(levels, tree_slice.start, tree_slice.stop)
        probs = _node_class_probabilities(trees, pruning_limits)
        for leaves in _find_leaf_indices(feature_values, trees):
            total += probs.take(leaves, axis=0)
            yield total
