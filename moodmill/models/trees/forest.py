"""Fit, cross-validate and apply random forests. A decision tree is represented as a single-tree forest."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import SparseRows, to_dense_matrix, run_starts, to_list_array
from moodmill.execution import (
    broadcasting,
    checkpoint,
    releasing_memory,
    spread,
    get_num_tasks,
    union_all,
)
from moodmill.models.base import (
    FOLD_COUNTS_SCHEMA,
    PREDICTION_TYPE,
    CrossValidationResult,
    Parameters,
    TrainingSet,
    split_by_fold,
    fold_confusion_counts,
    argmax_predictions,
    with_prediction,
)
from moodmill.models.storage import save_model
from moodmill.models.trees.blocks import Blocks
from moodmill.models.trees.growth import (
    MAX_NODE_BYTES,
    TreeMemoryLimitError,
    grow_trees,
)
from moodmill.models.trees.nodes import (
    UNLIMITED_DEPTH,
    LEAF,
    TreeLevels,
    accumulate_probabilities,
    left_child_indices,
    create_leaf_nodes,
    prune_trees,
    iter_row_batches,
    slice_trees,
)
from moodmill.models.trees.recipes import ForestSettings
from moodmill.operators.sampling import N_FOLDS, NO_FOLD

NODE_BYTES_PER_BATCH = 2**27


@dataclass(frozen=True)
class Forest:
    """Tree ensemble that predicts the class with the highest mean probability across the leaves a row reaches."""

    classes: list[str]
    levels: TreeLevels

    KIND = "forest"

    def predict(self, rows: DataFrame) -> DataFrame:
        def classify(features: pa.Array) -> pa.Array:
            probability_sums = np.empty((len(features), len(self.classes)))
            for row_slice in iter_row_batches(len(features), self.levels):
                *_, batch_sums = accumulate_probabilities(
                    SparseRows.from_arrow(features[row_slice]),
                    self.levels,
                    [(UNLIMITED_DEPTH, 0)],
                )
                probability_sums[row_slice] = batch_sums[:, 0]
            return argmax_predictions(
                self.classes, probability_sums / len(self.levels[0])
            )

        return with_prediction(
            spread(rows, "id"), F.arrow_udf(classify, PREDICTION_TYPE)("features")
        )

    def rules(self, feature_names: Sequence[str]) -> Iterator[dict[str, Any]]:
        """Yield a record per node with its split condition, if any, and statistics of the training rows that reach it.

        A root's `node_id` is 1, and node k sends rows whose feature is at most its threshold to 2k, others to 2k + 1.
        """
        node_ids = [1] * len(self.levels[0])
        for node, node_id in zip(np.concatenate(self.levels), node_ids):
            is_split = node["feature"] != LEAF
            n_rows = int(node["counts"].sum())
            if is_split:
                node_ids += [2 * node_id, 2 * node_id + 1]
            yield {
                "tree": node["tree"],
                "node_id": node_id,
                "feature": feature_names[node["feature"]] if is_split else None,
                "threshold": node["threshold"] if is_split else None,
                "n_rows": n_rows,
                "gini": 1 - np.square(node["counts"] / n_rows).sum(),
                "predicted": self.classes[node["counts"].argmax()],
            }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per `node`, numbered breadth-first, with its per-class training row counts in `counts`.

        Rows whose `feature` is at most `threshold` go to node `left`, and the rest go to node `left + 1`.
        """
        nodes = np.concatenate(self.levels)
        is_leaf = nodes["feature"] == LEAF
        table = pa.table(
            {
                "node": np.arange(len(nodes)),
                "tree": nodes["tree"],
                "depth": np.repeat(
                    np.arange(len(self.levels), dtype=np.int32),
                    list(map(len, self.levels)),
                ),
                "feature": pa.array(nodes["feature"].copy(), mask=is_leaf),
                "threshold": pa.array(nodes["threshold"].copy(), mask=is_leaf),
                "left": pa.array(left_child_indices(self.levels), mask=is_leaf),
                "counts": to_list_array(
                    np.arange(len(nodes) + 1) * len(self.classes),
                    nodes["counts"].ravel(),
                ),
            }
        )
        save_model(spark, path, {"kind": self.KIND, "classes": self.classes}, table)

    @classmethod
    def restore(cls, description: dict[str, Any], parameters: DataFrame) -> Forest:
        table = parameters.toArrow().sort_by("node")
        nodes = create_leaf_nodes(
            table["tree"].to_numpy(), to_dense_matrix(table["counts"])
        )
        nodes["feature"] = table["feature"].fill_null(LEAF).to_numpy()
        nodes["threshold"] = table["threshold"].fill_null(0.0).to_numpy()
        return cls(
            description["classes"],
            np.split(nodes, run_starts(table["depth"].to_numpy())[1:]),
        )


def fit_forest(data: TrainingSet, **parameters: Any) -> Forest:
    """Fit a forest configured by `ForestSettings(**parameters)`."""
    data.require_rows()
    tree_configs = ForestSettings(**parameters).recipes(data.width)
    blocks = Blocks.of(
        replace(data, rows=data.rows.withColumn("fold", F.lit(0))), len(tree_configs)
    )
    return Forest(data.classes, grow_trees(blocks, tree_configs))


def _group_nested_forests(
    grid: Sequence[Parameters],
) -> list[tuple[ForestSettings, dict[int, ForestSettings]]]:
    """Group the combinations that can be derived from one largest forest, and return its settings with each group.

    A lower `n_estimators` takes a prefix of its trees; a lower `max_depth` or higher `min_samples_split` prunes them.
    """
    members_by_key = defaultdict(dict)
    for combination, parameters in enumerate(grid):
        settings = ForestSettings(**parameters)
        members_by_key[
            replace(settings, n_estimators=1, max_depth=0, min_samples_split=0)
        ][combination] = settings
    groups = []
    for base_settings, members in members_by_key.items():
        tree_counts, depths, min_splits = zip(
            *((member.n_estimators, *member.pruning) for member in members.values())
        )
        largest = replace(
            base_settings,
            n_estimators=max(tree_counts),
            max_depth=max(depths),
            min_samples_split=min(min_splits),
        )
        groups.append((largest, members))
    return groups


class _ForestFit(NamedTuple):
    """A fit of the `largest` forest in a group of nested forests, with one fold held out."""

    largest: ForestSettings
    members: dict[int, ForestSettings]
    held_out_fold: int


def _score_forest(
    rows: pa.RecordBatch, fit: _ForestFit, levels: TreeLevels, classes: list[str]
) -> Iterator[pa.RecordBatch]:
    pruning_limits = sorted({member.pruning for member in fit.members.values()})
    for batch in (rows[row_slice] for row_slice in iter_row_batches(len(rows), levels)):
        running_sums = accumulate_probabilities(
            SparseRows.from_arrow(batch["features"]), levels, pruning_limits
        )
        for n_trees, probability_sums in enumerate(running_sums, 1):
            for combination, member in fit.members.items():
                if member.n_estimators == n_trees:
                    predicted = probability_sums[
                        :, pruning_limits.index(member.pruning)
                    ].argmax(axis=1)
                    yield fold_confusion_counts(
                        combination,
                        fit.held_out_fold,
                        classes,
                        batch["code"].to_numpy(),
                        predicted,
                    )


def _held_out_confusion_counts(
    data: TrainingSet,
    fit_ranges: list[tuple[_ForestFit, tuple[int, int]]],
    levels: TreeLevels,
) -> DataFrame:
    """Compute held-out confusion counts for every combination of each fit, given the fit's range of trees in `levels`."""
    classes = data.classes
    rows = data.scored_rows.repartition(get_num_tasks(data.spark, data.n_rows), "id")
    with broadcasting(data.spark, levels) as levels_bc:

        @releasing_memory
        def count_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fold, held_out_rows in split_by_fold(batches):
                for fit, tree_range in fit_ranges:
                    if fit.held_out_fold == fold:
                        yield from _score_forest(
                            held_out_rows,
                            fit,
                            slice_trees(levels_bc.value, *tree_range),
                            classes,
                        )

        encoded_df = rows.select("fold", data.label_code.alias("code"), "features")
        return checkpoint(encoded_df.mapInArrow(count_predictions, FOLD_COUNTS_SCHEMA))


def cross_validate_forests(
    data: TrainingSet, grid: Sequence[Parameters]
) -> CrossValidationResult:
    """Cross-validate `grid` by fitting one forest per nested group and fold, and scoring every combination from those.

    The counts are identical to those from fitting each combination and fold separately. Forests are grown in
    batches that share scans and are discarded once scored; a batch that exceeds the memory limit is retried at half
    the size. Single trees are cheap enough to also fit on all rows, which saves a separate refit.
    """
    groups = _group_nested_forests(grid)
    pending = [_ForestFit(*group, fold) for group in groups for fold in range(N_FOLDS)]
    pending += [
        _ForestFit(largest, members, NO_FOLD)
        for largest, members in groups
        if largest.n_estimators == 1
    ]
    blocks = Blocks.of(data, sum(fit.largest.n_estimators for fit in pending))
    count_dfs, batch_size = [], len(pending)
    while batch := pending[:batch_size]:
        tree_configs = [
            fit.largest.recipes(data.width, fit.held_out_fold) for fit in batch
        ]
        try:
            levels = grow_trees(
                blocks,
                np.concatenate(tree_configs),
                NODE_BYTES_PER_BATCH if len(batch) > 1 else MAX_NODE_BYTES,
            )
        except TreeMemoryLimitError:
            if len(batch) == 1:
                raise
            batch_size = math.ceil(len(batch) / 2)
            continue
        fit_ranges = list(
            zip(batch, pairwise(accumulate(map(len, tree_configs), initial=0)))
        )
        count_dfs.append(_held_out_confusion_counts(data, fit_ranges, levels))
        del pending[:batch_size]

    def refit(combination: int) -> Forest:
        settings = ForestSettings(**grid[combination])
        for fit, tree_range in fit_ranges:
            if fit.held_out_fold == NO_FOLD and combination in fit.members:
                return Forest(
                    data.classes,
                    prune_trees(slice_trees(levels, *tree_range), *settings.pruning),
                )
        return Forest(data.classes, grow_trees(blocks, settings.recipes(data.width)))

    return CrossValidationResult(union_all(count_dfs), refit)
