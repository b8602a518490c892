"""Multinomial logistic regression with an elastic-net penalty.

MLlib fits one model at a time and scans the rows once per iteration, so cross-validating twelve parameter
combinations over five folds takes many thousands of scans. Here all models are trained together: one scan computes the
loss and gradient of every unconverged model, so the whole grid needs only as many scans as its slowest model.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.arrays import SparseRows
from moodmill.execution import broadcasting, cached, union_all
from moodmill.models.base import CrossValidationResult, Parameters, TrainingSet
from moodmill.models.descent import (
    MAX_ITERATIONS,
    LBFGS_HISTORY_SIZE,
    OWLQNOptimizer,
    Moments,
)
from moodmill.models.linear import (
    LinearModel,
    check_model_size,
    held_out_confusion_counts,
    batch_fits,
)
from moodmill.operators.reduction import (
    repartition_deterministically,
    serialize_batches,
    sum_over_partitions,
    deserialize_batches,
)
from moodmill.operators.sampling import N_FOLDS, NO_FOLD

LEAST_ROWS_PER_TASK = 10_000


def _compute_moments(
    rows: DataFrame, n_tasks: int, n_classes: int, width: int
) -> list[np.ndarray]:
    """Return the row counts per fold and class, and each feature's sum and sum of squares."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        counts = np.zeros((N_FOLDS, n_classes))
        sums = np.zeros(width)
        sums_of_squares = np.zeros(width)
        for batch in deserialize_batches(batches):
            vectors = SparseRows.from_arrow(batch["features"])
            np.add.at(counts, (batch["fold"].to_numpy(), batch["code"].to_numpy()), 1)
            sums += np.bincount(vectors.indices, vectors.values, width)
            sums_of_squares += np.bincount(
                vectors.indices, np.square(vectors.values), width
            )
        return [counts, sums, sums_of_squares]

    return sum_over_partitions(rows, n_tasks, aggregate_partition)


def _compute_losses_and_gradients(
    rows: DataFrame, n_tasks: int, optimizers: Mapping[OWLQNOptimizer, int]
) -> Iterator[tuple[float, np.ndarray]]:
    """Return each optimizer's log loss and gradient at its `trial` point, summed over rows outside its held-out fold."""
    trial_points = np.stack([optimizer.trial for optimizer in optimizers], axis=1)
    n_classes, n_models, n_columns = trial_points.shape
    held_out_folds = np.array(list(optimizers.values()))
    with broadcasting(
        rows.sparkSession, trial_points.reshape(-1, n_columns).T.copy()
    ) as weights_bc:

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
            losses = np.zeros(n_models)
            gradients = np.zeros_like(weights_bc.value)
            for batch in deserialize_batches(batches):
                vectors = SparseRows.from_arrow(batch["features"])
                label_index = np.arange(batch.num_rows), batch["code"].to_numpy()
                is_training = batch["fold"].to_numpy()[:, None] != held_out_folds
                scores = (vectors.dot(weights_bc.value) + weights_bc.value[-1]).reshape(
                    -1, n_classes, n_models
                )
                scores -= scores.max(axis=1, keepdims=True)
                residuals = np.exp(scores)
                exp_sums = residuals.sum(axis=1)
                losses += ((np.log(exp_sums) - scores[label_index]) * is_training).sum(
                    axis=0, dtype=float
                )
                residuals *= (is_training / exp_sums)[:, None]
                residuals[label_index] -= is_training
                residuals = residuals.reshape(batch.num_rows, -1)
                gradients += vectors.transposed(n_columns).dot(residuals)
                gradients[-1] += residuals.sum(axis=0)
            return [losses, gradients]

        losses, gradients = sum_over_partitions(
            rows, n_tasks, aggregate_partition, np.float32
        )
    return zip(
        losses,
        gradients.T.reshape(trial_points.shape)
        .swapaxes(0, 1)
        .astype(np.float32, order="C"),
    )


def _to_linear_model(
    classes: list[str], point: np.ndarray, class_sizes: np.ndarray
) -> LinearModel:
    """Build a model from the solution `point`. Classes with no training rows get a -inf bias and are never predicted."""
    point = point.astype(float)
    return LinearModel(
        classes, point[:, :-1], np.where(class_sizes, point[:, -1], -np.inf)
    )


def _fit_batch(
    data: TrainingSet, fold: Column, fits: Sequence[tuple[Parameters, int]]
) -> list[LinearModel]:
    """Fit one model per (parameters, held-out fold) pair."""
    data.require_rows()
    check_model_size(data, len(fits) * LBFGS_HISTORY_SIZE)
    partitioned_df, n_tasks = repartition_deterministically(
        data.rows, "id", data.n_rows, LEAST_ROWS_PER_TASK
    )
    with cached(
        serialize_batches(
            partitioned_df.select(
                fold.alias("fold"), data.label_code.alias("code"), "features"
            )
        )
    ) as rows:
        counts, *sums = _compute_moments(rows, n_tasks, len(data.classes), data.width)
        class_sizes = {
            held_out: counts[np.arange(N_FOLDS) != held_out].sum(axis=0)
            for _, held_out in fits
        }
        moments = Moments(data.n_rows, *sums)
        optimizers = {
            OWLQNOptimizer(class_sizes[held_out], moments, **parameters): held_out
            for parameters, held_out in fits
        }
        while active := {
            optimizer: held_out
            for optimizer, held_out in optimizers.items()
            if optimizer.trial is not None
        }:
            for optimizer, (loss, gradient) in zip(
                active, _compute_losses_and_gradients(rows, n_tasks, active)
            ):
                optimizer.advance(loss, gradient)
    return [
        _to_linear_model(data.classes, optimizer.point, class_sizes[held_out])
        for optimizer, held_out in optimizers.items()
    ]


def fit_logistic(
    data: TrainingSet, C: float, l1_ratio: float, max_iter: int = MAX_ITERATIONS
) -> LinearModel:
    """Fit a model by minimising `C` times the summed log loss plus a penalty on the unstandardised coefficients.

    The penalty is `l1_ratio` times their L1 norm plus `(1 - l1_ratio) / 2` times their squared L2 norm.
    """
    return _fit_batch(
        data,
        F.lit(0),
        [({"C": C, "l1_ratio": l1_ratio, "max_iter": max_iter}, NO_FOLD)],
    )[0]


def cross_validate_logistic(
    data: TrainingSet, grid: Sequence[Parameters]
) -> CrossValidationResult:
    """Cross-validate `grid`, training models in batches that fit in memory and discarding them once scored.

    If a single batch also has room to fit every combination on all rows, the best one needs no separate refit.
    """
    keys = [
        (combination, fold)
        for combination in range(len(grid))
        for fold in (*range(N_FOLDS), NO_FOLD)
    ]
    if len(batch_fits(data, keys, LBFGS_HISTORY_SIZE)) > 1:
        keys = [(combination, fold) for combination, fold in keys if fold != NO_FOLD]
    count_dfs, full_models = [], {}
    for batch in batch_fits(data, keys, LBFGS_HISTORY_SIZE):
        models = dict(
            zip(
                batch,
                _fit_batch(
                    data,
                    F.col("fold"),
                    [(grid[combination], fold) for combination, fold in batch],
                ),
            )
        )
        full_models |= {
            combination: models.pop((combination, fold))
            for combination, fold in batch
            if fold == NO_FOLD
        }
        count_dfs.append(held_out_confusion_counts(data, models))
    return CrossValidationResult(
        union_all(count_dfs),
        lambda combination: full_models.get(combination)
        or fit_logistic(data, **grid[combination]),
    )
