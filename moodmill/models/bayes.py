"""Multinomial naive Bayes for non-negative features such as term weights."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.execution import union_all
from moodmill.models.base import CrossValidationResult, Parameters, TrainingSet
from moodmill.models.linear import (
    LinearModel,
    check_model_size,
    held_out_confusion_counts,
    batch_fits,
)
from moodmill.operators.sampling import N_FOLDS


def _compute_feature_totals(
    data: TrainingSet, fold: Column, n_folds: int
) -> np.ndarray:
    """Collect the feature sums, followed by the row count, per fold and class. The result scales with model size."""
    with_counter = F.arrays_zip(
        F.array_append("features.indices", data.width),
        F.array_append("features.values", 1.0),
    )
    sums = (
        data.rows.select(fold.alias("fold"), data.label_code.alias("code"), "features")
        .select("fold", "code", F.inline(with_counter).alias("feature", "value"))
        .groupBy("fold", "code", "feature")
        .agg(F.sum("value").alias("total"), F.min("value").alias("lowest"))
        .toArrow()
    )
    if (sums["lowest"].to_numpy() < 0).any():
        raise ValueError(
            "Multinomial naive Bayes cannot be trained on negative values; use gaussian_naive_bayes"
        )
    totals = np.zeros((n_folds, len(data.classes), data.width + 1))
    totals[tuple(sums[name].to_numpy() for name in ("fold", "code", "feature"))] = sums[
        "total"
    ].to_numpy()
    return totals


def _build_multinomial_model(
    classes: list[str], totals: np.ndarray, alpha: float, fit_prior: bool
) -> LinearModel:
    smoothed = totals[:, :-1] + max(alpha, 1e-10)
    counts = totals[:, -1]
    priors = counts if fit_prior else np.sign(counts)
    with np.errstate(divide="ignore"):
        log_priors = np.log(priors / priors.sum())
    return LinearModel(
        classes, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), log_priors
    )


def fit_multinomial(
    data: TrainingSet, alpha: float = 1.0, fit_prior: bool = True
) -> LinearModel:
    """Fit a model with smoothed log likelihoods as weights and log priors as biases.

    Unlike in MLlib, the priors are not smoothed.
    """
    data.require_rows()
    check_model_size(data, 1)
    return _build_multinomial_model(
        data.classes, _compute_feature_totals(data, F.lit(0), 1)[0], alpha, fit_prior
    )


def cross_validate_multinomial(
    data: TrainingSet, grid: Sequence[Parameters]
) -> CrossValidationResult:
    """Cross-validate the whole grid in two scans by deriving each fold's model from the other folds' sums."""
    batches = batch_fits(data, range(len(grid)), N_FOLDS)
    totals = _compute_feature_totals(data, F.col("fold"), N_FOLDS)
    train_totals = [
        np.delete(totals, fold, axis=0).sum(axis=0) for fold in range(N_FOLDS)
    ]

    def build_models(grid_indices: Sequence[int]) -> dict[tuple[int, int], LinearModel]:
        return {
            (grid_index, fold): _build_multinomial_model(
                data.classes, train_totals[fold], **grid[grid_index]
            )
            for grid_index in grid_indices
            for fold in range(N_FOLDS)
            if train_totals[fold].any()
        }

    def refit(grid_index: int) -> LinearModel:
        return _build_multinomial_model(
            data.classes, totals.sum(axis=0), **grid[grid_index]
        )

    return CrossValidationResult(
        union_all(
            held_out_confusion_counts(data, build_models(batch)) for batch in batches
        ),
        refit,
    )
