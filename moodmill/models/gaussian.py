"""Gaussian naive Bayes for real-valued features. Features absent from a sparse row are treated as 0."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import SparseRows, to_dense_matrix, segment_sums, to_list_array
from moodmill.models.base import (
    FOLD_COUNTS_SCHEMA,
    PREDICTION_TYPE,
    CrossValidationResult,
    Parameters,
    TrainingSet,
    split_by_fold,
    fold_confusion_counts,
    softmax,
    build_predictions,
    with_prediction,
)
from moodmill.models.linear import check_model_size
from moodmill.models.storage import save_model
from moodmill.operators.sampling import N_FOLDS

VARIANCE_SMOOTHING = 1e-9


class _Moments(NamedTuple):
    """The rows, means and population variances of several parts of the data, which the first axis tells apart."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def pooled(self) -> _Moments:
        """Combine the moments of all groups."""
        counts = self.counts.sum(axis=0)
        weights = self.counts / np.maximum(counts, 1)
        means = (weights * self.means).sum(axis=0)
        return _Moments(
            counts,
            means,
            (weights * (self.variances + np.square(self.means - means))).sum(axis=0),
        )

    def without(self, group: int) -> _Moments:
        return _Moments(*(np.delete(moment, group, axis=0) for moment in self))


@dataclass(frozen=True)
class GaussianModel:
    """A Gaussian naive Bayes model with a prior per class and a normal distribution per class and feature."""

    classes: list[str]
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    KIND = "gaussian"

    def log_joints(self, vectors: SparseRows) -> np.ndarray:
        """Return the joint log likelihoods as a rows x classes matrix.

        Start from the score of an all-zero row and add a correction for each stored value. Tiny variances make both
        terms very large, so they are summed in extended precision.
        """
        scores = np.empty((vectors.n_rows, len(self.classes)), dtype=np.longdouble)
        for code, prior in enumerate(self.priors):
            means = self.means[code].astype(np.longdouble)
            variances = self.variances[code]
            zero_terms = np.square(means) / variances
            stored_terms = (
                np.square(vectors.values - means[vectors.indices])
                / variances[vectors.indices]
            )
            distances = zero_terms.sum() + segment_sums(
                stored_terms - zero_terms[vectors.indices], vectors.offsets
            )
            log_prior = math.log(prior) if prior else -math.inf
            scores[:, code] = (
                log_prior - (np.log(2 * math.pi * variances).sum() + distances) / 2
            )
        return scores

    def highest_log_joint(self) -> Column:
        """Return the joint log likelihood of the predicted class, computed from the `features` column."""

        def max_log_joint(features: pa.Array) -> pa.Array:
            return pa.array(
                self.log_joints(SparseRows.from_arrow(features))
                .max(axis=1)
                .astype(float)
            )

        return F.arrow_udf(max_log_joint, "double")("features")

    def predict(self, df: DataFrame) -> DataFrame:
        def classify(features: pa.Array) -> pa.Array:
            scores = self.log_joints(SparseRows.from_arrow(features))
            return build_predictions(
                self.classes, scores.argmax(axis=1), softmax(scores)
            )

        return with_prediction(df, F.arrow_udf(classify, PREDICTION_TYPE)("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        offsets = np.arange(len(self.classes) + 1) * self.means.shape[1]
        list_columns = {
            name: to_list_array(offsets, getattr(self, name).ravel())
            for name in ("means", "variances")
        }
        table = pa.table(
            {
                "label": pa.array(self.classes, pa.string()),
                "prior": self.priors,
                **list_columns,
            }
        )
        save_model(spark, path, {"kind": self.KIND}, table)

    @classmethod
    def restore(cls, metadata: dict[str, Any], params_df: DataFrame) -> GaussianModel:
        table = params_df.toArrow().sort_by("label")
        means = to_dense_matrix(table["means"])
        variances = to_dense_matrix(table["variances"])
        return cls(
            table["label"].to_pylist(), table["prior"].to_numpy(), means, variances
        )


def _compute_moments(data: TrainingSet, fold: Column, n_folds: int) -> _Moments:
    """Compute folds x classes x features moments in one aggregation, appending a dummy feature to count the rows."""
    check_model_size(data, n_folds * len(_Moments._fields))
    with_counter = F.arrays_zip(
        F.array_append("features.indices", data.width),
        F.array_append("features.values", 0.0),
    )
    stats_table = (
        data.rows.select(fold.alias("fold"), data.label_code.alias("code"), "features")
        .select("fold", "code", F.inline(with_counter).alias("feature", "value"))
        .groupBy("fold", "code", "feature")
        .agg(F.count("*"), F.avg("value"), F.var_pop("value"))
        .toArrow()
    )
    folds, codes, features, *stats = (
        column.to_numpy() for column in stats_table.columns
    )
    stored_stats = np.zeros((len(stats), n_folds, len(data.classes), data.width + 1))
    stored_stats[:, folds, codes, features] = stats
    zero_stats = np.zeros_like(stored_stats)
    zero_stats[0] = stored_stats[0, ..., -1:] - stored_stats[0]
    counts, means, variances = _Moments(
        *np.stack([stored_stats, zero_stats], axis=1)
    ).pooled()
    return _Moments(counts[..., -1:], means[..., :-1], variances[..., :-1])


def _build_model(
    classes: list[str], class_moments: _Moments, var_smoothing: float
) -> GaussianModel:
    """Build the model, adding a fraction of the largest overall variance to every variance so that none is 0."""
    epsilon = var_smoothing * (class_moments.pooled().variances.max(initial=0) or 1)
    priors = class_moments.counts[:, 0] / class_moments.counts.sum()
    return GaussianModel(
        classes, priors, class_moments.means, class_moments.variances + epsilon
    )


def fit_gaussian(
    data: TrainingSet, var_smoothing: float = VARIANCE_SMOOTHING
) -> GaussianModel:
    """Fit the class priors and the per-class mean and population variance of each feature."""
    data.require_rows()
    return _build_model(
        data.classes, _compute_moments(data, F.lit(0), 1).pooled(), var_smoothing
    )


def cross_validate_gaussian(
    data: TrainingSet, grid: Sequence[Parameters]
) -> CrossValidationResult:
    """Cross-validate the whole grid in two scans by deriving each fold's model from the other folds' moments."""
    classes = data.classes
    moments = _compute_moments(data, F.col("fold"), N_FOLDS)

    def count_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, batch in split_by_fold(batches):
            train_stats = moments.without(fold).pooled()
            for grid_index, params in enumerate(
                grid if train_stats.counts.any() else ()
            ):
                scores = _build_model(classes, train_stats, **params).log_joints(
                    SparseRows.from_arrow(batch["features"])
                )
                yield fold_confusion_counts(
                    grid_index,
                    fold,
                    classes,
                    batch["code"].to_numpy(),
                    scores.argmax(axis=1),
                )

    encoded_df = data.scored_rows.select(
        "fold", data.label_code.alias("code"), "features"
    )
    counts = encoded_df.mapInArrow(count_predictions, FOLD_COUNTS_SCHEMA)
    return CrossValidationResult(
        counts,
        lambda grid_index: _build_model(classes, moments.pooled(), **grid[grid_index]),
    )
