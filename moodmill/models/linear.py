"""Models whose class scores are linear in the features: naive Bayes and logistic regression."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import SparseRows, to_dense_matrix, to_list_array
from moodmill.execution import checkpoint
from moodmill.models.base import (
    FOLD_COUNTS_SCHEMA,
    PREDICTION_TYPE,
    TrainingSet,
    split_by_fold,
    fold_confusion_counts,
    argmax_predictions,
    softmax,
    with_prediction,
)
from moodmill.models.storage import save_model

MAX_WEIGHTS = 2**27


def check_model_size(data: TrainingSet, n_copies: int) -> None:
    """Raise ValueError if `n_copies` of the model's weights would exceed `MAX_WEIGHTS`."""
    n_weights = n_copies * len(data.classes) * data.width
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"{n_weights:,} weights are too many; limit the vocabulary (max_terms)"
        )


def batch_fits(
    data: TrainingSet, fits: Sequence, copies_per_fit: int
) -> list[Sequence]:
    """Split `fits` into batches whose combined weights are small enough to hold in memory and send to tasks."""
    check_model_size(data, copies_per_fit)
    batch_size = MAX_WEIGHTS // max(copies_per_fit * len(data.classes) * data.width, 1)
    return [
        fits[start : start + batch_size] for start in range(0, len(fits), batch_size)
    ]


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier that scores each class as its `bias` plus the dot product of its `weights` row and the features.

    Probabilities are the softmax of the scores.
    """

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    KIND = "linear"

    def scores(self, vectors: SparseRows) -> np.ndarray:
        """Return the class scores, with shape (n_rows, n_classes)."""
        return vectors.dot(self.weights.T) + self.bias

    def predict(self, rows: DataFrame) -> DataFrame:
        def classify(features: pa.Array) -> pa.Array:
            return argmax_predictions(
                self.classes, softmax(self.scores(SparseRows.from_arrow(features)))
            )

        return with_prediction(rows, F.arrow_udf(classify, PREDICTION_TYPE)("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        weight_rows = to_list_array(
            np.arange(len(self.classes) + 1) * self.weights.shape[1],
            self.weights.ravel(),
        )
        table = pa.table(
            {
                "label": pa.array(self.classes, pa.string()),
                "bias": self.bias,
                "weights": weight_rows,
            }
        )
        save_model(spark, path, {"kind": self.KIND}, table)

    @classmethod
    def restore(cls, description: dict[str, Any], parameters: DataFrame) -> LinearModel:
        table = parameters.toArrow().sort_by("label")
        return cls(
            table["label"].to_pylist(),
            to_dense_matrix(table["weights"]),
            table["bias"].to_numpy(),
        )


def held_out_confusion_counts(
    data: TrainingSet, models: Mapping[tuple[int, int], LinearModel]
) -> DataFrame:
    """Compute confusion counts for each (combination, fold) model on its held-out fold, in a single scan."""
    classes, stacked_by_fold = data.classes, {}
    for fold in {fold for _, fold in models}:
        fold_models = {
            combination: model
            for (combination, model_fold), model in models.items()
            if model_fold == fold
        }
        weights = np.vstack([model.weights for model in fold_models.values()]).T.copy()
        stacked_by_fold[fold] = (
            list(fold_models),
            weights,
            np.concatenate([model.bias for model in fold_models.values()]),
        )

    def count_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, rows in split_by_fold(batches):
            combinations, weights, bias = stacked_by_fold[fold]
            scores = SparseRows.from_arrow(rows["features"]).dot(weights) + bias
            predictions = scores.reshape(
                rows.num_rows, len(combinations), len(classes)
            ).argmax(axis=2)
            for combination, predicted in zip(combinations, predictions.T):
                yield fold_confusion_counts(
                    combination, fold, classes, rows["code"].to_numpy(), predicted
                )

    encoded_df = data.scored_rows.select(
        "fold", data.label_code.alias("code"), "features"
    )
    return checkpoint(
        encoded_df.filter(F.col("fold").isin(*stacked_by_fold)).mapInArrow(
            count_predictions, FOLD_COUNTS_SCHEMA
        )
    )
