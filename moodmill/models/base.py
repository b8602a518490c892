"""The training set, model interface and prediction helpers shared by all classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import to_list_array
from moodmill.execution import checkpoint
from moodmill.functions.hashing import SEED, random_long
from moodmill.functions.literals import lookup_by_class
from moodmill.operators import balancing
from moodmill.operators.sampling import (
    ClassSizes,
    count_class_sizes,
    sample_with_replacement,
    assign_random_folds,
)
from moodmill.operators.smote import generate_synthetic_rows

Parameters = dict[str, Any]

PREDICTION_TYPE = (
    "struct<predicted: string, probability: double, probabilities: array<double>>"
)
PREDICTION_COLUMNS = ("predicted", "probability", "probabilities")
FOLD_COUNTS_SCHEMA = (
    "combination int, fold int, label string, predicted string, n_rows bigint"
)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with a unique bigint `id`, a string `label` and sparse `features` of dimension `width`.

    Training scans the rows several times, so they should be checkpointed or read directly from a table. A
    resampled set keeps its original rows in `unbalanced`.
    """

    rows: DataFrame
    width: int
    sizes: ClassSizes
    unbalanced: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, width: int) -> TrainingSet:
        """Build a training set from `df` and count the rows per class."""
        return cls(
            df.select("id", "label", "features"), width, count_class_sizes(df, "label")
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def classes(self) -> list[str]:
        return list(self.sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    @property
    def scored_rows(self) -> DataFrame:
        """The rows used for cross-validation scoring: all original rows, and none added by resampling."""
        return self.rows if self.unbalanced is None else self.unbalanced

    @property
    def label_code(self) -> Column:
        """The index of the row's label in the sorted class list."""
        return lookup_by_class(
            F.col("label"), {name: code for code, name in enumerate(self.sizes)}, "int"
        )

    def require_rows(self) -> None:
        if not self.sizes:
            raise ValueError("There are no rows to train on")

    def with_random_folds(self, seed: int = SEED) -> TrainingSet:
        """Add a `fold` column, stratified by label."""
        return replace(
            self,
            rows=assign_random_folds(self.rows, "label", "id", self.sizes, seed=seed),
        )

    def balanced(self, method: str, seed: int = SEED) -> TrainingSet:
        """Balance the classes using `undersample`, `oversample`, `smote`, `auto` or `none`. Added rows get new ids.

        Assign any folds first, so that each added row shares a fold with its source rows and is held out with
        them. Only the added rows are checkpointed.
        """
        if method == "auto":
            method = balancing.choose_resampling_action(self.sizes)
        if method == "none":
            return self
        if method == "undersample":
            balanced_df = balancing.undersample(
                self.rows, "label", "id", self.sizes, seed
            )
        elif method == "oversample":
            deficits = balancing.compute_class_deficits(self.sizes)
            sampled_df = sample_with_replacement(
                self.rows, "label", "id", self.sizes, deficits, seed
            )
            rekeyed_df = sampled_df.withColumn(
                "id", random_long("copied row", seed, "label", "j")
            ).drop("j")
            balanced_df = self.rows.unionByName(checkpoint(rekeyed_df))
        elif method == "smote":
            smote_df = generate_synthetic_rows(
                self.rows, self.width, self.sizes, seed=seed
            ).select(self.rows.columns)
            balanced_df = self.rows.unionByName(checkpoint(smote_df))
        else:
            raise ValueError(f"Unknown balancing method {method!r}")
        return TrainingSet(
            balanced_df,
            self.width,
            count_class_sizes(balanced_df, "label"),
            self.scored_rows,
        )


class Classifier(Protocol):
    """A fitted classifier. Implementations also define `KIND` and a `restore` method for loading saved models."""

    classes: list[str]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted`, its `probability` and the per-class `probabilities` to a DataFrame with `id` and `features`.

        Ties go to the first class in `classes`.
        """

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""


class CrossValidationResult(NamedTuple):
    """Confusion `counts` in `FOLD_COUNTS_SCHEMA`, and a function to `refit` any parameter combination on all rows."""

    counts: DataFrame
    refit: Callable[[int], Classifier]


def build_predictions(
    classes: list[str], codes: np.ndarray, probabilities: np.ndarray
) -> pa.StructArray:
    """Build a `PREDICTION_TYPE` array from predicted class codes and a rows x classes probability matrix."""
    indices = np.arange(len(codes) + 1)
    labels = pa.array(classes, pa.string()).take(codes)
    columns = [
        labels,
        probabilities[indices[:-1], codes],
        to_list_array(indices * len(classes), probabilities.ravel()),
    ]
    return pa.StructArray.from_arrays(columns, PREDICTION_COLUMNS)


def argmax_predictions(classes: list[str], probabilities: np.ndarray) -> pa.StructArray:
    """Build a `PREDICTION_TYPE` array that predicts the most probable class for each row."""
    return build_predictions(classes, probabilities.argmax(axis=1), probabilities)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert a rows x classes score matrix to probabilities with a row-wise softmax."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(float)
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def with_prediction(df: DataFrame, prediction: Column) -> DataFrame:
    """Add the fields of a `PREDICTION_TYPE` struct as top-level columns."""
    fields = {name: F.col("_prediction")[name] for name in PREDICTION_COLUMNS}
    return (
        df.withColumn("_prediction", prediction).withColumns(fields).drop("_prediction")
    )


def split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by fold, yielding `(fold, batch)` pairs."""
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            yield fold, batch.filter(folds == fold)


def fold_confusion_counts(
    combination: int,
    fold: int,
    classes: list[str],
    y_true: np.ndarray,
    y_pred: np.ndarray,
) -> pa.RecordBatch:
    """Return the confusion counts for one task's held-out rows as a `FOLD_COUNTS_SCHEMA` batch."""
    cells, counts = np.unique(
        y_true.astype(np.int64) * len(classes) + y_pred, return_counts=True
    )
    labels = pa.array(classes, pa.string())
    return pa.record_batch(
        {
            "combination": np.full(len(cells), combination, dtype=np.int32),
            "fold": np.full(len(cells), fold, dtype=np.int32),
            "label": labels.take(cells // len(classes)),
            "predicted": labels.take(cells % len(classes)),
            "n_rows": counts,
        }
    )
