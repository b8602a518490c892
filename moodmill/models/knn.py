"""k-nearest-neighbours classification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import flatten_lists, positions_within_runs
from moodmill.execution import run_concurrently, union_all
from moodmill.models.base import (
    FOLD_COUNTS_SCHEMA,
    PREDICTION_TYPE,
    CrossValidationResult,
    Parameters,
    TrainingSet,
    split_by_fold,
    fold_confusion_counts,
    build_predictions,
    with_prediction,
)
from moodmill.models.storage import save_model
from moodmill.operators.neighbours import Metric, NeighbourSearch, searchable

UNIFORM, BY_DISTANCE = WEIGHTS = ("uniform", "distance")


def _tally_votes(
    neighbour_lists: pa.Array, classes: list[str], k: int, weights: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class code and per-class vote shares, based on its first k neighbours.

    With distance weighting, votes are weighted by 1 / distance. If any neighbours are at distance 0, only those
    vote, with equal weight. Vote totals that agree to nine decimal places are treated as ties.
    """
    offsets, neighbours = flatten_lists(neighbour_lists)
    row_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    votes = (positions_within_runs(row_indices) < k).astype(float)
    if weights == BY_DISTANCE:
        distances = neighbours.field("distance").to_numpy()
        has_exact_match = distances[offsets[row_indices]] == 0
        votes *= np.divide(
            1, distances, out=(distances == 0).astype(float), where=~has_exact_match
        )
    totals = np.zeros((len(offsets) - 1, len(classes)))
    np.add.at(
        totals,
        (
            row_indices,
            pc.index_in(neighbours.field("label"), pa.array(classes, pa.string())),
        ),
        votes,
    )
    return (
        np.round(totals, 9).argmax(axis=1),
        totals / np.where(np.diff(offsets), totals.sum(axis=1), 1.0)[:, None],
    )


def predict_by_vote(classes: list[str], k: int, weights: str) -> Column:
    """Return a prediction column from the votes of each row's `neighbours`. Ties go to the first class."""

    def count_votes(neighbour_lists: pa.Array) -> pa.Array:
        return build_predictions(
            classes, *_tally_votes(neighbour_lists, classes, k, weights)
        )

    return F.arrow_udf(count_votes, PREDICTION_TYPE)("neighbours")


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model holding the training rows, as a distributed DataFrame, and the voting parameters."""

    known: DataFrame
    classes: list[str]
    width: int
    k: int
    p: int
    weights: str

    KIND = "neighbours"
    SETTINGS = ("classes", "width", "k", "p", "weights")

    def predict(self, df: DataFrame) -> DataFrame:
        vector = searchable(F.col("features"), self.width)
        query_df, train_df = (
            side.withColumn("vector", vector) for side in (df, self.known)
        )
        neighbours_df = (
            NeighbourSearch.between(query_df, train_df, self.k)
            .find(Metric(self.p))
            .drop("vector")
        )
        return with_prediction(
            neighbours_df, predict_by_vote(self.classes, self.k, self.weights)
        ).drop("neighbours")

    def save(self, spark: SparkSession, path: str) -> None:
        settings = {name: getattr(self, name) for name in self.SETTINGS}
        save_model(spark, path, {"kind": self.KIND, **settings}, self.known)

    @classmethod
    def restore(cls, metadata: dict[str, Any], params_df: DataFrame) -> NeighbourModel:
        return cls(params_df, *(metadata[name] for name in cls.SETTINGS))


def _validate_params(k: int, p: int, weights: str) -> None:
    if k < 1 or p < 1 or weights not in WEIGHTS:
        raise ValueError(
            f"Expected k >= 1, p >= 1 and weights in {WEIGHTS}, not {k}, {p} and {weights!r}"
        )


def fit_neighbours(
    data: TrainingSet, k: int = 3, p: int = 2, weights: str = UNIFORM
) -> NeighbourModel:
    """Fit a k-NN classifier that uses the Minkowski distance of order `p`."""
    _validate_params(k, p, weights)
    data.require_rows()
    return NeighbourModel(
        data.rows.select("id", "label", "features"),
        data.classes,
        data.width,
        k,
        p,
        weights,
    )


def cross_validate_neighbours(
    data: TrainingSet, grid: Sequence[Parameters]
) -> CrossValidationResult:
    """Cross-validate with one search per `p` at the largest k, reused for all folds, smaller k and both weightings."""
    for params in grid:
        _validate_params(**params)
    vector = searchable(F.col("features"), data.width)
    max_k = max(params["k"] for params in grid)
    query_df = (
        None
        if data.unbalanced is None
        else data.unbalanced.withColumn("vector", vector)
    )
    search = NeighbourSearch.across_folds(
        data.rows.withColumn("vector", vector), max_k, query_df
    )
    classes = data.classes

    def compute_confusion_counts(p: int) -> DataFrame:
        def count_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fold, batch in split_by_fold(batches):
                for grid_index, params in enumerate(grid):
                    if params["p"] == p:
                        y_pred, _ = _tally_votes(
                            batch["neighbours"], classes, params["k"], params["weights"]
                        )
                        yield fold_confusion_counts(
                            grid_index, fold, classes, batch["code"].to_numpy(), y_pred
                        )

        neighbours_df = search.find(Metric(p)).select(
            "fold", data.label_code.alias("code"), "neighbours"
        )
        return neighbours_df.mapInArrow(count_predictions, FOLD_COUNTS_SCHEMA)

    distance_orders = sorted({params["p"] for params in grid})
    counts = union_all(
        run_concurrently(
            data.spark, *(partial(compute_confusion_counts, p) for p in distance_orders)
        )
    )
    return CrossValidationResult(
        counts, lambda grid_index: fit_neighbours(data, **grid[grid_index])
    )
