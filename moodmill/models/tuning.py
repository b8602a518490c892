"""Classifier registry and hyperparameter tuning with five-fold cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product, zip_longest
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from moodmill.execution import collect_bounded
from moodmill.models import bayes, gaussian, knn, logistic, trees
from moodmill.models.base import (
    Classifier,
    CrossValidationResult,
    Parameters,
    TrainingSet,
)
from moodmill.models.linear import LinearModel
from moodmill.models.storage import read_model
from moodmill.operators.metrics import SCORERS, summary_scores

RANGE_SENTINEL = -1


@dataclass(frozen=True)
class Algorithm:
    """A tunable classifier. `defaults` lists the parameters in grid order, with the first varying slowest."""

    name_format: str
    defaults: Parameters
    fit: Callable[..., Classifier]
    cross_validate: Callable[[TrainingSet, Sequence[Parameters]], CrossValidationResult]

    def combinations(self, grid: Mapping[str, Sequence[Any]]) -> list[Parameters]:
        """Return every parameter combination in `grid`, using defaults for parameters that it omits."""
        if unknown := sorted(set(grid) - set(self.defaults)):
            raise ValueError(
                f"Unknown parameters {unknown}; choose from {list(self.defaults)}"
            )
        choices = (
            expand_values(grid.get(name, [default]))
            for name, default in self.defaults.items()
        )
        return [dict(zip(self.defaults, values)) for values in product(*choices)]


ALGORITHMS = {
    "knn": Algorithm(
        "kNN_K{k}_P{p}_{weights}",
        {"k": 5, "p": 2, "weights": knn.UNIFORM},
        knn.fit_neighbours,
        knn.cross_validate_neighbours,
    ),
    "naive_bayes": Algorithm(
        "NB_Alpha{alpha}_Prior{fit_prior}",
        {"alpha": 1.0, "fit_prior": True},
        bayes.fit_multinomial,
        bayes.cross_validate_multinomial,
    ),
    "gaussian_naive_bayes": Algorithm(
        "GNB_Smoothing{var_smoothing}",
        {"var_smoothing": gaussian.VARIANCE_SMOOTHING},
        gaussian.fit_gaussian,
        gaussian.cross_validate_gaussian,
    ),
    "logistic_regression": Algorithm(
        "LR_C{C}_L1ratio{l1_ratio}",
        {"C": 1.0, "l1_ratio": 0, "max_iter": logistic.MAX_ITERATIONS},
        logistic.fit_logistic,
        logistic.cross_validate_logistic,
    ),
    "decision_tree": Algorithm(
        "DT_{criterion}_D{max_depth}_S{min_samples_split}_L{min_samples_leaf}_{max_features}",
        {
            "criterion": "gini",
            "max_depth": None,
            "min_samples_split": 2,
            "min_samples_leaf": 1,
            "max_features": None,
        },
        trees.fit_forest,
        trees.cross_validate_forests,
    ),
    "random_forest": Algorithm(
        "RF_N{n_estimators}_D{max_depth}_S{min_samples_split}_L{min_samples_leaf}_B{bootstrap}_{max_features}",
        {
            "n_estimators": 100,
            "max_depth": None,
            "min_samples_split": 2,
            "min_samples_leaf": 1,
            "bootstrap": True,
            "max_features": "sqrt",
            "criterion": "gini",
        },
        trees.fit_forest,
        trees.cross_validate_forests,
    ),
}


def get_algorithm(name: str) -> Algorithm:
    if name not in ALGORITHMS:
        raise ValueError(f"Unknown algorithm {name!r}; choose from {list(ALGORITHMS)}")
    return ALGORITHMS[name]


def expand_values(values: Sequence[Any], odd_only: bool = False) -> list[Any]:
    """Expand `[-1, low, high, step]` into an inclusive range, or return any other values unchanged as a list.

    With `odd_only`, the range starts at its first odd number and the step is doubled.
    """
    if not values:
        raise ValueError("A parameter needs at least one value")
    if len(values) != 4 or values[0] != RANGE_SENTINEL:
        return list(values)
    _, low, high, step = values
    return list(
        range(low | 1, high + 1, 2 * step) if odd_only else range(low, high + 1, step)
    )


class Trial(NamedTuple):
    """One parameter combination and its `SCORERS` metrics, averaged over the non-empty folds."""

    name: str
    parameters: Parameters
    scores: dict[str, float | None]
    refit: Callable[[], Classifier]


def grid_search(
    data: TrainingSet,
    algorithm: Algorithm,
    grid: Mapping[str, Sequence[Any]],
    scorer: str = "f1_macro",
) -> list[Trial]:
    """Cross-validate every parameter combination on rows that have a `fold`, and return the trials best first.

    Trials whose scores tie to nine decimal places keep their grid order.
    """
    if scorer not in SCORERS:
        raise ValueError(f"Unknown scorer {scorer!r}; choose from {list(SCORERS)}")
    data.require_rows()
    combinations = algorithm.combinations(grid)
    counts_df, refit = algorithm.cross_validate(data, combinations)
    confusion_df = counts_df.groupBy("combination", "fold", "label", "predicted").agg(
        F.sum("n_rows").alias("n_rows")
    )
    fold_scores_df = summary_scores(confusion_df.coalesce(1), ["combination", "fold"])
    mean_scores_df = fold_scores_df.groupBy("combination").agg(
        F.array(*map(F.avg, SCORERS))
    )
    scores_by_combination = dict(
        collect_bounded(mean_scores_df, len(combinations), "combinations")
    )
    trials = []
    for index, parameters in enumerate(combinations):
        scores = dict(zip_longest(SCORERS, scores_by_combination.get(index, ())))
        trials.append(
            Trial(
                algorithm.name_format.format(**parameters),
                parameters,
                scores,
                partial(refit, index),
            )
        )
    return sorted(trials, key=lambda trial: -round(trial.scores[scorer] or 0.0, 9))


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the classifier saved at `path`, determining its type from the stored metadata."""
    metadata, parameters = read_model(spark, path)
    model_classes = {
        model_cls.KIND: model_cls
        for model_cls in (
            LinearModel,
            gaussian.GaussianModel,
            knn.NeighbourModel,
            trees.Forest,
        )
    }
    if metadata["kind"] not in model_classes:
        raise ValueError(
            f"The model at {path} is no classifier but of the kind {metadata['kind']!r}"
        )
    return model_classes[metadata["kind"]].restore(metadata, parameters)
