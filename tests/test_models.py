"""Test classifiers and topic models on synthetic data: shared grid fits, persistence and input validation."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, create_local_df
from moodmill.functions.vectors import VECTOR_TYPE, to_dense
from moodmill.models import bayes, gaussian, knn, linear, logistic, trees
from moodmill.models.base import TrainingSet
from moodmill.models.trees import forest
from moodmill.models.tuning import (
    ALGORITHMS,
    expand_values,
    load_classifier,
    grid_search,
)
from moodmill.operators import metrics, reduction
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

N_FEATURES = 12


def generate_labelled_points(n_rows=400, signed=False):
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(n_rows, N_FEATURES)), 1) * (
        rng.random((n_rows, N_FEATURES)) < 0.5
    )
    points = points if signed else np.abs(points)
    return (
        points,
        np.array(list("abc"))[
            (points[:, :3] + rng.normal(0, 0.3, (n_rows, 3))).argmax(axis=1)
        ],
    )


def make_training_set(spark, points, labels):
    rows = (
        {
            "id": row_id,
            "label": label,
            "features": {"indices": np.flatnonzero(point), "values": point[point != 0]},
        }
        for row_id, (point, label) in enumerate(zip(points, labels))
    )
    return TrainingSet.of(
        checkpoint(
            create_local_df(
                spark, rows, f"id bigint, label string, features {VECTOR_TYPE}"
            )
        ),
        N_FEATURES,
    )


def collect_predictions(model, df):
    return collect_rows(
        model.predict(df).select("id", "label", "predicted", "probability")
    )


@pytest.mark.parametrize(
    ("algorithm", "fit", "grid"),
    [
        (
            "decision_tree",
            trees.fit_forest,
            {
                "max_depth": [3, 6],
                "min_samples_split": [40, 2],
                "max_features": ["sqrt"],
            },
        ),
        (
            "random_forest",
            trees.fit_forest,
            {"n_estimators": [3, 7], "max_depth": [3, 5], "min_samples_split": [40, 2]},
        ),
        (
            "naive_bayes",
            bayes.fit_multinomial,
            {"alpha": [30, 0.1], "fit_prior": [False, True]},
        ),
        ("gaussian_naive_bayes", gaussian.fit_gaussian, {"var_smoothing": [0.1, 1e-9]}),
        ("knn", knn.fit_neighbours, {"k": [2, 5], "weights": ["distance", "uniform"]}),
    ],
)
def test_shared_grid_fit_matches_separate_fits(
    spark, monkeypatch, algorithm, fit, grid
):
    # Limit each batch to one or two forests, or to the linear model weights of one parameter combination.
    monkeypatch.setattr(forest, "NODE_BYTES_PER_BATCH", 25_000)
    monkeypatch.setattr(
        linear, "MAX_WEIGHTS", 200 if algorithm == "naive_bayes" else linear.MAX_WEIGHTS
    )
    data = make_training_set(spark, *generate_labelled_points()).with_random_folds()
    combinations = ALGORITHMS[algorithm].combinations(grid)
    counts_df, refit = ALGORITHMS[algorithm].cross_validate(data, combinations)
    shared_fit_counts = Counter()
    for row in collect_rows(counts_df.filter("combination = 0 AND fold = 3")):
        shared_fit_counts[row["label"], row["predicted"]] += row["n_rows"]
    assert_same_rows(
        collect_predictions(refit(0), data.rows),
        collect_predictions(fit(data, **combinations[0]), data.rows),
    )

    standalone_model = fit(
        TrainingSet.of(data.rows.filter("fold != 3"), N_FEATURES), **combinations[0]
    )
    assert shared_fit_counts == Counter(
        (row["label"], row["predicted"])
        for row in collect_predictions(standalone_model, data.rows.filter("fold = 3"))
    )


@pytest.mark.parametrize("method", ["oversample", "smote", "undersample"])
def test_resampling_does_not_leak_across_folds(spark, method):
    """Each row has a unique feature index, so a resampled row's indices identify its source rows."""
    labels = ["a"] * 60 + ["b"] * 20 + ["c"] * 3
    rows = (
        {
            "id": row_id,
            "label": label,
            "features": {"indices": [row_id], "values": [1.0]},
        }
        for row_id, label in enumerate(labels)
    )
    df = checkpoint(
        create_local_df(spark, rows, f"id bigint, label string, features {VECTOR_TYPE}")
    )
    data = TrainingSet.of(df, len(labels)).with_random_folds()
    balanced = data.balanced(method)
    fold_by_id = {row["id"]: row["fold"] for row in collect_rows(data.rows)}
    assert len(set(balanced.sizes.values())) == 1
    for row in collect_rows(balanced.rows):
        assert {fold_by_id[source_id] for source_id in row["features"]["indices"]} == {
            row["fold"]
        }
    for name in (
        ("knn", "naive_bayes", "decision_tree")
        if method == "oversample"
        else ("gaussian_naive_bayes",)
    ):
        grid = ALGORITHMS[name].combinations(
            {"max_depth": [2]} if name == "decision_tree" else {}
        )
        counts_df = ALGORITHMS[name].cross_validate(balanced, grid).counts
        assert dict(counts_df.groupBy("label").sum("n_rows").collect()) == Counter(
            labels
        )


def test_batched_logistic_grid_search_matches_unbatched(spark, monkeypatch):
    data = make_training_set(spark, *generate_labelled_points()).with_random_folds()
    grid = {"C": [1], "max_iter": [2, 6]}
    unbatched_trials = grid_search(data, ALGORITHMS["logistic_regression"], grid)
    monkeypatch.setattr(linear, "MAX_WEIGHTS", 1_500)
    batched_trials = grid_search(data, ALGORITHMS["logistic_regression"], grid)
    assert [trial.scores for trial in batched_trials] == [
        pytest.approx(trial.scores) for trial in unbatched_trials
    ]
    assert unbatched_trials[0].scores != unbatched_trials[1].scores
    np.testing.assert_allclose(
        batched_trials[0].refit().weights,
        unbatched_trials[0].refit().weights,
        atol=1e-4,
    )


@pytest.mark.parametrize(("C", "l1_ratio"), [(5, 0.99), (0.1, 0.5), (1, 0)])
def test_logistic_objective_is_no_worse_than_mllib(spark, monkeypatch, C, l1_ratio):
    monkeypatch.setattr(logistic, "LEAST_ROWS_PER_TASK", 100)
    points, labels = generate_labelled_points(signed=True)
    points[:, -1] = 170 + 10 * points[:, -1]
    data = make_training_set(spark, points, labels)
    model = logistic.fit_logistic(data, C, l1_ratio)
    mllib_df = data.rows.select(
        data.label_code.alias("label"),
        array_to_vector(to_dense(F.col("features"), N_FEATURES)).alias("features"),
    )
    estimator = LogisticRegression(
        regParam=1 / (C * len(points)), elasticNetParam=l1_ratio, standardization=False
    )
    mllib_model = estimator.fit(mllib_df.coalesce(1))
    one_hot = labels[:, None] == np.array(data.classes)
    objectives = [
        brute_force.logistic_objective(points, one_hot, weights, bias, C, l1_ratio)[0]
        for weights, bias in (
            (model.weights, model.bias),
            (
                mllib_model.coefficientMatrix.toArray(),
                mllib_model.interceptVector.toArray(),
            ),
        )
    ]
    assert objectives[0] <= 1.0005 * objectives[1]


@pytest.mark.parametrize(
    "fit",
    [
        bayes.fit_multinomial,
        gaussian.fit_gaussian,
        knn.fit_neighbours,
        lambda data: trees.fit_forest(
            data, n_estimators=4, bootstrap=True, max_depth=4
        ),
    ],
    ids=["linear", "gaussian", "neighbours", "forest"],
)
def test_save_and_load_preserves_predictions(spark, tmp_path, fit):
    data = make_training_set(spark, *generate_labelled_points())
    model = fit(data)
    model.save(spark, str(tmp_path))
    assert_same_rows(
        collect_predictions(load_classifier(spark, str(tmp_path)), data.rows),
        collect_predictions(model, data.rows),
        tolerance=0,
    )


@pytest.mark.parametrize("algorithm", ALGORITHMS)
@pytest.mark.parametrize("labels", ["a", "aaaaaab"])
def test_grid_search_handles_classes_with_fewer_rows_than_folds(
    spark, algorithm, labels
):
    data = make_training_set(
        spark, generate_labelled_points(len(labels))[0], labels
    ).with_random_folds()
    (trial,) = grid_search(data, ALGORITHMS[algorithm], {})
    assert {
        row["predicted"] for row in collect_predictions(trial.refit(), data.rows)
    } <= set(labels)


def test_iterative_fit_is_unaffected_by_cache_eviction(spark, monkeypatch):
    data = make_training_set(spark, *generate_labelled_points())
    baseline_model = logistic.fit_logistic(data, C=1, l1_ratio=0.5)

    def clear_cache_and_sum(*args):
        spark.catalog.clearCache()
        return reduction.sum_over_partitions(*args)

    monkeypatch.setattr(logistic, "sum_over_partitions", clear_cache_and_sum)
    np.testing.assert_array_equal(
        logistic.fit_logistic(data, C=1, l1_ratio=0.5).weights, baseline_model.weights
    )


def test_invalid_inputs_raise_errors(spark, tmp_path):
    data = make_training_set(spark, *generate_labelled_points(20, signed=True))
    with pytest.raises(ValueError, match="negative"):
        bayes.fit_multinomial(data)
    with pytest.raises(ValueError, match="Unknown scorer"):
        grid_search(data, ALGORITHMS["knn"], {}, "auc")
    with pytest.raises(ValueError, match="too many"):
        bayes.fit_multinomial(replace(data, width=10**9))
    with pytest.raises(FileNotFoundError, match="the saved model"):
        load_classifier(spark, str(tmp_path))


def test_parameter_ranges_are_inclusive():
    assert expand_values([-1, 4, 8, 2]) == [4, 6, 8]
    assert expand_values([-1, 2, 10, 1], odd_only=True) == [3, 5, 7, 9]
    assert expand_values([2, 4], odd_only=True) == [2, 4]


def test_confusion_matrix_and_f1_match_known_values(spark):
    pairs = zip([0, 1, 2] * 3 + [None], [0, 1, 1, 0, 1, 2, 0, 0, 2, 2])
    counts_df = metrics.confusion_counts(
        spark.createDataFrame(pairs, "label int, predicted int")
    )
    cells = sorted(metrics.full_confusion_matrix(counts_df).collect())
    assert [cell.n_rows for cell in cells] == [3, 0, 0, 1, 2, 0, 0, 1, 2]
    scores = metrics.summary_scores(counts_df).first()
    assert (scores.f1_micro, scores.f1_macro) == pytest.approx(
        (0.7778, 0.7746), abs=5e-5
    )
