"""Queries that fit individual models and run grid searches."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.config import REVIEW_GRIDS, Grid
from moodmill.execution import (
    checkpoint,
    run_concurrently,
    create_local_df,
    new_run_folder,
)
from moodmill.models.base import TrainingSet
from moodmill.models.gaussian import GaussianModel, fit_gaussian
from moodmill.models.logistic import fit_logistic
from moodmill.models.storage import read_model
from moodmill.models.trees import Forest, fit_forest
from moodmill.models.tuning import get_algorithm, expand_values, grid_search
from moodmill.operators.metrics import SCORERS
from moodmill.operators.sampling import assign_consecutive_folds, holdout_split
from moodmill.plans.measurements import classify_items, save_measurement_model
from moodmill.plans.reports import report_trials
from moodmill.plans.scoring import Scorer
from moodmill.queries import datasets
from moodmill.queries.datasets import MEASUREMENT_COLUMNS
from moodmill.queries.neighbours import save_specimen_neighbours
from moodmill.sources.tables import read_table

MIN_POSTERIOR = 1e-12


def _save_and_list_weights(
    spark: SparkSession, scorer: Scorer, weight_column: str, bias_column: str
) -> DataFrame:
    """Save a linear text model for scoring and return its weights by label and term."""
    output_dir = new_run_folder(spark, "text-model")
    scorer.save(spark, output_dir)
    _, parameters = read_model(spark, f"{output_dir}/model")
    term_weights = parameters.select(
        "label",
        F.posexplode("weights").alias("term_index", weight_column),
        F.col("bias").alias(bias_column),
    )
    return scorer.state.vocabulary.name_terms(term_weights, ["label"]).select(
        "label", "term", weight_column, bias_column
    )


def naive_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a multinomial naive Bayes sentiment model on TF-IDF vectors and return its parameters."""
    return _save_and_list_weights(
        spark,
        datasets.fit_naive_bayes_scorer(spark, folder),
        "log_likelihood",
        "log_prior",
    )


def logistic_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an elastic-net logistic regression and return its coefficients by sentiment and term."""
    preprocessor, training_set = datasets.vectorize_texts(
        datasets.load_review_texts(spark, folder), folder
    )
    model = fit_logistic(training_set, C=0.4, l1_ratio=0.5, max_iter=5_000)
    return _save_and_list_weights(
        spark, Scorer(preprocessor, model), "coefficient", "intercept"
    )


def _fit_and_save_gaussian(
    spark: SparkSession, folder: str, path: str
) -> GaussianModel:
    model = fit_gaussian(datasets.load_specimen_training_set(spark, folder))
    save_measurement_model(spark, model, MEASUREMENT_COLUMNS, path)
    return model


def _fit_and_save_tree(spark: SparkSession, folder: str, path: str) -> Forest:
    training_set = datasets.load_specimen_training_set(spark, folder)
    tree = fit_forest(
        training_set, max_depth=6, min_samples_split=5, min_samples_leaf=2
    )
    save_measurement_model(spark, tree, MEASUREMENT_COLUMNS, path)
    return tree


def _fit_and_save_forest(
    spark: SparkSession, folder: str, path: str
) -> tuple[Forest, DataFrame]:
    """Fit and save a random forest; return it with the complete specimens and their `split` (train, dev or new)."""
    specimens = datasets.load_complete_specimens(spark, folder)
    is_unlabelled = F.col("species").isNull()
    labelled = holdout_split(specimens.filter(~is_unlabelled), "id", 0.2, "dev")
    training_set = TrainingSet.of(
        labelled.filter("split = 'train'"), len(MEASUREMENT_COLUMNS)
    )
    forest = fit_forest(
        training_set, n_estimators=100, bootstrap=True, max_depth=10, max_features=2
    )
    save_measurement_model(spark, forest, MEASUREMENT_COLUMNS, path)
    return forest, labelled.unionByName(
        specimens.filter(is_unlabelled).withColumn("split", F.lit("new"))
    )


def gaussian_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the species and its posterior probability for each unlabelled specimen with complete measurements."""
    model = _fit_and_save_gaussian(spark, folder, new_run_folder(spark, "gaussian"))
    unlabelled = datasets.load_complete_specimens(spark, folder).filter(
        F.col("species").isNull()
    )
    return model.predict(unlabelled).select("specimen_id", "predicted", "probability")


def decision_tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a decision tree for species classification and return its nodes as readable rules."""
    tree = _fit_and_save_tree(spark, folder, new_run_folder(spark, "tree"))
    schema = "node_id int, feature string, threshold double, n_rows bigint, gini double, predicted string"
    return create_local_df(spark, tree.rules(MEASUREMENT_COLUMNS), schema)


def random_forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a random forest, then predict species and probability for a 20% holdout and unlabelled specimens."""
    forest, specimens = _fit_and_save_forest(
        spark, folder, new_run_folder(spark, "forest")
    )
    is_train = F.col("split") == "train"
    results = forest.predict(specimens.filter(~is_train)).unionByName(
        specimens.filter(is_train), allowMissingColumns=True
    )
    return results.select("specimen_id", "species", "split", "predicted", "probability")


def predict_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Predict per-species probabilities for each unlabelled specimen using four types of saved model."""
    trainers = {
        "neighbours": save_specimen_neighbours,
        "naive_bayes": _fit_and_save_gaussian,
        "tree": _fit_and_save_tree,
        "forest": _fit_and_save_forest,
    }
    unlabelled = read_table(spark, folder, "specimens").filter("species IS NULL")
    output_dir = new_run_folder(spark, "new-items")

    def fit_and_score(model_name: str) -> DataFrame:
        trainers[model_name](spark, folder, f"{output_dir}/{model_name}/model")
        classified = classify_items(
            unlabelled,
            "specimen_id",
            f"{output_dir}/{model_name}/model",
            f"{output_dir}/{model_name}",
        )
        return classified.select(
            "specimen_id", F.col("probabilities").alias(model_name)
        )

    def extract_probability(model_name: str) -> Column:
        probability = F.try_element_at(model_name, "species")
        threshold = MIN_POSTERIOR if model_name == "naive_bayes" else 0.0
        return (
            F.when(probability >= threshold, probability)
            .when(F.col(model_name).isNotNull(), 0.0)
            .alias(f"by_{model_name}")
        )

    scored = run_concurrently(
        spark, *(partial(fit_and_score, model_name) for model_name in trainers)
    )
    classes = F.lit(datasets.load_specimen_training_set(spark, folder).classes)
    joined = reduce(lambda left, right: left.join(right, "specimen_id"), scored)
    return joined.withColumn("species", F.explode(classes)).select(
        "specimen_id", "species", *map(extract_probability, trainers)
    )


def _rank_param_grid(
    training_set: TrainingSet, algorithm: str, grid: Grid, parameter_schema: str
) -> DataFrame:
    cv_set = replace(
        training_set,
        rows=checkpoint(assign_consecutive_folds(training_set.rows, "label", "id")),
    )
    trials = grid_search(cv_set, get_algorithm(algorithm), grid)
    report_trials(
        training_set.spark, trials, new_run_folder(training_set.spark, "grid-scores")
    )
    rows = (
        {**trial.parameters, **trial.scores, "place": rank}
        for rank, trial in enumerate(trials, 1)
    )
    score_schema = ", ".join(f"{metric} double" for metric in SCORERS)
    return create_local_df(
        training_set.spark, rows, f"{parameter_schema}, {score_schema}, place int"
    )


def grid_search_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate 20 k-NN parameter combinations for species classification and rank them by macro F1."""
    grid = {
        "k": expand_values([-1, 1, 10, 1], odd_only=True),
        "p": [1, 2],
        "weights": ["uniform", "distance"],
    }
    return _rank_param_grid(
        datasets.load_specimen_training_set(spark, folder),
        "knn",
        grid,
        "k int, p int, weights string",
    )


def grid_search_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate the naive Bayes sentiment model's smoothing and prior settings and rank them by macro F1."""
    _, training_set = datasets.vectorize_texts(
        datasets.load_review_texts(spark, folder), folder
    )
    return _rank_param_grid(
        training_set,
        "naive_bayes",
        REVIEW_GRIDS["naive_bayes"],
        "alpha double, fit_prior boolean",
    )
