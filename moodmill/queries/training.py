"""Queries that run the preprocessing, training and scoring jobs with their default settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.config import REVIEW_DEFAULTS, TABLE_DEFAULTS, PreparationConfig
from moodmill.execution import new_run_folder
from moodmill.functions.vectors import array_sum
from moodmill.models.tuning import load_classifier
from moodmill.operators.preparation import FeaturePreprocessor
from moodmill.plans.preparation import (
    export_splits,
    with_id_and_label,
    prepare_reviews,
    prepare_table,
)
from moodmill.plans.scoring import score_exports, score_reviews, score_table
from moodmill.plans.selection import select_classifier
from moodmill.plans.training import TrainingResult, train_on_reviews, train_on_table
from moodmill.queries import datasets
from moodmill.sources.tables import read_table


def _load_review_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame | None]:
    return read_table(spark, folder, "reviews"), datasets.synthetic_reviews(
        spark, folder
    )


def prepare_classifier_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare and save the train, dev and test features and return a per-row summary."""
    output = new_run_folder(spark, "prepared-reviews")
    prepared = prepare_reviews(
        *_load_review_inputs(spark, folder), "score", REVIEW_DEFAULTS, folder, output
    )
    n_terms = F.size("features.indices") - len(prepared.state.plain_features)
    weight_sum = array_sum(F.slice("features.values", 1, n_terms))
    return prepared.rows.select(
        "row_key",
        "split",
        "label",
        "label_code",
        "anonymous_code",
        n_terms.alias("n_terms"),
        weight_sum.alias("weight_sum"),
    )


def export_prepared_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Export the splits to CSV without resampling and read back each review's terms and weights."""
    config = REVIEW_DEFAULTS.updated({"preprocessing": {"sampling": ""}})
    output = new_run_folder(spark, "exported")
    prepared = prepare_reviews(
        read_table(spark, folder, "reviews"), None, "score", config, folder, output
    )
    is_term = F.col("kind") == "term"
    is_anonymous = ~is_term & (F.col("feature") == "anonymous")
    reviews = (
        export_splits(prepared, f"{output}/csv")
        .groupBy(F.col("row_id").cast("bigint").alias("row_id"), "split", "label")
        .agg(
            F.max(F.when(is_anonymous, F.col("value").cast("int"))).alias(
                "anonymous_code"
            ),
            F.sort_array(
                F.collect_list(F.when(is_term, F.struct("feature", "value")))
            ).alias("found"),
        )
    )
    array_cols = {
        "terms": F.col("found.feature"),
        "weights": F.col("found.value").cast("array<string>"),
    }
    return reviews.withColumns(
        {name: F.array_join(values, ",") for name, values in array_cols.items()}
    ).drop("found")


def _best_candidate_name(result: TrainingResult) -> Column:
    return F.lit(result.winner.name).alias("combination")


def _train_review_classifier(
    spark: SparkSession, folder: str, algorithm: str
) -> DataFrame:
    config = replace(REVIEW_DEFAULTS, algorithm=algorithm)
    output = new_run_folder(spark, "review-classifier")
    result = train_on_reviews(
        *_load_review_inputs(spark, folder), "score", config, folder, output
    )
    real_df = result.rows.filter("origin = 'real'")
    return real_df.select(
        "row_id", "split", "label", "predicted", _best_candidate_name(result)
    )


def train_knn_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save a k-nearest-neighbours sentiment classifier; return all reviews with dev-split predictions."""
    return _train_review_classifier(spark, folder, "knn")


def train_naive_bayes_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save a naive Bayes sentiment classifier; return all reviews with dev-split predictions."""
    return _train_review_classifier(spark, folder, "naive_bayes")


def train_logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save an elastic-net logistic regression; return all reviews with dev-split predictions."""
    return _train_review_classifier(spark, folder, "logistic_regression")


def train_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Select and save the best of 180 decision trees; return all reviews with dev-split predictions."""
    return _train_review_classifier(spark, folder, "decision_tree")


def train_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Select and save the best of 216 random forests; return all reviews with dev-split predictions."""
    return _train_review_classifier(spark, folder, "random_forest")


def select_best_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tune all five algorithms and save the best on the dev split; return predictions per algorithm and review."""
    output = new_run_folder(spark, "selected-classifier")
    prepared = prepare_reviews(
        *_load_review_inputs(spark, folder), "score", REVIEW_DEFAULTS, folder, output
    )
    real_df = select_classifier(prepared, REVIEW_DEFAULTS, output).filter(
        "origin = 'real'"
    )
    return real_df.select(
        "algorithm", "row_id", "split", "label", "combination", "predicted", "is_best"
    )


def _fit_and_save_bayes_scorer(spark: SparkSession, folder: str) -> str:
    model_path = new_run_folder(spark, "review-classifier")
    datasets.fit_naive_bayes_scorer(spark, folder).save(spark, model_path)
    return model_path


def score_new_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the true and predicted sentiment of each new review, using a saved vocabulary and classifier."""
    reviews = read_table(spark, folder, "new_reviews")
    model_path = _fit_and_save_bayes_scorer(spark, folder)
    scored_df = score_reviews(
        reviews, "score", model_path, new_run_folder(spark, "scored-reviews")
    )
    return scored_df.select("row_id", "label", "predicted")


def predict_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Score the raw exports, write them to CSV and read back each record with its true and predicted sentiment."""
    exports = read_table(spark, folder, "review_files")
    model_path = _fit_and_save_bayes_scorer(spark, folder)
    scored_df = score_exports(
        exports, "score", model_path, new_run_folder(spark, "scored-exports")
    )
    return scored_df.withColumnRenamed("Predict_score", "predicted")


def prepare_table_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved numeric, categorical, boolean and text features of each complete labelled message."""
    messages = read_table(spark, folder, "messages")
    output = new_run_folder(spark, "prepared-table")
    prepared = prepare_table(
        messages, "message_id", "label", TABLE_DEFAULTS, folder, output
    )
    return prepared.state.spell_out(prepared.rows, "message_id")


def prepare_imputed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the preprocessor on the labelled messages and transform all messages without dropping any rows.

    Missing values are imputed with the median or mode, numeric columns are scaled to the training range,
    categorical columns are one-hot encoded, and text is converted to unigram and bigram counts of lemmas.
    """
    messages = read_table(spark, folder, "messages")
    feature_cols = messages.drop("message_id", "label").columns
    config = PreparationConfig(
        missing_values="impute",
        impute_strategy="median",
        cat2num="one_hot",
        text_process="bow",
    )
    df = with_id_and_label(messages, "message_id", F.col("label"))
    preprocessor, vectors = FeaturePreprocessor.fit_transform(
        df, feature_cols, F.col("label").isNotNull(), config, folder
    )
    return preprocessor.spell_out(vectors, "message_id")


def _train_message_classifier(
    spark: SparkSession, folder: str, output: str, settings: dict | None = None
) -> TrainingResult:
    messages = read_table(spark, folder, "messages")
    return train_on_table(
        messages,
        "message_id",
        "label",
        TABLE_DEFAULTS.updated(settings or {}),
        folder,
        output,
    )


def train_table_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save a decision tree for the messages; return all messages with dev-split predictions."""
    result = _train_message_classifier(
        spark, folder, new_run_folder(spark, "table-classifier")
    )
    best_params = result.winner.parameters
    reported_params = {
        "criterion": best_params["criterion"],
        "max_depth": best_params["max_depth"],
        "min_split": best_params["min_samples_split"],
    }
    param_cols = (F.lit(value).alias(name) for name, value in reported_params.items())
    return result.rows.select("message_id", "split", "label", "predicted", *param_cols)


def train_balanced_table_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save a logistic regression for the messages, oversampling to improve recall on the rare spam class."""
    settings = {
        "algorithm": "logistic_regression",
        "logistic_regression": {"C": [0.1, 1]},
        "estimator": "recall_macro",
        "preprocessing": {"sampling": "oversample", "cat2num": "one_hot"},
    }
    result = _train_message_classifier(
        spark, folder, new_run_folder(spark, "table-classifier"), settings
    )
    return result.rows.select(
        "message_id", "split", "label", "predicted", _best_candidate_name(result)
    )


def train_gaussian_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a Gaussian naive Bayes model; return all messages with its dev-split predictions."""
    output = new_run_folder(spark, "table-classifier")
    is_dev = F.col("split") == "dev"
    prepared_df = _train_message_classifier(
        spark, folder, output, {"algorithm": "gaussian_naive_bayes"}
    ).prepared.rows
    model = load_classifier(spark, f"{output}/model")
    dev_df = model.predict(prepared_df.filter(is_dev)).withColumn(
        "log_joint", model.highest_log_joint()
    )
    result_df = dev_df.unionByName(
        prepared_df.filter(~is_dev), allowMissingColumns=True
    )
    return result_df.select("message_id", "split", "label", "predicted", "log_joint")


def predict_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the class of each complete unlabelled message using the saved message classifier."""
    model_path = new_run_folder(spark, "table-classifier")
    _train_message_classifier(spark, folder, model_path)
    unlabelled_df = (
        read_table(spark, folder, "messages")
        .filter(F.col("label").isNull())
        .drop("label")
    )
    scored_df = score_table(
        unlabelled_df,
        "message_id",
        None,
        model_path,
        new_run_folder(spark, "scored-table"),
    )
    return scored_df.select("message_id", "predicted")
