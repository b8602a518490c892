"""Batch scoring jobs: apply a saved preprocessor and model to new rows without refitting."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, run_concurrently
from moodmill.functions.labels import sentiment
from moodmill.functions.literals import named
from moodmill.models.base import Classifier
from moodmill.models.tuning import load_classifier
from moodmill.operators.preparation import FeaturePreprocessor
from moodmill.operators.profiling import require_columns
from moodmill.plans.ingest import ingest_exports
from moodmill.plans.preparation import with_id_and_label, unreserved
from moodmill.plans.reports import report_quality
from moodmill.sources.inputs import round_trip_csv
from moodmill.sources.tables import stored


class Scorer(NamedTuple):
    """A fitted preparation state with the classifier that was trained on its features."""

    state: FeaturePreprocessor
    model: Classifier

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scorer:
        """Load the preprocessor and classifier from a training job's output directory."""
        load_preprocessor = partial(
            FeaturePreprocessor.load, spark, f"{model_dir}/preparation"
        )
        load_model = partial(load_classifier, spark, f"{model_dir}/model")
        return cls(*run_concurrently(spark, load_preprocessor, load_model))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the preprocessor and classifier in the same layout as a training job."""
        save_preprocessor = partial(self.state.save, spark, f"{model_dir}/preparation")
        save_model = partial(self.model.save, spark, f"{model_dir}/model")
        run_concurrently(spark, save_preprocessor, save_model)

    def predict(
        self, df: DataFrame, key: str, label: Column | None = None
    ) -> DataFrame:
        """Return the preprocessed rows with `features`, the true `label` if known, `predicted` and `probability`."""
        model_input = with_id_and_label(
            df, key, F.lit(None) if label is None else label
        )
        return self.model.predict(self.state.transform(model_input))


def _score_and_write(
    df: DataFrame, key: str, label: Column | None, model_dir: str, output_dir: str
) -> DataFrame:
    predictions = stored(
        Scorer.load(df.sparkSession, model_dir).predict(df, key, label),
        f"{output_dir}/predictions",
    )
    if label is not None:
        report_quality(predictions, f"{output_dir}/report")
    return predictions


def score_reviews(
    reviews: DataFrame, target: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Predict review sentiment, and report F1 for the reviews with a valid star rating in `target`."""
    return _score_and_write(
        reviews,
        "row_id",
        sentiment(target) if target in reviews.columns else None,
        model_dir,
        output_dir,
    )


def score_table(
    df: DataFrame, key: str, target: str | None, model_dir: str, output_dir: str
) -> DataFrame:
    """Predict the class of each row, and report F1 if `df` has the `target` column."""
    return _score_and_write(
        df, key, named(target) if target in df.columns else None, model_dir, output_dir
    )


def write_predictions_csv(
    df: DataFrame, key: str, predictions: DataFrame, target: str, path: str
) -> DataFrame:
    """Write the original rows of `df` plus `Predict_<target>` as CSV, and return the data read back.

    The prediction is empty for rows that preprocessing dropped as incomplete.
    """
    return round_trip_csv(_with_predictions(df, key, predictions, target), path)


def _with_predictions(
    df: DataFrame, key: str, predictions: DataFrame, target: str
) -> DataFrame:
    predicted_labels = predictions.select(
        named(unreserved(key)).alias(key), F.col("predicted").alias(f"Predict_{target}")
    )
    return df.join(predicted_labels, key, "left")


def score_exports(
    exports: DataFrame, target: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Ingest and score raw export files (`file_id`, `body`), writing a CSV with `label` and `Predict_<target>`.

    Returns the CSV data read back. Writes `records` (with rejected records quarantined), `predictions`, `report`
    and `csv` to `output_dir`.
    """
    ingested = ingest_exports(exports, f"{output_dir}/records")
    require_columns(ingested, [target], "target column")
    records = checkpoint(ingested.withColumn("row_id", F.monotonically_increasing_id()))
    predictions = score_reviews(records, target, model_dir, output_dir)
    labelled = _with_predictions(
        records.withColumn("label", sentiment(target)), "row_id", predictions, target
    )
    return round_trip_csv(labelled.drop("row_id"), f"{output_dir}/csv")
