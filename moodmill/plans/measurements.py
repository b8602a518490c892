"""Standalone jobs for all-numeric tables, which need no fitted preprocessor."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.hashing import SEED
from moodmill.functions.literals import named
from moodmill.functions.vectors import assemble_vector
from moodmill.models.base import Classifier, TrainingSet
from moodmill.models.knn import UNIFORM, fit_neighbours
from moodmill.models.tuning import get_algorithm, load_classifier
from moodmill.operators.profiling import drop_incomplete, is_complete, require_columns
from moodmill.operators.sampling import holdout_split
from moodmill.operators.scaling import fit_column_stats
from moodmill.plans.preparation import with_id_and_label, unreserved
from moodmill.plans.reports import report_quality
from moodmill.sources import files
from moodmill.sources.tables import stored

TEST_SIZE = 0.25


def build_measurement_features(
    df: DataFrame, key: str, feature_cols: Sequence[str], target: str | None = None
) -> DataFrame:
    """Return the rows whose measurements are all finite, with `id`, `label` and unscaled `features`."""
    require_columns(df, feature_cols, "measurements")
    complete = drop_incomplete(df, feature_cols).withColumn(
        "_features", assemble_vector(list(map(named, feature_cols)))
    )
    label = named(target) if target else F.lit(None)
    return with_id_and_label(complete, key, label).withColumnRenamed(
        "_features", "features"
    )


def _label_by_last_column(df: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    *feature_cols, target = (name for name in df.columns if name != key)
    return (
        build_measurement_features(
            df.filter(named(target).isNotNull()), key, feature_cols, target
        ),
        feature_cols,
    )


def evaluate_neighbours(
    df: DataFrame,
    key: str,
    output_dir: str,
    k: int = 3,
    weights: str = UNIFORM,
    p: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate k-NN on a random 25% holdout, standardising features with statistics from the train rows.

    The last column is the target. Returns all labelled rows with `split`, plus `predicted` for the test
    rows. Writes `predictions` and `report` to `output_dir`.
    """
    labelled, feature_cols = _label_by_last_column(df, key)
    split_df = holdout_split(labelled, "id", TEST_SIZE, "test", seed)
    is_test = F.col("split") == "test"
    column_stats = fit_column_stats(
        split_df.filter(~is_test), list(map(unreserved, feature_cols))
    )
    standardised = [
        stats.scale(named(name), "standard") for name, stats in column_stats.items()
    ]
    split_df = split_df.withColumn("features", assemble_vector(standardised))
    model = fit_neighbours(
        TrainingSet.of(split_df.filter(~is_test), len(feature_cols)), k, p, weights
    )
    predictions = stored(
        model.predict(split_df.filter(is_test)), f"{output_dir}/predictions"
    )
    report_quality(predictions, f"{output_dir}/report")
    return predictions.unionByName(split_df.filter(~is_test), allowMissingColumns=True)


def save_measurement_model(
    spark: SparkSession, model: Classifier, feature_cols: Sequence[str], path: str
) -> None:
    """Save a classifier together with the ordered list of feature columns it expects."""
    model.save(spark, path)
    files.write_json(spark, f"{path}/measurements.json", list(feature_cols))


def fit_measurement_model(
    df: DataFrame, key: str, path: str, algorithm: str, **parameters: Any
) -> None:
    """Fit `algorithm` on unscaled features, with the last column as the target, and save it for `classify_items`."""
    labelled, feature_cols = _label_by_last_column(df, key)
    estimator = get_algorithm(algorithm)
    (hyperparameters,) = estimator.combinations(
        {name: [value] for name, value in parameters.items()}
    )
    model = estimator.fit(
        TrainingSet.of(labelled, len(feature_cols)), **hyperparameters
    )
    save_measurement_model(df.sparkSession, model, feature_cols, path)


def classify_items(
    items: DataFrame, key: str, model_path: str, output_dir: str
) -> DataFrame:
    """Classify items with a saved model of any type, then write and return the results.

    Adds `predicted_value`, its `probability`, and `probabilities`, a map covering every class of the model.
    These are null for items with a missing measurement.
    """
    spark = items.sparkSession
    feature_cols = files.read_json(
        spark, f"{model_path}/measurements.json", "the saved model"
    )
    model = load_classifier(spark, model_path)
    predictions = model.predict(
        build_measurement_features(items, key, feature_cols)
    ).drop("features")
    predictions = predictions.withColumn(
        "probabilities", F.map_from_arrays(F.lit(model.classes), "probabilities")
    )
    incomplete = with_id_and_label(
        items.filter(~is_complete(items, feature_cols)), key, F.lit(None)
    )
    all_items = predictions.unionByName(incomplete, allowMissingColumns=True).drop(
        "id", "label"
    )
    return stored(
        all_items.withColumnRenamed("predicted", "predicted_value"),
        f"{output_dir}/predictions",
    )
