"""Dataset loaders and helpers shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.config import PreparationConfig
from moodmill.execution import checkpoint
from moodmill.functions.labels import is_valid_rating, sentiment
from moodmill.models.base import TrainingSet
from moodmill.models.bayes import fit_multinomial
from moodmill.operators.preparation import FeaturePreprocessor
from moodmill.plans.measurements import build_measurement_features
from moodmill.plans.preparation import with_id_and_label
from moodmill.plans.scoring import Scorer
from moodmill.sources.inputs import read_synthetic_reviews
from moodmill.sources.tables import read_table, table_path

MEASUREMENT_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
TEXT_ONLY_CONFIG = PreparationConfig(text_columns=("content",))


def load_labelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load reviews with a valid rating and add their sentiment as `label`."""
    return (
        read_table(spark, folder, "reviews")
        .filter(is_valid_rating())
        .withColumn("label", sentiment())
    )


def load_review_texts(
    spark: SparkSession, folder: str, table: str = "reviews", rated_only: bool = True
) -> DataFrame:
    """Load reviews as (`id`, `label`, `content`)."""
    reviews = read_table(spark, folder, table)
    filtered_reviews = reviews.filter(is_valid_rating()) if rated_only else reviews
    return with_id_and_label(filtered_reviews, "row_id", sentiment()).select(
        "id", "label", "content"
    )


def synthetic_reviews(spark: SparkSession, folder: str) -> DataFrame | None:
    """Load the supplied synthetic training reviews, or return None if they cannot be read."""
    return read_synthetic_reviews(spark, table_path(folder, "synthetic_reviews"))


def vectorize_texts(
    texts: DataFrame,
    folder: str,
    config: PreparationConfig = TEXT_ONLY_CONFIG,
    materialize: bool = False,
) -> tuple[FeaturePreprocessor, TrainingSet]:
    """Fit a vocabulary on all `texts` and vectorize them. Set `materialize` to checkpoint the vectors for reuse."""
    preprocessor, transformed = FeaturePreprocessor.fit_transform(
        texts, ["content"], F.lit(True), config, folder
    )
    vectors = transformed.select("id", "label", "features")
    return preprocessor, TrainingSet.of(
        checkpoint(vectors) if materialize else vectors, preprocessor.width
    )


def fit_naive_bayes_scorer(spark: SparkSession, folder: str) -> Scorer:
    """Fit the baseline sentiment classifier: naive Bayes on the TF-IDF vectors of all rated reviews."""
    preprocessor, training_set = vectorize_texts(
        load_review_texts(spark, folder), folder
    )
    return Scorer(preprocessor, fit_multinomial(training_set))


def load_complete_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Load specimens with four finite measurements as `features` and their species, if known, as `label`."""
    return build_measurement_features(
        read_table(spark, folder, "specimens"),
        "specimen_id",
        MEASUREMENT_COLUMNS,
        "species",
    )


def load_specimen_training_set(spark: SparkSession, folder: str) -> TrainingSet:
    """Build a training set from the labelled specimens with complete measurements."""
    return TrainingSet.of(
        load_complete_specimens(spark, folder).dropna(subset="label"),
        len(MEASUREMENT_COLUMNS),
    )
