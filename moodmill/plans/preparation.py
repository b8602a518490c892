"""Preprocessing jobs: turn raw reviews or any labelled table into saved feature vectors and a fitted preprocessor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from moodmill.config import JobConfig
from moodmill.execution import collect_bounded, run_concurrently, union_all
from moodmill.functions.labels import is_valid_rating, sentiment
from moodmill.functions.literals import named, lookup_by_class
from moodmill.models.base import PREDICTION_COLUMNS, TrainingSet
from moodmill.operators.preparation import FeaturePreprocessor
from moodmill.operators.profiling import drop_columns, require_columns
from moodmill.operators.sampling import MAX_CLASSES, stratified_split
from moodmill.sources.inputs import EXPORT_COLUMNS, round_trip_csv
from moodmill.sources.tables import stored

# Jobs add columns with these names, so conflicting input columns get an underscore suffix.
RESERVED_COLUMNS = (
    "id",
    "label",
    "split",
    "tokens",
    "found",
    "features",
    "vector",
    "neighbours",
    *PREDICTION_COLUMNS,
)


@dataclass(frozen=True)
class PreparedTable:
    """Persisted rows with `id`, `label` and `features`, and the fitted preprocessor that produced them."""

    rows: DataFrame
    state: FeaturePreprocessor

    def training_set(self) -> TrainingSet:
        """Build a training set from the train split, or from all rows if there is no `split` column."""
        train = (
            self.rows.filter("split = 'train'")
            if "split" in self.rows.columns
            else self.rows
        )
        return TrainingSet.of(train, self.state.width)


def unreserved(name: str) -> str:
    """Return the name of an input column after `with_id_and_label`, which suffixes reserved names with `_`."""
    return f"{name}_" if name.lower() in RESERVED_COLUMNS else name


def with_id_and_label(df: DataFrame, key: str, label: Column) -> DataFrame:
    """Add the bigint `id` and string `label` columns that models require."""
    is_integral_key = isinstance(df.schema[key].dataType, IntegralType)
    input_cols = (named(name).alias(unreserved(name)) for name in df.columns)
    row_id = named(key).cast("bigint") if is_integral_key else F.xxhash64(named(key))
    return df.select(
        *input_cols, row_id.alias("id"), label.cast("string").alias("label")
    )


def _feature_columns(df: DataFrame, excluded_cols: Sequence[str]) -> list[str]:
    return [unreserved(name) for name in df.columns if name not in excluded_cols]


def union_with_synthetic(real: DataFrame, synthetic: DataFrame | None) -> DataFrame:
    """Union real and synthetic rows by column name, tagging each with its `origin`. Rows are not deduplicated."""
    tagged_real = real.select(F.lit("real").alias("origin"), "*")
    if synthetic is None:
        return tagged_real
    tagged_synthetic = synthetic.withColumn("origin", F.lit("synthetic"))
    aligned_cols = (
        (named(field.name) if field.name in tagged_synthetic.columns else F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in tagged_real.schema
    )
    return tagged_real.unionByName(tagged_synthetic.select(*aligned_cols))


def _split_reviews(
    reviews: DataFrame, synthetic: DataFrame | None, target: str, config: JobConfig
) -> DataFrame:
    """Return the rated reviews with `split` and `row_key`. Synthetic rows are added after splitting, to train only."""
    real = with_id_and_label(
        reviews.filter(is_valid_rating(target)), "row_id", sentiment(target)
    )
    real = stratified_split(
        real, target, "row_id", config.test_size, config.dev_size, config.seed
    )
    real = real.withColumn("row_key", F.col("row_id").cast("string"))
    if synthetic is None or config.preprocessing.sampling != "synthetic":
        return union_with_synthetic(real, None)
    valid_synthetic = with_id_and_label(
        synthetic.filter(is_valid_rating(target)), "review_id", sentiment(target)
    )
    return union_with_synthetic(
        real,
        valid_synthetic.withColumns(
            {"split": F.lit("train"), "row_key": F.col("review_id")}
        ),
    )


def _label_code(df: DataFrame, is_train: Column) -> Column:
    """Encode `label` as its index in the sorted labels. Raises if any label is missing from the train split."""
    in_train_by_label = dict(
        collect_bounded(df.groupBy("label").agg(F.max(is_train)), MAX_CLASSES, "labels")
    )
    if unseen_labels := sorted(
        label for label, in_train in in_train_by_label.items() if not in_train
    ):
        raise ValueError(
            f"The labels {unseen_labels} occur in dev or test but not in train"
        )
    return lookup_by_class(
        F.col("label"),
        {label: code for code, label in enumerate(sorted(in_train_by_label))},
        "int",
    )


def prepare_reviews(
    reviews: DataFrame,
    synthetic: DataFrame | None,
    target: str,
    config: JobConfig,
    word_lists_dir: str,
    output_dir: str,
) -> PreparedTable:
    """Split reviews stratified by the star rating in `target`, label them by sentiment and vectorise all three splits.

    Preprocessing is fitted on train only. Writes `<output_dir>/features/split=...` and `<output_dir>/preparation`.
    """
    require_columns(reviews, [target], "target column")
    is_train = F.col("split") == "train"
    dropped_cols = [
        EXPORT_COLUMNS.get(name, name) for name in config.preprocessing.drop_features
    ]
    feature_cols = _feature_columns(
        drop_columns(reviews, dropped_cols), ["row_id", target]
    )
    split_df = _split_reviews(reviews, synthetic, target, config)
    split_df = split_df.select(
        "row_id", "row_key", "origin", "id", "split", "label", *map(named, feature_cols)
    )
    preprocessor, prepared = FeaturePreprocessor.fit_transform(
        split_df, feature_cols, is_train, config.preprocessing, word_lists_dir
    )
    return _write_prepared_table(
        prepared.withColumn("label_code", _label_code(prepared, is_train)),
        preprocessor,
        output_dir,
        "split",
    )


def prepare_table(
    df: DataFrame,
    key: str,
    target: str,
    config: JobConfig,
    word_lists_dir: str | None,
    output_dir: str,
) -> PreparedTable:
    """Vectorise the rows of a mixed-type table that have a non-null `target`.

    Writes `<output_dir>/features` and `<output_dir>/preparation`.
    """
    require_columns(df, [target], "target column")
    selected = drop_columns(df, config.preprocessing.drop_features, strict=True)
    feature_cols = _feature_columns(selected, [key, target])
    labelled = with_id_and_label(
        selected.filter(named(target).isNotNull()), key, named(target)
    )
    preprocessor, prepared = FeaturePreprocessor.fit_transform(
        labelled, feature_cols, F.lit(True), config.preprocessing, word_lists_dir
    )
    return _write_prepared_table(prepared, preprocessor, output_dir)


def export_splits(prepared: PreparedTable, output_dir: str) -> DataFrame:
    """Write prepared reviews as CSV to `<output_dir>/train`, `dev` and `test`, and return the data read back.

    The output is in long format, one row per review and feature: `row_id`, `label`, and the feature's `kind`, name
    and `value`. Terms absent from a review are omitted. Synthetic rows use their review ID as `row_id`.
    """
    df = prepared.rows.withColumn("row_id", F.col("row_key"))
    long_df = prepared.state.spell_out(df, "row_id", "split", "label")

    def export_split(split: str) -> DataFrame:
        split_df = long_df.filter(F.col("split") == split).drop("split")
        return round_trip_csv(split_df, f"{output_dir}/{split}").withColumn(
            "split", F.lit(split)
        )

    return union_all(
        run_concurrently(
            df.sparkSession,
            *(partial(export_split, split) for split in ("train", "dev", "test")),
        )
    )


def _write_prepared_table(
    prepared: DataFrame,
    preprocessor: FeaturePreprocessor,
    output_dir: str,
    *partition_by: str,
) -> PreparedTable:
    spark = prepared.sparkSession
    features_df, _ = run_concurrently(
        spark,
        partial(stored, prepared, f"{output_dir}/features", *partition_by),
        partial(preprocessor.save, spark, f"{output_dir}/preparation"),
    )
    return PreparedTable(features_df, preprocessor)
