"""Queries for ingestion and for column profiling, imputation, scaling and encoding."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.config import BalanceConfig
from moodmill.execution import (
    run_concurrently,
    create_local_df,
    new_run_folder,
    union_all,
)
from moodmill.functions.labels import PROMPT_LABELS, sentiment
from moodmill.functions.literals import lookup_by_class
from moodmill.functions.numbers import finite_or_null
from moodmill.operators import imputation, profiling, scaling
from moodmill.operators.balancing import compute_class_balance
from moodmill.operators.encoding import (
    CategoryEncoder,
    code_column_name,
    one_hot_column_name,
)
from moodmill.operators.profiling import trim_strings
from moodmill.operators.sampling import count_class_sizes
from moodmill.plans.ingest import ingest_exports
from moodmill.queries.datasets import load_labelled_reviews
from moodmill.sources import files
from moodmill.sources.tables import read_table

PROFILE_COLUMNS = ["age", "weight", "height", "balance"]
NUMERIC_COLUMNS = [*PROFILE_COLUMNS, "form_version"]
CATEGORICAL_COLUMNS = ["channel", "device", "district"]
TARGET_COLUMNS = {"reviews": "score", "messages": "label", "specimens": "species"}


def _unpivot_columns(
    messages: DataFrame,
    columns: Sequence[str],
    name_column: str,
    build_values: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Unpivot to one row per message and column, with its name in `name_column` and values from `build_values`."""
    structs = (
        F.struct(
            F.lit(column).alias(name_column),
            *(value.alias(name) for name, value in build_values(column).items()),
        )
        for column in columns
    )
    return messages.select("message_id", F.inline(F.array(*structs)))


def _filter_training_rows(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("label").isNotNull())


def ingest_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all raw CSV exports into clean, typed records, quarantining malformed ones."""
    return ingest_exports(
        read_table(spark, folder, "review_files"), new_run_folder(spark, "ingested")
    )


def check_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution of each table's target and whether it needs rebalancing before training."""

    def check_table(table_name: str) -> DataFrame:
        config = BalanceConfig.from_settings(
            {"train": {"target": TARGET_COLUMNS[table_name]}}
        )
        balance = compute_class_balance(
            read_table(spark, folder, table_name),
            config.target,
            config.balance_threshold,
        )
        return balance.select(
            F.lit(f"{table_name}.{config.target}").alias("target"), "*"
        )

    return union_all(
        run_concurrently(
            spark, *(partial(check_table, table_name) for table_name in TARGET_COLUMNS)
        )
    )


def route_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Infer whether each column is numeric, categorical or free text.

    Feature roles are saved as job configs so that later data is routed the same way.
    """
    output_dir = new_run_folder(spark, "column-roles")

    def infer_roles(table_name: str) -> list[dict]:
        df = trim_strings(
            read_table(spark, folder, table_name).drop("row_id", "message_id")
        )
        counts = profiling.count_distinct_values(df, profiling.string_columns(df))
        roles = {
            field.name: profiling.infer_column_role(
                field.dataType, counts.get(field.name)
            )
            for field in df.schema
        }
        roles[TARGET_COLUMNS[table_name]] = profiling.TARGET
        feature_roles = {
            column: role
            for column, role in roles.items()
            if role in profiling.FEATURE_ROLES
        }
        files.write_json(
            spark,
            f"{output_dir}/{table_name}.json",
            {"preprocessing": {"roles": feature_roles}},
        )
        return [
            {
                "table_name": table_name,
                "column_name": column,
                "n_distinct": counts.get(column),
                "role": role,
            }
            for column, role in roles.items()
        ]

    review_roles, message_roles = run_concurrently(
        spark, partial(infer_roles, "reviews"), partial(infer_roles, "messages")
    )
    schema = "table_name string, column_name string, n_distinct bigint, role string"
    return create_local_df(spark, review_roles + message_roles, schema)


def approx_distinct_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each string column's role from its approximate distinct count; the roles are still exact."""

    def infer_roles(table_name: str) -> list[dict]:
        df = trim_strings(
            read_table(spark, folder, table_name).drop(TARGET_COLUMNS[table_name])
        )
        counts = profiling.estimate_distinct_counts(
            df, profiling.string_columns(df), profiling.MAX_CATEGORIES
        )
        return [
            {
                "table_name": table_name,
                "column_name": column,
                "approx_distinct": count,
                "role": profiling.infer_column_role(df.schema[column].dataType, count),
            }
            for column, count in counts.items()
        ]

    review_roles, message_roles = run_concurrently(
        spark, partial(infer_roles, "reviews"), partial(infer_roles, "messages")
    )
    schema = (
        "table_name string, column_name string, approx_distinct bigint, role string"
    )
    return create_local_df(spark, review_roles + message_roles, schema)


def audit_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per column to help choose between dropping and imputing."""
    return union_all(
        profiling.count_missing(read_table(spark, folder, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in TARGET_COLUMNS
    )


def label_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sentiment label, prompt label and label code of each review with a valid rating."""
    reviews = load_labelled_reviews(spark, folder)
    label_codes = {
        label: code for code, label in enumerate(count_class_sizes(reviews, "label"))
    }
    return reviews.select(
        "row_id",
        "score",
        "label",
        sentiment(names=PROMPT_LABELS).alias("prompt_label"),
        lookup_by_class(F.col("label"), label_codes, "int").alias("label_code"),
    )


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop excluded columns, then drop messages missing any remaining numeric or categorical feature."""
    excluded_columns = ["subject", "district", "form_version", "ticket"]
    messages = profiling.drop_columns(
        read_table(spark, folder, "messages"), excluded_columns
    )
    return trim_strings(
        profiling.drop_incomplete(messages, ["channel", "device", *PROFILE_COLUMNS])
    )


def _impute_with_strategies(messages: DataFrame, **strategies: str) -> DataFrame:
    fit_tasks = (
        partial(
            imputation.numeric_fillers,
            _filter_training_rows(messages),
            NUMERIC_COLUMNS,
            strategy,
        )
        for strategy in strategies.values()
    )
    fill_values = dict(
        zip(strategies, run_concurrently(messages.sparkSession, *fit_tasks))
    )

    def impute_column(column: str) -> dict[str, Column]:
        value = finite_or_null(F.col(column))
        imputed = {
            name: F.coalesce(value, F.lit(fill_values[name][column]))
            for name in strategies
        }
        return {"was_missing": value.isNull(), **imputed}

    return _unpivot_columns(messages, NUMERIC_COLUMNS, "feature", impute_column)


def impute_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Impute numeric message features with the exact mean, median and mode of the labelled rows."""
    return _impute_with_strategies(
        read_table(spark, folder, "messages"),
        by_mean="mean",
        by_median="median",
        by_mode="most_frequent",
    )


def approx_median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute numeric message features with an approximate median, computed in one scan without sorting."""
    return _impute_with_strategies(
        read_table(spark, folder, "messages"), value="approximate_median"
    )


def impute_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Impute categorical message features with the most frequent value in the labelled rows."""
    messages = trim_strings(read_table(spark, folder, "messages"), CATEGORICAL_COLUMNS)
    fill_values = imputation.category_fillers(
        _filter_training_rows(messages), CATEGORICAL_COLUMNS
    )
    imputed = (
        F.coalesce(column, F.lit(fill_value)).alias(column)
        for column, fill_value in fill_values.items()
    )
    n_missing = sum(
        F.col(column).isNull().cast("int") for column in CATEGORICAL_COLUMNS
    )
    return messages.select("message_id", *imputed, n_missing.alias("n_missing"))


def scale_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Apply min-max, max-abs and standard scaling, fitted on the labelled rows, to numeric message features."""
    messages = read_table(spark, folder, "messages")
    column_stats = scaling.fit_column_stats(
        _filter_training_rows(messages), NUMERIC_COLUMNS
    )

    def scale_column(column: str) -> dict[str, Column]:
        return {
            method: column_stats[column].scale(F.col(column), method)
            for method in scaling.METHODS
        }

    return _unpivot_columns(messages, NUMERIC_COLUMNS, "feature", scale_column)


def normalize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each complete sender profile to unit L2 norm."""
    profiles = read_table(spark, folder, "messages").select(
        "message_id", *PROFILE_COLUMNS
    )
    return scaling.l2_normalise(
        profiling.drop_incomplete(profiles, PROFILE_COLUMNS), PROFILE_COLUMNS
    )


def encode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode gender and location in training and new reviews, fitting on the training reviews only."""
    columns = ["gender", "location"]

    def load_categories(table_name: str) -> DataFrame:
        trimmed = trim_strings(read_table(spark, folder, table_name), columns)
        return trimmed.select(F.lit(table_name).alias("table_name"), "row_id", *columns)

    train_reviews = load_categories("reviews")
    new_reviews = load_categories("new_reviews")
    return (
        CategoryEncoder.fit(train_reviews, columns)
        .encode(train_reviews.unionByName(new_reviews), "row_id")
        .drop(*columns)
    )


def encode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active one-hot indicator per message and categorical column, or null if all indicators are 0."""
    messages = trim_strings(read_table(spark, folder, "messages"), CATEGORICAL_COLUMNS)
    encoder = CategoryEncoder.fit(_filter_training_rows(messages), CATEGORICAL_COLUMNS)

    def encode_column(column: str) -> dict[str, Column]:
        index = encoder.indicator_index(column, F.col(code_column_name(column)))
        return {
            "indicator": F.when(
                index.isNotNull(), one_hot_column_name(column, F.col(column))
            ),
            "indicator_index": index,
        }

    return _unpivot_columns(
        encoder.encode(messages, "message_id"),
        CATEGORICAL_COLUMNS,
        "column_name",
        encode_column,
    )
