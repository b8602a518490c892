"""Read CSV or Parquet job inputs with arbitrary schemas, and write CSV output."""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, spread
from moodmill.functions.literals import named
from moodmill.functions.text import WHITESPACE, trim
from moodmill.sources import files

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Strings that represent a missing value in exports.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# Maps review export headers, in export order, to review table column names.
EXPORT_COLUMNS = {
    "reviewId": "review_id",
    "content": "content",
    "score": "score",
    "gender": "gender",
    "location": "location",
    "date": "review_date",
    "anonymous": "anonymous",
}
# Multiline CSV files are not splittable, so each file is read by a single task.
RECORDS_PER_CSV_FILE = 500_000
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def clean_field(field: Column) -> Column:
    """Trim a CSV value and convert missing-value markers to null."""
    value = trim(field)
    return F.when(~value.isin(*MISSING_MARKERS), value)


def _infer_narrowest_type(value: Column) -> Column:
    """Build an aggregate expression that returns the name of the narrowest type fitting all non-null values."""
    non_null_count = F.count(value)
    return (
        F.when(non_null_count == 0, "string")
        .when(F.count(value.try_cast("bigint")) == non_null_count, "bigint")
        .when(F.count(value.try_cast("double")) == non_null_count, "double")
        .when(
            F.count_if(F.lower(value).isin("true", "false")) == non_null_count,
            "boolean",
        )
        .otherwise("string")
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, trimming column names and values.

    The schema is inferred after missing-value markers are converted to null, so that a single `NA` does not turn
    a numeric column into a string column.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path)
    names = [name.strip(WHITESPACE + BYTE_ORDER_MARK) for name in raw_df.columns]
    cleaned_df = raw_df.toDF(*names).select(
        *(clean_field(named(name)).alias(name) for name in names)
    )
    dtypes = cleaned_df.agg(
        *(_infer_narrowest_type(named(name)) for name in names)
    ).first()
    return cleaned_df.select(
        *(named(name).cast(dtype).alias(name) for name, dtype in zip(names, dtypes))
    )


def read_input(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Read a CSV or Parquet file or folder.

    Jobs identify rows by a unique `key` column. If the input lacks it, a surrogate key is generated and
    checkpointed, so that a recomputed task cannot assign different IDs.
    """
    files.require_path(spark, path, "the input")
    is_csv = path.endswith((".csv", ".csv.gz")) or bool(
        files.glob_paths(spark, f"{path}/*.{{csv,csv.gz}}")
    )
    df = read_csv(spark, path) if is_csv else spark.read.parquet(path)
    if key is None or key in df.columns:
        return df
    return checkpoint(
        spread(df.select(F.monotonically_increasing_id().alias(key), "*"), key)
    )


def read_reviews(
    spark: SparkSession, path: str, key: str | None = "row_id", score: str = "score"
) -> DataFrame:
    """Read reviews that use either export headers or review table column names.

    Non-numeric scores, such as "five", become null.
    """
    reviews = read_input(spark, path, key).withColumnsRenamed(EXPORT_COLUMNS)
    is_string_score = dict(reviews.dtypes).get(score) == "string"
    return (
        reviews.withColumn(score, named(score).try_cast("double"))
        if is_string_score
        else reviews
    )


def read_synthetic_reviews(
    spark: SparkSession, path: str, score: str = "score"
) -> DataFrame | None:
    """Read synthetic training reviews. They are optional, so on failure log a warning and return None."""
    try:
        reviews = read_reviews(spark, path, None, score)
        if missing_cols := {"review_id", score} - set(reviews.columns):
            raise ValueError(f"the columns {sorted(missing_cols)} are missing")
        return reviews
    except (FileNotFoundError, ValueError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "Going on with the real rows: cannot read synthetic reviews at %s (%.200s)",
            path,
            error,
        )
        return None


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a standard CSV writer that includes a header, escapes quotes by doubling and preserves whitespace."""
    return df.write.format("csv").options(**CSV_OPTIONS)


def round_trip_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to new CSV files, with nulls as empty fields, and read them back."""
    csv_writer(df).options(lineSep="\n", maxRecordsPerFile=RECORDS_PER_CSV_FILE).save(
        path
    )
    # Set `nullValue` to a unique sentinel; otherwise Spark also reads quoted empty strings as null.
    reader = df.sparkSession.read.options(
        **CSV_OPTIONS, lineSep="\n", nullValue=uuid.uuid4().hex
    )
    return reader.schema(df.schema).csv(path)


def select_export_columns(reviews: DataFrame) -> DataFrame:
    """Project `reviews` to the review export columns, filling missing columns with null."""
    null_col = F.lit(None).cast("string")
    return reviews.select(
        *(
            (F.col(name) if name in reviews.columns else null_col).alias(export_name)
            for export_name, name in EXPORT_COLUMNS.items()
        )
    )
