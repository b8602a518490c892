"""Read and parse review exports: CSV files whose headers can differ from file to file.

Spark's CSV reader maps the fields of all files by position, so it cannot read a folder whose headers are
reordered or incomplete. Instead, each file is read as a single row and split into records and fields with
regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.text import trim
from moodmill.sources import files
from moodmill.sources.inputs import BYTE_ORDER_MARK, EXPORT_COLUMNS, clean_field
from moodmill.sources.tables import FILES_PER_BATCH

LOADED = "loaded"
REJECTED = "rejected"
NO_RECORDS = "no_records"

# All quantifiers are possessive, which keeps matching linear-time and avoids stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file as one row (`file_id`, `file_name`, `body`), where `file_id` is a hash of the file path."""
    files.require_path(spark, path, "review exports")
    return _select_file_columns(
        spark.read.text(path, wholetext=True, pathGlobFilter="*.csv")
    )


def stream_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream CSV files as they arrive, with the same schema as `read_export_folder`."""
    files.require_path(spark, path, "review exports")
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    return _select_file_columns(
        reader.text(path, wholetext=True, pathGlobFilter="*.csv")
    )


def _select_file_columns(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        F.col("value").alias("body"),
    )


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse export files (`file_id`, `body`) into one row per record, with a `status` and typed review columns.

    A record with more fields than its header is marked `rejected` and keeps its raw text in `record`. A file with
    no records yields one `no_records` row, so that it can still be tracked. Also supports streaming DataFrames.
    """
    body = F.regexp_replace("body", f"^{BYTE_ORDER_MARK}", "")
    lines = F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 1), "")
    header = F.transform(_fields(F.get("lines", 0)), lambda name: trim(_unquote(name)))
    records = (
        exports.select("file_id", lines.alias("lines"))
        .select("file_id", "lines", header.alias("header"))
        .select(
            "file_id",
            "header",
            F.explode_outer(F.slice("lines", 2, F.size("lines"))).alias("record"),
        )
        .withColumn("fields", _fields(F.col("record")))
    )
    has_extra_fields = F.size("fields") > F.size("header")
    status = (
        F.when(F.col("record").isNull(), NO_RECORDS)
        .when(has_extra_fields, REJECTED)
        .otherwise(LOADED)
    )
    raw_df = records.select(
        "file_id",
        status.alias("status"),
        F.when(has_extra_fields, F.col("record")).alias("record"),
        *(
            F.when(
                ~has_extra_fields,
                F.get(
                    "fields", F.array_position("header", export_name).cast("int") - 1
                ),
            ).alias(name)
            for export_name, name in EXPORT_COLUMNS.items()
        ),
    )
    column_names = EXPORT_COLUMNS.values()
    anonymous_text = F.lower("anonymous")
    return (
        raw_df.withColumns({name: _unquote(F.col(name)) for name in column_names})
        .withColumns({name: clean_field(F.col(name)) for name in column_names})
        .withColumn("score", F.regexp_extract("score", r"^(-?[0-9]{1,9})(\.0)?\z", 1))
        .withColumn("score", F.nullif("score", F.lit("")).cast("int"))
        .withColumn(
            "anonymous",
            F.when(anonymous_text.isin("true", "false"), anonymous_text == "true"),
        )
    )
