"""Read and write the tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.literals import named

REVIEW_COLUMNS = (
    "review_id string, content string, score int, gender string, location string, review_date string, "
    "anonymous boolean"
)
SCHEMAS = {
    "reviews": f"row_id bigint, {REVIEW_COLUMNS}",
    "new_reviews": f"row_id bigint, {REVIEW_COLUMNS}, received_at timestamp_ntz",
    "synthetic_reviews": REVIEW_COLUMNS,
    "review_files": "file_id bigint, file_name string, body string",
    "prompt_runs": (
        "run_id bigint, task string, model string, temperature double, num_predict int, top_k int, "
        "top_p double, stop_marks array<string>, shots int, prompt_zero string, prompt_prefix string, "
        "prompt_suffix string, examples array<struct<original: string, paraphrase: string>>"
    ),
    "model_answers": "call_id bigint, run_id bigint, row_id bigint, answered_at timestamp_ntz, answer string",
    "paraphrases": "call_id bigint, row_id bigint, answered_at timestamp_ntz, answer string",
    "messages": (
        "message_id bigint, subject string, body string, channel string, device string, district string, "
        "age bigint, weight double, height double, balance double, form_version bigint, verified boolean, "
        "label string"
    ),
    "specimens": (
        "specimen_id bigint, sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, species string"
    ),
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "stop_words": "word string",
    "lemmas": "form string, lemma string",
    "keyword_lists": "list_id bigint, words array<string>",
}
# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1_000


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive at `path`, using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream. The path is passed as a glob because the file source rejects a single-file path."""
    return read_parquet_stream(
        spark, table_path(data_dir, "{" + table_name + "}"), table_name
    )


def stored(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Materialize `frame` as a new Parquet table and read it back to avoid recomputation."""
    frame.write.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*map(named, frame.columns))
    )
