"""Readers for the tables in a corpus directory: documents, quality labels and the decontamination benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, with one row per document: `doc_id`, `text`, `lang`, `source`, `n_chars`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(corpus_dir, "documents")
    )


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the annotators' `quality` labels (0 or 1) for a subset of the documents, keyed by `doc_id`."""
    return spark.read.parquet(table_path(corpus_dir, "labels")).select(
        "doc_id", "quality"
    )


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(table_path(corpus_dir, "benchmark")).select(
        "item_id", "text"
    )


def in_fold(key: str, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo `n_folds`, equals `fold`.

    Using CRC-32 makes the split reproducible outside Spark.
    """
    return (F.crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(fold)
