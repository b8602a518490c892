"""Queries that run a streaming job until all available input is processed and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.execution import new_run_folder
from moodmill.queries.datasets import fit_naive_bayes_scorer
from moodmill.sources.tables import read_table, stream_table
from moodmill.streaming import calls, reviews


def stream_ingest_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each export file exactly once as it arrives and return the per-file load summary."""
    output = new_run_folder(spark, "streamed-exports")
    reviews.start_ingesting(
        stream_table(spark, folder, "review_files"), output
    ).awaitTermination()
    return reviews.read_ingested(spark, output, "summary")


def stream_score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each incoming review's sentiment and its probability using a saved vocabulary and classifier."""
    model_path = new_run_folder(spark, "review-classifier")
    output = new_run_folder(spark, "streamed-predictions")
    fit_naive_bayes_scorer(spark, folder).save(spark, model_path)
    reviews.start_scoring(
        stream_table(spark, folder, "new_reviews"), model_path, output
    ).awaitTermination()
    return reviews.read_predictions(spark, output)


def stream_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sentiment counts and class imbalance ratio over all streamed reviews."""
    output = new_run_folder(spark, "streamed-balance")
    reviews.start_counting_labels(
        stream_table(spark, folder, "new_reviews"), output
    ).awaitTermination()
    return reviews.read_class_balance(spark, output)


def stream_answer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate failed calls, invalid answers and accuracy per experiment and hour, over deduplicated calls."""
    call_log = stream_table(spark, folder, "model_answers")
    output = new_run_folder(spark, "streamed-metrics")
    calls.start_hourly_metrics(
        call_log, read_table(spark, folder, "new_reviews"), output
    ).awaitTermination()
    return calls.read_hourly_metrics(spark, output)


def stream_distinct_paraphrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct valid paraphrase with the earliest call that produced it and its call count."""
    call_log = stream_table(spark, folder, "paraphrases")
    output = new_run_folder(spark, "streamed-rewordings")
    calls.start_collecting_rewordings(
        call_log, read_table(spark, folder, "reviews"), output
    ).awaitTermination()
    return calls.read_rewordings(spark, output)
