"""Queries that evaluate the logged model answers from prompt experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.execution import new_run_folder
from moodmill.operators import answers, metrics
from moodmill.operators.prompting import CLASSIFY, EVALUATE, load_runs
from moodmill.plans.experiments import append_to_report
from moodmill.sources.tables import read_table

RUN_KEYS = ["run_id"]


def _load_scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.join_answers_with_labels(
        read_table(spark, data_dir, "model_answers"),
        read_table(spark, data_dir, "new_reviews"),
    )


def parse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sentiment from the first answer per run and review, flagging answers without one as invalid."""
    return answers.parse_first_answers(read_table(spark, data_dir, "model_answers"))


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's cumulative accuracy and invalid answer count after each review."""
    return answers.compute_running_accuracy(_load_scored_answers(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's confusion matrix of true vs. predicted sentiment, including zero-count cells."""
    return metrics.full_confusion_matrix(
        metrics.confusion_counts(_load_scored_answers(spark, data_dir), RUN_KEYS),
        RUN_KEYS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and averaged precision, recall, F1 and support for each experiment."""
    return metrics.class_report(
        metrics.confusion_counts(_load_scored_answers(spark, data_dir), RUN_KEYS),
        RUN_KEYS,
    )


def append_experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an append-only report with one summary row per classification or evaluation experiment."""
    runs = load_runs(read_table(spark, data_dir, "prompt_runs"), CLASSIFY, EVALUATE)
    report = append_to_report(
        new_run_folder(spark, "experiments"),
        runs,
        _load_scored_answers(spark, data_dir),
        shown={},
    )
    return report.drop("settings", "examples", "prompt_template")
