"""Evaluate logged answers from prompt experiments against the reviews' star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.execution import checkpoint
from moodmill.functions.labels import (
    PROMPT_LABELS,
    is_valid_rating,
    parse_answer,
    sentiment,
)
from moodmill.operators.inference import get_first_answers
from moodmill.operators.ranking import with_running_totals


def parse_first_answers(call_log: DataFrame) -> DataFrame:
    """Parse the first answer for each run and review into `raw_answer`, `predicted` and `invalid`."""
    return get_first_answers(call_log).withColumns(parse_answer()).drop("answer")


def get_true_labels(reviews: DataFrame) -> DataFrame:
    """Return `row_id` and `label` for reviews with a valid rating."""
    return reviews.filter(is_valid_rating()).select(
        "row_id", sentiment(names=PROMPT_LABELS).alias("label")
    )


def join_answers_with_labels(call_log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join parsed answers to their true `label`, keeping only reviews with a valid rating."""
    return parse_first_answers(call_log).join(get_true_labels(reviews), "row_id")


def compute_running_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute cumulative counts and accuracy within each run, up to and including each answer's `row_id`."""
    is_correct = (F.col("label") == F.col("predicted")).alias("correct")
    results = checkpoint(predictions.select("run_id", "row_id", is_correct, "invalid"))
    measures = {
        "n_seen": F.lit(1),
        "n_correct": F.col("correct").cast("int"),
        "n_invalid": F.col("invalid").cast("int"),
    }
    totals = with_running_totals(results, ["run_id"], "row_id", measures).drop(
        "correct", "invalid"
    )
    return totals.withColumn(
        "accuracy_percent", F.round(100 * F.col("n_correct") / F.col("n_seen"), 2)
    )
