"""Write and log model evaluation reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from moodmill.execution import collect_bounded, run_concurrently
from moodmill.models.tuning import Trial
from moodmill.operators import metrics
from moodmill.sources import files

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 1_000_000
N_LOGGED_TRIALS = 10


def write_report(table: DataFrame, path: str) -> list[Row]:
    """Collect `table` and write it as a single sorted CSV file. Its size must not grow with the input row count."""
    rows = sorted(collect_bounded(table, MAX_REPORT_ROWS, "report rows"))
    files.write_csv(table.sparkSession, path, table.columns, rows)
    return rows


def report_quality(
    predictions: DataFrame, folder: str, groups: Sequence[str] = ()
) -> None:
    """Write the classification report and confusion matrix for the labelled rows, and log micro and macro F1.

    Micro F1 equals accuracy.
    """
    counts = metrics.confusion_counts(predictions, groups).coalesce(1)
    report_rows, _ = run_concurrently(
        predictions.sparkSession,
        partial(
            write_report,
            metrics.class_report(counts, groups),
            f"{folder}/class_report.csv",
        ),
        partial(
            write_report,
            metrics.full_confusion_matrix(counts, groups),
            f"{folder}/confusion_matrix.csv",
        ),
    )
    for row in report_rows:
        group_prefix = "".join(f"{name} {row[name]}: " for name in groups)
        log.info(
            "%s%-12s precision %.4f, recall %.4f, F1 %.4f on %d rows",
            group_prefix,
            *row[len(groups) :],
        )


def report_trials(spark: SparkSession, trials: Sequence[Trial], folder: str) -> None:
    """Log the top grid search trials and write every trial's mean cross-validation scores, rounded to four decimals."""
    rows = []
    for rank, trial in enumerate(trials, 1):
        scores = {
            name: score and round(score, 4) for name, score in trial.scores.items()
        }
        rows.append([rank, trial.name, json.dumps(trial.parameters), *scores.values()])
        if rank <= N_LOGGED_TRIALS:
            log.info("%2d. %s %s", rank, trial.name, scores)
    files.write_csv(
        spark,
        f"{folder}/grid_scores.csv",
        ["place", "combination", "parameters", *metrics.SCORERS],
        rows,
    )
