"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from moodmill import execution
from moodmill.queries import answers, columns, text
from moodmill.queries.datasets import fit_naive_bayes_scorer
from moodmill.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Return a function that gets a DataFrame's physical plan, with small-input repartitioning disabled."""
    monkeypatch.setattr(execution, "SPREAD_BELOW_BYTES_PER_CORE", 0)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_runs_model_once_in_single_stage(spark, small_folder, plan_of):
    plan = plan_of(
        fit_naive_bayes_scorer(spark, small_folder).predict(
            read_table(spark, small_folder, "new_reviews"), "row_id"
        )
    )
    assert (
        "Exchange" not in plan and plan.count("classify(") == 1 and "weigh(" not in plan
    )


def test_running_accuracy_partitions_windows_by_bucket(spark, small_folder, plan_of):
    row_windows = re.findall(
        r"windowspecdefinition\(([^(]*row_id)",
        plan_of(answers.running_accuracy(spark, small_folder)),
    )
    assert row_windows and all("_bucket" in window for window in row_windows)


def test_text_scoring_uses_one_python_worker_per_task(spark, small_folder, plan_of):
    plan = plan_of(
        fit_naive_bayes_scorer(spark, small_folder).predict(
            read_table(spark, small_folder, "new_reviews"), "row_id"
        )
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
