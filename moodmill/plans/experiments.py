"""Prompt-based classification: dev-split experiments, evaluation of external files, and reporting for both."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.config import REVIEW_DEFAULTS, JobConfig
from moodmill.execution import checkpoint, run_concurrently, create_local_df
from moodmill.functions.hashing import SEED
from moodmill.functions.labels import (
    PROMPT_LABELS,
    is_valid_rating,
    parse_answer,
    sentiment,
)
from moodmill.functions.literals import named
from moodmill.functions.text import trim_to_null
from moodmill.operators.inference import LanguageModel, run_inference
from moodmill.operators.metrics import summary_scores
from moodmill.operators.prompting import (
    FewShotExample,
    PromptRun,
    ExamplesByRun,
    classification_prompt,
    cross_join_runs,
    lookup_by_run,
    build_preamble,
    collect_shuffled_examples,
)
from moodmill.operators.sampling import sample_exact, stratified_split
from moodmill.plans.reports import report_quality
from moodmill.sources.inputs import csv_writer

# Placeholder model output for reviews with blank text.
BLANK_TEXT_OUTPUT = "ERROR: Texto vacío o NaN"
SETTINGS_SCHEMA = "run_id bigint, model string, shots int"
SCORES_SCHEMA = "n_scored bigint, n_invalid bigint, accuracy_percent double, f1_macro_percent double"
PROMPT_SCHEMA = (
    "log_name string, settings string, examples string, prompt_template string"
)


def split_for_prompts(
    reviews: DataFrame, config: JobConfig = REVIEW_DEFAULTS
) -> DataFrame:
    """Return the validly rated reviews with `label` and the same `split` assignment as the training job."""
    rated = reviews.filter(is_valid_rating()).withColumn(
        "label", sentiment(names=PROMPT_LABELS)
    )
    return stratified_split(
        rated, "score", "row_id", config.test_size, config.dev_size, config.seed
    )


def _describe_run(run: PromptRun, examples: Sequence[FewShotExample]) -> dict[str, Any]:
    return {
        "run_id": run.run_id,
        "model": run.model,
        "shots": run.shots,
        "log_name": run.log_name,
        "settings": json.dumps(run.settings),
        "examples": json.dumps(
            [example._asdict() for example in examples], ensure_ascii=False
        ),
        "prompt_template": build_preamble(run, examples) + run.template,
    }


def append_to_report(
    path: str, runs: Sequence[PromptRun], scored: DataFrame, shown: ExamplesByRun
) -> DataFrame:
    """Append one row per run to the report at `path`, creating it if needed, and return the full report.

    `scored` has the `run_id`, `label`, `predicted` and `invalid` columns for every scored answer.
    `shown` maps each run ID to its few-shot examples.
    """
    spark = scored.sparkSession
    counts = checkpoint(
        scored.groupBy("run_id", "label", "predicted").agg(
            F.count("*").alias("n_rows"), F.count_if("invalid").alias("n_invalid")
        )
    ).coalesce(1)
    scores = summary_scores(counts, ["run_id"]).select(
        "run_id",
        "n_scored",
        F.round(100 * F.col("accuracy"), 2).alias("accuracy_percent"),
        F.round(100 * F.col("f1_macro"), 2).alias("f1_macro_percent"),
    )
    run_metadata = (_describe_run(run, shown.get(run.run_id, ())) for run in runs)
    report_rows = (
        create_local_df(spark, run_metadata, f"{SETTINGS_SCHEMA}, {PROMPT_SCHEMA}")
        .join(scores, "run_id", "left")
        .join(
            counts.groupBy("run_id").agg(F.sum("n_invalid").alias("n_invalid")),
            "run_id",
            "left",
        )
        .fillna(0, ["n_scored", "n_invalid"])
    )
    report_rows.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(
        f"{SETTINGS_SCHEMA}, {SCORES_SCHEMA}, {PROMPT_SCHEMA}"
    ).parquet(path)


def _write_per_run(
    rows: DataFrame, runs: Sequence[PromptRun], names: Sequence[str], folder: str
) -> None:
    csv_writer(rows.withColumn("file", lookup_by_run(runs, names))).partitionBy(
        "run_id", "file"
    ).save(folder)


def classify_dev(
    split_df: DataFrame,
    runs: Sequence[PromptRun],
    model: LanguageModel,
    output_dir: str,
    report: str,
    max_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Classify the dev reviews from `split_for_prompts` in every run, using only train reviews as few-shot examples.

    Writes `logs` and `report` to `output_dir`, appends to the experiment report at `report` and returns the
    parsed answers. `max_rows` limits the experiment to a random sample of that many dev reviews.
    """
    examples_by_run = collect_shuffled_examples(
        split_df.filter("split = 'train'"), runs, seed
    )
    dev = split_df.filter("split = 'dev'").select("row_id", "split", "label", "content")
    if max_rows is not None:
        dev = sample_exact(dev, "row_id", max_rows, seed)
    requests = model.prepare(cross_join_runs(dev, runs)).withColumn(
        "prompt", classification_prompt(runs, examples_by_run)
    )
    predictions = checkpoint(
        run_inference(model, requests, runs).withColumns(parse_answer())
    )
    log_rows = predictions.select(
        "run_id", "row_id", "content", "predicted", "label", "raw_answer", "error"
    )
    run_concurrently(
        split_df.sparkSession,
        partial(report_quality, predictions, f"{output_dir}/report", ["run_id"]),
        partial(append_to_report, report, runs, predictions, examples_by_run),
        partial(
            _write_per_run,
            log_rows,
            runs,
            [run.log_name for run in runs],
            f"{output_dir}/logs",
        ),
    )
    return predictions


def _lenient_score_label(test_df: DataFrame) -> Column:
    """Map `score` to a label, or null if missing. Any score that is neither low nor high is neutral, even if invalid."""
    if "score" not in test_df.columns:
        return F.lit(None).cast("string")
    return F.when(
        F.col("score").isNotNull(),
        F.coalesce(sentiment(names=PROMPT_LABELS), F.lit(PROMPT_LABELS.neutral)),
    )


def evaluate_file(
    split_df: DataFrame,
    test_df: DataFrame | None,
    runs: Sequence[PromptRun],
    model: LanguageModel,
    output_dir: str,
    seed: int = SEED,
) -> DataFrame:
    """Classify every row of `test_df` in every run, using few-shot examples from the train rows of `split_df`.

    Blank reviews are neither sent to the model nor scored. Writes `predictions` and, if `test_df` has a `score`
    column, `report`.
    """
    if test_df is None:
        raise ValueError("An evaluation needs a test file")
    is_blank = trim_to_null("content").isNull()
    examples_by_run = collect_shuffled_examples(
        split_df.filter("split = 'train'"), runs, seed
    )
    prompt = F.when(~is_blank, classification_prompt(runs, examples_by_run))
    answers = run_inference(
        model,
        model.prepare(cross_join_runs(test_df, runs)).withColumn("prompt", prompt),
        runs,
    )

    parsed = parse_answer()
    status = (
        F.when(is_blank, "blank")
        .when(F.col("answer").isNull(), "failed")
        .when(parsed["invalid"], "invalid")
    )
    predictions = checkpoint(
        answers.select(
            "run_id",
            *map(named, test_df.columns),
            _lenient_score_label(test_df).alias("label"),
            status.otherwise("ok").alias("status"),
            parsed["predicted"].alias("llm_prediction"),
            F.when(is_blank, BLANK_TEXT_OUTPUT)
            .otherwise(parsed["raw_answer"])
            .alias("llm_raw_output"),
        )
    )
    file_names = [f"test_predictions_{run.file_safe_model}.csv" for run in runs]
    write_tasks = [
        partial(
            _write_per_run, predictions, runs, file_names, f"{output_dir}/predictions"
        )
    ]
    if "score" in test_df.columns:
        scored = predictions.filter("status != 'blank'").select(
            "run_id", "label", F.col("llm_prediction").alias("predicted")
        )
        write_tasks.append(
            partial(report_quality, scored, f"{output_dir}/report", ["run_id"])
        )
    run_concurrently(test_df.sparkSession, *write_tasks)
    return predictions
