"""Queries that render prompts and run prompt experiments, against a live model or by replaying logged answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.execution import new_run_folder
from moodmill.operators import prompting
from moodmill.operators.inference import HttpModel, LanguageModel, ReplayedModel
from moodmill.operators.prompting import (
    CLASSIFY,
    EVALUATE,
    PromptRun,
    cross_join_runs,
    load_runs,
    lookup_by_run,
)
from moodmill.plans import experiments
from moodmill.plans.inference import run_resumable_inference
from moodmill.sources.tables import read_table

ANSWER_STORE_CONF_KEY = "spark.moodmill.answerStore"


def _load_prompt_runs(spark: SparkSession, folder: str, *tasks: str) -> list[PromptRun]:
    return load_runs(read_table(spark, folder, "prompt_runs"), *tasks)


def _load_zero_shot_runs(spark: SparkSession, folder: str) -> list[PromptRun]:
    return [
        run
        for run in _load_prompt_runs(spark, folder, CLASSIFY, EVALUATE)
        if run.shots == 0
    ]


def pick_few_shot_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a class-balanced set of labelled reviews for each few-shot experiment."""
    return prompting.sample_examples(
        read_table(spark, folder, "reviews"),
        _load_prompt_runs(spark, folder, CLASSIFY, EVALUATE),
    )


def render_zero_shot_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Render one prompt per zero-shot experiment and non-blank new review."""
    return prompting.render_prompts(
        read_table(spark, folder, "new_reviews"),
        _load_zero_shot_runs(spark, folder),
        {},
    )


def render_few_shot_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Render one prompt per few-shot experiment and non-blank new review, with the row IDs of its examples."""
    runs = [
        run
        for run in _load_prompt_runs(spark, folder, CLASSIFY, EVALUATE)
        if run.shots > 0
    ]
    examples = prompting.collect_shuffled_examples(
        read_table(spark, folder, "reviews"), runs
    )
    row_ids = lookup_by_run(
        runs,
        [
            ",".join(str(example.row_id) for example in examples[run.run_id])
            for run in runs
        ],
    )
    prompts = prompting.render_prompts(
        read_table(spark, folder, "new_reviews"), runs, examples
    )
    return prompts.select(
        "run_id", "row_id", row_ids.alias("example_row_ids"), "prompt"
    )


def answer_all_prompts(
    spark: SparkSession, folder: str, model: LanguageModel, store_path: str
) -> DataFrame:
    """Run `model` on the zero-shot and few-shot prompts for new reviews, skipping those already in `store_path`."""
    runs = _load_prompt_runs(spark, folder, CLASSIFY, EVALUATE)
    examples = prompting.collect_shuffled_examples(
        read_table(spark, folder, "reviews"), runs
    )
    prompts = prompting.render_prompts(
        read_table(spark, folder, "new_reviews"), runs, examples
    )
    return run_resumable_inference(prompts, runs, model, store_path)


def live_model_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw answers from the live model at `spark.moodmill.modelUrl` for all zero-shot and few-shot prompts.

    Set `spark.moodmill.answerStore` to a folder to make the run resumable. After three failed attempts, `answer` is
    null and `error` holds the reason. If no model is configured, no requests are sent and `n_attempts` is 0.
    """
    store_path = spark.conf.get(ANSWER_STORE_CONF_KEY, None) or new_run_folder(
        spark, "live-answers"
    )
    return answer_all_prompts(spark, folder, HttpModel.from_session(spark), store_path)


def classify_dev_by_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per classification experiment and rated new review, with predictions for the dev split."""
    runs = _load_prompt_runs(spark, folder, CLASSIFY)
    output = new_run_folder(spark, "prompted-classification")
    model = ReplayedModel.first_success(read_table(spark, folder, "model_answers"))
    split_df = experiments.split_for_prompts(read_table(spark, folder, "new_reviews"))
    dev_df = experiments.classify_dev(
        split_df, runs, model, output, report=f"{output}/experiments"
    )
    result_df = dev_df.unionByName(
        cross_join_runs(split_df.filter("split != 'dev'"), runs),
        allowMissingColumns=True,
    )
    return result_df.select(
        "run_id", "row_id", "split", "label", "raw_answer", "predicted", "invalid"
    )


def evaluate_file_by_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prediction and raw model output for each evaluation experiment and new review."""
    model = ReplayedModel.first_success(read_table(spark, folder, "model_answers"))
    split_df = experiments.split_for_prompts(read_table(spark, folder, "reviews"))
    runs = _load_prompt_runs(spark, folder, EVALUATE)
    output = new_run_folder(spark, "prompted-evaluation")
    evaluated_df = experiments.evaluate_file(
        split_df, read_table(spark, folder, "new_reviews"), runs, model, output
    )
    return evaluated_df.select(
        "run_id", "row_id", "label", "status", "llm_prediction", "llm_raw_output"
    )


def resume_batch_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Run resumable batch inference on all zero-shot prompts, with up to three attempts per prompt."""
    runs = _load_zero_shot_runs(spark, folder)
    model = ReplayedModel.call_by_call(
        read_table(spark, folder, "model_answers"), ["run_id", "row_id"]
    )
    prompts = prompting.render_prompts(
        read_table(spark, folder, "new_reviews"), runs, {}
    )
    return run_resumable_inference(
        prompts, runs, model, new_run_folder(spark, "answers")
    ).drop("error")
