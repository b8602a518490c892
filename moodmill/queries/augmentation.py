"""Queries that plan augmentation, render prompts and accept paraphrases for minority sentiment classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import create_local_df, new_run_folder
from moodmill.functions.labels import PROMPT_LABELS, is_valid_rating, sentiment
from moodmill.operators.acceptance import (
    accept_unique_texts,
    plan_synthetic_counts,
    clean_paraphrase,
)
from moodmill.operators.balancing import compute_class_deficits
from moodmill.operators.inference import ReplayedModel, get_first_calls
from moodmill.operators.prompting import (
    AUGMENT,
    cross_join_runs,
    load_runs,
    with_paraphrase_prompt,
)
from moodmill.operators.sampling import count_class_sizes
from moodmill.plans.augmentation import augment
from moodmill.plans.experiments import split_for_prompts
from moodmill.sources.tables import read_table


def _load_labelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_table(spark, folder, "reviews")
        .filter(is_valid_rating())
        .withColumn("label", sentiment(names=PROMPT_LABELS))
    )


def plan_augmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of paraphrases to generate per class, flagging classes capped below their deficit."""
    class_sizes = count_class_sizes(_load_labelled_reviews(spark, folder), "label")
    deficits = compute_class_deficits(class_sizes)
    rows = (
        {
            "label": label,
            "n_rows": class_sizes[label],
            "deficit": deficits[label],
            "n_slots": n_slots,
            "limited": n_slots < deficits[label],
        }
        for label, n_slots in plan_synthetic_counts(class_sizes).items()
    )
    return create_local_df(
        spark,
        rows,
        "label string, n_rows bigint, deficit bigint, n_slots bigint, limited boolean",
    )


def render_paraphrase_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Render a paraphrase prompt for each augmentation run and minority-class review."""
    reviews = _load_labelled_reviews(spark, folder)
    runs = load_runs(read_table(spark, folder, "prompt_runs"), AUGMENT)
    minority_labels = [
        label
        for label, deficit in compute_class_deficits(
            count_class_sizes(reviews, "label")
        ).items()
        if deficit
    ]
    prompts = with_paraphrase_prompt(
        cross_join_runs(reviews.filter(F.col("label").isin(minority_labels)), runs),
        runs,
        ["row_id"],
    )
    return prompts.select("run_id", "row_id", "label", "example_places", "prompt")


def accept_paraphrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paraphrase accepted within three attempts for each review in the call log, or null if none."""
    calls = read_table(spark, folder, "paraphrases")
    reviews = read_table(spark, folder, "reviews").select("row_id", "content")
    attempts = get_first_calls(calls, ["row_id"]).join(reviews, "row_id")
    candidates = attempts.select(
        F.col("row_id").alias("turn"), "attempt", clean_paraphrase().alias("text")
    ).dropna()
    logged_ids = calls.select("row_id").distinct().join(reviews, "row_id", "left_semi")
    return logged_ids.join(
        accept_unique_texts(candidates).toDF("row_id", "attempt", "accepted_text"),
        "row_id",
        "left",
    )


def augment_minority_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Execute the first augmentation run and return each planned row with its source review and accepted text."""
    runs = load_runs(read_table(spark, folder, "prompt_runs"), AUGMENT)
    if not runs:
        raise ValueError("The table prompt_runs has no run with the task 'augment'")
    model = ReplayedModel.call_by_call(
        read_table(spark, folder, "paraphrases"), ["row_id"]
    )
    split = split_for_prompts(read_table(spark, folder, "reviews"))
    synthetic_reviews = augment(
        split, runs[0], model, new_run_folder(spark, "augmented")
    )
    return synthetic_reviews.select(
        "review_id",
        "label",
        "source_row_id",
        "content",
        "score",
        "gender",
        "location",
        "review_date",
        "anonymous",
    )
