"""Data augmentation job: paraphrase minority-class training reviews with a language model."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import checkpoint
from moodmill.functions.hashing import SEED
from moodmill.functions.literals import lookup_by_class
from moodmill.operators.acceptance import (
    accept_unique_texts,
    plan_synthetic_counts,
    clean_paraphrase,
    wording,
)
from moodmill.operators.inference import MAX_ATTEMPTS, LanguageModel, run_inference
from moodmill.operators.prompting import (
    PromptRun,
    cross_join_runs,
    with_paraphrase_prompt,
)
from moodmill.operators.sampling import count_class_sizes, sample_with_replacement
from moodmill.sources.batches import BatchStore
from moodmill.sources.inputs import csv_writer, select_export_columns

log = logging.getLogger(__name__)

MAX_WAVES = 10
REQUEST_COLUMNS = ("turn", "run_id", "label", "content", "context")


def _earliest_slot_per_text(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates on `wording`, keeping the earliest slot that has generated each text so far."""
    earliest = F.min(F.struct("turn", "attempt", "text")).alias("holder")
    return (
        candidates.dropna(subset="wording")
        .groupBy("wording")
        .agg(earliest)
        .select("holder.*")
    )


def _get_pending_retries(candidates: DataFrame) -> DataFrame:
    """Return the next (`turn`, `attempt`) for each slot that has no accepted text and has attempts left."""
    accepted = (
        candidates.dropna(subset="wording")
        .groupBy("wording")
        .agg(F.min("turn").alias("turn"))
    )
    finished = accepted.select("turn", F.lit(MAX_ATTEMPTS).alias("attempt"))
    latest = (
        candidates.select("turn", "attempt")
        .unionByName(finished)
        .groupBy("turn")
        .agg(F.max("attempt").alias("last"))
    )
    return latest.filter(F.col("last") < MAX_ATTEMPTS).select(
        "turn", (F.col("last") + 1).alias("attempt")
    )


def _generate_paraphrases(
    slots: DataFrame, generate_candidates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the accepted (`turn`, `attempt`, `text`) rows, identical to processing the slots sequentially.

    All slots are requested in parallel. A slot is retried only if its text is invalid or duplicates that of an
    earlier slot, so the retry rounds make no more calls than sequential processing would. If retries continue for
    `MAX_WAVES` rounds, all remaining attempts are generated for the slots still affected and resolved together.
    """
    candidates = generate_candidates(slots.withColumn("attempt", F.lit(1)))
    for _ in range(MAX_WAVES):
        retries = generate_candidates(_get_pending_retries(candidates))
        (first_pending_turn,) = retries.agg(F.min("turn")).first()
        if first_pending_turn is None:
            return _earliest_slot_per_text(candidates)
        candidates = candidates.unionByName(retries)
    attempt_numbers = F.explode(F.lit(list(range(1, MAX_ATTEMPTS + 1))))
    all_attempts = slots.filter(F.col("turn") >= first_pending_turn).withColumn(
        "attempt", attempt_numbers
    )
    candidates = candidates.unionByName(
        generate_candidates(
            all_attempts.join(candidates, ["turn", "attempt"], "left_anti")
        )
    )
    return accept_unique_texts(candidates.dropna(subset="text").drop("wording"))


def augment(
    split: DataFrame,
    run: PromptRun,
    model: LanguageModel,
    output: str,
    cap: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Oversample the minority classes in the train rows of `split` with at most `cap` paraphrases per class.

    Returns one row per slot (requested paraphrase): the source review with a new `review_id`, its `source_row_id`,
    and the accepted `content` or null. Accepted rows are written to `output` as a new CSV version, which
    supersedes the previous one for callers of `resolve_latest_augmentation_path`.
    """
    spark = split.sparkSession
    train = split.filter("split = 'train'").drop("split")
    class_sizes = count_class_sizes(train, "label")
    quotas = plan_synthetic_counts(class_sizes, cap)
    log.info(
        "Train rows per label: %s; to top up: %s",
        class_sizes,
        {label: n for label, n in quotas.items() if n},
    )
    turn_offset = lookup_by_class(
        F.col("label"),
        dict(zip(quotas, accumulate(quotas.values(), initial=0))),
        "bigint",
    )
    sampled = sample_with_replacement(
        train, "label", "row_id", class_sizes, quotas, seed
    )
    slots = checkpoint(
        model.prepare(
            cross_join_runs(sampled.withColumn("turn", turn_offset + F.col("j")), [run])
        )
    )
    source_reviews = slots.select(
        *(name for name in REQUEST_COLUMNS if name in slots.columns)
    )

    def generate_candidates(attempts: DataFrame) -> DataFrame:
        requests = with_paraphrase_prompt(
            source_reviews.join(attempts, "turn"), [run], ["turn", "attempt"], seed
        )
        texts = run_inference(model, requests, [run], max_attempts=1).select(
            "turn", "attempt", clean_paraphrase().alias("text")
        )
        return checkpoint(texts.withColumn("wording", wording()))

    accepted = _generate_paraphrases(slots.select("turn"), generate_candidates).select(
        "turn", F.col("text").alias("content")
    )
    synthetic = checkpoint(
        slots.drop("content", "context", "run_id")
        .join(accepted, "turn", "left")
        .withColumn("review_id", F.concat_ws("_", F.lit("gen"), "label", "j"))
        .withColumnRenamed("row_id", "source_row_id")
        .drop("turn", "j")
    )
    csv_writer(select_export_columns(synthetic.dropna(subset="content"))).save(
        BatchStore(spark, output).new_folder()
    )
    return synthetic


def resolve_latest_augmentation_path(spark: SparkSession, path: str) -> str:
    """Return the latest complete version that `augment` wrote under `path`, or `path` itself if there is none."""
    return BatchStore(spark, path).latest() or path
