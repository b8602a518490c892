"""Measure class imbalance and correct it by random undersampling or oversampling."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.hashing import SEED, random_long
from moodmill.functions.literals import named
from moodmill.operators.sampling import (
    ClassSizes,
    sample_with_replacement,
    random_split_index,
)

log = logging.getLogger(__name__)

# A dataset is severely imbalanced below this minority-to-majority ratio, and small below this row count.
IMBALANCE_RATIO_THRESHOLD = 0.05
SMALL_DATASET_THRESHOLD = 10_000


def compute_class_balance(
    frame: DataFrame, target: str, threshold_percent: float
) -> DataFrame:
    """Return one row per non-null value of `target` with its count, percentage and overall imbalance metrics.

    `unbalanced` is true if the minority class has less than `threshold_percent` of the rows.
    """
    counts = (
        frame.filter(named(target).isNotNull())
        .groupBy(named(target).cast("string").alias("class_value"))
        .agg(F.count("*").alias("n_rows"))
    )
    most_frequent = F.min(F.struct(-F.col("n_rows"), "class_value"))["class_value"]
    summary = counts.agg(
        F.sum("n_rows"), F.min("n_rows"), F.max("n_rows"), most_frequent
    ).first()
    total, min_size, max_size, majority_class = map(F.lit, summary)
    return counts.select(
        "*",
        (100 * F.col("n_rows") / total).alias("percent"),
        (F.col("class_value") == majority_class).alias("is_majority"),
        (min_size / max_size).alias("imbalance_ratio"),
        (100.0 * min_size / total < threshold_percent).alias("unbalanced"),
    )


def compute_class_deficits(sizes: ClassSizes) -> ClassSizes:
    """Return the number of rows each class needs to match the majority class."""
    max_size = max(sizes.values(), default=0)
    return {name: max_size - size for name, size in sizes.items()}


def undersampling_filter(
    frame: DataFrame, label: str, key: str, sizes: ClassSizes, seed: int = SEED
) -> Column:
    """Return a predicate that selects a random sample of each class, equal in size to the minority class."""
    min_size = min(sizes.values(), default=0)
    split_sizes = {name: (min_size, size - min_size) for name, size in sizes.items()}
    return (
        random_split_index(
            frame, F.col(label), random_long("undersample", seed, key), split_sizes
        )
        == 0
    )


def undersample(
    frame: DataFrame, label: str, key: str, sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Randomly undersample every class to the size of the minority class."""
    return frame.filter(undersampling_filter(frame, label, key, sizes, seed))


def oversample(
    frame: DataFrame, label: str, key: str, sizes: ClassSizes, seed: int = SEED
) -> DataFrame:
    """Oversample every class to the size of the majority class by sampling its rows with replacement."""
    return frame.unionByName(
        sample_with_replacement(
            frame, label, key, sizes, compute_class_deficits(sizes), seed
        ).drop("j")
    )


def choose_resampling_action(sizes: ClassSizes) -> str:
    """Choose "none" for mild imbalance; otherwise "oversample" for small datasets and "undersample" for large ones."""
    imbalance_ratio = min(sizes.values(), default=1) / max(sizes.values(), default=1)
    if imbalance_ratio >= IMBALANCE_RATIO_THRESHOLD:
        action = "none"
    else:
        action = (
            "oversample"
            if sum(sizes.values()) < SMALL_DATASET_THRESHOLD
            else "undersample"
        )
    log.info(
        "The smallest class has %.2f%% of the rows of the largest; action: %s",
        100 * imbalance_ratio,
        action,
    )
    return action


def rebalance(
    frame: DataFrame,
    label: str,
    key: str,
    sizes: ClassSizes,
    action: str,
    seed: int = SEED,
) -> DataFrame:
    """Apply an action returned by `choose_resampling_action`."""
    if action == "none":
        return frame
    return {"oversample": oversample, "undersample": undersample}[action](
        frame, label, key, sizes, seed
    )
