"""Random splits, folds and samples with exact sizes.

All randomness comes from a seeded hash of the row's unique key, so results are independent of input order and
partitioning, and are deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodmill.execution import collect_bounded, get_num_tasks
from moodmill.functions.hashing import SEED, random_index, random_long
from moodmill.functions.literals import lookup_by_class
from moodmill.operators.lookup import rows_per_salt
from moodmill.operators.ranking import (
    BUCKET_COLUMN,
    BUCKETS_PER_TASK,
    with_bucketed_running_totals,
    with_running_totals,
)

MAX_CLASSES = 10_000
N_FOLDS = 5
NO_FOLD = -1
LOWEST_HASH, HIGHEST_HASH = -(2**63), 2**63 - 1
MAX_SORTED_HASHES = 2**17

ClassSizes = dict[Any, int]


def count_class_sizes(df: DataFrame, label: str) -> ClassSizes:
    """Return the row count of every non-null class, sorted by class."""
    counts_df = df.filter(F.col(label).isNotNull()).groupBy(label).count()
    return dict(
        sorted(
            map(
                tuple,
                collect_bounded(counts_df, MAX_CLASSES, f"classes in column {label!r}"),
            )
        )
    )


def fraction_to_count(n_rows: int, fraction: float | Fraction) -> int:
    """Return `fraction` of `n_rows`, rounded up. Uses exact arithmetic, so 15% of 20 is exactly 3."""
    return math.ceil(n_rows * Fraction(str(fraction)))


def apportion(total: int, sizes: ClassSizes) -> ClassSizes:
    """Allocate `total` in proportion to `sizes` by the largest remainder method. Ties go to the earlier class."""
    total_size = sum(sizes.values()) or 1
    quotas = {name: divmod(total * size, total_size) for name, size in sizes.items()}
    n_unallocated = total - sum(quota for quota, _ in quotas.values())
    rounded_up = set(sorted(quotas, key=lambda name: -quotas[name][1])[:n_unallocated])
    return {name: quota + (name in rounded_up) for name, (quota, _) in quotas.items()}


def _hoeffding_margin(n_hashes: int) -> int:
    """Return the Hoeffding bound on a hash's deviation from its expected rank (failure probability below 1e-21)."""
    return 5 * (math.isqrt(n_hashes) + 1)


def _narrow_hash_bounds(
    rank: int, low: int, high: int, n_below: int, n_in_range: int
) -> dict[str, int]:
    """Tighten the bounds on the rank-th smallest hash, which is one of `n_in_range` hashes in [`low`, `high`]."""
    positions = (
        rank - n_below + sign * _hoeffding_margin(n_in_range) for sign in (-1, 1)
    )
    lower, upper = (
        low + position * (high - low + 1) // n_in_range for position in positions
    )
    return {"rank": rank, "low": max(lower, low), "high": min(upper, high)}


def _find_hashes_at_ranks(
    hashes_df: DataFrame, ranks: Mapping[Any, Sequence[int]], sizes: ClassSizes
) -> dict[tuple, int]:
    """Map each (`stratum`, positive rank) to the `hash` with that rank in the stratum.

    Each counting pass narrows the candidate range to about the square root of its hash count, until it is small
    enough to sort. Strata of up to 170 million rows need no counting pass, and up to 290 trillion need one.
    """
    range_stats = [
        (name, rank, LOWEST_HASH, HIGHEST_HASH, 0, sizes[name])
        for name in ranks
        for rank in {*ranks[name]} - {0}
    ]
    is_below = F.col("hash") < F.col("low")

    def aggregate_by_range(*aggregates: Column) -> list[Row]:
        ranges = {name: [] for name in ranks}
        for name, *stats in range_stats:
            ranges[name].append(_narrow_hash_bounds(*stats))
        stratum_ranges = lookup_by_class(
            F.col("stratum"),
            ranges,
            "array<struct<rank: bigint, low: bigint, high: bigint>>",
        )
        bounded_df = hashes_df.select("*", F.inline(stratum_ranges)).filter(
            F.col("hash") <= F.col("high")
        )
        aggregated_df = bounded_df.groupBy("stratum", "rank", "low", "high").agg(
            *aggregates
        )
        return collect_bounded(aggregated_df, len(range_stats), "boundaries")

    range_size = max(sizes.values(), default=0)
    while (range_size := 2 * _hoeffding_margin(range_size)) > MAX_SORTED_HASHES:
        range_stats = aggregate_by_range(F.count_if(is_below), F.count_if(~is_below))
    sorted_hashes = F.sort_array(F.collect_list(F.when(~is_below, F.col("hash"))))
    boundary_rows = aggregate_by_range(
        sorted_hashes[(F.col("rank") - F.count_if(is_below) - 1).cast("int")]
    )
    return {(name, rank): value for name, rank, _, _, value in boundary_rows}


def random_split_index(
    df: DataFrame, stratum: Column, order: Column, sizes: Mapping[Any, Sequence[int]]
) -> Column:
    """Return a column with each row's split index within its stratum, for splits of the given sizes.

    Splits are contiguous ranges of the hash column `order`. Only a bounded number of hashes near each boundary
    are sorted (based on Meng, "Scalable simple random sampling and stratified sampling", 2013). The resulting
    expression only compares against literals, so the rows are never shuffled.
    """
    ranks = {
        name: list(accumulate(split_sizes))[:-1] for name, split_sizes in sizes.items()
    }
    hashes_df = df.select(stratum.alias("stratum"), order.alias("hash"))
    hash_by_rank = _find_hashes_at_ranks(
        hashes_df,
        ranks,
        {name: sum(split_sizes) for name, split_sizes in sizes.items()},
    )
    thresholds = {
        name: [
            hash_by_rank[name, rank] if rank else LOWEST_HASH for rank in ranks[name]
        ]
        for name in sizes
    }
    stratum_thresholds = lookup_by_class(stratum, thresholds, "array<bigint>")
    n_thresholds = max(map(len, thresholds.values()), default=0)
    return sum(
        (
            (order > F.get(stratum_thresholds, i)).cast("int")
            for i in range(n_thresholds)
        ),
        F.lit(0),
    )


def stratified_split(
    df: DataFrame,
    stratum: str,
    key: str,
    test_size: float = 0.15,
    dev_size: float = 0.15,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column (train, dev or test), preserving the stratum proportions in each split.

    Both sizes are fractions of the whole dataset. Rows with a null stratum are dropped.
    """
    sizes = count_class_sizes(df, stratum)
    test_counts = apportion(fraction_to_count(sum(sizes.values()), test_size), sizes)
    remaining = {name: size - test_counts[name] for name, size in sizes.items()}
    relative_dev_size = Fraction(str(dev_size)) / (1 - Fraction(str(test_size)))
    dev_counts = apportion(
        fraction_to_count(sum(remaining.values()), relative_dev_size), remaining
    )
    split_sizes = {
        name: (test_counts[name], dev_counts[name], remaining[name] - dev_counts[name])
        for name in sizes
    }
    split_index = random_split_index(
        df, F.col(stratum), random_long("split", seed, key), split_sizes
    )
    return df.filter(F.col(stratum).isNotNull()).withColumn(
        "split", F.lit(["test", "dev", "train"])[split_index]
    )


def holdout_split(
    df: DataFrame, key: str, fraction: float, name: str, seed: int = SEED
) -> DataFrame:
    """Add a `split` column: `name` for a uniformly random `fraction` of the rows, train for the rest."""
    n_rows = df.count()
    n_holdout = fraction_to_count(n_rows, fraction)
    split_index = random_split_index(
        df,
        F.lit(0),
        random_long("holdout", seed, key),
        {0: (n_holdout, n_rows - n_holdout)},
    )
    return df.withColumn("split", F.lit([name, "train"])[split_index])


def sample_exact(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `n` rows uniformly at random, or return all rows if there are fewer."""
    n_rows = df.count()
    if n >= n_rows:
        return df
    return df.filter(
        random_split_index(
            df, F.lit(0), random_long("rows", seed, key), {0: (n, n_rows - n)}
        )
        == 0
    )


def assign_random_folds(
    df: DataFrame,
    label: str,
    key: str,
    sizes: ClassSizes,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a `fold` column, randomly splitting each class into folds whose sizes differ by at most one."""
    fold_sizes = {
        name: [len(range(fold, size, n_folds)) for fold in range(n_folds)]
        for name, size in sizes.items()
    }
    return df.withColumn(
        "fold",
        random_split_index(
            df, F.col(label), random_long("fold", seed, key), fold_sizes
        ),
    )


def assign_consecutive_folds(
    df: DataFrame, label: str, order: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add a `fold` column, splitting each class into near-equal contiguous blocks by a unique numeric column."""
    class_size = lookup_by_class(F.col(label), count_class_sizes(df, label), "bigint")
    ranked_df = with_running_totals(df, [label], order, {"_rank": F.lit(1)})
    fold = F.call_function("div", (F.col("_rank") - 1) * n_folds, class_size)
    return ranked_df.withColumn("fold", fold.cast("int")).drop("_rank")


def sample_with_replacement(
    df: DataFrame,
    label: str,
    key: str,
    sizes: ClassSizes,
    sample_sizes: ClassSizes,
    seed: int = SEED,
) -> DataFrame:
    """Sample `sample_sizes[c]` rows uniformly with replacement from each class c, with a 0-based index in `j`.

    The draws are generated as a range and joined to the rows by rank. To avoid skew when a tiny class is
    heavily oversampled, the join is salted and its rows are replicated across several tasks.
    """
    sample_sizes = {name: count for name, count in sample_sizes.items() if count > 0}
    if not sample_sizes:
        return df.withColumn("j", F.lit(0).cast("bigint")).limit(0)
    spark, label_col = df.sparkSession, F.col(label)
    class_size = lookup_by_class(label_col, sizes, "bigint")
    draws_per_salt = rows_per_salt(spark, sum(sample_sizes.values()))
    salt_counts = {
        name: math.ceil(count / sizes[name] / draws_per_salt)
        for name, count in sample_sizes.items()
    }
    n_salts = lookup_by_class(label_col, salt_counts, "bigint")

    n_buckets = BUCKETS_PER_TASK * get_num_tasks(
        spark, sum(sizes[name] for name in sample_sizes)
    )
    pool_df = df.filter(label_col.isin(*sample_sizes)).withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(key), F.lit(n_buckets))
    )
    pool_df = with_bucketed_running_totals(pool_df, [label], key, {"_rank": F.lit(1)})
    pool_df = pool_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    draws_df = (
        spark.range(
            0,
            max(sample_sizes.values()),
            numPartitions=get_num_tasks(spark, sum(sample_sizes.values())),
        )
        .select(
            F.col("id").alias("j"), F.explode(F.lit(list(sample_sizes))).alias(label)
        )
        .filter(F.col("j") < lookup_by_class(label_col, sample_sizes, "bigint"))
        .withColumn("_rank", random_index(class_size, "draw", seed, label, "j") + 1)
        .withColumn("_salt", F.col("j") % n_salts)
    )
    return pool_df.join(draws_df, [label, "_rank", "_salt"]).select(*df.columns, "j")
