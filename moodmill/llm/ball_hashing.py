"""Hamming-distance similarity join on 64-bit fingerprints, using meet-in-the-middle ball hashing.

Two fingerprints are within a given radius only if their Hamming balls of half that radius intersect. Each fingerprint
emits all *variants* in its half-radius ball, the variants are shuffled, and fingerprints that share one are paired.

Variants are assigned to *buckets* by their leading bits. All variants of a fingerprint in the same bucket are shuffled
as a single row and expanded by the receiving task: at radius 4, 79 rows represent 2,081 variants. Skewed buckets
with too many variants are split on additional bits, down to a single variant if necessary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.arrays import (
    lengths_to_offsets,
    run_starts,
    slice_by_cost,
    rebatch_by_key,
)
from moodmill.execution import checkpoint, get_num_tasks, union_all
from moodmill.functions.literals import complex_literal
from moodmill.operators.lookup import size_aware_join

FINGERPRINT_BITS = 64
BITS_PER_SPLIT = 12
MAX_BUCKET_VARIANTS = 2**22
VARIANTS_PER_STEP = 2**17
VARIANTS_PER_TASK = 2**24
# Fibonacci hashing multiplier for variants: an odd number close to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_near_pairs(
    fingerprints: DataFrame, radius: int, max_bucket_variants: int = MAX_BUCKET_VARIANTS
) -> DataFrame:
    """Find fingerprint pairs (`first`, `second`) within Hamming distance `radius`.

    The input must be materialized and have a bigint `fingerprint` column with distinct values.

    Each returned pair is verified and appears once. A dense cluster has quadratically many near pairs, so not all
    of them are returned, but every near pair is transitively connected through the returned ones.
    """
    half_radius = math.ceil(radius / 2)
    n_tasks = get_num_tasks(
        fingerprints.sparkSession,
        fingerprints.count() * _hamming_ball_size(FINGERPRINT_BITS, half_radius),
        VARIANTS_PER_TASK,
    )
    bucketed_df = fingerprints.repartition(n_tasks, "fingerprint").select(
        F.lit(0).cast("bigint").alias("bucket"),
        "fingerprint",
        F.lit(half_radius).alias("flips_left"),
    )
    pair_dfs, suffix_bits = [], FINGERPRINT_BITS
    while True:
        width = min(BITS_PER_SPLIT, suffix_bits)
        suffix_bits -= width
        bucketed_df = _split_buckets(bucketed_df, width, suffix_bits, half_radius)
        n_variants = F.lit(
            [
                _hamming_ball_size(suffix_bits, max_flips)
                for max_flips in range(half_radius + 1)
            ]
        )[F.col("flips_left")]
        bucket_sizes_df = bucketed_df.groupBy("bucket").agg(
            F.sum(n_variants).alias("load")
        )
        skewed_df = checkpoint(
            bucket_sizes_df.filter(
                (F.col("load") > max_bucket_variants) & F.lit(suffix_bits > 0)
            )
        )
        if not skewed_df.count():
            return union_all(
                [
                    *pair_dfs,
                    _find_bucket_pairs(bucketed_df, n_tasks, suffix_bits, radius),
                ]
            )
        flagged_df = size_aware_join(bucketed_df, skewed_df, "bucket", ["fingerprint"])
        pair_dfs.append(
            _find_bucket_pairs(
                flagged_df.filter("load is null").drop("load"),
                n_tasks,
                suffix_bits,
                radius,
            )
        )
        bucketed_df = checkpoint(flagged_df.filter("load is not null").drop("load"))


def _hamming_ball_size(width: int, max_flips: int) -> int:
    return sum(math.comb(width, n) for n in range(max_flips + 1))


def _flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(max_flips + 1)
        for bits in combinations(range(width), n)
    ]


def _split_buckets(
    bucketed_df: DataFrame, width: int, suffix_bits: int, half_radius: int
) -> DataFrame:
    """Extend each bucket key by the next `width` fingerprint bits, emitting a row per variation within `flips_left`."""
    masks = complex_literal(
        [_flip_masks(width, max_flips) for max_flips in range(half_radius + 1)],
        "array<array<bigint>>",
    )
    next_bits = F.shiftrightunsigned("fingerprint", suffix_bits).bitwiseAND(
        2**width - 1
    )
    return bucketed_df.withColumn("mask", F.explode(masks[F.col("flips_left")])).select(
        F.shiftleft("bucket", width)
        .bitwiseOR(next_bits.bitwiseXOR(F.col("mask")))
        .alias("bucket"),
        "fingerprint",
        (F.col("flips_left") - F.bit_count("mask")).alias("flips_left"),
    )


def _find_bucket_pairs(
    bucketed_df: DataFrame, n_tasks: int, suffix_bits: int, radius: int
) -> DataFrame:
    masks = [
        np.array(_flip_masks(suffix_bits, max_flips), np.uint64)
        for max_flips in range(math.ceil(radius / 2) + 1)
    ]
    ball_sizes = np.array([len(ball_masks) for ball_masks in masks])

    def pair_on_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "bucket"):
            buckets, fingerprints = (
                table[name].to_numpy().view(np.uint64)
                for name in ("bucket", "fingerprint")
            )
            centers = buckets << suffix_bits | fingerprints & (2**suffix_bits - 1)
            flips_left = table["flips_left"].to_numpy()
            bucket_offsets = np.append(run_starts(buckets), len(buckets))
            pair_chunks = []
            for bucket_slice in slice_by_cost(
                np.diff(lengths_to_offsets(ball_sizes[flips_left])[bucket_offsets]),
                VARIANTS_PER_STEP,
            ):
                row_slice = slice(
                    bucket_offsets[bucket_slice.start],
                    bucket_offsets[bucket_slice.stop],
                )
                pair_chunks.append(
                    _pairs(
                        *_find_colliding_variants(
                            centers[row_slice],
                            flips_left[row_slice],
                            fingerprints[row_slice],
                            masks,
                        ),
                        radius,
                    )
                )
            yield pa.record_batch(
                list(np.hstack(pair_chunks).view(np.int64)), ["first", "second"]
            )

    partitioned_df = bucketed_df.repartition(n_tasks, "bucket").sortWithinPartitions(
        "bucket"
    )
    return partitioned_df.mapInArrow(pair_on_variants, "first bigint, second bigint")


def _find_colliding_variants(
    centers: np.ndarray,
    flips_left: np.ndarray,
    fingerprints: np.ndarray,
    masks: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Expand rows into variants and return the duplicated variants with their source fingerprints.

    The result may include a few false positives. Duplicates are detected on the variants alone first, because
    sorting them without their fingerprints is several times faster.
    """
    variants = np.concatenate(
        [
            (centers[flips_left == n, None] ^ ball_masks).ravel()
            for n, ball_masks in enumerate(masks)
        ]
    )
    sorted_variants = np.sort(variants)
    duplicates = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    if not len(duplicates):
        return duplicates, duplicates
    hash_bits = min(len(duplicates).bit_length() + 10, 24)
    duplicate_filter = np.zeros(2**hash_bits, dtype=bool)
    duplicate_filter[duplicates * HASH_MULTIPLIER >> (FINGERPRINT_BITS - hash_bits)] = (
        True
    )
    candidate_indices = np.flatnonzero(
        duplicate_filter[
            (variants * HASH_MULTIPLIER >> (FINGERPRINT_BITS - hash_bits)).view(
                np.int64
            )
        ]
    )
    row_order = np.argsort(flips_left, kind="stable")
    row_ends = np.array([len(ball_masks) for ball_masks in masks])[
        flips_left[row_order]
    ].cumsum()
    return (
        variants[candidate_indices],
        fingerprints[row_order[row_ends.searchsorted(candidate_indices, side="right")]],
    )


def _pairs(variants: np.ndarray, fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Pair the fingerprints that share a variant with its pivot: the smallest one within `radius // 2` bits of it.

    A pair collides on several variants but is emitted only at its midpoint (the pivot with its lowest `radius // 2`
    differing bits flipped), which deduplicates without a shuffle. Connectivity is preserved: if the pivot at the
    midpoint of two near fingerprints is a third fingerprint, it is smaller than both and near both, and the same
    argument applies to those two pairs.
    """
    order = np.lexsort(
        (
            fingerprints,
            np.bitwise_count(variants ^ fingerprints) > radius // 2,
            variants,
        )
    )
    variants = variants[order]
    fingerprints = fingerprints[order]
    group_starts = run_starts(variants)
    pivots = np.repeat(
        fingerprints[group_starts], np.diff(group_starts, append=len(fingerprints))
    )
    diff_bits = pivots ^ fingerprints
    is_near = np.bitwise_count(diff_bits) <= radius
    for _ in range(radius // 2):
        diff_bits &= diff_bits - np.uint64(1)
    should_emit = (
        (pivots < fingerprints) & is_near & (variants == fingerprints ^ diff_bits)
    )
    return np.array([pivots[should_emit], fingerprints[should_emit]])
