"""Compute exact distances between sparse vectors within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from moodmill.arrays import (
    SparseRows,
    run_starts,
    segment_sums,
    slice_by_cost,
    sorted_distinct,
)
from moodmill.operators.neighbours.metric import Metric

ENTRIES_PER_BATCH = 2**15
QUERIES_PER_BATCH = 64
# Error bounds for one single-precision addition: rounding (relative to the power sums) and underflow (absolute).
ROUNDING, UNDERFLOW = 2.0**-22, 1e-30


class VectorStats(NamedTuple):
    """Sparse vectors with their power sums (`totals`) and the row index of each entry (`rows`)."""

    vectors: SparseRows
    totals: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows, metric: Metric) -> VectorStats:
        return cls(
            vectors,
            segment_sums(metric.power(vectors.values), vectors.offsets),
            vectors.entry_rows(),
        )


def overlap_correction(
    left: np.ndarray, right: np.ndarray, metric: Metric
) -> np.ndarray:
    """Return the amount to subtract from two vectors' combined power sums, given their values for a shared feature."""
    if metric.p == 2:
        return 2 * left * right
    return metric.power(left) + metric.power(right) - metric.power(left - right)


def power_sums(
    query_stats: VectorStats,
    query_ids: np.ndarray,
    candidate_stats: VectorStats,
    candidate_ids: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """Return the power sum of each (`query_ids`, `candidate_ids`) pair.

    Pairs must be sorted by query. Identical vectors give exactly 0.
    """
    candidate_vectors = candidate_stats.vectors
    feature_to_column = np.zeros(
        max(
            query_stats.vectors.indices.max(initial=0),
            candidate_vectors.indices.max(initial=0),
        )
        + 1,
        dtype=np.intp,
    )
    sums = query_stats.totals[query_ids] + candidate_stats.totals[candidate_ids]
    lengths = candidate_vectors.lengths[candidate_ids]
    starts = run_starts(query_ids)
    costs = lengths.copy()
    costs[starts] += (
        ENTRIES_PER_BATCH // QUERIES_PER_BATCH
        + 8 * query_stats.vectors.lengths[query_ids[starts]]
    )
    for batch in slice_by_cost(costs, ENTRIES_PER_BATCH):
        batch_query_ids = sorted_distinct(query_ids[batch])
        query_rows = query_stats.vectors.take(batch_query_ids)
        candidate_rows = candidate_vectors.take(candidate_ids[batch])
        feature_to_column[query_rows.indices] = np.arange(
            1, len(query_rows.indices) + 1
        )
        dense = np.zeros((query_rows.n_rows, len(query_rows.indices) + 1))
        dense[query_rows.entry_rows(), feature_to_column[query_rows.indices]] = (
            query_rows.values
        )
        row_offsets = np.repeat(
            np.searchsorted(batch_query_ids, query_ids[batch]) * dense.shape[1],
            lengths[batch],
        )
        query_values = dense.take(
            row_offsets + feature_to_column.take(candidate_rows.indices)
        )
        sums[batch] -= segment_sums(
            overlap_correction(query_values, candidate_rows.values, metric),
            candidate_rows.offsets,
        )
        feature_to_column[query_rows.indices] = 0
    return np.maximum(sums, 0.0)
