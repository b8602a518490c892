"""Inverted-index search over a large tile of sparse vectors, pruning most pairs without comparing them.

A pair is generated from the posting list of its rarest shared feature. Any rarer features are unshared, so they count
in full towards the pair's power sum, which alone prunes most of a common feature's postings. The remaining pairs are
scored on the features up to that one, aggregated into *bands* whose dot product bounds how much the shared features
can reduce the power sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from moodmill.operators.neighbours.metric import Metric
from moodmill.operators.neighbours.shortlist import SCORES_PER_BLOCK, chunk_rows
from moodmill.operators.neighbours.sparse_pairs import ROUNDING, UNDERFLOW, VectorStats

# The band bounds are only valid for these Minkowski orders.
SUPPORTED_NORM_ORDERS = (1, 2)
N_BANDS = 255
HOLDERS_PER_STRETCH = 2**8


class _PostingLists:
    """Inverted index for one side of a tile, tracking the power sum (`passed`) and `bands` of the visited features.

    For L2, a band is the square root of twice its power sum (see `sparse`). For L1, a shared feature reduces the power
    sum by at most twice the query's value, so a query band is twice its power sum and a non-empty candidate band is 1.
    """

    def __init__(
        self,
        stats: VectorStats,
        width: int,
        scale: float,
        metric: Metric,
        is_query: bool,
    ) -> None:
        self._postings = stats.vectors._replace(
            values=metric.power(stats.vectors.values) / scale
        ).transposed(width)
        self._order, self._is_query, self.counts = (
            metric.p,
            is_query,
            self._postings.lengths,
        )
        self.totals = stats.totals / scale
        self.passed = np.zeros(len(stats.totals))
        self.bands = np.zeros((len(self.totals), 1 + N_BANDS), dtype=np.float32)

    def visit(self, feature: int, band: int) -> np.ndarray:
        """Accumulate a feature into a band and return the rows that contain it."""
        span = slice(*self._postings.offsets[feature : feature + 2])
        rows = self._postings.indices[span]
        powers = self._postings.values[span]
        band_values = self.bands[:, band]
        if not powers.all():
            rows = rows[powers > 0]
            powers = powers[powers > 0]
        self.passed[rows] += powers
        if self._order == 2:
            band_values[rows] = np.sqrt(np.square(band_values[rows]) + 2 * powers)
        else:
            band_values[rows] = band_values[rows] + 2 * powers if self._is_query else 1
        return rows


def generate_candidate_pairs(
    query_stats: VectorStats,
    query_rows: np.ndarray,
    candidate_stats: VectorStats,
    width: int,
    limits: np.ndarray,
    metric: Metric,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, candidate) indices covering every pair within the limit of a query in `query_rows`.

    `limits` may be tightened in place during iteration.
    """
    query_stats = VectorStats.of(query_stats.vectors.take(query_rows), metric)
    scale = max(query_stats.totals.max(), candidate_stats.totals.max()) or 1.0
    tolerance = ROUNDING * (
        query_stats.vectors.lengths.max()
        + candidate_stats.vectors.lengths.max()
        + N_BANDS
        + 8 * metric.p
    )
    query_postings = _PostingLists(query_stats, width, scale, metric, True)
    candidate_postings = _PostingLists(candidate_stats, width, scale, metric, False)
    query_totals = query_postings.totals * (1 - tolerance) - UNDERFLOW
    candidate_totals = candidate_postings.totals * (1 - tolerance)
    query_postings.bands[:, 0], candidate_postings.bands[:, 0] = 1, -candidate_totals

    def filter_pairs(
        queries: np.ndarray, candidates: np.ndarray, active_bands: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        min_scores = query_totals[queries] - limits[query_rows[queries]] / scale * (
            1 + tolerance
        )
        query_prefix_sums = query_postings.passed[queries]
        candidate_prefix_sums = candidate_postings.passed[candidates]
        budgets = query_prefix_sums - min_scores
        suffix_sums = candidate_totals[candidates] - candidate_prefix_sums
        order = np.argsort(suffix_sums)[
            : np.count_nonzero(suffix_sums <= budgets.max(initial=-np.inf))
        ]
        query_norms = query_prefix_sums ** (1 / metric.p)
        candidate_norms = candidate_prefix_sums ** (1 / metric.p)
        min_scores = np.maximum(min_scores, -2.0).astype(np.float32)[:, None]
        for chunk in chunk_rows(order, HOLDERS_PER_STRETCH):
            chunk_candidates = candidates[chunk]
            chunk_norms = candidate_norms[chunk]
            # By the triangle inequality, the distance over the visited features is at least the difference in norms.
            norm_gaps = query_norms - np.minimum(
                np.maximum(query_norms, chunk_norms.min()), chunk_norms.max()
            )
            (in_range,) = (
                metric.power(norm_gaps) + suffix_sums[chunk[0]] <= budgets
            ).nonzero()
            for block in chunk_rows(
                in_range, SCORES_PER_BLOCK // len(chunk_candidates)
            ):
                scores = (
                    query_postings.bands[queries[block], active_bands]
                    @ candidate_postings.bands[chunk_candidates, active_bands].T
                )
                if len(matches := np.flatnonzero(scores >= min_scores[block])):
                    rows, columns = np.divmod(matches, len(chunk_candidates))
                    yield query_rows[queries[block[rows]]], chunk_candidates[columns]

    # Before visiting any feature, emit the pairs that are within the limit even without a shared feature.
    yield from filter_pairs(
        np.arange(len(query_rows)), np.arange(len(candidate_postings.totals)), slice(1)
    )
    shared_features = np.flatnonzero(query_postings.counts * candidate_postings.counts)
    for rank, feature in enumerate(
        shared_features[
            np.argsort(-candidate_postings.counts[shared_features], kind="stable")
        ]
    ):
        band = 1 + rank % N_BANDS
        yield from filter_pairs(
            query_postings.visit(feature, band),
            candidate_postings.visit(feature, band),
            slice(rank + 2),
        )
