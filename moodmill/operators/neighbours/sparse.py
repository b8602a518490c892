"""Prefilter sparse vectors within a task, so that few of a tile's pairs need an exact distance computation.

A pair's power sum is the sum of both vectors' power sums minus an overlap correction for their shared features. For
rare features, the correction is accumulated over posting lists. Frequent features, whose posting lists would generate
nearly all pairs, are aggregated into a few *bands*, each holding the square root of its power sum. By the
Cauchy-Schwarz inequality, twice the dot product of two vectors' bands is an upper bound on the correction for those
features. For a block of pairs, this takes one small matrix multiplication.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.arrays import SparseRows, lengths_to_offsets, concat_ranges
from moodmill.operators.neighbours.metric import Metric, SearchPhase
from moodmill.operators.neighbours.postings import (
    SUPPORTED_NORM_ORDERS,
    generate_candidate_pairs,
)
from moodmill.operators.neighbours.shortlist import (
    CANDIDATES_PER_STRETCH,
    ScoreFn,
    Prefilter,
    TopKBuffer,
)
from moodmill.operators.neighbours.sparse_pairs import (
    ROUNDING,
    UNDERFLOW,
    VectorStats,
    power_sums,
    overlap_correction,
)

# A feature is banded if its posting list length exceeds both this count and this fraction of the tile's candidates.
BANDED_ABOVE, BANDED_SHARE = 64, 1 / 30
# Maximum number of frequent features that are ranked and assigned to bands.
MAX_RANKED_FEATURES = 2**10
# Average number of a vector's features per band, keyed by the metric's order p. The bound does not hold for p > 2.
FEATURES_PER_BAND = {1: 0.2, 2: 0.3}
MAX_BANDS = 63
# Scanning one feature's posting list costs about as much as prefiltering this many pairs.
PAIRS_PER_VISIT = 2**16
# Queries with more features would occupy too many bands in the posting-list search.
MAX_INDEXED_FEATURES = 96


class _BandedVectors(NamedTuple):
    """Single-precision vectors, with `rare` features stored individually and the rest aggregated into `bands`."""

    rare: SparseRows
    bands: np.ndarray

    @classmethod
    def of(
        cls,
        stats: VectorStats,
        feature_to_band: np.ndarray,
        scale: float,
        metric: Metric,
    ) -> _BandedVectors:
        offsets, indices, values = stats.vectors
        bands = feature_to_band[indices]
        values = values / scale
        is_rare = bands < 0
        n_rows = len(stats.totals)
        n_bands = int(feature_to_band.max(initial=-1)) + 1
        flat_indices = (stats.rows * n_bands + bands)[~is_rare]
        band_sums = np.bincount(
            flat_indices, metric.power(values[~is_rare]), n_rows * n_bands
        ).reshape(n_rows, n_bands)
        rare = SparseRows(
            lengths_to_offsets(is_rare)[offsets],
            indices[is_rare],
            values[is_rare].astype(np.float32),
        )
        return cls(rare, np.sqrt(2 * band_sums).astype(np.float32))


def _reindex_features(*sides: pa.Table) -> tuple[list[SparseRows], int]:
    """Renumber the features that occur contiguously from 0. Return the reindexed vectors and the feature count."""
    vectors = [SparseRows.from_arrow(side["vector"]) for side in sides]
    encoded = pc.dictionary_encode(np.concatenate([rows.indices for rows in vectors]))
    new_indices = np.split(
        encoded.indices.to_numpy().astype(np.int64), [len(vectors[0].indices)]
    )
    return [
        rows._replace(indices=indices) for rows, indices in zip(vectors, new_indices)
    ], len(encoded.dictionary)


def _assign_bands(candidates: SparseRows, width: int, metric: Metric) -> np.ndarray:
    """Return each feature's band, or -1 if it has none. Frequent features go greedily to the least-loaded band."""
    doc_freq = np.bincount(candidates.indices, minlength=width)
    feature_to_band = np.full(width, -1, dtype=np.int8)
    frequent = np.flatnonzero(
        doc_freq > max(BANDED_ABOVE, BANDED_SHARE * candidates.n_rows)
    )
    frequent = frequent[
        np.argsort(-doc_freq[frequent], kind="stable")[:MAX_RANKED_FEATURES]
    ]
    band_capacity = FEATURES_PER_BAND.get(metric.p, 0.0) * candidates.n_rows
    frequent = frequent[doc_freq[frequent].cumsum() <= band_capacity * MAX_BANDS]
    band_loads = np.zeros(
        math.ceil(doc_freq[frequent].sum() / band_capacity) if band_capacity else 0
    )
    for feature in frequent:
        feature_to_band[feature] = band_loads.argmin()
        band_loads[feature_to_band[feature]] += doc_freq[feature]
    return feature_to_band


def sparse_screen(queries: pa.Table, known: pa.Table, metric: Metric) -> Prefilter:
    """Build a prefilter whose score is an upper bound on a pair's overlap correction minus the candidate's power sum."""
    sides, width = _reindex_features(queries, known)
    return _build_prefilter(
        *(VectorStats.of(side, metric) for side in sides), width, metric
    )


def _build_prefilter(
    query_stats: VectorStats, candidate_stats: VectorStats, width: int, metric: Metric
) -> Prefilter:
    totals = np.append(query_stats.totals, candidate_stats.totals)
    max_total = totals.max(initial=0.0, where=np.isfinite(totals)) or 1.0
    feature_to_band = _assign_bands(candidate_stats.vectors, width, metric)
    banded_queries, banded_candidates = (
        _BandedVectors.of(side, feature_to_band, max_total ** (1 / metric.p), metric)
        for side in (query_stats, candidate_stats)
    )
    tolerance = ROUNDING * (
        query_stats.vectors.lengths.max() + banded_queries.bands.shape[1] + 8 * metric.p
    )
    query_bands = np.column_stack(
        (banded_queries.bands, np.ones(len(query_stats.totals), dtype=np.float32))
    )
    candidate_bands = np.column_stack(
        (
            banded_candidates.bands,
            (candidate_stats.totals / max_total * (tolerance - 1)).astype(np.float32),
        )
    )

    def build_scorer(candidate_ids: np.ndarray) -> ScoreFn:
        postings = banded_candidates.rare.take(candidate_ids).transposed(width)
        doc_freq = postings.lengths
        bands = candidate_bands[candidate_ids].T.copy()

        def score_block(
            query_ids: np.ndarray, limits: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            query_rows = banded_queries.rare.take(query_ids)
            scores = query_bands[query_ids] @ bands
            lengths = doc_freq.take(query_rows.indices)
            posting_positions = concat_ranges(
                postings.offsets.take(query_rows.indices), lengths
            )
            pair_indices = np.repeat(
                query_rows.entry_rows() * len(candidate_ids), lengths
            )
            pair_indices += postings.indices.take(posting_positions)
            corrections = overlap_correction(
                np.repeat(query_rows.values, lengths),
                postings.values.take(posting_positions),
                metric,
            )
            np.add.at(scores.reshape(-1), pair_indices, corrections)
            min_scores = (
                query_stats.totals[query_ids] * (1 - tolerance)
                - limits * (1 + tolerance)
            ) / max_total - UNDERFLOW
            return scores, np.maximum(min_scores, np.finfo(np.float32).min).astype(
                np.float32
            )

        return score_block

    return Prefilter(
        build_scorer,
        lambda query_ids, candidate_ids: power_sums(
            query_stats, query_ids, candidate_stats, candidate_ids, metric
        ),
    )


def search_sparse(probe: SearchPhase, queries: pa.Table, known: pa.Table) -> pa.Table:
    """Return a tile's neighbour lists, using posting-list search if the tile has many pairs per feature."""
    top_k = TopKBuffer(queries, known, probe)
    metric = probe.metric
    sides, width = _reindex_features(queries, known)
    query_stats, candidate_stats = (VectorStats.of(side, metric) for side in sides)
    prefilter = _build_prefilter(query_stats, candidate_stats, width, metric)
    is_finite = np.isfinite(np.append(query_stats.totals, candidate_stats.totals)).all()
    use_postings = query_stats.vectors.lengths <= MAX_INDEXED_FEATURES
    use_postings &= (
        metric.p in SUPPORTED_NORM_ORDERS
        and is_finite
        and use_postings.sum() * known.num_rows > PAIRS_PER_VISIT * width
    )
    top_k.sweep(prefilter, np.flatnonzero(~use_postings))
    if len(query_ids := np.flatnonzero(use_postings)):
        seed_candidate_ids = np.arange(min(known.num_rows, CANDIDATES_PER_STRETCH))
        top_k.meet(
            prefilter,
            [(query_ids[np.isinf(top_k.limits[query_ids])], seed_candidate_ids)],
        )
        top_k.consider(
            generate_candidate_pairs(
                query_stats, query_ids, candidate_stats, width, top_k.limits, metric
            ),
            prefilter.measure,
        )
    return top_k.neighbours()
