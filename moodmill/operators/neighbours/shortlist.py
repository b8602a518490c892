"""Top-k selection of each query's neighbours, within a tile and across tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodmill.arrays import (
    flatten_lists,
    pack_pairs,
    positions_within_runs,
    run_starts,
    slice_by_cost,
    sorted_distinct,
    unpack_pairs,
    to_list_array,
)
from moodmill.operators.neighbours.metric import SearchPhase

PAIRS_PER_STEP = 2**17
DISTANCES_PER_BLOCK = 2**15
SCORES_PER_BLOCK = 2**18
CANDIDATES_PER_STRETCH = 2**12
# Relative error allowed for floating-point cancellation when subtracting two vectors' overlap from their power sums.
CANCELLATION_TOLERANCE = 1e-12

PowerSumFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
BoundsFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
# Maps query indices and their power limits to a score per pair and, per query, the minimum score within its limit.
ScoreFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Query indices and the candidate indices to compare each of them with.
ComparisonBlock = tuple[np.ndarray, np.ndarray]


class Prefilter(NamedTuple):
    """`prepare` builds a cheap scorer for a subset of a tile's candidates; `measure` computes exact power sums."""

    prepare: Callable[[np.ndarray], ScoreFn]
    measure: PowerSumFn


def chunk_rows(rows: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    """Split `rows` into consecutive chunks of at most `chunk_size`."""
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _k_smallest_indices(
    groups: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's k smallest (distance, id), in order. Duplicate ids keep their minimum."""
    id_order = np.lexsort((distances, ids, groups))
    is_duplicate = (np.diff(ids[id_order]) == 0) & (np.diff(groups[id_order]) == 0)
    distinct = np.delete(id_order, np.flatnonzero(is_duplicate) + 1)
    order = distinct[np.lexsort((distances[distinct], groups[distinct]))]
    return order[positions_within_runs(groups[order]) < k]


def _build_neighbour_table(
    points: pa.Array, point_indices: np.ndarray, matches: pa.StructArray, k: int
) -> pa.Table:
    top_k = _k_smallest_indices(
        point_indices,
        matches.field("distance").to_numpy(),
        matches.field("id").to_numpy(),
        k,
    )
    starts = run_starts(point_indices[top_k])
    neighbours = to_list_array(np.append(starts, len(top_k)), matches.take(top_k))
    return pa.table(
        {"point": points.take(point_indices[top_k][starts]), "neighbours": neighbours}
    )


class TopKBuffer:
    """Tracks each query's k closest pairs in a tile, and the power limit that new pairs must not exceed."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, probe: SearchPhase
    ) -> None:
        self.probe = probe
        self.limits = probe.metric.power_limit(queries["radius"].to_numpy())
        self._points = queries["point"]
        self._members = candidates["members"]
        self._barred = queries["barred_fold"].to_numpy()
        self._folds = candidates["fold"].to_numpy()
        offsets, members = flatten_lists(self._members)
        self._first_ids = members.field("id").to_numpy()[offsets[:-1]]
        self._pairs = np.empty(0, dtype=np.int64)
        self._distances = np.empty(0)

    def is_barred(self, query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        return self._barred[query] == self._folds[candidate]

    def consider(
        self,
        candidate_pairs: Iterator[tuple[np.ndarray, np.ndarray]],
        power_sum_fn: PowerSumFn,
    ) -> None:
        """Evaluate (query, candidate) index pairs with `power_sum_fn` in bounded batches, updating the top k."""
        pending, n_pending = [self._pairs[:0]], 0
        for query, candidate in candidate_pairs:
            pending.append(pack_pairs(query, candidate).ravel())
            n_pending += len(pending[-1])
            if n_pending >= max(PAIRS_PER_STEP, len(self._pairs)):
                self._admit(np.concatenate(pending), power_sum_fn)
                pending, n_pending = [self._pairs[:0]], 0
        self._admit(np.concatenate(pending), power_sum_fn)

    def consider_all(self, bounds_fn: BoundsFn, power_sum_fn: PowerSumFn) -> None:
        """Evaluate all pairs. `bounds_fn` returns lower and upper power sum bounds from queries to all candidates."""
        metric = self.probe.metric
        all_candidates = np.arange(len(self._folds))
        kth_index = min(self.probe.k, len(all_candidates)) - 1

        def iter_candidate_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for block in slice_by_cost(
                np.full(len(self.limits), len(all_candidates)), DISTANCES_PER_BLOCK
            ):
                query = np.arange(block.start, block.stop)
                lower, upper = bounds_fn(query)
                upper = np.where(
                    self.is_barred(query[:, None], all_candidates), np.inf, upper
                )
                kth_limit = metric.power_limit(
                    metric.distance(
                        np.partition(upper, kth_index, axis=1)[:, kth_index]
                    )
                )
                rows, candidate = np.nonzero(
                    lower <= np.minimum(self.limits[query], kth_limit)[:, None]
                )
                yield query[rows], candidate

        self.consider(iter_candidate_pairs(), power_sum_fn)

    def sweep(self, prefilter: Prefilter, queries: np.ndarray | None = None) -> None:
        """Compare `queries` (default: all) with every candidate in chunks, tightening the limits as it goes."""
        queries = np.arange(len(self.limits)) if queries is None else queries
        comparisons = [
            (queries, chunk)
            for chunk in chunk_rows(np.arange(len(self._folds)), CANDIDATES_PER_STRETCH)
        ]
        self.meet(prefilter, comparisons[:1])
        self.meet(prefilter, comparisons[1:])

    def meet(
        self, prefilter: Prefilter, comparisons: Sequence[ComparisonBlock]
    ) -> None:
        """Evaluate all pairs in `comparisons`. Unbounded queries first get a limit from their top-scoring pairs."""

        def score_blocks(
            selected_comparisons: Sequence[ComparisonBlock],
        ) -> Iterator[tuple[np.ndarray, ...]]:
            for queries, candidates in selected_comparisons:
                if len(queries):
                    score_fn = prefilter.prepare(candidates)
                    for block in chunk_rows(
                        queries, SCORES_PER_BLOCK // len(candidates)
                    ):
                        yield block, candidates, *score_fn(block, self.limits[block])

        def iter_top_scoring_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            unbounded = [
                (queries[np.isinf(self.limits[queries])], candidates)
                for queries, candidates in comparisons
            ]
            for block, candidates, scores, _ in score_blocks(unbounded):
                n_top = min(2 * self.probe.k, len(candidates))
                np.putmask(scores, self.is_barred(block[:, None], candidates), -np.inf)
                yield block[:, None], candidates[
                    scores.argpartition(-n_top)[:, -n_top:]
                ]

        def iter_candidate_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for block, candidates, scores, min_scores in score_blocks(comparisons):
                active_rows = np.flatnonzero(~(scores.max(axis=1) < min_scores))
                rows, columns = np.divmod(
                    np.flatnonzero(
                        scores[active_rows] >= min_scores[active_rows, None]
                    ),
                    len(candidates),
                )
                yield block[active_rows[rows]], candidates[columns]

        self.consider(iter_top_scoring_pairs(), prefilter.measure)
        self.consider(iter_candidate_pairs(), prefilter.measure)

    def _admit(self, pairs: np.ndarray, power_sum_fn: PowerSumFn) -> None:
        if not len(pairs):
            return
        pairs = sorted_distinct(pairs)
        pairs = pairs[~self.is_barred(*unpack_pairs(pairs))]
        query, candidate = unpack_pairs(pairs)
        power_sums = power_sum_fn(query, candidate)
        within_limit = power_sums <= self.limits[query]
        pairs = np.append(self._pairs, pairs[within_limit])
        distances = np.append(
            self._distances, self.probe.metric.distance(power_sums[within_limit])
        )

        query, candidate = unpack_pairs(pairs)
        top_k = _k_smallest_indices(
            query, distances, self._first_ids[candidate], self.probe.k
        )
        self._pairs, self._distances = pairs[top_k], distances[top_k]
        kth_indices = top_k[positions_within_runs(query[top_k]) == self.probe.k - 1]
        self.limits[query[kth_indices]] = self.probe.metric.power_limit(
            distances[kth_indices]
        )

    def neighbours(self, **extra_fields: PowerSumFn) -> pa.Table:
        """Return a (`point`, `neighbours`) table, expanding each deduplicated candidate into its member rows.

        Each function in `extra_fields` computes an additional neighbour field from the (query, candidate) pairs.
        """
        query, candidate = unpack_pairs(self._pairs)
        offsets, members = flatten_lists(self._members.take(candidate))
        extra_columns = (
            np.repeat(field_fn(query, candidate), np.diff(offsets))
            for field_fn in extra_fields.values()
        )
        columns = [
            np.repeat(self._distances, np.diff(offsets)),
            *members.flatten(),
            *extra_columns,
        ]
        matches = pa.StructArray.from_arrays(
            columns, ["distance", *members.type.names, *extra_fields]
        )
        return _build_neighbour_table(
            self._points, np.repeat(query, np.diff(offsets)), matches, self.probe.k
        )


def merge_neighbours(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Merge each `point`'s neighbour lists into one row with the k nearest. The input must be partitioned by point."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_over = []
        for batch in batches:
            table = pa.concat_tables(
                [*carry_over, pa.table(batch.columns, batch.schema.names)]
            )
            points = table["point"].combine_chunks()
            is_new_point = np.any(
                [np.diff(key_part.to_numpy()) != 0 for key_part in points.flatten()],
                axis=0,
            )
            group_starts = np.maximum.accumulate(
                np.append(0, is_new_point) * np.arange(len(points))
            )
            offsets, neighbours = flatten_lists(table["neighbours"])
            merged = _build_neighbour_table(
                points, np.repeat(group_starts, np.diff(offsets)), neighbours, k
            )
            # Carry over the last point, as its rows may continue in the next batch.
            yield from merged[:-1].to_batches()
            carry_over = [merged[-1:]]
        for remainder in carry_over:
            yield from remainder.to_batches()

    return neighbours_df.sortWithinPartitions("point.high", "point.low").mapInArrow(
        merge_partition, neighbours_df.schema
    )
