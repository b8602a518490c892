"""Cell indexes for dense vectors: k-d tree leaves in low dimensions, and brute-force tiles in high dimensions.

With a k-d tree, a query searches its own leaf first, then only the leaves closer than its current k-th neighbour,
which is a small number regardless of table size. In high dimensions almost no leaves can be pruned. An exact search
then has to compare all pairs, and does so in one pass with as little replication as the tile size limit allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodmill.arrays import to_dense_matrix
from moodmill.execution import parallelism, get_num_tasks
from moodmill.functions.hashing import SEED, random_fraction
from moodmill.operators.neighbours.metric import Metric, SearchPhase
from moodmill.operators.neighbours.shortlist import (
    CANCELLATION_TOLERANCE,
    ScoreFn,
    Prefilter,
    TopKBuffer,
)
from moodmill.operators.neighbours.tiles import take_with_cells

POINTS_PER_LEAF_PER_DIMENSION = 64
MIN_LEAF_SIZE = 64
# Split values are computed from a bounded sample. The sample affects leaf balance, but never the result.
SAMPLES_PER_LEAF = 32
MAX_SAMPLED_VALUES = 2**23
VALUES_PER_TASK = 2**19
POINTS_PER_SLICE = 2**16
# Sample size and clipped tail for the quantisation range. They affect how many pairs are pruned, but never the result.
POINTS_FOR_RANGE, CLIPPED_SHARE = 2**12, 0.001

KD_NODE_DTYPE = np.dtype(
    [("axis", np.int32), ("cut", float), ("low", float), ("high", float)]
)


def _build_kd_tree(sample: np.ndarray, depth: int) -> np.ndarray:
    """Return the internal nodes in 1-based heap order, each with its bounds along its split axis."""
    nodes = np.zeros(2**depth, KD_NODE_DTYPE)
    unbounded = np.full(sample.shape[1], np.inf)
    stack = [(1, sample, -unbounded, unbounded)]
    while stack:
        node_id, points, low, high = stack.pop()
        if node_id >= len(nodes):
            continue
        axis = points.std(axis=0).argmax()
        points = points[points[:, axis].argsort(kind="stable")]
        mid = len(points) // 2
        split_value = (points[mid - 1, axis] + points[mid, axis]) / 2
        nodes[node_id] = axis, split_value, low[axis], high[axis]
        is_split_axis = np.arange(len(low)) == axis
        stack.append(
            (2 * node_id, points[:mid], low, np.where(is_split_axis, split_value, high))
        )
        stack.append(
            (
                2 * node_id + 1,
                points[mid:],
                np.where(is_split_axis, split_value, low),
                high,
            )
        )
    return nodes


def _find_containing_leaves(nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    rows = np.arange(len(points))
    node_ids = np.ones(len(points), dtype=np.int64)
    while node_ids[0] < len(nodes):
        node_ids = 2 * node_ids + (
            points[rows, nodes["axis"][node_ids]] > nodes["cut"][node_ids]
        )
    return node_ids


def _find_nearby_leaves(
    nodes: np.ndarray, points: np.ndarray, limits: np.ndarray, metric: Metric
) -> tuple:
    """Return (row, leaf) for the leaves within each point's power limit, excluding its own (Arya and Mount, 1993)."""
    rows = np.arange(len(points))
    node_ids = np.ones(len(points), dtype=np.int64)
    lower_bounds = np.zeros(len(points))
    while node_ids[0] < len(nodes):
        node = nodes[node_ids]
        coords = points[rows, node["axis"]]
        near_child = 2 * node_ids + (coords > node["cut"])
        box_offset = coords - np.clip(coords, node["low"], node["high"])
        far_bounds = (
            lower_bounds - metric.power(box_offset) + metric.power(coords - node["cut"])
        )
        visit_far = far_bounds <= limits[rows]
        rows = np.concatenate((rows, rows[visit_far]))
        node_ids = np.concatenate((near_child, near_child[visit_far] ^ 1))
        lower_bounds = np.concatenate((lower_bounds, far_bounds[visit_far]))
    return rows[len(points) :], node_ids[len(points) :]


def compare_all_dense(
    cell: int, queries: pa.Table, known: pa.Table, best: TopKBuffer
) -> None:
    """Compare every query-candidate pair in a tile and update the top-k buffer `best`."""
    metric = best.probe.metric
    query_vectors = to_dense_matrix(queries["vector"])
    candidate_vectors = to_dense_matrix(known["vector"])
    candidates_t = candidate_vectors.T.copy()
    candidate_sq_norms = np.square(candidate_vectors).sum(axis=1)

    def compute_bounds(query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block = query_vectors[query]
        if metric.p == 2:
            sq_norm_sums = np.square(block).sum(axis=1)[:, None] + candidate_sq_norms
            products = 2 * block @ candidates_t
            return (
                sq_norm_sums * (1 - CANCELLATION_TOLERANCE) - products,
                sq_norm_sums * (1 + CANCELLATION_TOLERANCE) - products,
            )
        power_sums = np.zeros((len(block), len(candidate_vectors)))
        for query_coords, candidate_coords in zip(block.T, candidates_t):
            power_sums += metric.power(query_coords[:, None] - candidate_coords)
        return power_sums, power_sums

    best.consider_all(
        compute_bounds,
        lambda query, candidate: metric.power(
            query_vectors[query] - candidate_vectors[candidate]
        ).sum(axis=1),
    )


def _make_inner_product_scorer(
    ours: np.ndarray, theirs: np.ndarray
) -> Callable[[np.ndarray], ScoreFn]:
    """Build an L2 scorer: a pair's score is twice its inner product minus the candidate's squared norm."""
    query_sq_norms, candidate_sq_norms = (
        np.square(side).sum(axis=1) * (1 - CANCELLATION_TOLERANCE)
        for side in (ours, theirs)
    )
    ours, theirs = np.column_stack((2 * ours, np.ones(len(ours)))), np.column_stack(
        (theirs, -candidate_sq_norms)
    )

    def prepare(candidates: np.ndarray) -> ScoreFn:
        candidates_t = theirs[candidates].T
        return lambda block, limits: (
            ours[block] @ candidates_t,
            query_sq_norms[block] - limits,
        )

    return prepare


def _make_quantised_l1_scorer(
    ours: np.ndarray, theirs: np.ndarray
) -> Callable[[np.ndarray], ScoreFn]:
    """Build an L1 scorer that quantises coordinates to int16, rounding down by less than one step per dimension.

    Since |a - b| = a + b - 2 min(a, b), only the minima need summing. Clipping outliers never increases a distance.
    """
    n_dims = ours.shape[1]
    low, high = np.quantile(
        theirs[:POINTS_FOR_RANGE], [CLIPPED_SHARE, 1 - CLIPPED_SHARE], axis=0
    )
    step = (high - low).sum() / (2**14 - 1) or 1.0
    ours, theirs = (
        ((np.clip(side, low, high) - low) / step).astype(np.int16)
        for side in (ours, theirs)
    )

    def prepare(candidates: np.ndarray) -> ScoreFn:
        candidates_t = theirs[candidates].T.copy()
        minima = np.empty_like(candidates_t)
        candidate_sums = candidates_t.sum(axis=0, dtype=np.int16)

        def score_block(
            block: np.ndarray, limits: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            min_sums = np.empty((len(block), len(candidates)), dtype=np.int16)
            for quantised_query, out_row in zip(ours[block], min_sums):
                np.copyto(minima, quantised_query[:, None])
                np.add.reduce(np.minimum(minima, candidates_t, out=minima), out=out_row)
            return (2 * min_sums - candidate_sums).astype(float), ours[block].sum(
                axis=1
            ) - n_dims - 1 - limits / step

        return score_block

    return prepare


def _make_power_sum_scorer(
    ours: np.ndarray, theirs: np.ndarray, metric: Metric
) -> Callable[[np.ndarray], ScoreFn]:
    def prepare(candidates: np.ndarray) -> ScoreFn:
        candidates_t = theirs[candidates].T.copy()

        def score_block(
            block: np.ndarray, limits: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            power_sums = np.array(
                [
                    metric.power(candidates_t - point[:, None]).sum(axis=0)
                    for point in ours[block]
                ]
            )
            return -power_sums, -limits

        return score_block

    return prepare


def dense_screen(queries: pa.Table, known: pa.Table, metric: Metric) -> Prefilter:
    """Build a prefilter for dense vectors using the cheapest scorer that the metric supports."""
    query_vectors, candidate_vectors = (
        to_dense_matrix(side["vector"]).astype(float, copy=False)
        for side in (queries, known)
    )
    make_scorer = {1: _make_quantised_l1_scorer, 2: _make_inner_product_scorer}.get(
        metric.p, partial(_make_power_sum_scorer, metric=metric)
    )
    return Prefilter(
        make_scorer(query_vectors, candidate_vectors),
        lambda query, candidate: metric.power(
            query_vectors[query] - candidate_vectors[candidate]
        ).sum(axis=1),
    )


@dataclass(frozen=True)
class KDTreeIndex:
    """An index with one k-d tree per scope. A scope too small to appear in the sample gets a single leaf."""

    trees: dict[int, np.ndarray]
    n_tasks: int

    PLACED_SCHEMA = "cell bigint"

    @classmethod
    def build(cls, candidates: DataFrame, n_points: int, n_values: int) -> KDTreeIndex:
        """Build the trees from a sample capped at roughly `MAX_SAMPLED_VALUES` coordinates."""
        spark = candidates.sparkSession
        n_tasks = get_num_tasks(spark, n_values, VALUES_PER_TASK)
        if not n_values:
            return cls({}, n_tasks)
        n_dims = n_values // n_points
        leaf_size = max(
            min(POINTS_PER_LEAF_PER_DIMENSION * n_dims, n_points / parallelism(spark)),
            MIN_LEAF_SIZE,
        )
        sample_fraction = min(
            SAMPLES_PER_LEAF / leaf_size, MAX_SAMPLED_VALUES / n_values
        )
        sampled_df = candidates.filter(
            random_fraction("boxes", SEED, "point") < sample_fraction
        )
        sample = (
            sampled_df.select("point.low", "scope", "vector").toArrow().sort_by("low")
        )
        scopes, trees = sample["scope"].to_numpy(), {}
        for scope in np.unique(scopes):
            points = to_dense_matrix(sample["vector"].filter(scopes == scope))
            trees[int(scope)] = _build_kd_tree(
                points, max(round(math.log2(len(points) / SAMPLES_PER_LEAF)), 0)
            )
        return cls(trees, n_tasks)

    def _by_scope(
        self, points: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        scopes = points["scope"].to_numpy()
        vectors = to_dense_matrix(points["vector"])
        for scope in np.unique(scopes):
            rows = np.flatnonzero(scopes == scope)
            yield rows, vectors[rows], self.trees.get(
                int(scope), np.zeros(1, KD_NODE_DTYPE)
            )

    def place_candidates(
        self, points: pa.RecordBatch, probe: SearchPhase
    ) -> Iterator[pa.RecordBatch]:
        leaf_ids = np.empty(points.num_rows, dtype=np.int64)
        for rows, vectors, nodes in self._by_scope(points):
            leaf_ids[rows] = _find_containing_leaves(nodes, vectors)
        yield take_with_cells(points, np.arange(points.num_rows), leaf_ids)

    def place_queries(
        self, points: pa.RecordBatch, probe: SearchPhase
    ) -> Iterator[pa.RecordBatch]:
        limits = probe.metric.power_limit(points["radius"].to_numpy())
        for rows, vectors, nodes in self._by_scope(points):
            if probe.first:
                yield take_with_cells(
                    points, rows, _find_containing_leaves(nodes, vectors)
                )
            else:
                query_indices, leaf_ids = _find_nearby_leaves(
                    nodes, vectors, limits[rows], probe.metric
                )
                yield take_with_cells(points, rows[query_indices], leaf_ids)

    compare = staticmethod(compare_all_dense)


@dataclass(frozen=True)
class TileIndex:
    """A brute-force index that hash-partitions both sides into `n_slices` and compares every pair of slices."""

    n_slices: int

    PLACED_SCHEMA = "cell bigint"

    @classmethod
    def build(cls, candidates: DataFrame, n_points: int, n_values: int) -> TileIndex:
        min_slices = math.sqrt(parallelism(candidates.sparkSession))
        return cls(math.ceil(max(min_slices, n_points / POINTS_PER_SLICE)))

    @property
    def n_tasks(self) -> int:
        return self.n_slices**2

    def _along(
        self, points: pa.RecordBatch, stride: int, other_stride: int
    ) -> Iterator[pa.RecordBatch]:
        slice_ids = points["point"].field("high").to_numpy() % self.n_slices
        for other_slice_id in range(self.n_slices):
            yield points.append_column(
                "cell", pa.array(slice_ids * stride + other_slice_id * other_stride)
            )

    def place_candidates(
        self, points: pa.RecordBatch, probe: SearchPhase
    ) -> Iterator[pa.RecordBatch]:
        return self._along(points, 1, self.n_slices)

    def place_queries(
        self, points: pa.RecordBatch, probe: SearchPhase
    ) -> Iterator[pa.RecordBatch]:
        return self._along(points, self.n_slices, 1)

    def compare(
        self, cell: int, queries: pa.Table, known: pa.Table, best: TopKBuffer
    ) -> None:
        best.sweep(dense_screen(queries, known, best.probe.metric))
