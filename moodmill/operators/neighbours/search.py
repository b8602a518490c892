"""The k-nearest-neighbour join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, run_concurrently, get_num_tasks
from moodmill.functions.hashing import SEED, fingerprint
from moodmill.functions.vectors import to_dense
from moodmill.operators.lookup import salted_join
from moodmill.operators.neighbours.approximate import find_approximate_neighbours
from moodmill.operators.neighbours.dense import KDTreeIndex, TileIndex
from moodmill.operators.neighbours.metric import Metric, SearchPhase
from moodmill.operators.neighbours.shortlist import merge_neighbours
from moodmill.operators.neighbours.slices import SlicedSearch, with_radius
from moodmill.operators.neighbours.sparse import search_sparse
from moodmill.operators.neighbours.tiles import (
    CellIndex,
    is_dense,
    neighbour_list_schema,
    probe_cells,
)
from moodmill.operators.ranking import top_n_per_group
from moodmill.operators.sampling import NO_FOLD

MAX_DENSE_WIDTH = 64
MAX_KD_TREE_WIDTH = 16
POINTS_PER_MERGE = 50_000


def searchable(features: Column, width: int) -> Column:
    """Convert low-dimensional sparse features to dense for faster search, leaving wider ones unchanged."""
    return to_dense(features, width) if 0 < width <= MAX_DENSE_WIDTH else features


class DeduplicatedPoints(NamedTuple):
    """Rows deduplicated to one `point` per distinct vector, scope and fold.

    A point's `members` are its k rows with the smallest ids; further duplicates can never be in a query's top k.
    """

    table: DataFrame
    n_points: int
    n_values: int

    @classmethod
    def collapse(cls, keyed_df: DataFrame, k: int) -> DeduplicatedPoints:
        member = F.struct(
            *(name for name in ("id", "label") if name in keyed_df.columns)
        )
        key_cols = (
            F.col(f"_{name}").alias(name) for name in ("point", "scope", "fold")
        )
        top_k_df = top_n_per_group(
            keyed_df.select(*key_cols, "vector", member.alias("member")),
            ["point"],
            ["member.id"],
            k,
        )
        members = F.sort_array(
            F.collect_list("member").over(Window.partitionBy("point"))
        )
        table = checkpoint(
            top_k_df.withColumn("members", members)
            .filter("place = 1")
            .drop("member", "place")
        )
        values_col = "vector" if is_dense(keyed_df) else "vector.values"
        n_points, n_values = table.agg(F.count("*"), F.sum(F.size(values_col))).first()
        return cls(table, n_points, n_values or 0)


def _with_point_key(df: DataFrame, scope: Column, fold: Column) -> DataFrame:
    scoped_df = df.withColumns(
        {"_scope": scope.cast("bigint"), "_fold": fold.cast("int")}
    )
    return scoped_df.withColumn("_point", fingerprint("_scope", "_fold", "vector"))


@dataclass(frozen=True)
class NeighbourSearch:
    """Queries and candidates prepared for k-nearest-neighbour search under any metric.

    Both sides need a unique bigint `id` and a `vector`, either an array or a sparse struct. Vectors are deduplicated,
    so each is searched only once. For dense vectors, an index then routes each query to the cells that could contain
    a neighbour. Sparse vectors are stored in slices, and every query slice is prefiltered against every candidate
    slice: compute grows with the number of pairs, but shuffle size and storage do not.
    """

    queries: DataFrame
    n_queries: int
    query_points: DeduplicatedPoints
    candidate_points: DeduplicatedPoints
    k: int
    skip_self: bool = False
    skip_own_fold: bool = False
    _slicing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def between(
        cls, queries: DataFrame, candidates: DataFrame, k: int
    ) -> NeighbourSearch:
        """Prepare a search of `candidates` for every row of `queries`."""
        return cls._prepare(
            [
                _with_point_key(side, F.lit(0), F.lit(0))
                for side in (queries, candidates)
            ],
            k,
        )

    @classmethod
    def among(
        cls, df: DataFrame, k: int, within: Sequence[str] = ()
    ) -> NeighbourSearch:
        """Prepare a self-join that matches each row against the other rows with the same values in `within`."""
        return cls._prepare(
            [_with_point_key(df, F.xxhash64(F.lit(0), *within), F.lit(0))],
            k,
            skip_self=True,
        )

    @classmethod
    def across_folds(
        cls, df: DataFrame, k: int, queries: DataFrame | None = None
    ) -> NeighbourSearch:
        """Prepare an out-of-fold search of `df` for `queries` (default: `df`), covering every `fold` in one join."""
        sides = [df] if queries is None else [queries, df]
        return cls._prepare(
            [_with_point_key(side, F.lit(0), F.col("fold")) for side in sides],
            k,
            skip_own_fold=True,
        )

    @classmethod
    def _prepare(
        cls,
        sides: list[DataFrame],
        k: int,
        skip_self: bool = False,
        skip_own_fold: bool = False,
    ) -> NeighbourSearch:
        queries = sides[0]
        dedup_jobs = (
            partial(DeduplicatedPoints.collapse, side, k + skip_self) for side in sides
        )
        n_queries, *points = run_concurrently(
            queries.sparkSession, queries.count, *dedup_jobs
        )
        return cls(
            queries, n_queries, points[0], points[-1], k, skip_self, skip_own_fold
        )

    @cached_property
    def index(self) -> CellIndex:
        """The candidate index used for exact search over dense vectors."""
        candidates = self.candidate_points
        return (
            KDTreeIndex
            if candidates.n_values <= MAX_KD_TREE_WIDTH * candidates.n_points
            else TileIndex
        ).build(*candidates)

    @cached_property
    def _sides(self) -> tuple[DataFrame, DataFrame]:
        excluded_fold = F.col("fold") if self.skip_own_fold else F.lit(NO_FOLD)
        queries = self.query_points.table.select(
            "point", "scope", excluded_fold.alias("barred_fold"), "vector"
        )
        return queries, self.candidate_points.table

    @cached_property
    def _slices(self) -> SlicedSearch:
        """The slices used for exact search over sparse vectors, reused across metrics."""
        return SlicedSearch(
            *self._sides,
            neighbour_list_schema(self.candidate_points.table),
            self.k + self.skip_self,
        )

    def find(self, metric: Metric, exact: bool = True, seed: int = SEED) -> DataFrame:
        """Return the queries with a `neighbours` column of up to k (`distance`, `id`, optional `label`) structs.

        Neighbours are sorted by distance, rounded to nine decimals, with ties broken by the smaller id. If `exact` is
        False, distances are still exact but a few neighbours may be missed; which ones depends only on the data and
        `seed`.
        """
        probe = SearchPhase(metric, self.k + self.skip_self, first=True)
        results_df = (
            self._nearest(*self._sides, probe)
            if exact
            else find_approximate_neighbours(*self._sides, probe, seed)
        )

        neighbours = F.coalesce(
            "neighbours", F.array().cast(results_df.schema["neighbours"].dataType)
        )
        if self.skip_self:
            neighbours = F.slice(
                F.filter(neighbours, lambda neighbour: neighbour["id"] != F.col("id")),
                1,
                self.k,
            )
        lookup_df = results_df.withColumnRenamed("point", "_point")
        joined_df = salted_join(
            self.queries, lookup_df, "_point", ["id"], self.n_queries
        )
        return joined_df.withColumn("neighbours", neighbours).drop(
            "_point", "_scope", "_fold"
        )

    def _nearest(
        self, queries: DataFrame, candidates: DataFrame, probe: SearchPhase
    ) -> DataFrame:
        if not is_dense(candidates):
            with self._slicing:
                sliced_search = self._slices
            return sliced_search.run_afresh(partial(search_sparse, probe))
        index = self.index
        n_points = max(self.query_points.n_points, self.candidate_points.n_points)
        first_phase_df = probe_cells(
            with_radius(queries, None, probe.k), candidates, n_points, index, probe
        )
        if isinstance(index, TileIndex):
            return self._closest(first_phase_df, probe.k)
        initial_top_k_df = checkpoint(self._closest(first_phase_df, probe.k))
        second_phase_df = probe_cells(
            with_radius(queries, initial_top_k_df, probe.k),
            candidates,
            n_points,
            index,
            probe._replace(first=False),
        )
        return self._closest(second_phase_df.unionByName(initial_top_k_df), probe.k)

    def _closest(self, neighbours_df: DataFrame, k: int) -> DataFrame:
        n_tasks = get_num_tasks(
            neighbours_df.sparkSession, self.query_points.n_points, POINTS_PER_MERGE
        )
        return merge_neighbours(neighbours_df.repartition(n_tasks, "point"), k)
