"""Block nested-loop search that compares each query with every candidate in its scope without replicating either side.

Both sides are checkpointed as *slices* of bounded size, one per partition, and each task reads one slice per side.
Candidates are searched in a few stages of increasing size. A stage emits only candidates within the distance of a
query's current k-th neighbour, so only a few neighbours per query and stage are shuffled, regardless of the slice count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.arrays import run_starts
from moodmill.execution import (
    checkpoint,
    run_concurrently,
    create_local_df,
    parallelism,
    get_num_tasks,
    union_all,
)
from moodmill.operators.neighbours.shortlist import merge_neighbours
from moodmill.operators.neighbours.tiles import is_dense

VALUES_PER_SLICE = 3 * 2**20
MIN_VALUES_PER_SLICE = 2**14
# Approximate per-point overhead (key, members and headers), measured in vector values.
VALUES_PER_POINT = 16
# Number of hash buckets for scopes. Bounds the number of group sizes collected to the driver.
N_GROUPS = 2**12
STAGE_GROWTH_FACTOR = 8

# Takes queries (with a `radius` column) and candidates from the same scope, and returns the queries' neighbour lists.
TileSearch = Callable[[pa.Table, pa.Table], pa.Table]
# Adds fields to a query or candidate struct at read time, so that they are neither shuffled nor stored.
Extension = Callable[[Column], Column]


def _scope_group_column() -> Column:
    return F.pmod("scope", F.lit(N_GROUPS)).alias("group")


def _compute_group_sizes(points: DataFrame) -> dict[int, float]:
    size = F.size("vector" if is_dense(points) else "vector.values") + VALUES_PER_POINT
    return dict(points.groupBy(_scope_group_column()).agg(F.sum(size)).collect())


def _pack_slices(
    points: DataFrame,
    sizes: dict[int, float],
    max_slice_size: int,
    name: str,
    radii: DataFrame | None = None,
) -> DataFrame:
    """Pack points into one checkpointed row per slice.

    A group that fits in `max_slice_size` is kept whole; a larger one is hash-partitioned across dedicated slices.
    Tighter `radii` are applied within each slice, because joining them beforehand would shuffle the vectors twice.
    """
    assignments = []
    n_slices = 0
    remaining_capacity = 0
    for group, size in sorted(sizes.items()):
        n_parts = math.ceil(size / max_slice_size)
        if size > remaining_capacity:
            n_slices = n_slices + n_parts
            remaining_capacity = max_slice_size
        remaining_capacity -= size
        assignments.append(
            {"group": group, "first": n_slices - n_parts, "n_parts": n_parts}
        )
    layout_df = F.broadcast(
        create_local_df(
            points.sparkSession, assignments, "group bigint, first int, n_parts int"
        )
    )
    partitioned_df = (
        (
            points
            if radii is None
            else points.unionByName(radii, allowMissingColumns=True)
        )
        .select("*", _scope_group_column())
        .join(layout_df, "group")
        .withColumn(
            "slice", (F.col("first") + F.pmod("point.low", "n_parts")).cast("int")
        )
        .repartitionById(max(n_slices, 1), "slice")
    )
    if radii is not None:
        min_radius = F.min("radius").over(Window.partitionBy("slice", "point"))
        partitioned_df = partitioned_df.withColumn("radius", min_radius).where(
            F.col("vector").isNotNull()
        )
    return checkpoint(
        partitioned_df.select("group", F.struct(*points.columns).alias("row"), "slice")
        .groupBy("slice")
        .agg(
            F.collect_set("group").alias(f"groups_of_{name}"),
            F.collect_list("row").alias(name),
        )
        .drop("slice")
    )


def _by_scope(own_slice: pa.ListScalar) -> dict[int, pa.Table]:
    scopes = own_slice.values.field("scope").to_numpy()
    order = np.argsort(scopes, kind="stable")
    points = pa.Table.from_struct_array(own_slice.values.take(order))
    bounds = pairwise([*run_starts(scopes[order]), len(order)])
    return {scopes[order[start]]: points[start:stop] for start, stop in bounds}


def _stage_ranges(n_parts: int) -> Iterator[tuple[int, int]]:
    bounds = [n_parts]
    while bounds[-1] > 1:
        bounds.append(math.ceil(bounds[-1] / STAGE_GROWTH_FACTOR))
    return pairwise([0, *reversed(bounds)])


def with_radius(
    queries: DataFrame, neighbours_df: DataFrame | None, k: int
) -> DataFrame:
    """Add `radius`, the distance to each query's current k-th neighbour, or infinity if it has fewer than k."""
    if neighbours_df is None:
        return queries.withColumn("radius", F.lit(math.inf))
    radii = neighbours_df.select(
        "point", F.get("neighbours", k - 1)["distance"].alias("radius")
    )
    return queries.join(radii, "point", "left").withColumn(
        "radius", F.coalesce("radius", F.lit(math.inf))
    )


class SlicedSearch:
    """k-NN search that returns each query's `point` and its k nearest `neighbours` as rows of `schema`.

    Both inputs are read several times, so they should be cached or checkpointed.
    """

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, schema: StructType, k: int
    ) -> None:
        self._queries = queries
        self._known = candidates
        self._schema = schema
        self._k = k
        self._spark = candidates.sparkSession
        self._first_found = None
        size_jobs = (
            partial(_compute_group_sizes, side) for side in (queries, candidates)
        )
        self._query_sizes, self._known_sizes = run_concurrently(self._spark, *size_jobs)
        self._n_asked = sum(self._query_sizes.values())
        n_parts = math.ceil(
            max(self._known_sizes.values(), default=1) / VALUES_PER_SLICE
        )
        self._unbounded_queries, *self._known_slices = run_concurrently(
            self._spark,
            partial(self._query_slices, None),
            *(
                partial(self._stage_slices, first, stop, n_parts)
                for first, stop in _stage_ranges(n_parts)
            ),
        )

    def run_afresh(
        self, search: TileSearch, extend: Extension | None = None
    ) -> DataFrame:
        """Run `search` independently of earlier results. All runs reuse the same candidate slices."""
        neighbours_df = None
        for right in self._known_slices:
            left = (
                self._unbounded_queries
                if neighbours_df is None
                else self._query_slices(neighbours_df)
            )
            stage_df = self._tiles(left, right, search, extend)
            neighbours_df = self._merged(
                stage_df if neighbours_df is None else stage_df.union(neighbours_df)
            )
        return neighbours_df

    def run(self, search: TileSearch, extend: Extension | None = None) -> DataFrame:
        """Run `search`. Later runs return only neighbours within the first run's k-th neighbour distance.

        That radius makes staging unnecessary, so all later runs reuse the same slices and shuffle no vectors.
        """
        if self._first_found is not None:
            neighbours_df = self._tiles(
                self._bounded_queries, union_all(self._known_slices), search, extend
            )
            return self._merged(neighbours_df)
        self._first_found = self.run_afresh(search, extend)
        return self._first_found

    def _stage_slices(self, first: int, stop: int, n_parts: int) -> DataFrame:
        stage_df = self._known.where(
            F.pmod("point.high", F.lit(n_parts)).between(first, stop - 1)
        )
        stage_sizes = {
            group: size * (stop - first) / n_parts
            for group, size in self._known_sizes.items()
        }
        return _pack_slices(stage_df, stage_sizes, VALUES_PER_SLICE, "known")

    @cached_property
    def _bounded_queries(self) -> DataFrame:
        return self._query_slices(self._first_found)

    def _query_slices(self, neighbours_df: DataFrame | None) -> DataFrame:
        max_slice_size = min(
            max(
                math.ceil(self._n_asked / parallelism(self._spark)),
                MIN_VALUES_PER_SLICE,
            ),
            VALUES_PER_SLICE,
        )
        radii = (
            None
            if neighbours_df is None
            else with_radius(
                self._queries.select("point", "scope"), neighbours_df, self._k
            )
        )
        return _pack_slices(
            with_radius(self._queries, None, self._k),
            self._query_sizes,
            max_slice_size,
            "queries",
            radii,
        )

    def _tiles(
        self,
        left: DataFrame,
        right: DataFrame,
        search: TileSearch,
        extend: Extension | None,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(self._schema)

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for queries_by_scope, candidates_by_scope in zip(
                    *(map(_by_scope, side) for side in batch.columns)
                ):
                    for scope in queries_by_scope.keys() & candidates_by_scope.keys():
                        yield from search(
                            queries_by_scope[scope], candidates_by_scope[scope]
                        ).cast(arrow_schema).to_batches()

        tiles_df = left.join(
            right.hint("shuffle_replicate_nl"),
            F.arrays_overlap("groups_of_queries", "groups_of_known"),
        )
        slice_cols = (
            F.transform(name, extend).alias(name) if extend else name
            for name in ("queries", "known")
        )
        return tiles_df.select(*slice_cols).mapInArrow(search_tiles, self._schema)

    def _merged(self, neighbours_df: DataFrame) -> DataFrame:
        n_tasks = get_num_tasks(self._spark, self._n_asked, VALUES_PER_SLICE)
        return checkpoint(
            merge_neighbours(neighbours_df.repartition(n_tasks, "point"), self._k)
        )
