"""Cogroup queries and candidates by cell, in tasks of bounded size.

Both sides are tables of points with a `point` key, a `vector` and a `scope`; only points in the same scope are compared.
Queries also have a `radius` and a `barred_fold`. Candidates have a `fold` and their source rows in `members`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from moodmill.operators.lookup import LookupTable
from moodmill.operators.neighbours.metric import SearchPhase
from moodmill.operators.neighbours.shortlist import TopKBuffer

POINTS_PER_TILE = 200_000

CellAssigner = Callable[[pa.RecordBatch, SearchPhase], Iterator[pa.RecordBatch]]
TileComparator = Callable[[int, pa.Table, pa.Table, TopKBuffer], None]


class CellIndex(Protocol):
    """Partitions the search space into cells. Its methods run on executors, on batches of points."""

    n_tasks: int
    # DDL schema of the columns that cell assignment appends to a point. `cell` must be last.
    PLACED_SCHEMA: str

    def place_candidates(
        self, points: pa.RecordBatch, probe: SearchPhase
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row for each `cell` in which a candidate is indexed."""

    def place_queries(
        self, points: pa.RecordBatch, probe: SearchPhase
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row for each `cell` that a query must probe."""

    def compare(
        self, cell: int, queries: pa.Table, candidates: pa.Table, top_k: TopKBuffer
    ) -> None:
        """Update `top_k` with every pair in the tile that could be among a query's nearest neighbours."""


def is_dense(points: DataFrame) -> bool:
    """Return whether the vectors are dense arrays rather than sparse structs."""
    return isinstance(points.schema["vector"].dataType, ArrayType)


def neighbour_list_schema(
    candidates: DataFrame, *extra_fields: StructField
) -> StructType:
    """Return the schema of a `point` and its `neighbours`, each with a distance, member fields and any `extra_fields`."""
    member_type = candidates.schema["members"].dataType.elementType
    neighbour_type = StructType(
        [StructField("distance", DoubleType()), *member_type, *extra_fields]
    )
    return StructType(
        [
            candidates.schema["point"],
            StructField("neighbours", ArrayType(neighbour_type)),
        ]
    ).toNullable()


def take_with_cells(
    points: pa.RecordBatch, rows: np.ndarray, cells: np.ndarray
) -> pa.RecordBatch:
    """Select the given rows of `points` and append a `cell` column."""
    return points.take(rows).append_column("cell", pa.array(cells, pa.int64()))


def _assign_cells(
    points: DataFrame, place: CellAssigner, added_columns_ddl: str, probe: SearchPhase
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (assigned for batch in batches for assigned in place(batch, probe))

    return points.mapInArrow(
        assign_batches,
        StructType([*points.schema, *StructType.fromDDL(added_columns_ddl)]),
    )


def _split_skewed_cells(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `tile` by salting each side of a cell into slices. Cells without both queries and candidates are dropped."""
    cell_key = F.struct("scope", "cell").alias("scoped_cell")
    n_slices = F.ceil(F.count("*") / POINTS_PER_TILE)
    query_slice_counts = queries.groupBy(cell_key).agg(n_slices.alias("n_rows"))
    candidate_slice_counts = candidates.groupBy(cell_key).agg(
        n_slices.alias("n_columns")
    )
    grid = LookupTable.of(
        query_slice_counts.join(candidate_slice_counts, "scoped_cell"), "scoped_cell"
    )

    def assign_tiles(
        side: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            grid.join(side.select("*", cell_key), grid.table, "scoped_cell", ["point"])
            .withColumn(
                salted_axis, F.pmod(F.col("point.low"), F.col(f"n_{salted_axis}s"))
            )
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)),
            )
            .select(
                *side.columns,
                (F.col("row") * F.col("n_columns") + F.col("column")).alias("tile"),
            )
        )

    return assign_tiles(queries, "row", "column"), assign_tiles(
        candidates, "column", "row"
    )


def probe_cells(
    queries: DataFrame,
    candidates: DataFrame,
    n_points: int,
    index: CellIndex,
    probe: SearchPhase,
) -> DataFrame:
    """Assign both sides to cells using `index`, then run `search_cells`."""
    queries = _assign_cells(queries, index.place_queries, index.PLACED_SCHEMA, probe)
    candidates = _assign_cells(
        candidates, index.place_candidates, index.PLACED_SCHEMA, probe
    )
    return search_cells(
        queries, candidates, n_points, index.n_tasks, index.compare, probe
    )


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    n_points: int,
    n_tasks: int,
    compare: TileComparator,
    probe: SearchPhase,
) -> DataFrame:
    """Return each query's `point` and its k nearest `neighbours` in every `cell` that it probes.

    `n_points` is the row count of the larger side. If it fits in one tile, no cell needs splitting for skew.
    """
    schema = neighbour_list_schema(candidates)
    arrow_schema = to_arrow_schema(schema)

    def search_tile(
        key: tuple, tile_queries: pa.Table, tile_candidates: pa.Table
    ) -> pa.Table:
        if not tile_queries.num_rows or not tile_candidates.num_rows:
            return arrow_schema.empty_table()
        top_k = TopKBuffer(tile_queries, tile_candidates, probe)
        compare(key[0].as_py(), tile_queries, tile_candidates, top_k)
        return top_k.neighbours().cast(arrow_schema)

    def group_by_tile(side: DataFrame) -> GroupedData:
        partition_id = F.pmod(
            F.col("cell") + F.hash("scope", "tile"), F.lit(n_tasks)
        ).cast("int")
        partitioned_df = side.withColumn("task", partition_id).repartitionById(
            n_tasks, "task"
        )
        return partitioned_df.groupBy("cell", "scope", "tile", "task")

    if n_points > POINTS_PER_TILE:
        left, right = _split_skewed_cells(queries, candidates)
    else:
        left, right = (
            side.withColumn("tile", F.lit(0)) for side in (queries, candidates)
        )
    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(search_tile, schema)
    )
