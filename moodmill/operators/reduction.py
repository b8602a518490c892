"""Element-wise aggregation of the per-partition arrays produced during iterative model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.arrays import to_dense_matrix, run_starts, to_list_array
from moodmill.execution import releasing_memory, get_num_tasks

# Each chunk populates only one of the last two columns, so float32 arrays are transferred without upcasting.
PARTIAL_SCHEMA = (
    "item int, shape array<int>, line int, doubles array<double>, singles array<float>"
)
VALUES_PER_CHUNK = 64
# Up to this many partial results are collected directly, which avoids a shuffle in every iteration.
MOST_COLLECTED_PARTS = 8


def repartition_deterministically(
    df: DataFrame, key: str, n_rows: int, min_rows_per_task: int
) -> tuple[DataFrame, int]:
    """Repartition and sort by `key` for a reproducible summation order; return the DataFrame and partition count.

    Every partition returns a model-sized result in every iteration, so the count is capped to avoid tiny partitions.
    """
    max_partitions = max(math.ceil(n_rows / min_rows_per_task), 1)
    n_partitions = min(get_num_tasks(df.sparkSession, n_rows), max_partitions)
    return df.repartition(n_partitions, key).sortWithinPartitions(key), n_partitions


def serialize_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch to one binary value. Caching the result avoids converting rows in every iteration."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"bundle": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_partition, "bundle binary")


def deserialize_batches(
    serialized_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the original Arrow batches from the output of `serialize_batches`. Runs on executors."""
    for batch in serialized_batches:
        for payload in batch["bundle"]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def sum_over_partitions(
    df: DataFrame,
    n_partitions: int,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], list[np.ndarray | None]],
    precision: type = np.float64,
) -> list[np.ndarray]:
    """Return the element-wise float64 sums of the model-sized arrays that `aggregate_fn` returns for each partition.

    Arrays are transferred as fixed-size chunks, omitting all-zero chunks, and Spark sums them by chunk index.
    A partition that contributes nothing to an array may return None for it, provided another partition returns it.
    Spark's sums of float32 arrays are collected in the given `precision`: `np.float32` halves their size.
    """

    @releasing_memory
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_chunk_batch(index, array)
            for index, array in enumerate(aggregate_fn(batches))
            if array is not None
        )

    chunks_df = df.mapInArrow(aggregate_partition, PARTIAL_SCHEMA)
    if n_partitions > MOST_COLLECTED_PARTS:
        sum_exprs = ", ".join(
            f"sum(coalesce(doubles[{i}], singles[{i}]))"
            for i in range(VALUES_PER_CHUNK)
        )
        is_float32 = (
            F.lit(precision is np.float32) & F.col("singles").isNotNull()
        ).alias("is_single")
        summed_df = chunks_df.groupBy("item", "shape", "line", is_float32).agg(
            F.expr(f"array({sum_exprs})").alias("sums")
        )
        doubles = F.when(~F.col("is_single"), F.col("sums")).alias("doubles")
        singles = F.when(F.col("is_single"), F.col("sums").cast("array<float>")).alias(
            "singles"
        )
        chunks_df = summed_df.select("item", "shape", "line", doubles, singles)
        chunks_df = chunks_df.sortWithinPartitions("item")
    return _add_up(chunks_df.toArrow())


def _allocate_padded_chunks(n_values: int, dtype: type = np.float64) -> np.ndarray:
    return np.zeros((n_values // VALUES_PER_CHUNK + 1, VALUES_PER_CHUNK), dtype)


def _to_chunk_batch(array_index: int, array: np.ndarray) -> pa.RecordBatch:
    is_float32 = array.dtype == np.float32
    chunks = _allocate_padded_chunks(
        array.size, np.float32 if is_float32 else np.float64
    )
    chunks.reshape(-1)[: array.size] = array.ravel()
    chunk_ids = np.flatnonzero(np.append(True, chunks[1:].any(axis=1))).astype(np.int32)
    offsets = np.arange(len(chunk_ids) + 1)
    shapes = to_list_array(
        offsets * array.ndim, np.tile(np.array(array.shape, np.int32), len(chunk_ids))
    )
    values = to_list_array(offsets * VALUES_PER_CHUNK, chunks[chunk_ids].ravel())
    doubles = pa.nulls(len(chunk_ids), pa.list_(pa.float64())) if is_float32 else values
    singles = values if is_float32 else pa.nulls(len(chunk_ids), pa.list_(pa.float32()))
    columns = [
        np.full(len(chunk_ids), array_index, np.int32),
        shapes,
        chunk_ids,
        doubles,
        singles,
    ]
    return pa.record_batch(columns, ["item", "shape", "line", "doubles", "singles"])


def _add_up(lines: pa.Table) -> list[np.ndarray]:
    """Sum the collected chunks into arrays. Each batch comes from one partition, so it has no duplicate chunks."""
    shapes, totals = {}, {}
    for batch in lines.to_batches():
        offsets = np.append(run_starts(batch["item"].to_numpy()), len(batch))
        for chunks in (batch[start:stop] for start, stop in zip(offsets, offsets[1:])):
            array_index = chunks["item"][0].as_py()
            if array_index not in totals:
                shapes[array_index] = chunks["shape"][0].as_py()
                totals[array_index] = _allocate_padded_chunks(
                    math.prod(shapes[array_index])
                )
            totals[array_index][chunks["line"].to_numpy()] += to_dense_matrix(
                chunks["singles" if chunks["doubles"].null_count else "doubles"]
            )
    return [
        totals[index].reshape(-1)[: math.prod(shape)].reshape(shape)
        for index, shape in sorted(shapes.items())
    ]
