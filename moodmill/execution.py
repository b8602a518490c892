"""Spark execution helpers: shared storage, checkpoints, bounded collects and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import reduce, wraps
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK = 250_000
MIN_BYTES_PER_TASK = 2**16
SPREAD_BELOW_BYTES_PER_CORE = 2**23

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Threads are started on demand and reused because each one needs its own JVM connection.
_THREAD_POOL = ThreadPoolExecutor(max_workers=128, thread_name_prefix="moodmill")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If unset, only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder on storage that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodmill-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory for one run's output."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for repeated scans, such as an iterative fit, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def broadcasting(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast model parameters (plain containers of arrays) for one pass, and destroy the broadcast on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def releasing_memory(task: ArrowTask) -> ArrowTask:
    """Wrap a `mapInArrow` function so it releases unused Arrow memory to the OS when it finishes.

    Spark reuses Python workers in rotation, so each one would otherwise stay at its peak memory usage, even when idle.
    """

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_num_tasks(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the number of tasks needed to use every core with at most about `rows_per_task` rows per task."""
    return max(parallelism(spark), math.ceil(rows / rows_per_task))


def spread(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by a unique `key` to parallelise expensive per-row work.

    Spark's file splits are at least a few megabytes, which leaves most cores idle on a small table.
    Inputs large enough to use every core are returned without a shuffle.
    """
    size_bytes = int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    cores = parallelism(frame.sparkSession)
    n_tasks = min(size_bytes // MIN_BYTES_PER_TASK, cores)
    return (
        frame.repartition(n_tasks, key)
        if n_tasks > 1 and size_bytes < cores * SPREAD_BELOW_BYTES_PER_CORE
        else frame
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `frame` to the driver, raising `ValueError` rather than truncating if it exceeds `limit` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    futures = [
        _THREAD_POOL.submit(inheritable_thread_target(spark)(action))
        for action in actions
    ]
    wait(futures)
    return [future.result() for future in futures]
