"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in this context, unless a provider is already set."""
    is_unset = spark.conf.get(STATE_STORE_CONF_KEY, None) is None
    if is_unset:
        spark.conf.set(STATE_STORE_CONF_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(STATE_STORE_CONF_KEY)


def start(
    stream: DataFrame,
    store: Callable[[DataFrame, int], None],
    mode: str,
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `store` on each micro-batch.

    `every` is the trigger interval (e.g. "1 minute"). Without it, the query processes all available input and stops.
    After a crash, Spark replays the unfinished batch with the same batch ID, which `BatchStore` counts only once.
    """
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/progress"
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(store).start()
