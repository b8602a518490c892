"""Resumable batch inference: expensive model calls are persisted per batch so an interrupted job can resume."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.execution import new_run_folder, parallelism
from moodmill.operators.inference import LanguageModel, run_inference
from moodmill.operators.prompting import PromptRun
from moodmill.sources import files
from moodmill.sources.batches import BatchStore

log = logging.getLogger(__name__)

REQUEST_KEYS = ["run_id", "row_id"]
ANSWER_SCHEMA = (
    "run_id bigint, row_id bigint, n_attempts int, answer string, error string"
)
CALLS_PER_CORE_PER_BATCH = 1_000


def run_resumable_inference(
    prompts: DataFrame,
    runs: Sequence[PromptRun],
    model: LanguageModel,
    store_path: str,
    portion_size: int | None = None,
) -> DataFrame:
    """Run inference on the `prompts` (`run_id`, `row_id`, `prompt`) not yet in `store_path` and return all stored answers.

    Answers are committed in batches of about `portion_size`, so a job restarted on the same store repeats at most
    one batch. If the model is unavailable, pending prompts are returned with zero attempts and the reason in
    `error`, and remain pending for the next run.
    """
    spark = prompts.sparkSession
    store = BatchStore(spark, store_path)
    start_batch = store.next_number()
    pending = model.prepare(
        prompts.join(store.read(ANSWER_SCHEMA), REQUEST_KEYS, "left_anti")
        if start_batch
        else prompts
    )

    def infer_batch(requests: DataFrame) -> DataFrame:
        return run_inference(model, requests, runs).select(
            *REQUEST_KEYS, "n_attempts", "answer", "error"
        )

    if model.unavailable:
        log.warning("No prompt is sent: %s", model.unavailable)
        return store.read(ANSWER_SCHEMA).union(infer_batch(pending))
    n_batches = math.ceil(
        pending.count()
        / (portion_size or CALLS_PER_CORE_PER_BATCH * parallelism(spark))
    )
    for batch_index, batch in enumerate(_iter_request_batches(pending, n_batches)):
        infer_batch(batch).write.parquet(store.new_folder(start_batch + batch_index))
        log.info("Stored portion %d of %d", batch_index + 1, n_batches)
    return store.read(ANSWER_SCHEMA)


def _iter_request_batches(requests: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield the requests in hash-partitioned batches, staged as one file each so prompts are rendered only once."""
    spark = requests.sparkSession
    if n_batches == 1:
        yield requests
    elif n_batches:
        staging_dir = new_run_folder(spark, "pending-prompts")
        batch_id = F.pmod(F.xxhash64(*REQUEST_KEYS), F.lit(n_batches))
        requests.withColumn("portion", batch_id).repartition(
            "portion"
        ).write.partitionBy("portion").parquet(staging_dir)
        for path in files.glob_paths(spark, f"{staging_dir}/portion=*"):
            yield spark.read.schema(requests.schema).parquet(path)
