"""Streaming jobs over model call logs, which may contain duplicates and arbitrarily late rows.

No watermark is set, since it would silently drop calls that arrive past the threshold. As a result, the
deduplication state grows by one ID per call, so it is stored in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.execution import cached
from moodmill.functions.labels import parse_answer
from moodmill.operators.acceptance import clean_paraphrase, wording
from moodmill.operators.answers import get_true_labels
from moodmill.operators.lookup import salted_join
from moodmill.sources.batches import BatchStore, UpsertTable
from moodmill.streaming.runner import start, state_on_disk

COUNTER_COLUMNS = ("n_calls", "n_failed", "n_invalid", "n_scored", "n_correct")
HOURLY_SCHEMA = "run_id bigint, hour_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in COUNTER_COLUMNS
)
PARAPHRASE_SCHEMA = "wording binary, call_id bigint, row_id bigint, accepted_text string, n_calls bigint"


def _start_deduplicated_call_stream(
    calls: DataFrame,
    reviews: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Deduplicate calls by `call_id`, join them to their reviews and pass each micro-batch to `write_batch`.

    The join runs inside the micro-batch so it can be salted: a retry loop can skew most calls toward one review.
    """

    def join_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_calls:
            write_batch(
                salted_join(
                    new_calls, reviews, "row_id", ["call_id"], new_calls.count()
                ),
                batch_id,
            )

    with state_on_disk(calls.sparkSession):
        return start(
            calls.dropDuplicates(["call_id"]),
            join_and_write_batch,
            "append",
            output,
            every,
        )


def _get_hourly_metrics_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        BatchStore(spark, f"{output}/hours"), HOURLY_SCHEMA, ["run_id", "hour_start"]
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("run_id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS)
    )


def start_hourly_metrics(
    calls: DataFrame, reviews: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks failed calls, invalid answers and accuracy per run and hourly window."""
    is_answered = F.col("answer").isNotNull()
    is_scored = is_answered & F.col("label").isNotNull()
    counter_conditions = {
        "n_calls": F.lit(True),
        "n_failed": ~is_answered,
        "n_invalid": is_answered & F.col("invalid"),
        "n_scored": is_scored,
        "n_correct": is_scored & (F.col("label") == F.col("predicted")),
    }

    def upsert_batch(new_calls: DataFrame, batch_id: int) -> None:
        call_counts = new_calls.withColumns(parse_answer()).select(
            "run_id",
            F.window("answered_at", "1 hour")["start"].alias("hour_start"),
            *(
                condition.cast("bigint").alias(name)
                for name, condition in counter_conditions.items()
            ),
        )
        _get_hourly_metrics_table(new_calls.sparkSession, output).merge(
            call_counts, _sum_hourly_counts, batch_id
        )

    return _start_deduplicated_call_stream(
        calls, get_true_labels(reviews), upsert_batch, output, every
    )


def read_hourly_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return the current counts and accuracy per run and hour."""
    return (
        _get_hourly_metrics_table(spark, output)
        .read()
        .withColumn("accuracy", F.try_divide("n_correct", "n_scored"))
    )


def _get_paraphrase_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        BatchStore(spark, f"{output}/rewordings"), PARAPHRASE_SCHEMA, ["wording"]
    )


def _deduplicate_paraphrases(texts: DataFrame) -> DataFrame:
    earliest_call = F.min(F.struct("call_id", "row_id", "accepted_text"))
    merged = texts.groupBy("wording").agg(
        earliest_call.alias("holder"), F.sum("n_calls").alias("n_calls")
    )
    return merged.select("wording", "holder.*", "n_calls")


def start_collecting_rewordings(
    calls: DataFrame, reviews: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts one row per distinct valid paraphrase, keeping the earliest call that produced it."""

    def upsert_batch(new_calls: DataFrame, batch_id: int) -> None:
        valid_df = (
            new_calls.select(
                "call_id",
                "row_id",
                F.when(F.col("is_known"), clean_paraphrase()).alias("accepted_text"),
            )
            .dropna(subset="accepted_text")
            .withColumns(
                {
                    "wording": wording("accepted_text"),
                    "n_calls": F.lit(1).cast("bigint"),
                }
            )
        )
        _get_paraphrase_table(new_calls.sparkSession, output).merge(
            valid_df, _deduplicate_paraphrases, batch_id
        )

    source_reviews = reviews.select("row_id", "content", F.lit(True).alias("is_known"))
    return _start_deduplicated_call_stream(
        calls, source_reviews, upsert_batch, output, every
    )


def read_rewordings(spark: SparkSession, output: str) -> DataFrame:
    """Return each distinct paraphrase with its earliest call and current call count."""
    return _get_paraphrase_table(spark, output).read().drop("wording")
