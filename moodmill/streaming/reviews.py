"""Streaming jobs for incoming reviews: export ingestion, scoring and class balance monitoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.execution import cached, run_concurrently, spread
from moodmill.functions.labels import is_valid_rating, sentiment
from moodmill.operators.balancing import IMBALANCE_RATIO_THRESHOLD
from moodmill.plans.scoring import Scorer
from moodmill.sources.batches import BatchStore
from moodmill.sources.exports import LOADED, REJECTED, parse_exports
from moodmill.sources.tables import REVIEW_COLUMNS
from moodmill.streaming.runner import start

INGESTED_SCHEMAS = {
    "reviews": f"file_id bigint, {REVIEW_COLUMNS}",
    "rejected": "file_id bigint, record string",
    "summary": "file_id bigint, n_loaded bigint, n_rejected bigint, n_rated bigint, n_without_text bigint",
}
PREDICTION_SCHEMA = "row_id bigint, predicted string, probability double"
COUNT_SCHEMA = "label string, n_rows bigint, last_received_at timestamp_ntz"


def start_ingesting(
    exports: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append records from incoming files (`file_id`, `body`) to `reviews` or `rejected`, with a per-file `summary`."""
    stores = {
        name: BatchStore(exports.sparkSession, f"{output}/{name}")
        for name in INGESTED_SCHEMAS
    }
    is_loaded = F.col("status") == LOADED
    is_rejected = F.col("status") == REJECTED

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_exports(spread(batch_df, "file_id"))) as records:
            tables = {
                "reviews": records.filter(is_loaded).drop("status", "record"),
                "rejected": records.filter(is_rejected).select("file_id", "record"),
                "summary": records.groupBy("file_id").agg(
                    F.count_if(is_loaded).alias("n_loaded"),
                    F.count_if(is_rejected).alias("n_rejected"),
                    F.count_if(is_valid_rating()).alias("n_rated"),
                    F.count_if(is_loaded & F.col("content").isNull()).alias(
                        "n_without_text"
                    ),
                ),
            }
            append_tasks = (
                partial(stores[name].append, df, batch_id)
                for name, df in tables.items()
            )
            run_concurrently(batch_df.sparkSession, *append_tasks)

    return start(exports, write_batch, "append", output, every)


def read_ingested(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read one of the tables written by `start_ingesting`: `reviews`, `rejected` or `summary`."""
    return BatchStore(spark, f"{output}/{table}").read(INGESTED_SCHEMAS[table])


def start_scoring(
    reviews: DataFrame, trained: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Append a prediction for each incoming review, using the fitted state and model saved at the `trained` path."""
    scorer = Scorer.load(reviews.sparkSession, trained)
    prediction_store = BatchStore(reviews.sparkSession, f"{output}/predictions")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prediction_store.append(
            scorer.predict(batch_df, "row_id").select(
                "row_id", "predicted", "probability"
            ),
            batch_id,
        )

    return start(reviews, write_batch, "append", output, every)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read all predictions written by `start_scoring`."""
    return BatchStore(spark, f"{output}/predictions").read(PREDICTION_SCHEMA)


def start_counting_labels(
    reviews: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a running count of rated reviews per sentiment. State is only three rows, so no watermark is needed."""
    grouped_by_label = reviews.filter(is_valid_rating()).groupBy(
        sentiment().alias("label")
    )
    counts = grouped_by_label.agg(
        F.count("*").alias("n_rows"), F.max("received_at").alias("last_received_at")
    )
    snapshot_store = BatchStore(reviews.sparkSession, f"{output}/counts")

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        # Rewrite a replayed batch instead of skipping it: its state is only committed when the batch is computed.
        snapshot_df.write.parquet(snapshot_store.new_folder(batch_id))

    return start(counts, write_snapshot, "complete", output, every)


def read_class_balance(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest label counts and percentages, the imbalance ratio and whether rebalancing is needed."""
    counts = BatchStore(spark, f"{output}/counts").read_latest(COUNT_SCHEMA)
    summary_df = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("labels"),
        F.sum("n_rows").alias("total"),
        (F.min("n_rows") / F.max("n_rows")).alias("imbalance_ratio"),
    )
    return summary_df.select(F.inline("labels"), "total", "imbalance_ratio").select(
        "label",
        "n_rows",
        (100 * F.col("n_rows") / F.col("total")).alias("percent"),
        "last_received_at",
        "imbalance_ratio",
        (F.col("imbalance_ratio") < IMBALANCE_RATIO_THRESHOLD).alias("needs_balancing"),
    )
