"""Test that streaming jobs produce the same tables regardless of input order, batching, failures and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodmill.queries import streams
from moodmill.queries.datasets import fit_naive_bayes_scorer
from moodmill.sources import batches
from moodmill.sources.batches import BatchStore
from moodmill.sources.tables import read_parquet_stream, read_table, stream_table
from moodmill.streaming import calls, reviews, runner
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 2)


def run_with_crash_and_restart(spark, folder, table_name, input_dir, start_query):
    """Stream a table as four files of randomly ordered rows, crashing and restarting the query once.

    The crash occurs after a micro-batch is written but before it is committed to the checkpoint.
    """

    def start_with_crash(stream_df, write_batch, *args):
        def write_batch_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

        return original_start(stream_df, write_batch_and_crash, *args)

    source_table = pq.read_table(f"{folder}/{table_name}.parquet")
    original_start = runner.start
    permutation = random.Random(0).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    input_dir.mkdir()
    for part in range(3):
        pq.write_table(
            source_table.take(permutation[part::4]), input_dir / f"{part}.parquet"
        )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(calls, "start", start_with_crash)
        patch.setattr(reviews, "start", start_with_crash)
        start_query(
            read_parquet_stream(spark, str(input_dir), table_name, files_per_batch=1)
        ).awaitTermination()
    pq.write_table(source_table.take(permutation[3::4]), input_dir / "3.parquet")
    start_query(
        read_parquet_stream(spark, str(input_dir), table_name, files_per_batch=1)
    ).awaitTermination()


def test_review_files_are_ingested_exactly_once(spark, odd_folder, tmp_path):
    output_path = str(tmp_path / "out")
    run_with_crash_and_restart(
        spark,
        odd_folder,
        "review_files",
        tmp_path / "in",
        lambda stream_df: reviews.start_ingesting(stream_df, output_path),
    )
    summary = collect_rows(reviews.read_ingested(spark, output_path, "summary"))
    assert_same_rows(
        summary, collect_rows(streams.stream_ingest_review_files(spark, odd_folder))
    )
    for table, column in (("reviews", "n_loaded"), ("rejected", "n_rejected")):
        assert (
            reviews.read_ingested(spark, output_path, table).count()
            == sum(row[column] for row in summary)
            > 0
        )


def test_reviews_are_scored_exactly_once(spark, odd_folder, tmp_path):
    model_path = str(tmp_path / "trained")
    output_path = str(tmp_path / "out")
    scorer = fit_naive_bayes_scorer(spark, odd_folder)
    scorer.save(spark, model_path)
    run_with_crash_and_restart(
        spark,
        odd_folder,
        "new_reviews",
        tmp_path / "in",
        lambda stream_df: reviews.start_scoring(stream_df, model_path, output_path),
    )
    stored_df = reviews.read_predictions(spark, output_path)
    expected_df = scorer.predict(
        read_table(spark, odd_folder, "new_reviews"), "row_id"
    ).select(stored_df.columns)
    assert_same_rows(collect_rows(stored_df), collect_rows(expected_df))


def test_labels_are_counted_exactly_once(spark, odd_folder, tmp_path):
    output_path = str(tmp_path / "out")
    run_with_crash_and_restart(
        spark,
        odd_folder,
        "new_reviews",
        tmp_path / "in",
        lambda stream_df: reviews.start_counting_labels(stream_df, output_path),
    )
    assert_same_rows(
        collect_rows(reviews.read_class_balance(spark, output_path)),
        collect_rows(streams.stream_class_balance(spark, odd_folder)),
    )


@pytest.mark.parametrize(
    ("log", "table", "start", "read", "at_once"),
    [
        (
            "model_answers",
            "new_reviews",
            calls.start_hourly_metrics,
            calls.read_hourly_metrics,
            streams.stream_answer_metrics,
        ),
        (
            "paraphrases",
            "reviews",
            calls.start_collecting_rewordings,
            calls.read_rewordings,
            streams.stream_distinct_paraphrases,
        ),
    ],
    ids=["hourly metrics", "rewordings"],
)
def test_late_and_duplicate_calls_update_stored_rows(
    spark, odd_folder, tmp_path, log, table, start, read, at_once
):
    output_path = str(tmp_path / "out")
    reviews_df = read_table(spark, odd_folder, table)
    run_with_crash_and_restart(
        spark,
        odd_folder,
        log,
        tmp_path / "in",
        lambda stream_df: start(stream_df, reviews_df, output_path),
    )
    assert_same_rows(
        collect_rows(read(spark, output_path)), collect_rows(at_once(spark, odd_folder))
    )


def test_call_ids_use_rocksdb_state_store(spark, small_folder, tmp_path):
    stream_df = stream_table(spark, small_folder, "model_answers")
    reviews_df = read_table(spark, small_folder, "new_reviews")
    query = calls.start_hourly_metrics(stream_df, reviews_df, str(tmp_path))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get(runner.STATE_STORE_CONF_KEY, None) is None


def test_uncommitted_batches_are_not_read(spark, tmp_path):
    batch_store = BatchStore(spark, str(tmp_path))
    assert batch_store.read("id bigint").count() == 0
    uncommitted_dir = Path(batch_store.new_folder(0))
    uncommitted_dir.mkdir()
    pq.write_table(spark.range(99).toArrow(), uncommitted_dir / "part-0.parquet")
    for _ in range(2):
        batch_store.append(spark.range(5), 0)
    assert batch_store.read("id bigint").count() == 5
