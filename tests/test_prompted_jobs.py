"""Test the requests that LLM jobs send and the output they store, using fake models, reviews and responses."""

import io
import json
import sys
import uuid
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from moodmill.operators import inference, prompting
from moodmill.operators.inference import ModelRequest, HttpModel, LanguageModel
from moodmill.operators.prompting import PromptRun
from moodmill.plans import augmentation, experiments
from moodmill.plans.inference import run_resumable_inference
from moodmill.queries.prompts import (
    ANSWER_STORE_CONF_KEY,
    answer_all_prompts,
    live_model_inference,
)
from moodmill.sources.batches import BatchStore
from moodmill.sources.inputs import read_reviews
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    read_json_file,
    collect_rows,
    table,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = PromptRun(
    1,
    "classify",
    "lab/tiny:1b",
    0.0,
    8,
    10,
    0.85,
    ["\n"],
    0,
    "Q {review}",
    "Solved:",
    "Q {review}",
)


class RecordingModel(LanguageModel):
    """Fake model that records each request in its own JSON file and returns `reply(request)`."""

    is_slow = False

    def __init__(self, folder, reply):
        folder.mkdir()
        self.folder, self.reply = folder, reply

    def complete(self, request):
        Path(self.folder, uuid.uuid4().hex).write_text(json.dumps(request._asdict()))
        return self.reply(request)

    def calls(self):
        return [read_json_file(path) for path in self.folder.iterdir()]


@pytest.fixture
def reviews(spark):
    score = F.expr("CAST(least(id % 10 + 1, 5) AS INT)").alias("score")
    return spark.range(100).select(
        F.col("id").alias("row_id"),
        F.format_string("text <%d>", "id").alias("content"),
        score,
    )


def test_classification_uses_only_train_examples_and_appends_to_report(
    spark, reviews, tmp_path
):
    model = RecordingModel(tmp_path / "calls", lambda request: " Positive! ")
    split_df = experiments.split_for_prompts(reviews)
    report_path = str(tmp_path / "experiments")
    texts_by_split = {
        name: {row.content for row in split_df.filter(F.col("split") == name).collect()}
        for name in ("train", "dev")
    }
    experiments.classify_dev(
        split_df, [replace(RUN, shots=500)], model, str(tmp_path / "first"), report_path
    )
    assert {
        call["prompt"].rpartition("Q ")[2] for call in model.calls()
    } == texts_by_split["dev"]
    for call in model.calls():
        assert call["settings"] == RUN.settings
        assert {
            line[8:]
            for line in call["prompt"].split("\n")
            if line.startswith("Review: ")
        } == texts_by_split["train"]
    log_rows = read_csv_rows(
        tmp_path
        / "first/logs/run_id=1/file=logs_lab_tiny_1b_t0.0_k10_p0.85_500shots.csv"
    )
    assert {(row["predicted"], row["raw_answer"]) for row in log_rows} == {
        ("positive", "positive!")
    }

    experiments.classify_dev(
        split_df,
        [replace(RUN, run_id=2)],
        model,
        str(tmp_path / "second"),
        report_path,
        max_rows=4,
    )
    first_run, second_run = sorted(
        collect_rows(spark.read.parquet(report_path)), key=lambda row: row["run_id"]
    )
    assert (first_run["n_scored"], second_run["n_scored"]) == (15, 4)
    assert (
        len(json.loads(first_run["examples"])) == 70
        and json.loads(second_run["settings"]) == RUN.settings
    )


def test_evaluation_without_scores_only_predicts_and_skips_blank_text(
    spark, reviews, tmp_path
):
    model = RecordingModel(tmp_path / "calls", lambda request: "negative")
    split_df = experiments.split_for_prompts(reviews)
    test_df = spark.createDataFrame(
        [(1, " fine ", "x"), (2, " ", "y"), (3, None, "z")],
        "row_id int, content string, note string",
    )
    experiments.evaluate_file(split_df, test_df, [RUN], model, str(tmp_path / "out"))
    assert [call["prompt"] for call in model.calls()] == ["Q fine"]
    predictions = {
        row["note"]: row["llm_prediction"]
        for row in read_csv_rows(tmp_path / "out/predictions")
    }
    assert (
        predictions == {"x": "negative", "y": "neutral", "z": "neutral"}
        and not (tmp_path / "out/report").exists()
    )
    with pytest.raises(ValueError, match="test file"):
        experiments.evaluate_file(split_df, None, [RUN], model, str(tmp_path / "other"))


def test_interrupted_job_resumes_without_repeating_calls(
    reviews, tmp_path, monkeypatch
):
    def flaky_reply(request):
        if request.attempt == 1 or "7>" in request.prompt:
            raise TimeoutError("too slow")
        return ""

    def interrupt_after_two_batches(batch_store, batch_id):
        if len(batch_store.finished()) == 2:
            raise KeyboardInterrupt
        return original_new_folder(batch_store, batch_id)

    model = RecordingModel(tmp_path / "calls", flaky_reply)
    store_path = str(tmp_path / "store")
    original_new_folder = BatchStore.new_folder
    prompts_df = prompting.render_prompts(reviews, [RUN], {})
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchStore, "new_folder", interrupt_after_two_batches)
        run_resumable_inference(prompts_df, [RUN], model, store_path, portion_size=25)
    assert 0 < len(model.calls()) < 210
    for _ in range(2):
        rows = collect_rows(
            run_resumable_inference(
                prompts_df, [RUN], model, store_path, portion_size=25
            )
        )
        outcomes = Counter(
            (row["n_attempts"], row["answer"], row["error"]) for row in rows
        )
        assert outcomes == {(2, "", None): 90, (3, None, "TimeoutError: too slow"): 10}
        assert len(model.calls()) == 210


def test_augmentation_makes_no_extra_calls_and_supersedes_previous_output(
    spark, reviews, tmp_path, monkeypatch
):
    def paraphrase(request):
        return (
            "The same stock answer"
            if request.attempt == 1
            else f'Take "{request.attempt}",\n{request.prompt}'
        )

    model = RecordingModel(tmp_path / "calls", paraphrase)
    output_path = str(tmp_path / "augmented")
    split_df = experiments.split_for_prompts(
        reviews.withColumn("_c7", F.lit("unnamed"))
    )
    rows = collect_rows(augmentation.augment(split_df, RUN, model, output_path))
    attempt_counts = [
        (
            3
            if not row["content"]
            else int(row["content"][6]) if "Take" in row["content"] else 1
        )
        for row in rows
    ]
    assert len(model.calls()) == sum(attempt_counts) and attempt_counts.count(1) == 1
    stored_df = read_reviews(
        spark,
        augmentation.resolve_latest_augmentation_path(spark, output_path),
        key=None,
    )
    assert stored_df.columns == [
        "review_id",
        "content",
        "score",
        "gender",
        "location",
        "review_date",
        "anonymous",
    ]
    accepted_rows = [
        {name: row.get(name) for name in stored_df.columns}
        for row in rows
        if row["content"]
    ]
    assert_same_rows(collect_rows(stored_df), accepted_rows)

    monkeypatch.setattr(augmentation, "MAX_WAVES", 1)
    assert_same_rows(
        collect_rows(augmentation.augment(split_df, RUN, model, output_path)), rows
    )
    augmentation.augment(split_df, RUN, model, output_path, cap=1)
    assert (
        len(
            read_csv_rows(
                augmentation.resolve_latest_augmentation_path(
                    spark, output_path
                ).removeprefix("file:")
            )
        )
        == 2
    )


def test_http_model_sends_run_settings(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, json.loads(request.data)))
        return io.BytesIO(b'{"response": "neutral"}')

    monkeypatch.setattr(inference.urllib.request, "urlopen", fake_urlopen)
    assert (
        HttpModel("http://models.example/").complete(
            ModelRequest("Q", RUN.settings, 1, None)
        )
        == "neutral"
    )
    options = {
        "temperature": 0.0,
        "num_predict": 8,
        "top_k": 10,
        "top_p": 0.85,
        "stop": ["\n"],
    }
    body = {"model": "lab/tiny:1b", "prompt": "Q", "stream": False, "options": options}
    assert sent_requests == [("http://models.example/api/generate", body)]


def test_live_inference_leaves_prompts_pending_until_model_responds(
    spark, small_folder, tmp_path
):
    def echo_transport(url, body, timeout_seconds):
        return {"response": json.dumps({"url": url, **body})}

    store_path = str(tmp_path / "store")
    spark.conf.set(ANSWER_STORE_CONF_KEY, store_path)
    try:
        unanswered = collect_rows(live_model_inference(spark, small_folder))
        model = HttpModel("http://models.example", transport=echo_transport)
        answered = collect_rows(
            answer_all_prompts(spark, small_folder, model, store_path)
        )
        assert_same_rows(
            collect_rows(live_model_inference(spark, small_folder)), answered
        )
    finally:
        spark.conf.unset(ANSWER_STORE_CONF_KEY)
    assert len(answered) == len(unanswered) > 0
    for row in unanswered:
        assert (row["answer"], row["n_attempts"]) == (
            None,
            0,
        ) and inference.MODEL_URL_SETTING in row["error"]

    runs = {run["run_id"]: run for run in table(small_folder, "prompt_runs")}
    texts = {
        review["row_id"]: review["content"]
        for review in table(small_folder, "new_reviews")
    }
    for row in answered:
        run, payload = runs[row["run_id"]], json.loads(row["answer"])
        assert row["n_attempts"] == 1
        assert (payload["url"], payload["model"]) == (
            "http://models.example/api/generate",
            run["model"],
        )
        assert all(
            payload["options"][name] == run[name]
            for name in ("temperature", "num_predict", "top_k", "top_p")
        )
        assert (
            payload["options"].get("stop") == run["stop_marks"]
            and texts[row["row_id"]].strip() in payload["prompt"]
        )
