"""Run inference with a pluggable language model on the executors, with bounded retries."""

from __future__ import annotations

import json
import time
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from moodmill.execution import parallelism
from moodmill.operators.prompting import PromptRun
from moodmill.operators.ranking import top_n_per_group

MODEL_URL_SETTING = "spark.moodmill.modelUrl"
MAX_ATTEMPTS = 3
TASKS_PER_CORE = 4
RESPONSE_SCHEMA = pa.schema(
    {"answer": pa.string(), "n_attempts": pa.int32(), "error": pa.string()}
)


class ModelRequest(NamedTuple):
    """A single model request. `attempt` is 1-based, and `context` is the value added by the model's `prepare`."""

    prompt: str
    settings: dict[str, Any]
    attempt: int
    context: Any


class LanguageModel(ABC):
    """Base class for language model clients. Instances are pickled and sent to the executors.

    Set `is_slow` if a call is expensive relative to reading its row; the input is then repartitioned into many
    short tasks. Each task runs `calls_at_once` concurrent calls and retries with a linear backoff of
    `retry_pause_seconds`. If the model cannot be called, `unavailable` holds the reason and no attempt is made.
    """

    is_slow = True
    calls_at_once = 1
    retry_pause_seconds = 0.0
    unavailable: str | None = None

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add a `context` column if `complete` needs more than the prompt."""
        return requests

    @abstractmethod
    def complete(self, request: ModelRequest) -> str | None:
        """Return the raw answer. Raising an exception or returning None counts as a failed call."""


def post_json(url: str, body: dict[str, Any], timeout_seconds: float) -> dict[str, Any]:
    """POST `body` as JSON and return the parsed response."""
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
        return json.load(response)


class HttpModel(LanguageModel):
    """Client for an Ollama-compatible `/api/generate` endpoint, which must be reachable from the executors.

    Pass a `transport` with the same signature as `post_json` to add authentication or use another HTTP client.
    """

    retry_pause_seconds = 1.0

    def __init__(
        self,
        url: str | None,
        timeout_seconds: float = 120.0,
        calls_at_once: int = 4,
        transport: Callable[[str, dict[str, Any], float], dict[str, Any]] = post_json,
    ) -> None:
        self.url, self.transport = url, transport
        self.timeout_seconds = timeout_seconds
        self.calls_at_once = calls_at_once
        self.unavailable = (
            None if url else f"no model is configured; set {MODEL_URL_SETTING}"
        )

    @classmethod
    def from_session(cls, spark: SparkSession) -> HttpModel:
        """Create a client from the Spark session config. It is marked unavailable if no URL is set."""
        return cls(spark.conf.get(MODEL_URL_SETTING, None))

    def complete(self, request: ModelRequest) -> str:
        options = {
            name: value
            for name, value in request.settings.items()
            if name != "model" and value is not None
        }
        body = {
            "model": request.settings["model"],
            "prompt": request.prompt,
            "stream": False,
            "options": options,
        }
        return self.transport(
            f"{self.url.rstrip('/')}/api/generate", body, self.timeout_seconds
        )["response"]


def get_first_calls(
    calls: DataFrame, keys: Sequence[str], n: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the `answer` of the first `n` distinct calls for each key, numbered in `attempt`."""
    deduplicated = calls.select(*keys, "call_id", "answer").distinct()
    return top_n_per_group(deduplicated, keys, ["call_id"], n, "attempt").drop(
        "call_id"
    )


def get_first_answers(calls: DataFrame) -> DataFrame:
    """Return the `answer` of the first successful call for each `run_id` and `row_id`."""
    successful = calls.where(F.col("answer").isNotNull())
    return successful.groupBy("run_id", "row_id").agg(
        F.min_by("answer", "call_id").alias("answer")
    )


class ReplayedModel(LanguageModel):
    """Replays answers from a call log, so that an experiment can be rerun at no inference cost."""

    is_slow = False

    def __init__(self, recorded: DataFrame, keys: Sequence[str]) -> None:
        """`recorded` has one row per value of `keys`, with the answers of successive attempts in `context`."""
        self._recorded, self._keys = recorded, list(keys)

    @classmethod
    def call_by_call(cls, calls: DataFrame, keys: Sequence[str]) -> ReplayedModel:
        """Create a model whose i-th attempt replays the i-th logged call, including failures."""
        ordered_answers = F.sort_array(F.collect_list(F.struct("attempt", "answer")))[
            "answer"
        ]
        return cls(
            get_first_calls(calls, keys)
            .groupBy(*keys)
            .agg(ordered_answers.alias("context")),
            keys,
        )

    @classmethod
    def first_success(cls, calls: DataFrame) -> ReplayedModel:
        """Create a model whose first attempt replays the first successful call for each run and review."""
        keys = ["run_id", "row_id"]
        return cls(
            get_first_answers(calls).select(*keys, F.array("answer").alias("context")),
            keys,
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.join(self._recorded, self._keys, "left")

    def complete(self, request: ModelRequest) -> str | None:
        answers = request.context or []
        return answers[request.attempt - 1] if request.attempt <= len(answers) else None

    def __getstate__(self) -> dict:
        """Exclude the call log from pickling; tasks receive it through the join in `prepare`."""
        return {}


def _call_with_retries(
    model: LanguageModel, request: ModelRequest, max_attempts: int
) -> dict[str, Any]:
    if request.prompt is None or model.unavailable:
        return {"n_attempts": 0, "error": model.unavailable}
    for n_retries in range(max_attempts):
        if backoff_seconds := n_retries * model.retry_pause_seconds:
            time.sleep(backoff_seconds)
        try:
            answer, error = (
                model.complete(request._replace(attempt=request.attempt + n_retries)),
                "no answer",
            )
        except Exception as exc:
            answer, error = None, f"{type(exc).__name__}: {exc}"
        if answer is not None:
            return {"answer": answer, "n_attempts": n_retries + 1}
    return {"n_attempts": max_attempts, "error": error}


def run_inference(
    model: LanguageModel,
    prepared: DataFrame,
    runs: Sequence[PromptRun],
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Send each row's `prompt` with the settings for its `run_id`, and add `answer`, `n_attempts` and `error`.

    `prepared` is the output of `model.prepare`. A failed call never fails the task, and null prompts are not sent.
    Calls cost money and may be nondeterministic, so write or checkpoint the result before reusing it.
    """
    settings = {run.run_id: run.settings for run in runs}
    input_columns = [
        name
        for name in ("run_id", "prompt", "attempt", "context")
        if name in prepared.columns
    ]
    passthrough_schema = prepared.drop("prompt", "context").schema
    schema = StructType(
        [*passthrough_schema, *from_arrow_schema(RESPONSE_SCHEMA)]
    ).toNullable()

    def call_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def process_row(row: dict[str, Any]) -> dict[str, Any]:
            request = ModelRequest(
                row["prompt"],
                settings[row["run_id"]],
                row.get("attempt", 1),
                row.get("context"),
            )
            return _call_with_retries(model, request, max_attempts)

        with ThreadPoolExecutor(model.calls_at_once) as pool:
            map_fn = pool.map if model.calls_at_once > 1 else map
            for batch in batches:
                rows = batch.select(input_columns).to_pylist()
                responses = pa.RecordBatch.from_pylist(
                    list(map_fn(process_row, rows)), RESPONSE_SCHEMA
                )
                yield pa.record_batch(
                    [
                        *batch.select(passthrough_schema.names).columns,
                        *responses.columns,
                    ],
                    schema.names,
                )

    if model.is_slow:
        prepared = prepared.repartition(
            TASKS_PER_CORE * parallelism(prepared.sparkSession)
        )
    return prepared.mapInArrow(call_model, schema)
