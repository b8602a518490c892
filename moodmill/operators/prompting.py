"""LLM prompt experiments: run configuration, few-shot example sampling and prompt rendering."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.execution import collect_bounded
from moodmill.functions.hashing import SEED, random_fraction, random_long
from moodmill.functions.labels import PROMPT_LABELS, is_valid_rating, sentiment
from moodmill.functions.literals import complex_literal, lookup_by_class
from moodmill.functions.text import trim, trim_to_empty
from moodmill.operators.sampling import count_class_sizes

CLASSIFY = "classify"
EVALUATE = "evaluate"
AUGMENT = "augment"
MODEL_SETTINGS = ("model", "temperature", "num_predict", "top_k", "top_p")
MAX_RUNS = 1_000
# Classification runs sample examples from a random pool of this size; evaluation runs sample from all reviews.
EXAMPLE_POOL_SIZE = 150
LABEL_ROTATION = (PROMPT_LABELS.positive, PROMPT_LABELS.neutral, PROMPT_LABELS.negative)
# Config file keys of each task's three templates, and the accepted aliases for their placeholders.
TEMPLATE_KEYS = {
    CLASSIFY: ("prompt_zeroshot", "prompt_fewshot_prefix", "prompt_fewshot_suffix"),
    EVALUATE: ("prompt_zeroshot", "prompt_fewshot_prefix", "prompt_fewshot_suffix"),
    AUGMENT: (
        "prompt_augmentation",
        "prompt_augmentation_few_shot_prefix",
        "prompt_augmentation_few_shot_suffix",
    ),
}
PLACEHOLDER_ALIASES = {
    "{texto_nuevo}": "{review}",
    "{texto}": "{review}",
    "{etiqueta}": "{label}",
}


@dataclass(frozen=True)
class PromptRun:
    """One experiment: a model, its sampling settings, and templates with `{review}` and `{label}` placeholders."""

    run_id: int
    task: str
    model: str
    temperature: float
    num_predict: int
    top_k: int
    top_p: float
    stop_marks: list[str] | None
    shots: int
    prompt_zero: str
    prompt_prefix: str
    prompt_suffix: str
    examples: list[dict[str, str | None] | None] | None = None

    @classmethod
    def from_config(
        cls, config: Mapping[str, Any], task: str, shots: int, run_id: int = 1
    ) -> PromptRun:
        """Build a run from a parsed JSON config with `model` and `settings` sections."""
        model = config["model"]
        settings = config["settings"]
        templates = [settings.get(key, "") for key in TEMPLATE_KEYS[task]]
        for alias, placeholder in PLACEHOLDER_ALIASES.items():
            templates = [template.replace(alias, placeholder) for template in templates]
        run = cls(
            run_id=run_id,
            task=task,
            shots=shots,
            stop_marks=model.get("stop"),
            examples=settings.get("aug_fewshot_list"),
            **{name: model[name] for name in MODEL_SETTINGS},
            **dict(zip(("prompt_zero", "prompt_prefix", "prompt_suffix"), templates)),
        )
        if "{review}" not in run.template:
            raise ValueError(
                f"The template for {task} with {shots} shots is missing or has no {{review}} hole"
            )
        return run

    @property
    def settings(self) -> dict[str, Any]:
        """The model parameters sent with every prompt."""
        return {name: getattr(self, name) for name in MODEL_SETTINGS} | {
            "stop": self.stop_marks
        }

    @property
    def template(self) -> str:
        """The template that contains the `{review}` placeholder."""
        return self.prompt_suffix if self.shots > 0 else self.prompt_zero

    @property
    def file_safe_model(self) -> str:
        return self.model.replace("/", "_").replace(":", "_")

    @property
    def log_name(self) -> str:
        temperature, top_p = (
            np.format_float_positional(float(v), trim="0")
            for v in (self.temperature, self.top_p)
        )
        return f"logs_{self.file_safe_model}_t{temperature}_k{self.top_k}_p{top_p}_{self.shots}shots.csv"


class FewShotExample(NamedTuple):
    """A labelled review included in a few-shot prompt."""

    row_id: int
    label: str
    content: str


ExamplesByRun = Mapping[int, Sequence[FewShotExample]]


def load_runs(runs_df: DataFrame, *tasks: str) -> list[PromptRun]:
    """Collect the runs for the given `tasks`, sorted by `run_id`."""
    rows = collect_bounded(
        runs_df.filter(F.col("task").isin(*tasks)), MAX_RUNS, "prompt runs"
    )
    return sorted(
        (PromptRun(**row.asDict(recursive=True)) for row in rows),
        key=lambda run: run.run_id,
    )


def cross_join_runs(df: DataFrame, runs: Sequence[PromptRun]) -> DataFrame:
    """Replicate every row once per run, adding a `run_id` column."""
    return df.withColumn(
        "run_id",
        F.explode(complex_literal([run.run_id for run in runs], "array<bigint>")),
    )


def lookup_by_run(
    runs: Sequence[PromptRun], values: Sequence[Any], value_type: str = "string"
) -> Column:
    """Map each row's `run_id` to the corresponding element of `values`."""
    return lookup_by_class(
        F.col("run_id"),
        {run.run_id: value for run, value in zip(runs, values)},
        value_type,
    )


def sample_examples(
    reviews: DataFrame, runs: Sequence[PromptRun], seed: int = SEED
) -> DataFrame:
    """Sample each run's few-shot examples as (`run_id`, `turn`, `row_id`, `label`, `content`).

    Reviews are sampled from the run's pool without replacement, round-robin by label, until there are `shots`.
    Reviews are pre-filtered by a threshold on their random value, so only plausible candidates are ranked.
    """
    valid_df = (
        reviews.filter(is_valid_rating())
        .select(
            "row_id",
            sentiment(names=PROMPT_LABELS).alias("label"),
            trim("content").alias("content"),
        )
        .filter(~F.col("content").rlike(r"\A(?i:nan)?\z"))
    )
    sizes = count_class_sizes(valid_df, "label")
    runs = [run for run in runs if run.shots > 0]

    def compute_thresholds(run: PromptRun) -> dict[str, float]:
        n_required = EXAMPLE_POOL_SIZE if run.task == CLASSIFY else run.shots
        n_with_margin = n_required + 10 * math.sqrt(n_required) + 60
        return {
            name: n_with_margin
            / (sum(sizes.values()) if run.task == CLASSIFY else sizes[name])
            for name in sizes
        }

    def rank_within_run(group_cols: Sequence[str], *order_cols: Column | str) -> Column:
        return F.row_number().over(
            Window.partitionBy("run_id", *group_cols).orderBy(*order_cols)
        )

    threshold = lookup_by_run(
        runs, list(map(compute_thresholds, runs)), "map<string, double>"
    )[F.col("label")]
    has_limited_pool = lookup_by_run(
        runs, [run.task == CLASSIFY for run in runs], "boolean"
    )
    return (
        cross_join_runs(valid_df, runs)
        .withColumn("chance", random_fraction("examples", seed, "run_id", "row_id"))
        .filter(F.col("chance") < threshold)
        .withColumn("pool_place", rank_within_run([], "chance", "row_id"))
        .filter(~has_limited_pool | (F.col("pool_place") <= EXAMPLE_POOL_SIZE))
        .withColumn("lap", rank_within_run(["label"], "pool_place"))
        .withColumn(
            "turn",
            rank_within_run(
                [], "lap", F.array_position(F.lit(list(LABEL_ROTATION)), F.col("label"))
            ),
        )
        .filter(
            F.col("turn") <= lookup_by_run(runs, [run.shots for run in runs], "int")
        )
        .select("run_id", "turn", "row_id", "label", "content")
    )


def collect_shuffled_examples(
    reviews: DataFrame, runs: Sequence[PromptRun], seed: int = SEED
) -> ExamplesByRun:
    """Collect the output of `sample_examples` by run id, in the random order used in prompts."""
    examples_by_run = {run.run_id: [] for run in runs}
    if n_shots := sum(max(run.shots, 0) for run in runs):
        sampled_df = sample_examples(reviews, runs, seed).withColumn(
            "order", random_long("order", seed, "run_id", "row_id")
        )
        for row in sorted(
            collect_bounded(sampled_df, n_shots, "examples"), key=lambda row: row.order
        ):
            examples_by_run[row.run_id].append(
                FewShotExample(row.row_id, row.label, row.content)
            )
    return examples_by_run


def build_preamble(run: PromptRun, examples: Sequence[FewShotExample]) -> str:
    """Build the prefix and few-shot examples that precede the run's `template` in a classification prompt."""
    if run.shots <= 0:
        return ""
    example_texts = (
        f"Review: {example.content}\nClassification: {example.label}"
        for example in examples
    )
    return "\n\n".join((run.prompt_prefix, *example_texts, ""))


def _fill_review_placeholder(template: Column) -> Column:
    return F.replace(template, F.lit("{review}"), trim_to_empty("content"))


def classification_prompt(
    runs: Sequence[PromptRun], examples_by_run: ExamplesByRun
) -> Column:
    """Build the prompt column from `run_id` and `content`. Review text is inserted verbatim, braces included."""
    preambles = [
        build_preamble(run, examples_by_run.get(run.run_id, ())) for run in runs
    ]
    return F.concat(
        lookup_by_run(runs, preambles),
        _fill_review_placeholder(lookup_by_run(runs, [run.template for run in runs])),
    )


def render_prompts(
    reviews: DataFrame, runs: Sequence[PromptRun], examples_by_run: ExamplesByRun
) -> DataFrame:
    """Return (`run_id`, `row_id`, `prompt`) for every combination of run and non-blank review."""
    requests_df = cross_join_runs(reviews.filter(trim("content") != ""), runs)
    return requests_df.select(
        "run_id", "row_id", classification_prompt(runs, examples_by_run).alias("prompt")
    )


def with_paraphrase_prompt(
    df: DataFrame, runs: Sequence[PromptRun], keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a `prompt` column to a DataFrame with `run_id`, `label` and `content`.

    Examples are sampled independently for each distinct value of `keys`; `example_places` lists their 1-based indices.
    """

    def format_example(example: Mapping[str, str | None] | None) -> str:
        original, paraphrase = (
            (example or {}).get(field) or "" for field in ("original", "paraphrase")
        )
        return f"Review: {original}\n New version: {paraphrase}\n\n"

    def with_random_sort_key(text: Column, index: Column) -> Column:
        sort_key = random_long("rewordings", seed, "run_id", *keys, index)
        return F.struct(
            sort_key.alias("order"),
            (index + 1).cast("string").alias("place"),
            text.alias("text"),
        )

    example_texts = lookup_by_run(
        runs,
        [list(map(format_example, run.examples or ())) for run in runs],
        "array<string>",
    )
    shots = lookup_by_run(runs, [max(run.shots, 0) for run in runs], "int")
    sampled_df = df.withColumn(
        "_drawn",
        F.slice(
            F.sort_array(F.transform(example_texts, with_random_sort_key)), 1, shots
        ),
    )
    prefix = lookup_by_run(
        runs, [run.prompt_prefix if run.shots > 0 else "" for run in runs]
    )
    request = _fill_review_placeholder(
        F.replace(
            lookup_by_run(runs, [run.template for run in runs]),
            F.lit("{label}"),
            "label",
        )
    )
    prompt = F.concat(prefix, F.array_join("_drawn.text", ""), request)
    return sampled_df.withColumns(
        {"example_places": F.array_join("_drawn.place", ","), "prompt": prompt}
    ).drop("_drawn")
