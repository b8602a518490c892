"""Command-line interface with one subcommand per job. Options are derived from each job function's parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from moodmill.config import REVIEW_DEFAULTS, TABLE_DEFAULTS, BalanceConfig, JobConfig
from moodmill.operators.balancing import compute_class_balance
from moodmill.operators.inference import HttpModel, LanguageModel, ReplayedModel
from moodmill.operators.profiling import require_columns
from moodmill.operators.prompting import (
    AUGMENT,
    CLASSIFY,
    EVALUATE,
    PromptRun,
    render_prompts,
)
from moodmill.plans import (
    augmentation,
    experiments,
    measurements,
    preparation,
    scoring,
    training,
)
from moodmill.plans.inference import run_resumable_inference
from moodmill.plans.ingest import ingest_exports
from moodmill.plans.selection import select_classifier
from moodmill.plans.tagging import tag_reviews
from moodmill.plans.topics import discover_topics
from moodmill.sources.exports import read_export_folder, stream_export_folder
from moodmill.sources.inputs import read_input, read_reviews, read_synthetic_reviews
from moodmill.sources.tables import read_parquet_stream
from moodmill.streaming import calls as call_streams
from moodmill.streaming import reviews as review_streams

# Maps each option name to its type converter and help text.
Options = Mapping[str, tuple[Callable[[str], Any], str]]

OPTIONS = {
    "data": (str, "input file or folder, CSV or Parquet"),
    "output": (str, "folder for the results"),
    "config": (str, "JSON configuration file"),
    "word_lists": (str, "folder with stop_words.parquet and lemmas.parquet"),
    "target": (str, "column to predict"),
    "key": (
        str,
        "unique column; rows are numbered under this name if the input lacks it",
    ),
    "synthetic": (str, "extra training reviews, such as the output folder of augment"),
    "algorithm": (
        str,
        "knn, naive_bayes, gaussian_naive_bayes, logistic_regression, decision_tree or random_forest",
    ),
    "parameters": (json.loads, "the algorithm's parameters as a JSON object"),
    "csv": (str, "folder for a readable CSV copy of the result"),
    "scorer": (
        str,
        "score that picks the best combination, such as f1_macro or accuracy",
    ),
    "trained": (str, "output folder of a training job"),
    "model": (str, "folder of a saved model"),
    "text_column": (str, "column with the review text"),
    "k": (int, "number of neighbours"),
    "weights": (str, "uniform or distance"),
    "p": (int, "distance order: 1 for Manhattan, 2 for Euclidean"),
    "prompts": (str, "JSON file with the model settings and prompt templates"),
    "answers": (str, "URL of a model server, or a table of logged calls to replay"),
    "shots": (int, "number of solved examples in each prompt"),
    "run_id": (int, "number of this experiment in logs and reports"),
    "sample": (int, "at most this many dev reviews, or rewordings per label"),
    "report": (str, "experiment report to append to"),
    "test_file": (str, "reviews to classify"),
    "reviews": (str, "the reviews that the logged calls were about"),
    "every": (
        str,
        "keep running at this interval, such as '1 minute', rather than stop when caught up",
    ),
}
# Have Spark delete this run's checkpoint files once they are no longer referenced.
SESSION_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
COMMANDS = []


def subcommand(function: Callable) -> Callable:
    """Register `function` as a subcommand. Its docstring is the help text and its options are defined in `OPTIONS`."""
    COMMANDS.append(function)
    return function


def _read_json(path: str | None) -> dict[str, Any]:
    return json.loads(Path(path).read_text(encoding="utf-8")) if path else {}


def _load_config(defaults: JobConfig, path: str | None, **overrides: Any) -> JobConfig:
    return defaults.updated(_read_json(path)).updated(
        {name: value for name, value in overrides.items() if value}
    )


def _load_language_model(spark: SparkSession, answers: str, task: str) -> LanguageModel:
    if answers.startswith(("http://", "https://")):
        return HttpModel(answers)
    join_keys = ["row_id"] if task == AUGMENT else ["run_id", "row_id"]
    return ReplayedModel.call_by_call(read_input(spark, answers), join_keys)


def _read_training_inputs(
    spark: SparkSession, data: str, synthetic: str | None, target: str
) -> tuple:
    reviews = read_reviews(spark, data, score=target)
    if not synthetic:
        return reviews, None, target
    return (
        reviews,
        read_synthetic_reviews(
            spark,
            augmentation.resolve_latest_augmentation_path(spark, synthetic),
            target,
        ),
        target,
    )


@subcommand
def ingest(spark, data, output):
    """Load a folder of raw CSV review exports into a typed table."""
    ingest_exports(read_export_folder(spark, data), output)


@subcommand
def check_balance(spark, data, config):
    """Show the class counts of the configured target and whether it is unbalanced."""
    df = read_input(spark, data)
    settings = BalanceConfig.from_settings(_read_json(config))
    require_columns(df, [settings.target], "target column")
    compute_class_balance(df, settings.target, settings.balance_threshold).orderBy(
        "n_rows"
    ).show(100, truncate=False)


@subcommand
def prepare(
    spark,
    data,
    output,
    word_lists,
    target="score",
    config=None,
    synthetic=None,
    csv=None,
):
    """Split and vectorise reviews, and save the fitted state."""
    settings = _load_config(REVIEW_DEFAULTS, config)
    inputs = _read_training_inputs(spark, data, synthetic, target)
    prepared = preparation.prepare_reviews(*inputs, settings, word_lists, output)
    if csv:
        preparation.export_splits(prepared, csv)


@subcommand
def train(
    spark,
    data,
    output,
    word_lists,
    target="score",
    config=None,
    synthetic=None,
    algorithm=None,
    scorer=None,
):
    """Tune and save a sentiment classifier for reviews."""
    settings = _load_config(
        REVIEW_DEFAULTS, config, algorithm=algorithm, estimator=scorer
    )
    training.train_on_reviews(
        *_read_training_inputs(spark, data, synthetic, target),
        settings,
        word_lists,
        output,
    )


@subcommand
def select(
    spark, data, output, word_lists, target="score", config=None, synthetic=None
):
    """Tune all five sentiment classifiers, save the best on dev, and report it on test."""
    settings = _load_config(REVIEW_DEFAULTS, config)
    inputs = _read_training_inputs(spark, data, synthetic, target)
    select_classifier(
        preparation.prepare_reviews(*inputs, settings, word_lists, output),
        settings,
        output,
    )


@subcommand
def score(spark, data, trained, output, target="score", csv=None):
    """Predict the sentiment of reviews with a saved classifier, and report F1 where they have stars."""
    reviews = read_reviews(spark, data, score=target)
    predictions = scoring.score_reviews(reviews, target, trained, output)
    if csv:
        scoring.write_predictions_csv(reviews, "row_id", predictions, target, csv)


@subcommand
def score_exports(spark, data, trained, output, target="score"):
    """Predict every record of a folder of raw CSV review exports, and write them with their predictions as CSV."""
    scoring.score_exports(read_export_folder(spark, data), target, trained, output)


@subcommand
def topics(
    spark, data, output, word_lists, target="score", text_column=None, config=None
):
    """Discover the topics of positive and of negative reviews."""
    settings = _load_config(
        REVIEW_DEFAULTS,
        config,
        clustering=text_column and {"textClustering": text_column},
    )
    discover_topics(
        read_reviews(spark, data, score=target), target, settings, word_lists, output
    )


@subcommand
def tag_topics(spark, data, trained, output, target="score", text_column="content"):
    """Tag later reviews with their dominant topic, using the output folder of the topics job."""
    tag_reviews(
        read_reviews(spark, data, score=target), target, text_column, trained, output
    )


@subcommand
def prepare_table(
    spark, data, target, output, key="row_id", word_lists=None, config=None
):
    """Vectorise any labelled table, and save the fitted state."""
    settings = _load_config(TABLE_DEFAULTS, config)
    preparation.prepare_table(
        read_input(spark, data, key), key, target, settings, word_lists, output
    )


@subcommand
def train_table(
    spark,
    data,
    target,
    output,
    key="row_id",
    word_lists=None,
    config=None,
    algorithm=None,
    scorer=None,
):
    """Tune and save a classifier for any labelled table."""
    settings = _load_config(
        TABLE_DEFAULTS, config, algorithm=algorithm, estimator=scorer
    )
    training.train_on_table(
        read_input(spark, data, key), key, target, settings, word_lists, output
    )


@subcommand
def score_table(spark, data, trained, output, key="row_id", target=None, csv=None):
    """Predict the class of a table's rows with a saved classifier."""
    df = read_input(spark, data, key)
    predictions = scoring.score_table(df, key, target, trained, output)
    if csv:
        scoring.write_predictions_csv(df, key, predictions, target or "class", csv)


@subcommand
def knn_holdout(spark, data, output, key="row_id", k=3, weights="uniform", p=2):
    """Score nearest neighbours on a held-out quarter of a numeric table whose last column is the class."""
    measurements.evaluate_neighbours(
        read_input(spark, data, key), key, output, k, weights, p
    )


@subcommand
def save_neighbours(spark, data, model, key="row_id", k=3, weights="distance", p=2):
    """Save a numeric table whose last column is the class as a nearest-neighbour model."""
    measurements.fit_measurement_model(
        read_input(spark, data, key), key, model, "knn", k=k, weights=weights, p=p
    )


@subcommand
def save_model(spark, data, model, algorithm, key="row_id", parameters=None):
    """Fit any algorithm to a numeric table whose last column is the class, and save the model."""
    measurements.fit_measurement_model(
        read_input(spark, data, key), key, model, algorithm, **(parameters or {})
    )


@subcommand
def classify_items(spark, data, model, output, key="row_id"):
    """Attach a predicted class, and the probability of every class, to new numeric items."""
    measurements.classify_items(read_input(spark, data, key), key, model, output)


@subcommand
def prompt_classify(
    spark,
    data,
    prompts,
    answers,
    output,
    report,
    shots=0,
    sample=None,
    run_id=1,
    config=None,
):
    """Have a language model classify the dev reviews, and log and report the experiment."""
    run = PromptRun.from_config(_read_json(prompts), CLASSIFY, shots, run_id)
    settings = _load_config(REVIEW_DEFAULTS, config)
    split = experiments.split_for_prompts(read_reviews(spark, data), settings)
    model = _load_language_model(spark, answers, CLASSIFY)
    experiments.classify_dev(split, [run], model, output, report, sample, settings.seed)


@subcommand
def prompt_evaluate(
    spark, data, test_file, prompts, answers, output, shots=0, run_id=1, config=None
):
    """Have a language model classify an outside review file, with examples from the train rows of the data."""
    run = PromptRun.from_config(_read_json(prompts), EVALUATE, shots, run_id)
    settings = _load_config(REVIEW_DEFAULTS, config)
    split = experiments.split_for_prompts(read_reviews(spark, data), settings)
    test_df = read_reviews(spark, test_file)
    experiments.evaluate_file(
        split,
        test_df,
        [run],
        _load_language_model(spark, answers, EVALUATE),
        output,
        settings.seed,
    )


@subcommand
def augment(spark, data, prompts, answers, output, shots=0, sample=None, config=None):
    """Have a language model reword training reviews of the smaller sentiments."""
    run = PromptRun.from_config(_read_json(prompts), AUGMENT, shots)
    settings = _load_config(REVIEW_DEFAULTS, config)
    split = experiments.split_for_prompts(read_reviews(spark, data), settings)
    augmentation.augment(
        split,
        run,
        _load_language_model(spark, answers, AUGMENT),
        output,
        sample,
        settings.seed,
    )


@subcommand
def infer(spark, data, prompts, answers, output, run_id=1):
    """Collect a language model's raw answer for every review. Run it again to resume after a stop."""
    run = PromptRun.from_config(_read_json(prompts), CLASSIFY, 0, run_id)
    reviews = read_reviews(spark, data, key=None)
    require_columns(reviews, ["row_id"], "key by which stored answers are recognised")
    model = _load_language_model(spark, answers, CLASSIFY)
    run_resumable_inference(render_prompts(reviews, [run], {}), [run], model, output)


@subcommand
def stream_ingest(spark, data, output, every=None):
    """Load CSV review exports as they arrive in a folder."""
    review_streams.start_ingesting(
        stream_export_folder(spark, data), output, every
    ).awaitTermination()


@subcommand
def stream_score(spark, data, trained, output, every=None):
    """Predict the sentiment of reviews as they arrive."""
    review_streams.start_scoring(
        read_parquet_stream(spark, data, "new_reviews"), trained, output, every
    ).awaitTermination()


@subcommand
def stream_balance(spark, data, output, every=None):
    """Keep the sentiment counts of arriving reviews current."""
    review_streams.start_counting_labels(
        read_parquet_stream(spark, data, "new_reviews"), output, every
    ).awaitTermination()


@subcommand
def stream_metrics(spark, data, reviews, output, every=None):
    """Keep hourly metrics of running prompted experiments current."""
    stream_df = read_parquet_stream(spark, data, "model_answers")
    call_streams.start_hourly_metrics(
        stream_df, read_reviews(spark, reviews, None), output, every
    ).awaitTermination()


@subcommand
def stream_rewordings(spark, data, reviews, output, every=None):
    """Keep a table of distinct usable rewordings current."""
    stream_df = read_parquet_stream(spark, data, "paraphrases")
    reviews_df = read_reviews(spark, reviews, None)
    call_streams.start_collecting_rewordings(
        stream_df, reviews_df, output, every
    ).awaitTermination()


def _build_parser(
    program: str, description: str, commands: Sequence[Callable], options: Options
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in commands:
        job_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            job_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            arg_type, help_text = options[name]
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, help=help_text, **kwargs
            )
    return parser


def run_job(
    program: str,
    description: str,
    commands: Sequence[Callable],
    options: Options,
    argv: Sequence[str] | None,
) -> None:
    """Parse `argv` and run the selected command in the active Spark session, creating one if needed."""
    args = vars(_build_parser(program, description, commands, options).parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"{program} {command.__name__}").config(
        map=SESSION_SETTINGS
    )
    command(SparkSession.getActiveSession() or builder.getOrCreate(), **args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    run_job(
        "moodmill",
        "Spark jobs for review and table classification.",
        COMMANDS,
        OPTIONS,
        argv,
    )
