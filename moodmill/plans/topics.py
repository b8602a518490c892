"""Topic modelling job: discover the main topics in positive and negative reviews."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodmill.config import JobConfig
from moodmill.execution import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    create_local_df,
)
from moodmill.functions.literals import complex_literal
from moodmill.models.topics import Fit, TopicModel, dominant_topics, fit_topics
from moodmill.models.tuning import expand_values
from moodmill.operators.coherence import TOP_WORDS, compute_coherence
from moodmill.operators.phrases import learn_phrases
from moodmill.operators.profiling import require_columns
from moodmill.operators.ranking import top_n_per_group
from moodmill.operators.topic_corpus import TopicCorpus, topic_documents
from moodmill.operators.vocabulary import COUNTS, TF_IDF
from moodmill.plans.reports import write_report
from moodmill.plans.tagging import save_for_tagging
from moodmill.sources import files

log = logging.getLogger(__name__)

FIT_SCHEMA = "sentiment string, num_topics int, passes int, iterations int"
REPORT_ROWS_PER_TOPIC = 10


class TopicResult(NamedTuple):
    """`topics` has the top words and coherence scores per fit and topic; `report` describes the best models."""

    topics: DataFrame
    report: DataFrame


def _score_topics(models: Mapping[Fit, TopicModel], documents: DataFrame) -> DataFrame:
    topic_rows = (
        {
            **fit._asdict(),
            "topic": topic,
            "top_words": " ".join(words),
            "words": list(words),
        }
        for fit, model in models.items()
        for topic, words in enumerate(model.top_words(TOP_WORDS))
    )
    schema = f"{FIT_SCHEMA}, topic int, top_words string, words array<string>"
    return checkpoint(
        compute_coherence(
            create_local_df(documents.sparkSession, topic_rows, schema), documents
        )
    )


def _describe_topics(
    models: Mapping[str, TopicModel], vectors: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each topic's top words by weight and top reviews by confidence, joined on rank (`place`)."""
    ranked_words = (
        {
            "sentiment": label,
            "topic": topic,
            "place": rank,
            "word": word,
            "word_weight": words.get(word),
        }
        for label, model in models.items()
        for topic, words in enumerate(model.top_words(REPORT_ROWS_PER_TOPIC))
        for rank, word in zip_longest(range(1, REPORT_ROWS_PER_TOPIC + 1), words)
    )
    schema = "sentiment string, topic int, place int, word string, word_weight double"
    assignments = dominant_topics(vectors, models).select(
        "sentiment", "topic", "row_id", "confidence"
    )
    top_reviews = top_n_per_group(
        assignments,
        ["sentiment", "topic"],
        [F.desc("confidence"), "row_id"],
        REPORT_ROWS_PER_TOPIC,
    )
    top_texts = F.broadcast(top_reviews).join(texts, "row_id")
    return create_local_df(vectors.sparkSession, ranked_words, schema).join(
        top_texts, ["sentiment", "topic", "place"], "left"
    )


def _select_best_fits(fits: Sequence[Row], coherence_metric: str) -> dict[str, Row]:
    """Return the most coherent fit per sentiment, breaking ties by fewer topics, then fewer passes."""
    best_fits = {}
    for fit in sorted(fits, key=lambda fit: (-round(fit[coherence_metric], 9), fit)):
        best_fits.setdefault(fit.sentiment, fit)
    return best_fits


def _write_results(
    mean_scores: DataFrame,
    report: DataFrame,
    best_fits: Mapping[str, Row],
    models: Mapping[str, TopicModel],
    output_dir: str,
) -> None:
    spark, write_tasks = mean_scores.sparkSession, []
    for label, best_fit in best_fits.items():
        summary = {"kind": models[label].kind, **best_fit.asDict()}
        log.info("Best topic model: %s", summary)
        sentiment_dir = f"{output_dir}/{label}"
        matches_sentiment = F.col("sentiment") == label
        write_tasks += [
            partial(
                write_report,
                mean_scores.filter(matches_sentiment),
                f"{sentiment_dir}/grid.csv",
            ),
            partial(
                write_report,
                report.filter(matches_sentiment),
                f"{sentiment_dir}/report.csv",
            ),
            partial(files.write_json, spark, f"{sentiment_dir}/best.json", summary),
            partial(models[label].save, spark, f"{sentiment_dir}/model"),
        ]
    run_concurrently(spark, *write_tasks)


def discover_topics(
    reviews: DataFrame,
    score_col: str,
    config: JobConfig,
    word_lists_dir: str,
    output_dir: str,
) -> TopicResult:
    """Detect phrases, run the configured topic model grid search per sentiment and select the most coherent model.

    Writes one directory per sentiment with `grid.csv` (mean coherence scores), `best.json`, `report.csv` and `model`,
    plus the shared artifacts that `tagging.tag_reviews` needs.
    """
    settings = config.clustering
    require_columns(reviews, [score_col, settings.text_column], "score or text column")
    documents = topic_documents(
        reviews, word_lists_dir, score_col, settings.text_column
    )
    docs_with_phrases, phrase_tables = learn_phrases(
        documents.select("row_id", "sentiment", "tokens")
    )
    corpus = TopicCorpus.build(checkpoint(docs_with_phrases))
    weighting = TF_IDF if config.preprocessing.text_process == TF_IDF else COUNTS
    vectors = corpus.vectors(features=weighting)
    param_grid = {
        name: expand_values(values)
        for name, values in settings.grids[settings.kind].items()
    }
    models = fit_topics(
        corpus, vectors, settings.kind, **param_grid, least_terms=2, seed=config.seed
    )

    topics = _score_topics(models, corpus.documents)
    mean_scores = (
        topics.coalesce(1)
        .groupBy(*Fit._fields)
        .agg(*(F.avg(metric).alias(metric) for metric in ("u_mass", "c_v")))
    )
    best_fits = _select_best_fits(
        collect_bounded(mean_scores, len(models), "fits"), settings.select_by
    )
    best_models = {
        label: models[Fit(*fit[: len(Fit._fields)])] for label, fit in best_fits.items()
    }
    texts = reviews.select("row_id", F.col(settings.text_column).alias("content"))
    report = checkpoint(_describe_topics(best_models, vectors, texts))
    _write_results(mean_scores, report, best_fits, best_models, output_dir)
    save_for_tagging(
        corpus, phrase_tables, weighting, list(best_models), word_lists_dir, output_dir
    )

    best_fits_literal = complex_literal(
        [fit.asDict() for fit in best_fits.values()], f"array<struct<{FIT_SCHEMA}>>"
    )
    return TopicResult(
        topics.withColumn(
            "is_best", F.array_contains(best_fits_literal, F.struct(*Fit._fields))
        ),
        report,
    )
