"""Topic scoring job: tag new reviews using saved topic models without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.execution import run_concurrently
from moodmill.functions.literals import lookup_by_class
from moodmill.models.topics import TopicModel, dominant_topics
from moodmill.operators.coherence import TOP_WORDS
from moodmill.operators.lookup import LookupTable
from moodmill.operators.phrases import append_learned_phrases
from moodmill.operators.profiling import require_columns
from moodmill.operators.tokens import Tokenizer
from moodmill.operators.topic_corpus import TopicCorpus, topic_documents
from moodmill.sources import files
from moodmill.sources.tables import stored


def save_for_tagging(
    corpus: TopicCorpus,
    phrase_tables: Sequence[LookupTable],
    weighting: str,
    sentiments: Sequence[str],
    word_lists_dir: str,
    model_dir: str,
) -> None:
    """Save the text vectorisation artifacts alongside the models for `sentiments`. `topics.json` is the commit marker."""
    spark = corpus.documents.sparkSession
    run_concurrently(
        spark,
        lambda: Tokenizer.load(spark, word_lists_dir).save(f"{model_dir}/word_lists"),
        partial(corpus.dictionary.save, f"{model_dir}/dictionary"),
        *(
            partial(table.save, f"{model_dir}/phrases/pass-{pass_index}")
            for pass_index, table in enumerate(phrase_tables)
        ),
    )
    metadata = {
        "sentiments": sentiments,
        "weighting": weighting,
        "passes": len(phrase_tables),
        "sizes": corpus.sizes,
    }
    files.write_json(spark, f"{model_dir}/topics.json", metadata)


def tag_reviews(
    reviews: DataFrame, score_col: str, text_col: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Assign each positive or negative review its dominant `topic` using the models saved in `model_dir`.

    Also returns the topic's proportion as `confidence`, its `top_words`, and the review's number of in-vocabulary
    terms as `n_terms`. Reviews with no text, or no model for their sentiment, are dropped.
    Writes `<output_dir>/sentiment=...`.
    """
    spark = reviews.sparkSession
    require_columns(reviews, [score_col, text_col], "score or text column")
    metadata = files.read_json(
        spark, f"{model_dir}/topics.json", "the saved topic models"
    )

    def load_lookup_table(name: str, key: str) -> LookupTable:
        return LookupTable.of(spark.read.parquet(f"{model_dir}/{name}"), key)

    models, dictionary, *phrase_tables = run_concurrently(
        spark,
        lambda: {
            label: TopicModel.load(spark, f"{model_dir}/{label}/model")
            for label in metadata["sentiments"]
        },
        partial(load_lookup_table, "dictionary", "key"),
        *(
            partial(load_lookup_table, f"phrases/pass-{pass_index}", "pair")
            for pass_index in range(metadata["passes"])
        ),
    )
    documents = topic_documents(
        reviews, f"{model_dir}/word_lists", score_col, text_col
    ).filter(F.col("sentiment").isin(*models))
    docs_with_phrases = append_learned_phrases(
        documents.select("row_id", "sentiment", "tokens"), phrase_tables
    )
    vectors = TopicCorpus(docs_with_phrases, metadata["sizes"], dictionary).vectors(
        features=metadata["weighting"]
    )

    top_words = {
        label: list(map(" ".join, model.top_words(TOP_WORDS)))
        for label, model in models.items()
    }
    tagged = dominant_topics(vectors, models).select(
        "row_id",
        "sentiment",
        F.size("features.indices").alias("n_terms"),
        "topic",
        "confidence",
        F.get(
            lookup_by_class(F.col("sentiment"), top_words, "array<string>"),
            F.col("topic"),
        ).alias("top_words"),
    )
    return stored(tagged, output_dir, "sentiment")
