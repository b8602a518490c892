"""Queries for text normalisation, tokenisation and vectorisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, new_run_folder
from moodmill.operators.tokens import LEMMAS, STEMS, Tokenizer
from moodmill.operators.vocabulary import COUNTS, ALL_UNIGRAMS_CONFIG, Vocabulary
from moodmill.queries.datasets import load_labelled_reviews
from moodmill.sources.tables import read_table


def _concat_tokens(tokenized_df: DataFrame, key: str, output_col: str) -> DataFrame:
    return tokenized_df.select(
        key,
        F.array_join("tokens", " ").alias(output_col),
        F.size("tokens").alias("n_tokens"),
    )


def _tokenize_reviews(spark: SparkSession, folder: str, word_form: str) -> DataFrame:
    tokenizer = Tokenizer.load(spark, folder, word_form=word_form)
    return tokenizer.tokenize(read_table(spark, folder, "reviews"), "row_id", "content")


def _tokenize_and_stem_messages(
    spark: SparkSession, folder: str, splitter: str
) -> DataFrame:
    messages = read_table(spark, folder, "messages")
    text = F.concat_ws(" ", "subject", "body")
    tokenizer = Tokenizer.load(spark, folder, splitter, STEMS)
    return tokenizer.tokenize(messages, "message_id", text).select(
        "message_id", "tokens"
    )


def _tokenize_training_reviews(
    spark: SparkSession, folder: str, tokenizer: Tokenizer
) -> DataFrame:
    return tokenizer.tokenize(
        load_labelled_reviews(spark, folder), "row_id", "content"
    ).select("row_id", "tokens")


def simplify_text_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatise each review, removing URLs, mentions, digits, punctuation and stop words."""
    return _concat_tokens(
        _tokenize_reviews(spark, folder, LEMMAS), "row_id", "simplified"
    )


def simplify_text_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Apply Porter stemming to each review, removing URLs, mentions, digits, punctuation and stop words."""
    return _concat_tokens(_tokenize_reviews(spark, folder, STEMS), "row_id", "stemmed")


def tokenize_raw_text(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise and stem each message's subject and body, keeping numbers and contraction parts."""
    return _concat_tokens(
        _tokenize_and_stem_messages(spark, folder, "linguistic"), "message_id", "tokens"
    )


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a pruned unigram and bigram vocabulary on the rated reviews and save it with its IDF weights."""
    vocabulary = Vocabulary.fit(
        _tokenize_training_reviews(spark, folder, Tokenizer.load(spark, folder))
    )
    vocabulary.save(new_run_folder(spark, "vocabulary"))
    return vocabulary.terms.table.select(
        "term", "term_index", "df", "total_count", "idf"
    )


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the L2-normalised sublinear TF-IDF vector of each rated review, one row per term."""
    documents = checkpoint(
        _tokenize_training_reviews(spark, folder, Tokenizer.load(spark, folder))
    )
    vocabulary = Vocabulary.fit(documents)
    return vocabulary.spell_out(vocabulary.vectorize(documents, "row_id"), "row_id")


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term counts of each new review, using the saved training vocabulary."""
    tokenizer = Tokenizer.load(spark, folder)
    path = new_run_folder(spark, "vocabulary")
    Vocabulary.fit(_tokenize_training_reviews(spark, folder, tokenizer)).save(path)
    vocabulary = Vocabulary.load(spark, path)
    documents = tokenizer.tokenize(
        read_table(spark, folder, "new_reviews"), "row_id", "content"
    )
    counts = vocabulary.spell_out(
        vocabulary.vectorize(documents, "row_id", COUNTS), "row_id"
    )
    return counts.withColumn("term_count", F.col("weight").cast("bigint")).drop(
        "weight"
    )


def tfidf_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TF-IDF weights of all stems in each message's subject and body, with no vocabulary size limit."""
    documents = checkpoint(_tokenize_and_stem_messages(spark, folder, "plain"))
    vocabulary = Vocabulary.fit(documents, ALL_UNIGRAMS_CONFIG)
    return vocabulary.spell_out(
        vocabulary.vectorize(documents, "message_id"), "message_id"
    ).drop("term_index")
