"""Detect phrases: adjacent tokens that co-occur far more often than expected by chance (Mikolov et al., 2013).

Documents have a unique `row_id`, a `sentiment` and `tokens`; phrases are learned per sentiment. Tokens and bigrams
(written `a_b`) share one frequency table of V distinct n-grams, so a bigram's count includes the phrase tokens that an
earlier pass formed from it. A bigram's score is (count(a_b) - min_count) * V / (count(a) * count(b)).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.arrays import (
    concat_lists,
    flatten_lists,
    positions_within_runs,
    to_list_array,
)
from moodmill.execution import checkpoint, releasing_memory
from moodmill.functions.text import build_bigrams, prefix_tokens
from moodmill.operators.lookup import ArrowTransform, LookupTable

MIN_COUNT = 20
THRESHOLD = 10.0
N_PASSES = 3


def _pair_key(first_word: Column, second_word: Column) -> Column:
    return F.concat_ws("\t", "sentiment", first_word, second_word)


def _build_pair_keys_arrow(sentiments: pa.Array, token_lists: pa.Array) -> pa.Array:
    return prefix_tokens(sentiments, build_bigrams(token_lists, "\t"), "\t")


def _adjacent_pair_keys() -> Column:
    """Return the `_pair_key` of each adjacent token pair. Spark builds the keys in the worker that looks them up."""
    return F.arrow_udf(_build_pair_keys_arrow, "array<string>")("sentiment", "tokens")


def _count_ngrams(documents: DataFrame) -> DataFrame:
    """Return the count (`n`) of each n-gram (`spelling`) per sentiment, and whether it ever occurs as a single token."""

    @releasing_memory
    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentiments = batch["sentiment"].dictionary_encode(null_encoding="encode")
            for code, sentiment in enumerate(sentiments.dictionary):
                token_lists = batch["tokens"].filter(pc.equal(sentiments.indices, code))
                for is_token, ngram_lists in (
                    (True, token_lists),
                    (False, build_bigrams(token_lists, "_")),
                ):
                    ngrams, counts = pc.value_counts(ngram_lists.flatten()).flatten()
                    columns = [
                        pa.repeat(sentiment, len(counts)),
                        ngrams,
                        counts,
                        pa.repeat(is_token, len(counts)),
                    ]
                    yield pa.record_batch(
                        columns, ["sentiment", "spelling", "n", "is_token"]
                    )

    return (
        documents.select("sentiment", "tokens")
        .mapInArrow(
            count_batch_ngrams,
            "sentiment string, spelling string, n bigint, is_token boolean",
        )
        .groupBy("sentiment", "spelling")
        .agg(F.sum("n").alias("n"), F.max("is_token").alias("is_token"))
    )


def _find_high_scoring_pairs(
    documents: DataFrame, min_count: int, threshold: float
) -> LookupTable:
    """Return every two-token split of a frequent n-gram that scores above `threshold`, keyed by `pair`."""
    ngram_counts = checkpoint(_count_ngrams(documents))
    token_counts = ngram_counts.filter("is_token").select(
        "sentiment", "spelling", F.col("n").cast("double")
    )
    vocab_sizes = ngram_counts.groupBy("sentiment").agg(
        F.count("*").cast("double").alias("n_spellings")
    )
    n_parts = F.size(F.split("spelling", "_"))
    split_position = F.col("cut")
    score = (
        (F.col("pair_count") - min_count)
        * F.col("n_spellings")
        / (F.col("n_first") * F.col("n_second"))
    )
    phrases = (
        ngram_counts.filter((F.col("n") > min_count) & F.col("spelling").contains("_"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), n_parts - 1)))
        .select(
            "sentiment",
            F.call_function(
                "substring_index", "spelling", F.lit("_"), split_position
            ).alias("first_word"),
            F.call_function(
                "substring_index", "spelling", F.lit("_"), split_position - n_parts
            ).alias("second_word"),
            F.col("spelling").alias("phrase"),
            F.col("n").alias("pair_count"),
        )
        .join(
            token_counts.toDF("sentiment", "first_word", "n_first"),
            ["sentiment", "first_word"],
        )
        .join(
            token_counts.toDF("sentiment", "second_word", "n_second"),
            ["sentiment", "second_word"],
        )
        .join(F.broadcast(vocab_sizes), "sentiment")
        .select(
            "sentiment",
            "first_word",
            "second_word",
            "phrase",
            "pair_count",
            score.alias("score"),
        )
        .filter(F.col("score") > threshold)
    )
    return LookupTable.of(
        phrases.withColumn(
            "pair", _pair_key(F.col("first_word"), F.col("second_word"))
        ),
        "pair",
    )


def find_phrases(
    documents: DataFrame, min_count: int = MIN_COUNT, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row (`sentiment`, `first_word`, `second_word`, `pair_count`, `score`) per bigram that is a phrase."""
    documents = checkpoint(documents)
    phrases = _find_high_scoring_pairs(documents, min_count, threshold)
    pairs_df = documents.select(
        "row_id", F.explode(_adjacent_pair_keys()).alias("pair")
    )
    occurrences = phrases.join(pairs_df, phrases.table, "pair", ["row_id"]).filter(
        F.col("score").isNotNull()
    )
    return occurrences.drop("row_id", "pair", "phrase").distinct()


def _drop_overlapping_phrases(found_lists: pa.Array) -> pa.Array:
    """Select non-overlapping phrases greedily from left to right, given the nullable `phrase` of each adjacent pair.

    Selecting a phrase skips the next pair, so every other phrase in a run of consecutive matches is kept.
    """
    offsets, matches = flatten_lists(found_lists)
    (phrases,) = matches.flatten()
    match_positions = np.flatnonzero(phrases.is_valid().to_numpy(zero_copy_only=False))
    run_ids = (
        match_positions
        - np.arange(len(match_positions))
        + offsets.searchsorted(match_positions, side="right")
    )
    selected_positions = match_positions[positions_within_runs(run_ids) % 2 == 0]
    return to_list_array(
        selected_positions.searchsorted(offsets), phrases.take(selected_positions)
    )


def append_known_phrases(documents: DataFrame, phrases: LookupTable) -> DataFrame:
    """Run one pass, appending non-overlapping left-to-right matches of `phrases` to each document's tokens."""
    drop_overlaps = ArrowTransform(_drop_overlapping_phrases, "array<string>")
    matched_df = phrases.look_up_each(
        documents, "row_id", _adjacent_pair_keys(), ["phrase"], drop_overlaps
    )
    return matched_df.withColumn("tokens", F.concat("tokens", "found")).drop("found")


def append_learned_phrases(
    documents: DataFrame, phrase_tables: Sequence[LookupTable]
) -> DataFrame:
    """Apply `append_known_phrases` for each pass in order. If all tables are small, one Python worker runs all passes."""
    if not all(phrases.is_small for phrases in phrase_tables):
        return reduce(append_known_phrases, phrase_tables, documents)
    lookup_fns = [phrases.finder(["phrase"]) for phrases in phrase_tables]

    def append_phrases(sentiments: pa.Array, token_lists: pa.Array) -> pa.Array:
        for lookup in lookup_fns:
            token_lists = concat_lists(
                token_lists,
                _drop_overlapping_phrases(
                    lookup(_build_pair_keys_arrow(sentiments, token_lists))
                ),
            )
        return token_lists

    return documents.withColumn(
        "tokens", F.arrow_udf(append_phrases, "array<string>")("sentiment", "tokens")
    )


def learn_phrases(
    documents: DataFrame, passes: int = N_PASSES
) -> tuple[DataFrame, list[LookupTable]]:
    """Return the documents with phrases appended to their tokens, and the phrase table from each pass.

    Each pass runs on the token lists produced by the previous one, so longer phrases can form.
    """
    phrase_tables = []
    for _ in range(passes):
        documents = checkpoint(documents)
        phrase_tables.append(_find_high_scoring_pairs(documents, MIN_COUNT, THRESHOLD))
        documents = append_known_phrases(documents, phrase_tables[-1])
    return documents, phrase_tables


def with_phrases(documents: DataFrame, passes: int = N_PASSES) -> DataFrame:
    """Run `learn_phrases` and return only the documents."""
    return learn_phrases(documents, passes)[0]
