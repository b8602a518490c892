"""Unigram and bigram vocabularies, with count and TF-IDF vectorization."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import (
    SparseRows,
    concat_lists,
    filter_lists,
    flatten_lists,
    lengths_to_offsets,
    pack_pairs,
    segment_sums,
    sorted_distinct,
    unpack_pairs,
)
from moodmill.execution import releasing_memory
from moodmill.functions.text import build_bigrams
from moodmill.functions.vectors import VECTOR_TYPE, entries
from moodmill.operators.lookup import ArrowTransform, LookupTable
from moodmill.sources import files

TF_IDF, COUNTS = WEIGHTINGS = ("tf-idf", "bow")
VOCABULARY_SCHEMA = (
    "term string, df bigint, total_count bigint, idf double, term_index int"
)


@dataclass(frozen=True)
class VocabularyConfig:
    """Term selection settings, and whether TF-IDF uses the sublinear term frequency `1 + ln(count)`."""

    pairs: bool = True
    min_df: int = 3
    max_df: float = 0.9
    max_terms: int | None = 10_000
    sublinear: bool = True

    def terms_of(self, token_lists: pa.Array) -> pa.ListArray:
        """Return each document's multi-character tokens, followed by their bigrams if enabled. Runs on executors."""
        offsets, tokens = flatten_lists(token_lists)
        unigrams = filter_lists(offsets, tokens, pc.greater(pc.utf8_length(tokens), 1))
        return (
            concat_lists(unigrams, build_bigrams(unigrams, " "))
            if self.pairs
            else unigrams
        )


ALL_UNIGRAMS_CONFIG = VocabularyConfig(
    pairs=False, min_df=1, max_df=1.0, max_terms=None, sublinear=False
)


def term_statistics(
    documents: DataFrame, analyzer: Callable[[pa.Array], pa.Array] | None = None
) -> DataFrame:
    """Compute the document frequency (`df`) and number of occurrences (`total_count`) of each `term`.

    Terms are the `tokens`, transformed by `analyzer` if given. Each batch is pre-aggregated on the map side, so Spark
    sums one row per batch and term instead of one per occurrence.
    """

    @releasing_memory
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, terms = flatten_lists(
                analyzer(batch["tokens"]) if analyzer else batch["tokens"]
            )
            encoded = terms.dictionary_encode(null_encoding="encode")
            term_ids = encoded.indices.to_numpy()
            doc_ids = np.repeat(np.arange(len(batch)), np.diff(offsets))
            _, doc_term_ids = unpack_pairs(
                sorted_distinct(pack_pairs(doc_ids, term_ids))
            )
            counts = {
                "df": np.bincount(doc_term_ids),
                "total_count": np.bincount(term_ids),
            }
            yield pa.record_batch({"term": encoded.dictionary, **counts})

    batch_counts_df = documents.select("tokens").mapInArrow(
        count_terms, "term string, df bigint, total_count bigint"
    )
    return batch_counts_df.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("total_count").alias("total_count")
    )


def make_term_vectoriser(weighting: str, sublinear: bool = False) -> ArrowTransform:
    """Return a transform that builds a sparse vector from an array of (`term_index`, `idf`) term occurrences.

    Out-of-vocabulary terms, whose index is null, are ignored. TF-IDF vectors are L2-normalised.
    """

    def build_vectors(occurrence_lists: pa.Array) -> pa.Array:
        offsets, occurrences = flatten_lists(occurrence_lists)
        term_index, idf = occurrences.flatten()
        term_ids = term_index.fill_null(-1).to_numpy()
        n_rows = len(occurrence_lists)
        in_vocab = np.flatnonzero(term_ids >= 0)
        row_term_keys = pack_pairs(
            np.repeat(np.arange(n_rows), np.diff(offsets))[in_vocab], term_ids[in_vocab]
        )
        row_term_keys, first_indices, counts = np.unique(
            row_term_keys, return_index=True, return_counts=True
        )
        row_ids, indices = unpack_pairs(row_term_keys)
        row_offsets = lengths_to_offsets(np.bincount(row_ids, minlength=n_rows))
        weights = counts.astype(float)
        if weighting == TF_IDF:
            weights = (1 + np.log(weights) if sublinear else weights) * idf.take(
                in_vocab[first_indices]
            ).to_numpy()
            weights /= np.sqrt(segment_sums(weights * weights, row_offsets))[row_ids]
        return SparseRows(row_offsets, indices, weights).to_arrow()

    return ArrowTransform(build_vectors, VECTOR_TYPE)


@dataclass(frozen=True)
class Vocabulary:
    """Terms indexed in code point order, with their document frequencies and smoothed IDF."""

    terms: LookupTable
    rules: VocabularyConfig

    @classmethod
    def fit(
        cls, documents: DataFrame, config: VocabularyConfig = VocabularyConfig()
    ) -> Vocabulary:
        """Fit the vocabulary on the `tokens` of all documents. Single-character tokens are always ignored."""
        n_documents = documents.count()
        max_doc_count = math.floor(n_documents * Fraction(str(config.max_df)))
        stats_df = term_statistics(documents, config.terms_of)
        selected_df = stats_df.filter(F.col("df").between(config.min_df, max_doc_count))
        if config.max_terms is not None:
            selected_df = selected_df.orderBy(F.desc("total_count"), "term").limit(
                config.max_terms
            )
        weighted_df = selected_df.withColumn(
            "idf", F.log((1 + n_documents) / (1 + F.col("df"))) + 1
        )
        return cls(LookupTable.numbered(weighted_df, "term", "term_index"), config)

    @property
    def size(self) -> int:
        return self.terms.size

    def vectorize(
        self, documents: DataFrame, key: str, weighting: str = TF_IDF
    ) -> DataFrame:
        """Replace `tokens` with the sparse vector column `features`."""
        config = self.rules

        def extract_terms(token_lists: pa.Array) -> pa.Array:
            return config.terms_of(token_lists)

        # Spark chains directly nested UDFs in one Python worker, so the terms are never sent to the JVM.
        terms = F.arrow_udf(extract_terms, "array<string>")("tokens")
        vectorizer = make_term_vectoriser(weighting, config.sublinear)
        vectorized_df = self.terms.look_up_each(
            documents, key, terms, ["term_index", "idf"], vectorizer
        )
        return vectorized_df.withColumn("features", F.col("found")).drop(
            "tokens", "found"
        )

    def name_terms(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Add a `term` column by joining the vocabulary on `term_index`."""
        return self.terms.join(
            df, self.terms.table.select("term_index", "term"), "term_index", salt_cols
        )

    def spell_out(self, vectors_df: DataFrame, key: str) -> DataFrame:
        """Explode `features` into one (`key`, `term`, `term_index`, `weight`) row per stored term."""
        weights_df = vectors_df.select(key, entries("features", "term_index", "weight"))
        return self.name_terms(weights_df, [key]).select(
            key, "term", "term_index", "weight"
        )

    def save(self, path: str) -> None:
        self.terms.save(path)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        config: VocabularyConfig = VocabularyConfig(),
    ) -> Vocabulary:
        files.require_path(spark, path, "the saved vocabulary")
        return cls(
            LookupTable.of(spark.read.schema(VOCABULARY_SCHEMA).parquet(path), "term"),
            config,
        )
