"""Queries that apply each corpus operator to all documents in a folder and return one result row per document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import new_run_folder, spread
from moodmill.llm.corpus import in_fold, read_benchmark, read_documents, read_labels
from moodmill.llm.decontamination import (
    count_matched_words,
    is_contaminated,
    with_benchmark_overlap,
)
from moodmill.llm.language import LanguageIdentifier
from moodmill.llm.mixing import assign_cyclic_weights, plan_mix
from moodmill.llm.personal_data import FORMAT_KINDS, find_personal_data
from moodmill.llm.quality import QualityClassifier
from moodmill.llm.secret_samples import build_labelled_samples
from moodmill.llm.secret_scan import PATTERN_KINDS, SecretScanner
from moodmill.llm.simhash import near_duplicate_groups
from moodmill.llm.token_shards import read_token_shards, write_token_shards
from moodmill.llm.tokenizing import Encoder, resolve_tokenizer_path

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_ID = 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality. A quarter are marked `held_out` and their labels are excluded from training."""
    documents = read_documents(spark, folder)
    held_out = in_fold("doc_id", 2, 4)
    classifier = QualityClassifier.fit(
        documents, read_labels(spark, folder).filter(~held_out)
    )
    scored_df = spread(documents, "doc_id").select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and hash the IDs of the matching benchmark items."""
    overlap_df = with_benchmark_overlap(
        spread(read_documents(spark, folder), "doc_id"), read_benchmark(spark, folder)
    )
    overlap = F.col("overlap")
    return overlap_df.select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        count_matched_words(overlap).alias("n_hit"),
        F.size(overlap["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mix with a word budget equal to the corpus size, capped at three epochs per source."""
    documents = read_documents(spark, folder)
    plan_df = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = F.col("size") * F.col("copies")
    return plan_df.select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's personal data spans, with counts and a digest for the kinds in `FORMAT_KINDS`."""
    documents = spread(read_documents(spark, folder), "doc_id")
    return _build_span_report(documents, find_personal_data("text"), FORMAT_KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest for the kinds in `PATTERN_KINDS`."""
    documents = read_documents(spark, folder)
    scanner = SecretScanner.fit(build_labelled_samples(documents))
    return _build_span_report(
        spread(documents, "doc_id"), scanner.find("text"), PATTERN_KINDS
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language. A fifth are marked `held_out` and excluded from training entirely."""
    documents = read_documents(spark, folder)
    held_out = in_fold("doc_id", 0, 5)
    prediction = LanguageIdentifier.fit(documents.filter(~held_out)).identify("text")
    return spread(documents, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest `doc_id` in its connected component (Hamming distance <= 4)."""
    return near_duplicate_groups(read_documents(spark, folder)).select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def token_shard_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to compressed token shards, then read back each document's offset and checksum."""
    return store_and_verify_tokens(
        read_documents(spark, folder), new_run_folder(spark, "tokens")
    )


def store_and_verify_tokens(documents: DataFrame, output_path: str) -> DataFrame:
    """Write token shards to `output_path` and return `doc_id`, `start`, `n_tokens` and `ids_crc32` from those files."""
    spark = documents.sparkSession
    write_token_shards(
        documents,
        output_path,
        Encoder.load(spark, resolve_tokenizer_path(TOKENIZER_FILE)),
        EOS_ID,
    )
    return read_token_shards(spark, output_path).select(
        F.col("key").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
    )


def _build_span_report(
    documents: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans_col: Column) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )
