"""CLI jobs that run the corpus operators on a table with `doc_id` and `text` columns.

Each job writes a new Parquet table or directory.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import functions as F

from moodmill.cli import OPTIONS, run_job
from moodmill.execution import create_local_df
from moodmill.llm import mixing, syncmers, token_counts
from moodmill.llm.decontamination import drop_contaminated
from moodmill.llm.language import LanguageIdentifier
from moodmill.llm.personal_data import find_personal_data
from moodmill.llm.quality import QualityClassifier
from moodmill.llm.secret_samples import build_labelled_samples
from moodmill.llm.secret_scan import SecretScanner
from moodmill.llm.simhash import MAX_DISTANCE, drop_near_duplicates
from moodmill.llm.spans import redact
from moodmill.llm.token_shards import write_token_shards
from moodmill.llm.tokenizing import Encoder
from moodmill.sources.inputs import read_input

CORPUS_OPTIONS = OPTIONS | {
    "labels": (str, "table of doc_id and quality, 0 or 1"),
    "samples": (str, "table of sample and is_random; made from the data if absent"),
    "benchmark": (str, "table of item_id and text"),
    "source_weights": (json.loads, "the weight of each source as a JSON object"),
    "budget_share": (float, "size of the mix as a share of the data's words"),
    "max_distance": (int, "most differing bits at which fingerprints are linked"),
    "tokenizer": (str, "JSON file of the tokenizers library"),
    "end_id": (int, "id that ends a document"),
    "id_type": (str, "numpy type of an id in the files, such as <u2 or <u4"),
}


def fit_quality(spark, data, labels, model):
    """Train word embeddings on all documents and a quality classifier on the labelled ones."""
    QualityClassifier.fit(read_input(spark, data), read_input(spark, labels)).save(
        spark, model
    )


def score_quality(spark, data, model, output):
    """Add each document's predicted probability of being high quality."""
    score = QualityClassifier.load(spark, model).score("text")
    read_input(spark, data).withColumn("quality_score", score).write.parquet(output)


def fit_languages(spark, data, model):
    """Train a language identifier using the lang column as labels."""
    LanguageIdentifier.fit(read_input(spark, data)).save(spark, model)


def identify_languages(spark, data, model, output):
    """Add each document's predicted language and its score."""
    prediction = LanguageIdentifier.load(spark, model).identify("text")
    read_input(spark, data).withColumn("identified", prediction).write.parquet(output)


def fit_secrets(spark, data, model, samples=None):
    """Train a classifier that distinguishes random keys from ordinary identifiers."""
    labelled_df = (
        read_input(spark, samples)
        if samples
        else build_labelled_samples(read_input(spark, data))
    )
    SecretScanner.fit(labelled_df).save(spark, model)


def redact_private(spark, data, model, output):
    """Replace PII and secrets with placeholders and record their original spans."""
    spans = F.concat(
        find_personal_data("text"), SecretScanner.load(spark, model).find("text")
    )
    annotated_df = read_input(spark, data).withColumn("redacted_spans", spans)
    annotated_df.withColumn("text", redact("text", "redacted_spans")).write.parquet(
        output
    )


def fingerprint(spark, data, output):
    """Extract each document's syncmer anchors and their positions."""
    read_input(spark, data).select(
        "doc_id", syncmers.anchors("text").alias("anchors")
    ).write.parquet(output)


def deduplicate(spark, data, output, max_distance=MAX_DISTANCE):
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(
        read_input(spark, data), max_distance=max_distance
    ).write.parquet(output)


def decontaminate(spark, data, benchmark, output):
    """Drop documents whose benchmark overlap reaches the contamination threshold."""
    drop_contaminated(
        read_input(spark, data), read_input(spark, benchmark)
    ).write.parquet(output)


def mix(spark, data, source_weights, output, budget_share=1.0):
    """Downsample and upsample documents by the source column to match the given weights."""
    rows = (
        {"source": source, "weight": weight}
        for source, weight in source_weights.items()
    )
    weights_df = create_local_df(spark, rows, "source string, weight double")
    mixing.mix_documents(
        read_input(spark, data), weights_df, budget_share=budget_share
    ).write.parquet(output)


def write_tokens(spark, data, tokenizer, end_id, output):
    """Tokenize documents and write the token IDs as compressed binary shards."""
    write_token_shards(
        read_input(spark, data), output, Encoder.load(spark, tokenizer), end_id
    )


def count_tokens(spark, data, end_id, output, id_type="<u2"):
    """Count the tokens per document in a directory of flat token files."""
    token_counts.count_tokens(spark, data, end_id, id_type).write.parquet(output)


JOBS = (
    fit_quality,
    score_quality,
    fit_languages,
    identify_languages,
    fit_secrets,
    redact_private,
    fingerprint,
    deduplicate,
    decontaminate,
    mix,
    write_tokens,
    count_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    run_job(
        "moodmill.llm",
        "Spark jobs that turn a text corpus into training data.",
        JOBS,
        CORPUS_OPTIONS,
        argv,
    )
