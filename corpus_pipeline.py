"""Convert a raw corpus to token shards: filter by language, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER

Every stage takes the session, the previous stage's output, and the corpus directory. All but the last
return documents with an unchanged schema. An empty corpus produces empty output at every stage.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from moodmill.execution import new_run_folder
from moodmill.llm.corpus import read_benchmark, read_documents
from moodmill.llm.decontamination import drop_contaminated
from moodmill.llm.language import LanguageIdentifier
from moodmill.llm.mixing import assign_cyclic_weights, mix_documents
from moodmill.llm.queries import SOURCE_WEIGHTS, store_and_verify_tokens
from moodmill.llm.simhash import drop_near_duplicates
from moodmill.sources.tables import stored

MIN_LANGUAGE_SCORE = 0.4
LOG = logging.getLogger("corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on `lang` and drop texts that are null, have no letters, or match no known language.

    Documents with a null `lang` are still classified by their text. If `lang` is always null, the result is empty.
    """
    return docs.filter(LanguageIdentifier.fit(docs).accepts("text", MIN_LANGUAGE_SCORE))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of 4-word shingles, keeping the smallest `doc_id` in each cluster.

    Documents within a Hamming distance of 4 are linked into a cluster. Null and blank texts form a single cluster,
    and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source, including null, matches its target weight. Copies keep their `doc_id`."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to the shared directory, then read them back and return each row's position and checksum.

    Every copy of a document is written, and a null text is encoded as just the end-of-sequence token.
    """
    output_dir = new_run_folder(spark, "tokens")
    LOG.info("Writing token shards to %s", output_dir)
    return store_and_verify_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = read_documents(spark, sf_dir)
    output_dir = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        LOG.info("Wrote %s/%s", output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a raw corpus into token shards.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    corpus = parser.parse_args().corpus
    logging.basicConfig(format="%(message)s")
    LOG.setLevel(logging.INFO)
    run(SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate(), corpus)
