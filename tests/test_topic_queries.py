"""Test topic inputs, phrases and coherence against pure-Python references, and check fitted model quality."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from moodmill.config import REVIEW_DEFAULTS
from moodmill.plans.tagging import tag_reviews
from moodmill.plans.topics import discover_topics
from moodmill.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, table


def extract_topic_factors(rows, sentiment, documents):
    """Return a sentiment's IDF, documents with vocabulary terms, and document-topic and topic-term matrices.

    The matrices follow the order of the returned documents and IDF terms.
    """
    idf = brute_force.fit_topic_idf(documents.values())
    nonempty_docs = {
        str(row_id): tokens
        for row_id, tokens in documents.items()
        if idf.keys() & tokens
    }
    weights = {
        (row["factor"], row["item"], row["topic"]): row["weight"]
        for row in rows
        if row["sentiment"] == sentiment
    }
    assert (
        len(weights) == 5 * (len(nonempty_docs) + len(idf))
        and min(weights.values()) >= 0
    )
    doc_topic_matrix = np.array(
        [
            [weights["review", doc_id, topic] for topic in range(5)]
            for doc_id in nonempty_docs
        ]
    )
    return (
        idf,
        nonempty_docs.values(),
        doc_topic_matrix,
        np.array(
            [[weights["term", term, topic] for term in idf] for topic in range(5)]
        ),
    )


def test_saved_topic_models_reproduce_training_topic_assignments(
    spark, small_folder, tmp_path
):
    reviews_df = read_table(spark, small_folder, "reviews")
    model_dir = str(tmp_path / "topics")
    config = REVIEW_DEFAULTS.updated({"clustering": {"lda": {"passes": [3]}}})
    result = discover_topics(reviews_df, "score", config, small_folder, model_dir)
    expected = collect_rows(
        result.report.dropna(subset="row_id").select(
            "row_id", "sentiment", "topic", "confidence"
        )
    )
    representative_df = reviews_df.filter(
        reviews_df.row_id.isin([row["row_id"] for row in expected])
    )
    tagged = collect_rows(
        tag_reviews(
            representative_df, "score", "content", model_dir, str(tmp_path / "tagged")
        )
    )
    top_words = {
        (row["sentiment"], row["topic"]): row["top_words"]
        for row in collect_rows(result.topics)
    }
    for row in tagged:
        assert (
            row.pop("top_words") == top_words[row["sentiment"], row["topic"]]
            and row.pop("n_terms") > 0
        )
    assert_same_rows(tagged, expected)
