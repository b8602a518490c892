"""Test word vectors against a reference implementation and the quality classifier's held-out accuracy."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from moodmill.execution import create_local_df
from moodmill.llm.network import MLPClassifier, fit_temperature, sigmoid
from moodmill.llm.quality import QualityClassifier
from moodmill.llm.queries import quality_scores
from moodmill.llm.word_vectors import INDEX_SIGNS, RandomIndexing
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, table

SMALL_RANDOM_INDEXING = RandomIndexing(slot_bits=10, dimensions=16)


def make_labels_df(spark, pairs):
    return create_local_df(
        spark,
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs],
        "doc_id bigint, quality int",
    )


def slots_of(text):
    words = re.findall(r"[^\W_]+|[^\w\s]+", text or "")
    return SMALL_RANDOM_INDEXING._slots(pa.array(words, pa.string()))[0]


def test_classifies_held_out_documents_accurately(spark, sample_folder):
    rows = collect_rows(quality_scores(spark, sample_folder))
    true_labels = {
        row["doc_id"]: row["quality"] for row in table(sample_folder, "labels")
    }
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in table(sample_folder, "documents")
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        predicted = [
            row["predicted"]
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_word_vectors_sum_index_vectors_over_context_window(spark):
    texts = [
        generate_text(1, 40) + "!! Ka, ka.",
        None,
        "alone",
        generate_text(2, 30),
        generate_text(2, 30),
    ]
    index_vectors = np.zeros(
        (SMALL_RANDOM_INDEXING.n_slots, SMALL_RANDOM_INDEXING.dimensions)
    )
    np.put_along_axis(
        index_vectors,
        SMALL_RANDOM_INDEXING._index_places(),
        np.array([INDEX_SIGNS]),
        axis=1,
    )
    contexts = np.zeros_like(index_vectors)
    counts = np.zeros((SMALL_RANDOM_INDEXING.n_slots, 1))
    for slots in map(slots_of, texts):
        for position, slot in enumerate(slots):
            counts[slot] += 1
            contexts[slot] += (
                index_vectors[slots[max(position - 2, 0) : position + 3]].sum(axis=0)
                - index_vectors[slot]
            )
    centred = contexts - counts * contexts.sum(axis=0) / counts.sum()
    expected = (
        centred / np.linalg.norm(centred, axis=1, keepdims=True).clip(1e-12)
        + index_vectors / 2
    )
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    np.testing.assert_allclose(
        SMALL_RANDOM_INDEXING.fit(corpus(spark, texts)), expected, atol=1e-6
    )


def test_pooling_uses_all_tokens_of_long_text():
    vectors = (
        np.random.default_rng(0)
        .normal(size=(SMALL_RANDOM_INDEXING.n_slots, SMALL_RANDOM_INDEXING.dimensions))
        .astype(np.float32)
    )
    token_vectors = vectors[slots_of(LONG_TEXT)].astype(float)
    mean = token_vectors.mean(axis=0)
    dot_products = [
        np.mean(np.sum(token_vectors[lag:] * token_vectors[:-lag], axis=1))
        for lag in (1, 2)
    ]
    expected = [
        *mean,
        *dot_products,
        np.linalg.norm(mean),
        np.log1p(len(token_vectors)),
    ]
    np.testing.assert_allclose(
        SMALL_RANDOM_INDEXING.pool(vectors, pa.array(["a b", LONG_TEXT]))[1],
        expected,
        atol=1e-3,
    )


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    model = MLPClassifier.fit(features[:2_000], labels[:2_000], n_hidden=16, seed=1)
    assert (
        np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_edge_case_rows(spark):
    # The uppercase texts are synthetic low-quality examples.
    texts = [
        (
            generate_text(seed, 60)
            if seed % 2
            else generate_text(seed, 60).upper().replace(" ", "!! ")
        )
        for seed in range(60)
    ]
    documents_df = with_conflicting_columns(
        corpus(spark, texts + EDGE_CASE_TEXTS, [*range(60), None, *[60] * 8])
    )
    labels_df = make_labels_df(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(40)),
            (1, 1),
            (2, None),
            (None, 1),
            (999, 0),
            (3, 7),
        ],
    )
    classifier = QualityClassifier.fit(
        documents_df, labels_df, indexing=SMALL_RANDOM_INDEXING, max_labelled_rows=30
    )
    scores = [
        row["score"]
        for row in collect_rows(
            documents_df.select(classifier.score("text").alias("score"))
        )
    ]
    assert [score > 0.5 for score in scores[40:60]] == [
        bool(doc_id % 2) for doc_id in range(40, 60)
    ]
    assert (
        scores[60:63] == [0, 0, 0]
        and scores[66] == scores[67]
        and all(0 <= score <= 1 for score in scores)
    )


def test_score_defaults_to_half_without_training_data(spark):
    classifier = QualityClassifier.fit(
        corpus(spark, []), make_labels_df(spark, []), indexing=SMALL_RANDOM_INDEXING
    )
    assert corpus(spark, []).select(classifier.score("text")).count() == 0
    assert (
        corpus(spark, ["some words"]).select(classifier.score("text")).first()[0] == 0.5
    )
