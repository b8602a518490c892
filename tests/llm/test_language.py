"""Test the kernel against a set-based n-gram reference, and the language identifier on held-out accuracy."""

import math
import zlib

import pyarrow as pa
import pytest

from moodmill.llm.language import LanguageIdentifier, NgramFeaturizer, kernel_matrix
from moodmill.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, table

SYLLABLES_BY_LANGUAGE = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("str", "ung", "ich"),
    "cc": ("αλ", "ω", "中"),
}


def extract_char_ngrams(text):
    padded = f" {text.lower()} "
    return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)}


def test_kernel_matches_ngram_cosine_similarity():
    texts = ["Kalo mika", "a", "mikalo Ärger 中", generate_text(1, 30)]
    presence = NgramFeaturizer(slot_bits=22).presence(pa.array(texts))
    ngram_sets = [extract_char_ngrams(text) for text in texts]
    expected = [
        len(left & right) / math.sqrt(len(left) * len(right))
        for left in ngram_sets
        for right in ngram_sets
    ]
    assert kernel_matrix(presence, presence).ravel().tolist() == pytest.approx(expected)


def test_identifies_language_of_held_out_documents(spark, sample_folder):
    true_languages = {
        row["doc_id"]: row["lang"] for row in table(sample_folder, "documents")
    }
    rows = collect_rows(document_languages(spark, sample_folder))
    assert sorted(row["doc_id"] for row in rows) == sorted(true_languages)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_languages[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_handles_edge_cases_and_rare_language(spark):
    languages = ["aa"] * 300 + ["bb"] * 50 + ["cc"] * 3
    texts = [
        generate_text(seed % 200, 30, SYLLABLES_BY_LANGUAGE[language])
        for seed, language in enumerate(languages)
    ]
    labels = languages + ["dd", "dd", "dd", "dd", None, None, None, None, None]
    documents = with_conflicting_columns(
        corpus(spark, texts + EDGE_CASE_TEXTS, [None] * len(labels), lang=labels)
    )
    identifier = LanguageIdentifier.fit(documents, n_landmarks=20, max_labelled_rows=60)
    assert identifier.languages == ("aa", "bb", "cc")

    digit_prefixed_text = (
        "1 " * 200_000 + generate_text(0, 5, SYLLABLES_BY_LANGUAGE["bb"]).upper()
    )
    test_df = corpus(
        spark,
        [
            *(
                generate_text(999, 8, syllables)
                for syllables in SYLLABLES_BY_LANGUAGE.values()
            ),
            digit_prefixed_text,
            *EDGE_CASE_TEXTS,
        ],
    )
    predictions = [
        row["found"]
        for row in collect_rows(
            test_df.select(identifier.identify("text").alias("found"))
        )
    ]
    assert [row["language"] for row in predictions[:4]] == ["aa", "bb", "cc", "bb"]
    assert predictions[4:8] == [{"language": "und", "score": 0}] * 4
    assert (
        all(
            row["language"] in SYLLABLES_BY_LANGUAGE and 0 <= row["score"] <= 1
            for row in predictions[8:]
        )
        and predictions[10] == predictions[11]
    )


def test_returns_undetermined_when_fitted_without_labels(spark):
    identifier = LanguageIdentifier.fit(corpus(spark, []))
    assert tuple(
        corpus(spark, ["words"]).select(identifier.identify("text")).first()[0]
    ) == ("und", 0)
    assert corpus(spark, []).filter(identifier.accepts("text", 0.0)).count() == 0
