"""Test ingestion, text and approximate column queries against pure-Python reference implementations."""

import pytest

from moodmill.queries import columns, streams, text
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, table


def test_ingested_records_match_csv_module(spark, folder):
    expected = [
        {"file_id": export["file_id"], **review}
        for export in table(folder, "review_files")
        for review in brute_force.parse_export(export["body"])[0]
    ]
    assert_same_rows(collect_rows(columns.ingest_review_files(spark, folder)), expected)


def test_streaming_ingestion_reports_counts_per_file(spark, folder):
    expected = []
    for export in table(folder, "review_files"):
        reviews, n_rejected = brute_force.parse_export(export["body"])
        expected.append(
            {
                "file_id": export["file_id"],
                "n_loaded": len(reviews),
                "n_rejected": n_rejected,
                "n_rated": sum(
                    review["score"] in brute_force.LABELS for review in reviews
                ),
                "n_without_text": sum(review["content"] is None for review in reviews),
            }
        )
    assert_same_rows(
        collect_rows(streams.stream_ingest_review_files(spark, folder)), expected
    )


@pytest.mark.parametrize(
    ("query", "word_form", "column"),
    [
        (text.simplify_text_lemmas, "lem", "simplified"),
        (text.simplify_text_stems, "stem", "stemmed"),
    ],
)
def test_lemmatized_and_stemmed_reviews_match_reference(
    spark, folder, query, word_form, column
):
    tokens_by_id = {
        row["row_id"]: brute_force.tokenize_review(folder, row["content"], word_form)
        for row in table(folder, "reviews")
    }
    expected = [
        {"row_id": row_id, column: " ".join(tokens), "n_tokens": len(tokens)}
        for row_id, tokens in tokens_by_id.items()
    ]
    assert_same_rows(collect_rows(query(spark, folder)), expected)


def test_tfidf_with_unpruned_vocabulary_matches_reference(spark, folder):
    documents = {
        row["message_id"]: brute_force.terms(
            brute_force.tokenize_message(folder, row["subject"], row["body"]),
            pairs=False,
        )
        for row in table(folder, "messages")
    }
    idf = brute_force.fit_idf(documents.values(), pruned=False)
    expected = [
        {"message_id": message_id, "term": term, "weight": weight}
        for message_id, terms in documents.items()
        for term, weight in brute_force.compute_tfidf(
            terms, idf, sublinear=False
        ).items()
    ]
    assert_same_rows(collect_rows(text.tfidf_text_columns(spark, folder)), expected)


def test_every_raw_message_is_tokenized(spark, folder):
    rows = collect_rows(text.tokenize_raw_text(spark, folder))
    assert len(rows) == len(table(folder, "messages"))
    assert all(row["n_tokens"] == len(row["tokens"].split()) for row in rows)
    tokens = {token for row in rows for token in row["tokens"].split()}
    assert "n't" in tokens and any(token.isdigit() for token in tokens)
    assert not tokens & {"the", "!", ",", "."}


def test_approx_distinct_counts_are_within_tolerance_and_roles_are_exact(spark, folder):
    rows = collect_rows(columns.approx_distinct_routing(spark, folder))
    assert len(rows) == 10
    for row in rows:
        exact_count = len(
            {
                brute_force.trim(record[row["column_name"]])
                for record in table(folder, row["table_name"])
            }
            - {""}
        )
        assert abs(row["approx_distinct"] - exact_count) <= max(0.05 * exact_count, 2)
        assert row["role"] == ("categorical" if exact_count <= 50 else "text")


def test_missing_values_are_imputed_with_approx_training_median(spark, folder):
    messages = {row["message_id"]: row for row in table(folder, "messages")}
    rows = collect_rows(columns.approx_median_imputation(spark, folder))
    assert len(rows) == len(messages) * len(columns.NUMERIC_COLUMNS)
    for row in rows:
        original = messages[row["message_id"]][row["feature"]]
        assert row["was_missing"] != brute_force.is_finite(original)
        assert row["was_missing"] or row["value"] == original
    for feature in columns.NUMERIC_COLUMNS:
        (fill_value,) = {
            row["value"]
            for row in rows
            if row["was_missing"] and row["feature"] == feature
        }
        values = [
            msg[feature]
            for msg in messages.values()
            if msg["label"] and brute_force.is_finite(msg[feature])
        ]
        assert (
            max(
                sum(v < fill_value for v in values), sum(v > fill_value for v in values)
            )
            <= 0.501 * len(values) + 1
        )
