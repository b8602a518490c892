"""Test the automaton's matches against a brute-force search for every n-gram at every word position."""

import re

import pytest

from moodmill.execution import checkpoint, create_local_df
from moodmill.llm import decontamination
from moodmill.llm.decontamination import drop_contaminated, with_benchmark_overlap
from moodmill.llm.queries import benchmark_overlap
from moodmill.llm.queries_sql import BENCHMARK_OVERLAP
from moodmill.operators import lookup
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    ascii_lower,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, run_sql

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = generate_text(100, 30)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION.upper()),
    (9, QUESTION),
    (2, "Grüß Gott"),
    (3, "?!"),
    (4, None),
    (None, "lone"),
]
BENCHMARK_ITEMS += [
    (5, "ab ab ab"),
    (6, "gott mit"),
    (7, " ".join(LONG_TEXT.split()[-14:])),
    (8, generate_text(101, 530)),
]
TEXTS = [
    f"Ä\U0001f600 {generate_text(1, 20)}: {QUESTION.title().replace(' ', ' -- ')}. {generate_text(2, 10)}",
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:25]),
    "GRüß, gott mit dir; GRÜß GOTT grüß gotte grüß",
    "gott alone lone ab ab ab ab x ab ab ab",
    "lone",
    " ".join(generate_text(101, 530).split()[255:268]),
    generate_text(101, 530),
    *EDGE_CASE_TEXTS,
]


def make_benchmark_df(spark, items):
    return create_local_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id bigint, text string",
    )


def reference_overlap(text, items):
    word_matches = list(re.finditer(WORD_PATTERN, ascii_lower(text)))
    words = [match[0] for match in word_matches]
    covered = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, ascii_lower(item_text))
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in (i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams):
            covered.update(range(i, i + n))
            matched_ids.add(item_id)
    span_starts = sorted(i for i in covered if i - 1 not in covered)
    span_ends = sorted(i for i in covered if i + 1 not in covered)
    passages = [
        {
            "start": word_matches[first].start(),
            "end": word_matches[last].end(),
            "first_word": first,
            "n_words": last - first + 1,
        }
        for first, last in zip(span_starts, span_ends)
    ]
    return {
        "n_words": len(words),
        "passages": passages,
        "items": sorted(map(str, matched_ids - {None})),
    }


@pytest.mark.parametrize(
    "max_window_bytes", [10**6, 20_000], ids=["one automaton", "several parts"]
)
def test_overlap_matches_brute_force_search(spark, max_window_bytes):
    documents = with_conflicting_columns(
        corpus(spark, TEXTS, [None, *[1] * (len(TEXTS) - 1)])
    )
    rows = collect_rows(
        with_benchmark_overlap(
            documents,
            make_benchmark_df(spark, BENCHMARK_ITEMS),
            max_window_bytes=max_window_bytes,
        )
    )
    assert [row["overlap"] for row in rows] == [
        reference_overlap(text, BENCHMARK_ITEMS) for text in TEXTS
    ]
    assert sorted(rows[0]) == sorted(documents.columns)


def test_multi_pass_scan_checkpoints_only_matches_and_joins_without_broadcast(
    spark, monkeypatch
):
    checkpointed_columns = []
    monkeypatch.setattr(
        decontamination,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or checkpoint(df),
    )
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 3)
    texts = TEXTS + [f"lone {QUESTION} {generate_text(101, 530)}"] * 10
    rows = collect_rows(
        with_benchmark_overlap(
            corpus(spark, texts),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
            max_window_bytes=20_000,
        )
    )
    assert len(rows) == len(texts)
    assert all(
        row["overlap"] == reference_overlap(texts[row["doc_id"]], BENCHMARK_ITEMS)
        for row in rows
    )
    _, *intermediate_columns = checkpointed_columns
    assert intermediate_columns and all(
        "text" not in columns for columns in intermediate_columns
    )


def test_query_matches_reference_sql(spark, sample_folder):
    actual = benchmark_overlap(spark, sample_folder).toArrow()
    expected = run_sql(sample_folder, BENCHMARK_OVERLAP)
    assert actual.schema.types == expected.schema.types and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_questions_and_answers_are_matched_separately(spark):
    benchmark = spark.sql(
        "SELECT 'q1' AS name, 'what is it' AS question, 'a cat' AS answer"
    )
    documents = corpus(spark, ["What is it?", "A cat!", "it a"])
    overlap_df = with_benchmark_overlap(
        documents, benchmark, item_key="name", item_texts=["question", "answer"]
    )
    assert [row["overlap"]["items"] for row in collect_rows(overlap_df)] == [
        ["q1"],
        ["q1"],
        [],
    ]


def test_drops_documents_at_five_percent_word_overlap(spark):
    documents = with_conflicting_columns(
        corpus(spark, ["lone" + " x" * 19, "lone" + " x" * 20, None, ""])
    )
    clean_df = drop_contaminated(documents, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert collect_rows(clean_df) == collect_rows(documents)[1:]


def test_empty_tables(spark):
    assert drop_contaminated(
        corpus(spark, TEXTS), make_benchmark_df(spark, [])
    ).count() == len(TEXTS)
    assert (
        collect_rows(
            with_benchmark_overlap(
                corpus(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
