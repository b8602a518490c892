"""Test secret patterns against reference regexes and the models' held-out accuracy. All credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from moodmill.llm.corpus import read_documents
from moodmill.llm.queries import secret_spans
from moodmill.llm.secret_samples import build_labelled_samples
from moodmill.llm.secret_scan import MIN_LOG_RATIO, PATTERN_KINDS, SecretScanner
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    corpus,
    with_conflicting_columns,
)
from tests.support import collect_rows, table

FUZZ_FRAGMENTS = [
    "Password",
    "passwd",
    "SECRET",
    "token",
    "toKen",
    "api_key",
    "ApiKey",
    '"',
    "'",
    " ",
    ":",
    "=",
    "=",
    "abc12",
]
FUZZ_FRAGMENTS += [
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
    "01234567",
    "x.y",
    "é",
    "\U0001f600",
    "\n",
]


def reference_spans(text):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark, sample_folder):
    return SecretScanner.fit(
        build_labelled_samples(
            read_documents(spark, sample_folder).filter("doc_id < 500")
        )
    )


def detect_spans(spark, scanner, texts):
    rows = collect_rows(
        with_conflicting_columns(corpus(spark, texts)).select(
            scanner.find("text").alias("spans")
        )
    )
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_pattern_based_spans_match_reference_regexes(spark, scanner):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(5_000)
    ]
    texts += [*EDGE_CASE_TEXTS, LONG_TEXT + " token: abcdef", "f" * 100_000]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in detect_spans(spark, scanner, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(PATTERN_KINDS)


def test_classifies_held_out_samples_accurately(spark, sample_folder, scanner):
    held_out_df = build_labelled_samples(
        read_documents(spark, sample_folder).filter("doc_id >= 500"),
        n_samples=2_000,
        seed=7,
    )
    is_flagged = (scanner.randomness("sample") >= MIN_LOG_RATIO).cast("int")
    flag_rates = dict(
        held_out_df.filter("length(sample) >= 16")
        .groupBy("is_random")
        .agg(F.avg(is_flagged))
        .collect()
    )
    assert flag_rates[True] > 0.97 and flag_rates[False] < 0.002


def test_models_detect_unknown_key_formats_and_ignore_identifiers(spark, scanner):
    key = "q8ZrT2vXk1LmW9pBn4Yc7HdJ"
    benign_text = "readConfigurationFromDisk MAX_RETRY_ATTEMPTS_2 internationalization src/main/resources 4111111111111111"
    assert detect_spans(
        spark, scanner, [f"é {key}.", f"secret={key}", benign_text]
    ) == [
        [("random", 2, 26)],
        [("assign", 0, 31)],
        [],
    ]


def test_query_matches_reference_on_sample_corpus(spark, sample_folder):
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(secret_spans(spark, sample_folder))
    }
    for document in table(sample_folder, "documents"):
        spans, row = reference_spans(document["text"]), rows_by_id.pop(
            document["doc_id"]
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERN_KINDS
        )
        assert row["spans"] == serialized or re.search("[0-9]", document["text"])
    assert not rows_by_id


def test_falls_back_to_patterns_without_training_samples(spark):
    scanner = SecretScanner.fit(
        spark.sql(
            "SELECT * FROM VALUES (NULL, true), ('word', NULL) AS t(sample, is_random)"
        )
    )
    assert detect_spans(spark, scanner, ["q8ZrT2vXk1LmW9pBn4Yc7HdJ token=abcdef"]) == [
        [("assign", 25, 37)]
    ]
    assert detect_spans(spark, scanner, []) == []
    assert build_labelled_samples(corpus(spark, []), n_samples=10).count() == 20
