"""Test anchor-based PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from moodmill.llm.personal_data import FORMAT_KINDS, find_personal_data
from moodmill.llm.queries import personal_data_spans
from moodmill.llm.spans import redact
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    corpus,
    with_conflicting_columns,
)
from tests.support import collect_rows, table

FUZZ_FRAGMENTS = [
    "a",
    "Z_",
    "@",
    "x@y.z",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "7",
    "25",
    "256",
    "1.2.3",
    "é",
    "\U0001f600",
]
FUZZ_FRAGMENTS += ["\n", "4111 1111 1111 1111", "+1 555", "٣", "İ", ":"]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(digits):
    doubled_sum = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled_sum) % 10 == 0


def reference_spans(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card_number(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    documents_df = with_conflicting_columns(corpus(spark, texts))
    rows = collect_rows(documents_df.select(find_personal_data("text").alias("spans")))
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_format_based_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(5_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " last@example.org",
        "1.2.3." + "0" * 5_000,
        "9" * 5_000 + ".1.1.1",
        "@" * 5_000,
    ]
    actual = [
        [span for span in spans if span[0] in FORMAT_KINDS]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(FORMAT_KINDS)


def test_query_matches_reference_on_sample_corpus(spark, sample_folder):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(personal_data_spans(spark, sample_folder))
    }
    for document in table(sample_folder, "documents"):
        spans, row = reference_spans(document["text"]), rows_by_id.pop(
            document["doc_id"]
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
            and row["spans"] == serialized
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in FORMAT_KINDS
        )
    assert not rows_by_id


CONTEXTUAL_PII_CASES = {
    "write to jo.doe [at] example [dot] org today": (
        "masked_email",
        "jo.doe [at] example [dot] org",
    ),
    "from 2001:db8::8a2e:370:7334.": ("ipv6", "2001:db8::8a2e:370:7334"),
    "see HTTPS://jo:pw@localhost/x": ("login", "jo:pw"),
    "Phone no.: (030) 555-0142, thanks": ("local_phone", "(030) 555-0142"),
    "Über IBAN: GB82 WEST 1234 5698 7654 32.": ("iban", "GB82 WEST 1234 5698 7654 32"),
    "my account number is 0012-345678": ("account", "0012-345678"),
    "SSN 219-09-9999": ("social_security", "219-09-9999"),
    "passport #X1234567": ("passport", "X1234567"),
    "lives at 12b Old Mill Road, by the river": ("street_address", "12b Old Mill Road"),
}
NON_PII_TEXTS = [
    "IBAN GB83 WEST 1234 5698 7654 32",
    "hotel 030 555 0142",
    "at 12:30:45",
    "SSN 000-12-3456",
    "on the road",
]
NON_PII_TEXTS += [
    "https://example.org/a@b",
    "account 42",
    "std::vector",
    "12 Angry Streetcars",
    "version 1.2.3",
]


def test_detects_contextual_pii_only_when_valid(spark):
    texts = [*CONTEXTUAL_PII_CASES, *NON_PII_TEXTS]
    for text, spans in zip(texts, detect_spans(spark, texts)):
        assert [(kind, text[start:end]) for kind, start, end in spans] == (
            [CONTEXTUAL_PII_CASES[text]] if text in CONTEXTUAL_PII_CASES else []
        )


@pytest.mark.parametrize(
    "texts, expected",
    [
        ([None, "", "ä a@b.cd, +1 10.20.30.40!"], [None, "", "ä <EMAIL>, <PHONE>!"]),
        ([], []),
    ],
    ids=["odd rows", "empty table"],
)
def test_redaction_merges_overlaps(spark, texts, expected):
    redacted_df = corpus(spark, texts).select(
        redact("text", find_personal_data("text")).alias("text")
    )
    assert redacted_df.toArrow()["text"].to_pylist() == expected
