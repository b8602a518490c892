"""Test anchors against the closed syncmer definition, along with position matching and fingerprints."""

import pytest
from pyspark.sql import functions as F

from moodmill.llm import syncmers
from moodmill.llm.syncmers import (
    anchors,
    as_hex,
    fingerprint,
    fingerprint_similarity,
    matching_positions,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def compute_hashes(spark, substrings):
    substrings = sorted(substrings)
    hashes_df = corpus(spark, substrings).select(
        F.hash(F.encode("text", "UTF-32")).alias("hash")
    )
    return dict(zip(substrings, hashes_df.toArrow()["hash"].to_pylist()))


@pytest.mark.parametrize("k, s", [(24, 5), (9, 3), (5, 3), (5, 2)])
def test_anchors_match_closed_syncmer_definition(spark, monkeypatch, k, s):
    monkeypatch.setattr(syncmers, "K_MERS_PER_STRETCH", 16)
    texts = [
        generate_text(1, 200),
        "\U0001f600ä" + generate_text(2, 30),
        "a" * 40,
        generate_text(3, 20)[:k],
        *EDGE_CASE_TEXTS[:-1],
    ]
    non_null_texts = [text or "" for text in texts]
    substrings = {
        text[start : start + size]
        for text in non_null_texts
        for size in (k, s, len(text))
        for start in range(len(text) + 1)
    }
    hashes = compute_hashes(spark, substrings)
    for text, row in zip(
        non_null_texts,
        collect_rows(corpus(spark, texts).select(anchors("text", k, s).alias("found"))),
    ):
        s_mer_hashes = [
            hashes[text[start : start + s]] for start in range(len(text) - s + 1)
        ]
        windows = {
            start: s_mer_hashes[start : start + k - s + 1]
            for start in range(len(text) - k + 1)
        }
        closed_syncmers = [
            (start, text[start : start + k])
            for start, window in windows.items()
            if min(window) in (window[0], window[-1])
        ]
        assert row["found"] == [
            {"position": start, "hash": hashes[substring]}
            for start, substring in closed_syncmers or [(0, text)]
        ]


def test_anchors_are_shift_invariant(spark):
    passage, prefix, other_prefix = generate_text(1, 60), "0123456789" * 3, "é#" * 50
    text_col = F.lit(prefix + passage)
    other_text_col = F.lit(other_prefix + passage + "9876543210" * 5)
    matches = collect_rows(
        spark.range(1).select(
            matching_positions(anchors(text_col), anchors(other_text_col)).alias("at")
        )
    )[0]["at"]
    passage_anchors = collect_rows(
        spark.range(1).select(anchors(F.lit(passage)).alias("at"))
    )[0]["at"]
    assert [match["position"] - len(prefix) for match in matches] == [
        anchor["position"] for anchor in passage_anchors
    ]
    assert {match["other_position"] - match["position"] for match in matches} == {
        len(other_prefix) - len(prefix)
    }


def test_fingerprint_similarity_approximates_jaccard_overlap(spark):
    prefix, suffix, unrelated_text = (generate_text(seed, 1_000) for seed in range(3))
    documents_df = corpus(
        spark, [prefix + suffix, prefix + unrelated_text, unrelated_text, None]
    )
    similarity_df = documents_df.select(
        fingerprint_similarity(
            fingerprint("text"), fingerprint(F.lit(prefix + suffix))
        ).alias("near")
    )
    assert similarity_df.toArrow()["near"].to_pylist() == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        0,
    ]


def test_fingerprints_edge_case_rows(spark):
    documents_df = with_conflicting_columns(corpus(spark, EDGE_CASE_TEXTS)).withColumn(
        "fingerprint", fingerprint("text")
    )
    rows = collect_rows(
        documents_df.select("fingerprint", as_hex("fingerprint").alias("hex"))
    )
    assert (
        rows[0] == rows[1]
        and rows[6] == rows[7]
        and len({row["hex"] for row in rows}) == len(rows) - 2
    )
    assert all(
        row["hex"]
        == "".join(f"{value % 2**32:08x}" for value in row["fingerprint"])
        != ""
        for row in rows
    )
    assert len(rows[-1]["fingerprint"]) > 10_000
    assert collect_rows(corpus(spark, []).select(fingerprint("text"))) == []
