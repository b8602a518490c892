"""Test that parallel paraphrase acceptance matches processing the slots sequentially. All texts are synthetic."""

import random

import pytest

from moodmill.execution import create_local_df
from moodmill.operators import acceptance
from tests import brute_force
from tests.support import collect_rows


def assert_matches_reference(spark, slots):
    candidates = (
        {"turn": turn, "attempt": attempt, "text": text}
        for turn, texts in enumerate(slots)
        for attempt, text in enumerate(texts, 1)
        if text
    )
    accepted = collect_rows(
        acceptance.accept_unique_texts(
            create_local_df(spark, candidates, "turn bigint, attempt int, text string")
        )
    )
    reference_results = brute_force.accept_paraphrases_sequentially(
        (None, texts) for texts in slots
    )
    expected = [
        (turn, attempt, text)
        for turn, (attempt, text) in enumerate(reference_results)
        if text
    ]
    assert (
        sorted((row["turn"], row["attempt"], row["text"]) for row in accepted)
        == expected
    )


@pytest.mark.parametrize("serial_limit", [3, 200_000])
def test_heavily_duplicated_texts_match_reference(spark, monkeypatch, serial_limit):
    monkeypatch.setattr(acceptance, "MAX_SERIAL_OFFERS", serial_limit)
    rng = random.Random(4)
    texts = (
        [None] * 100
        + ["Stock phrase", "STOCK PHRASE"] * 150
        + [f"wording {i}" for i in range(500)]
    )
    assert_matches_reference(spark, [rng.choices(texts, k=3) for _ in range(600)])


def test_long_conflict_chain_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(acceptance, "MAX_SERIAL_OFFERS", 1_500)
    assert_matches_reference(
        spark,
        [["wording 0"]] + [[f"wording {i}", f"wording {i + 1}"] for i in range(3_000)],
    )


def test_independent_chains_are_resolved_in_parallel(spark, monkeypatch):
    original_judge = acceptance._judge
    judge_calls = []
    monkeypatch.setattr(acceptance, "MAX_SERIAL_OFFERS", 100)
    monkeypatch.setattr(
        acceptance,
        "_judge",
        lambda candidates_df, n: judge_calls.append(n)
        or original_judge(candidates_df, n),
    )
    edges = [(chain_id, max(i - 1, 0), i) for i in range(40) for chain_id in range(200)]
    assert_matches_reference(
        spark,
        [[f"wording {chain_id} {i}" for i in indices] for chain_id, *indices in edges],
    )
    assert len(judge_calls) == 2


def test_synthetic_counts_are_limited_by_deficit_class_size_and_cap():
    class_sizes = {"negative": 40, "neutral": 10, "positive": 100}
    assert list(acceptance.plan_synthetic_counts(class_sizes).items()) == [
        ("positive", 0),
        ("negative", 60),
        ("neutral", 20),
    ]
    assert acceptance.plan_synthetic_counts(class_sizes, cap=25) == {
        "positive": 0,
        "negative": 25,
        "neutral": 20,
    }
