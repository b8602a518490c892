"""Tests for tokenization, stemming, vocabulary fitting and phrase detection on small synthetic texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodmill.execution import create_local_df
from moodmill.functions import text
from moodmill.functions.stemming import porter_stem
from moodmill.operators import coherence, phrases
from moodmill.operators.phrases import find_phrases, with_phrases
from moodmill.operators.tokens import Tokenizer
from moodmill.operators.vocabulary import VocabularyConfig, Vocabulary
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

# Examples from Porter's 1980 paper, each followed by its stem after all steps of the algorithm.
STEMMING_CASES = """
caresses caress  ponies poni  ties ti  caress caress  cats cat  feed feed  agreed agre  plastered plaster  bled bled
motoring motor  sing sing  conflated conflat  troubled troubl  sized size  hopping hop  tanned tan  falling fall
hissing hiss  fizzed fizz  failing fail  filing file  happy happi  sky sky  relational relat  conditional condit
rational ration  digitizer digit  conformabli conform  radicalli radic  vileli vile  analogousli analog
vietnamization vietnam  operator oper  feudalism feudal  decisiveness decis  hopefulness hope  sensibiliti sensibl
triplicate triplic  formative form  electrical electr  goodness good  revival reviv  allowance allow  airliner airlin
gyroscopic gyroscop  defensible defens  replacement replac  dependent depend  adoption adopt  communism commun
activate activ  effective effect  bowdlerize bowdler  probate probat  rate rate  cease ceas  controll control  roll roll
generalizations gener  oscillators oscil  batteries batteri  day dai  is is  possibly possibli  cafés café
""".split()
DOCUMENT_SCHEMA = "row_id bigint, sentiment string, tokens array<string>"


def documents(spark, token_lists):
    rows = (
        {"row_id": i, "sentiment": "positivo", "tokens": tokens}
        for i, tokens in enumerate(token_lists)
    )
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def test_porter_stem_returns_expected_stems():
    assert list(map(porter_stem, STEMMING_CASES[::2])) == STEMMING_CASES[1::2]


def test_linguistic_words_keep_numbers_and_split_contractions(spark):
    sentence = (
        "Don’t pay $3.50, it's 1,000 (e-mail me@x.example)... I cannot at 10:30 👍"
    )
    (words,) = spark.range(1).select(text.linguistic_words(F.lit(sentence))).first()
    assert (
        words
        == "do n't pay 3.50 it 's 1,000 e-mail me x.example i can not at 10:30 👍".split()
    )


FUZZ_FRAGMENTS = [
    "http",
    "cannot",
    "wanna",
    "videos",
    "the",
    *"@_ a7é²Ⅷ٣İΣ𠀀𝟗.'\n",
    *text.WHITESPACE,
    "\x1c",
    "\N{COMBINING TILDE}",
]


@pytest.mark.parametrize("seed", range(5))
def test_tokenizer_matches_reference_on_random_text(spark, small_folder, seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randrange(9))) for _ in range(5_000)
    ]
    df = create_local_df(
        spark,
        ({"id": i, "text": content} for i, content in enumerate(texts)),
        "id int, text string",
    )
    for row in collect_rows(
        Tokenizer.load(spark, small_folder).tokenize(df, "id", "text")
    ):
        assert row["tokens"] == brute_force.tokenize_review(
            small_folder, row["text"]
        ), ascii(row["text"])


def test_vocabulary_limits_are_inclusive_and_ties_break_by_code_point(spark):
    token_lists = (
        [["every", "nine"]] * 6
        + [["every", "nine", "😀😀", "～～", "zz", "x"]] * 3
        + [["every", "once"]]
    )
    vocabulary = Vocabulary.fit(
        documents(spark, token_lists), VocabularyConfig(pairs=False, max_terms=3)
    )
    indices = {
        row["term"]: row["term_index"] for row in collect_rows(vocabulary.terms.table)
    }
    assert indices == {"nine": 0, "zz": 1, "～～": 2}


def test_bigram_shares_count_with_identical_token(spark):
    token_lists = (
        [["a_b_c"]] * 30
        + [["a_b", "c"], ["a"], ["b_c"]]
        + [[f"w{i}"] for i in range(50)]
    )
    expected = [
        {
            "sentiment": "positivo",
            "first_word": first,
            "second_word": second,
            "pair_count": count,
            "score": score,
        }
        for (first, second), (count, score) in brute_force.score_bigrams(
            token_lists
        ).items()
    ]
    assert len(expected) == 1
    assert_same_rows(
        collect_rows(find_phrases(documents(spark, token_lists))), expected
    )


def test_overlapping_phrases_are_matched_left_to_right(spark):
    token_lists = [["ha"] * 5] * 30 + [[f"w{i}"] for i in range(3_000)] + [[]]
    rows = collect_rows(
        with_phrases(documents(spark, token_lists), passes=1)
        .filter("row_id IN (0, 3030)")
        .orderBy("row_id")
    )
    assert [row["tokens"] for row in rows] == [["ha"] * 5 + ["ha_ha"] * 2, []]


def test_null_and_overlapping_phrases_are_dropped_per_document():
    match_patterns = "abc", "", "de-f", "-", "-gh"
    matches = pa.array(
        [
            [{"phrase": char.strip("-") or None} for char in pattern]
            for pattern in match_patterns
        ]
    )
    assert phrases._drop_overlapping_phrases(matches).to_pylist() == [
        ["a", "c"],
        [],
        ["d", "f"],
        [],
        ["g"],
    ]
    assert phrases._drop_overlapping_phrases(matches[1:2]).to_pylist() == [[]]


def test_coherence_matches_reference_for_long_documents_and_many_word_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(coherence, "LISTS_PER_SCAN", 4)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(150)]
    token_lists = [
        rng.choices(words, k=length)
        for length in (0, 1, 109, 110, 111, 400, 5_000, 30, 30)
    ]
    word_lists = [
        {"sentiment": "positivo", "list_id": size, "words": rng.sample(words, size)}
        for size in range(10)
    ]
    df = create_local_df(
        spark, word_lists, "sentiment string, list_id int, words array<string>"
    )
    expected = brute_force.Coherence(token_lists)
    scores = {
        row["list_id"]: row
        for row in collect_rows(
            coherence.compute_coherence(df, documents(spark, token_lists))
        )
    }
    for word_list in word_lists:
        assert scores[word_list["list_id"]]["u_mass"] == pytest.approx(
            expected.u_mass(word_list["words"])
        )
        assert scores[word_list["list_id"]]["c_v"] == pytest.approx(
            expected.c_v(word_list["words"])
        )
