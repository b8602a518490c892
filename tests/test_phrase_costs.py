"""Test the physical plans for counting n-grams and appending learned phrases."""

from functools import reduce

from moodmill.execution import create_local_df
from moodmill.operators import phrases
from moodmill.operators.lookup import LookupTable


def make_documents_df(spark, labelled_texts):
    rows = (
        {"row_id": i, "sentiment": label, "tokens": text.split()}
        for i, (label, text) in enumerate(labelled_texts)
    )
    return create_local_df(
        spark, rows, "row_id bigint, sentiment string, tokens array<string>"
    ).coalesce(1)


def test_ngrams_are_counted_without_explode(spark, capsys):
    counts_df = phrases._count_ngrams(
        make_documents_df(
            spark, [("x", "a b a b"), ("y", "a"), ("x", ""), ("x", "a_b")]
        )
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        ("x", "a", 2, True),
        ("x", "a_b", 3, True),
        ("x", "b", 2, True),
        ("x", "b_a", 1, False),
        ("y", "a", 1, True),
    ]
    counts_df.explain()
    assert "Generate" not in capsys.readouterr().out


def test_all_phrase_passes_share_one_python_worker(spark, capsys):
    documents_df = make_documents_df(
        spark, [("x", "a b c"), ("y", "a b c"), ("x", ""), ("x", "a"), ("x", "b")]
    )
    entries = {"pair": "x\ta\tb", "phrase": "a_b"}, {
        "pair": "x\tc\ta_b",
        "phrase": "c_a_b",
    }
    phrase_tables = [
        LookupTable.of(
            create_local_df(spark, [entry], "pair string, phrase string"), "pair"
        )
        for entry in entries
    ]
    result_df = phrases.append_learned_phrases(documents_df, phrase_tables)
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert (
        result_df.collect()
        == reduce(phrases.append_known_phrases, phrase_tables, documents_df).collect()
    )
    assert result_df.first().tokens == ["a", "b", "c", "a_b", "c_a_b"]
