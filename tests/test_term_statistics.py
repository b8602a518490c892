"""Test batched term counting against a plain Python reference."""

from collections import Counter
from itertools import pairwise

from moodmill.execution import create_local_df
from moodmill.operators.vocabulary import VocabularyConfig, term_statistics


def test_terms_are_counted_without_explode(spark, capsys):
    documents = [
        ["aa", "b", "cc", "aa", "cc"],
        [],
        None,
        ["é"],
        ["\U0001d400", "éé", "aa"],
        ["cc"],
    ] * 7
    df = create_local_df(
        spark, ({"tokens": tokens} for tokens in documents), "tokens array<string>"
    ).repartition(3)
    word_lists = (
        [token for token in tokens or [] if len(token) > 1] for tokens in documents
    )
    term_lists = [words + list(map(" ".join, pairwise(words))) for words in word_lists]
    term_freqs, doc_freqs = (
        Counter(term for terms in term_lists for term in container(terms))
        for container in (list, set)
    )
    stats_df = term_statistics(df, VocabularyConfig().terms_of)
    assert sorted(map(tuple, stats_df.collect())) == sorted(
        (term, doc_freqs[term], term_freqs[term]) for term in term_freqs
    )
    stats_df.explain()
    assert "Generate" not in capsys.readouterr().out
