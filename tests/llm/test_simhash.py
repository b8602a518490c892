"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from moodmill.execution import create_local_df
from moodmill.llm.ball_hashing import find_near_pairs
from moodmill.llm.queries import near_duplicate_components
from moodmill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    reference_connected_components,
    reference_simhash,
    generate_text,
    signed,
    with_conflicting_columns,
)
from tests.support import collect_rows, table


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints():
    """Generate a dense cluster, chains and isolated pairs, with Hamming distances on both sides of the radius."""
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [
        flip_random_bits(2**64 - 1, rng.randint(0, 5)) for _ in range(300)
    ] + [0]
    for _ in range(250):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(3):
            fingerprints.append(flip_random_bits(fingerprints[-1], rng.randint(1, 6)))
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize(
    "radius, max_bucket_variants",
    [(4, 2**22), (4, 20_000), (3, 2**22), (1, 3), (0, 2**22)],
)
def test_near_pairs_yield_same_components_as_brute_force(
    spark, radius, max_bucket_variants
):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_local_df(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint bigint"
    )
    actual_pairs = [
        tuple(row.values())
        for row in collect_rows(
            find_near_pairs(fingerprints_df, radius, max_bucket_variants)
        )
    ]
    assert len(set(map(frozenset, actual_pairs))) == len(actual_pairs) and all(
        0 < distance(*pair) <= radius for pair in actual_pairs
    )
    all_near_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert reference_connected_components(
        actual_pairs
    ) == reference_connected_components(all_near_pairs)


def test_query_matches_reference_on_sample_corpus(spark, sample_folder):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in table(sample_folder, "documents")
    }
    component_ids = reference_connected_components(
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 4
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": component_ids.get(doc_id, doc_id),
        }
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert (
        collect_rows(near_duplicate_components(spark, sample_folder).orderBy("doc_id"))
        == expected
    )


def test_groups_edge_case_rows(spark):
    doc_ids = [5, None, 3, 6, None, 7, 8, 8, 9]
    rows = collect_rows(
        near_duplicate_groups(
            with_conflicting_columns(corpus(spark, EDGE_CASE_TEXTS, doc_ids))
        )
    )
    expected = zip(
        doc_ids,
        (signed(reference_simhash(text)) for text in EDGE_CASE_TEXTS),
        [3, 3, 3, 6, None, 7, 8, 8, 9],
    )
    assert sorted((tuple(row.values()) for row in rows), key=str) == sorted(
        expected, key=str
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3_000)
    texts = [
        long_text + " more",
        long_text.upper(),
        "twice",
        "twice",
        None,
        "",
        "no key",
        "one key",
        "two texts",
    ]
    documents_df = with_conflicting_columns(
        corpus(spark, texts, [2, 1, 3, 3, None, 4, None, 5, 5])
    )
    input_rows = collect_rows(documents_df)
    deduplicated_rows = collect_rows(drop_near_duplicates(documents_df))
    assert sorted(map(input_rows.index, deduplicated_rows)) == [1, 2, 5, 6, 7, 8]


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0
