"""Test the posting-list search against an all-pairs scan of a tile."""

import numpy as np
import pyarrow as pa
import pytest

from moodmill.arrays import SparseRows, lengths_to_offsets
from moodmill.operators.neighbours import postings, shortlist, sparse
from moodmill.operators.neighbours.metric import Metric, SearchPhase


def generate_tile(n_queries, n_candidates, scale):
    """Generate query and candidate tables of signed sparse vectors in five folds.

    The data includes ties, explicit zeros, empty rows and a few fully dense rows.
    """
    rng = np.random.default_rng(0)
    n_rows = n_queries + n_candidates
    is_stored = rng.random((n_rows, 600)) < 0.6 / np.arange(1, 601) ** 0.7
    is_stored[::97], is_stored[5::151] = False, True
    values = rng.integers(-1, 5, is_stored.sum()) / 4 * scale
    vectors = SparseRows(
        lengths_to_offsets(is_stored.sum(axis=1)), is_stored.nonzero()[1], values
    ).to_arrow()
    ids = np.arange(n_rows)
    columns = {
        "point": ids,
        "fold": ids % 5,
        "barred_fold": ids % 5,
        "radius": np.full(n_rows, np.inf),
    }
    points = pa.table(
        columns
        | {
            "vector": vectors,
            "members": [[{"id": point_id}] for point_id in range(n_rows)],
        }
    )
    return points[:n_queries], points[n_queries:]


@pytest.mark.parametrize("p", [1, 2, 3])
@pytest.mark.parametrize("scale, n_bands", [(1, 255), (2**-10, 7), (2**13, 31)])
def test_posting_list_search_matches_all_pairs_search(monkeypatch, p, scale, n_bands):
    queries, candidates = generate_tile(200, 1_200, scale)
    expected = sparse.search_sparse(
        SearchPhase(Metric(p), 4, True), queries, candidates
    )
    monkeypatch.setattr(sparse, "PAIRS_PER_VISIT", 0)
    monkeypatch.setattr(sparse, "CANDIDATES_PER_STRETCH", 4)
    monkeypatch.setattr(shortlist, "PAIRS_PER_STEP", 1_000)
    monkeypatch.setattr(postings, "N_BANDS", n_bands)
    monkeypatch.setattr(postings, "HOLDERS_PER_STRETCH", 16)
    assert (
        sparse.search_sparse(SearchPhase(Metric(p), 4, True), queries, candidates)
        == expected
    )


@pytest.mark.parametrize("p", [1, 2])
def test_large_tile_uses_full_scan_only_for_long_queries(monkeypatch, p):
    (queries, candidates), phase, pair_counts = (
        generate_tile(200, 1_200, 1),
        SearchPhase(Metric(p), 3, True),
        [],
    )
    expected = sparse.search_sparse(phase, queries, candidates)
    original_meet = shortlist.TopKBuffer.meet

    def spy_meet(top_k, prefilter, blocks):
        pair_counts.extend(
            len(query_indices) * len(candidate_indices)
            for query_indices, candidate_indices in blocks
        )
        original_meet(top_k, prefilter, blocks)

    monkeypatch.setattr(shortlist.TopKBuffer, "meet", spy_meet)
    monkeypatch.setattr(sparse, "PAIRS_PER_VISIT", 100)
    radii = pa.array(
        neighbours[-1]["distance"] for neighbours in expected["neighbours"].to_pylist()
    )
    assert (
        sparse.search_sparse(
            phase, queries.drop("radius").append_column("radius", radii), candidates
        )
        == expected
    )
    assert sum(pair_counts) == 2 * len(candidates)
