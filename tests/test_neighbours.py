"""Test the nearest-neighbour join against brute force, on generated vectors with many ties and duplicates."""

import numpy as np
import pyarrow as pa
import pytest

from moodmill import execution
from moodmill.execution import create_local_df
from moodmill.functions.vectors import VECTOR_TYPE
from moodmill.operators import lookup
from moodmill.operators.neighbours import (
    EUCLIDEAN,
    Metric,
    NeighbourSearch,
    approximate,
    dense,
    shortlist,
    slices,
    sparse,
    tiles,
)
from tests import brute_force
from tests.shuffles import measure_shuffle_bytes
from tests.support import collect_rows


def generate_points(kind, n_rows, seed=0):
    rng = np.random.default_rng(seed)
    if kind == "dense":
        points = np.round(rng.normal(size=(n_rows, 3)), 1) * [1, 1, 1_000]
    else:
        is_stored = rng.random((n_rows, 700)) < 0.6 / np.arange(1, 701) ** 0.8
        points = is_stored * rng.integers(1, 4, is_stored.shape) / 4
        points[:, 0] = rng.integers(-2, 2, n_rows) / 4
    points[::3] = points[0]
    return points


def make_points_df(spark, kind, points):
    def to_vector(point):
        indices = np.union1d([0], np.flatnonzero(point))
        return (
            point.tolist()
            if kind == "dense"
            else {"indices": indices.tolist(), "values": point[indices].tolist()}
        )

    rows = (
        {
            "id": point_id,
            "label": f"c{point_id % 2}",
            "fold": point_id % 5,
            "vector": to_vector(point),
        }
        for point_id, point in enumerate(points)
    )
    vector_type = "array<double>" if kind == "dense" else VECTOR_TYPE
    return create_local_df(
        spark, rows, f"id bigint, label string, fold int, vector {vector_type}"
    )


def assert_nearest(result_df, queries, candidates, k, p, is_allowed):
    rows = collect_rows(result_df)
    assert len(rows) == len(queries)
    for row in rows:
        ids = [
            candidate_id
            for candidate_id in range(len(candidates))
            if is_allowed(row["id"], candidate_id)
        ]
        distances, nearest_ids = zip(
            *brute_force.find_nearest_neighbours(
                queries[row["id"]], ids, candidates[ids], k, p
            )
        )
        assert tuple(neighbour["id"] for neighbour in row["neighbours"]) == nearest_ids
        assert [
            neighbour["distance"] for neighbour in row["neighbours"]
        ] == pytest.approx(distances, abs=2e-9)


@pytest.fixture(params=["whole cells", "crowded cells"])
def cells(request, monkeypatch):
    if request.param == "crowded cells":
        monkeypatch.setattr(tiles, "POINTS_PER_TILE", 50)
        monkeypatch.setattr(shortlist, "PAIRS_PER_STEP", 100)
        monkeypatch.setattr(sparse, "BANDED_ABOVE", 20)
        monkeypatch.setattr(sparse, "MAX_RANKED_FEATURES", 200)
        monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
        monkeypatch.setattr(lookup, "UNSALTED_ROWS", 0)


@pytest.mark.parametrize("kind", ["dense", "sparse"])
def test_search_between_two_tables(spark, cells, kind):
    queries = generate_points(kind, 200, seed=1)
    candidates = generate_points(kind, 800)
    search = NeighbourSearch.between(
        make_points_df(spark, kind, queries), make_points_df(spark, kind, candidates), 4
    )
    for p in (1, 2, 3):
        assert_nearest(
            search.find(Metric(p)),
            queries,
            candidates,
            4,
            p,
            lambda query_id, candidate_id: True,
        )


@pytest.mark.parametrize("kind", ["dense", "sparse"])
def test_search_within_label_and_across_folds(spark, cells, kind):
    points = generate_points(kind, 600)
    points_df = make_points_df(spark, kind, points)
    same_label_df = NeighbourSearch.among(points_df, 5, within=["label"]).find(
        Metric(2)
    )
    assert_nearest(
        same_label_df, points, points, 5, 2, lambda i, j: i != j and (i - j) % 2 == 0
    )
    cross_fold_df = NeighbourSearch.across_folds(points_df, 3).find(Metric(1))
    assert_nearest(cross_fold_df, points, points, 3, 1, lambda i, j: (i - j) % 5)


@pytest.mark.parametrize("kind", ["dense", "sparse"])
@pytest.mark.parametrize("n_known", [0, 2])
def test_search_with_fewer_than_k_candidates(spark, kind, n_known):
    points = generate_points(kind, 6)
    queries_df = make_points_df(spark, kind, points)
    candidates_df = make_points_df(spark, kind, points[:n_known])
    result_df = NeighbourSearch.between(queries_df, candidates_df, 3).find(EUCLIDEAN)
    assert [len(row["neighbours"]) for row in collect_rows(result_df)] == [n_known] * 6


def test_approximate_search_recall_on_large_random_dataset(spark):
    points = np.random.default_rng(0).normal(size=(5_000, 64))
    rows = collect_rows(
        NeighbourSearch.among(make_points_df(spark, "dense", points), 5)
        .find(EUCLIDEAN, exact=False)
        .filter("id < 300")
    )
    kth_distances = [
        brute_force.find_nearest_neighbours(point, range(len(points)), points, 6)[-1][0]
        for point in points[:300]
    ]
    assert (
        0.85
        <= np.mean(
            [
                neighbour["distance"] <= kth_distances[row["id"]]
                for row in rows
                for neighbour in row["neighbours"]
            ]
        )
        < 1
    )


def test_high_dim_dense_vectors_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(dense, "POINTS_PER_SLICE", 60)
    points = np.round(np.random.default_rng(0).normal(size=(300, 20)))
    points[::3] = points[0]
    result_df = NeighbourSearch.among(make_points_df(spark, "dense", points), 3).find(
        Metric(1)
    )
    assert_nearest(result_df, points, points, 3, 1, lambda i, j: i != j)


def test_approximate_neighbours_are_independent_of_parallelism(spark, monkeypatch):
    queries = generate_points("sparse", 150, seed=1)
    candidates = generate_points("sparse", 1_500)
    results = []
    for n_tasks in (4, 32):
        monkeypatch.setattr(
            execution, "parallelism", lambda spark, n_tasks=n_tasks: n_tasks
        )
        search = NeighbourSearch.between(
            make_points_df(spark, "sparse", queries),
            make_points_df(spark, "sparse", candidates),
            3,
        )
        results.append(collect_rows(search.find(EUCLIDEAN, exact=False).orderBy("id")))
    assert results[0] == results[1]
    for row in results[0]:
        true_distances = [
            np.linalg.norm(queries[row["id"]] - candidates[neighbour["id"]])
            for neighbour in row["neighbours"]
        ]
        assert [
            neighbour["distance"] for neighbour in row["neighbours"]
        ] == pytest.approx(true_distances)
        assert len({neighbour["id"] for neighbour in row["neighbours"]}) == 3


def generate_high_dim_sparse_points(n_rows):
    rng = np.random.default_rng(2)
    return rng.random((n_rows, 600)) * (rng.random((n_rows, 600)) < 0.2)


def measure_shuffle_amplification(spark, points, run_search):
    """Return the bytes shuffled by a search as a multiple of the size of its input vectors."""
    return measure_shuffle_bytes(
        spark, lambda: collect_rows(run_search().select("neighbours"))
    ) / (12 * np.count_nonzero(points))


def test_exact_sparse_search_does_not_replicate_vectors_per_feature(spark):
    points = generate_high_dim_sparse_points(1_000)
    queries_df = make_points_df(spark, "sparse", points[:200])
    candidates_df = make_points_df(spark, "sparse", points[200:])
    search = NeighbourSearch.between(queries_df, candidates_df, 3)
    assert (
        0
        < measure_shuffle_amplification(spark, points, lambda: search.find(EUCLIDEAN))
        < 2
    )


@pytest.mark.parametrize("scale", [1e-3, 1e4])
def test_manhattan_neighbours_are_exact_over_many_slices(spark, monkeypatch, scale):
    monkeypatch.setattr(slices, "VALUES_PER_SLICE", 1_000)
    queries = generate_points("sparse", 60, seed=1) * scale
    candidates = generate_points("sparse", 600) * scale
    search = NeighbourSearch.between(
        make_points_df(spark, "sparse", queries),
        make_points_df(spark, "sparse", candidates),
        3,
    )
    assert_nearest(
        search.find(Metric(1)),
        queries,
        candidates,
        3,
        1,
        lambda query_id, candidate_id: True,
    )


def test_cross_fold_search_over_many_slices_excludes_query_fold(spark, monkeypatch):
    monkeypatch.setattr(slices, "VALUES_PER_SLICE", 2_000)
    points = generate_points("sparse", 300)
    result_df = NeighbourSearch.across_folds(
        make_points_df(spark, "sparse", points), 3
    ).find(EUCLIDEAN)
    assert_nearest(result_df, points, points, 3, 2, lambda i, j: (i - j) % 5)


def test_within_label_search_does_not_replicate_vectors_per_feature(spark):
    points = generate_high_dim_sparse_points(1_000)
    search = NeighbourSearch.among(
        make_points_df(spark, "sparse", points), 5, within=["label"]
    )
    assert (
        0
        < measure_shuffle_amplification(spark, points, lambda: search.find(EUCLIDEAN))
        < 3
    )


@pytest.mark.parametrize("within, period", [(["label"], 2), (["label", "fold"], 10)])
def test_groups_are_isolated_when_spanning_or_sharing_slices(
    spark, monkeypatch, within, period
):
    monkeypatch.setattr(slices, "VALUES_PER_SLICE", 1_500)
    points = generate_points("sparse", 300)
    result_df = NeighbourSearch.among(
        make_points_df(spark, "sparse", points), 5, within=within
    ).find(EUCLIDEAN)
    assert_nearest(
        result_df, points, points, 5, 2, lambda i, j: i != j and (i - j) % period == 0
    )


@pytest.mark.parametrize("p", [1, 2, 3])
def test_dense_prefilter_keeps_all_close_pairs_with_few_false_positives(p):
    points = np.random.default_rng(3).normal(size=(5_000, 64))
    points[[7, 4_500]] *= 1_000
    table = pa.table({"vector": list(points)})
    power_sums = np.array(
        [Metric(p).power(points - point).sum(axis=1) for point in points[:20]]
    )
    limits = Metric(p, rooted=False).power_limit(np.sort(power_sums)[:, 3])
    scores, min_scores = dense.dense_screen(table, table, Metric(p)).prepare(
        np.arange(5_000)
    )(np.arange(20), limits)
    passed = scores >= min_scores[:, None]
    assert (
        passed[power_sums <= limits[:, None]].all()
        and np.median(passed.sum(axis=1)) < 10
    )


def test_approximate_sparse_search_does_not_replicate_vectors_per_tree(spark):
    points = generate_high_dim_sparse_points(1_000)
    queries_df = make_points_df(spark, "sparse", points[:200])
    candidates_df = make_points_df(spark, "sparse", points[200:])
    search = NeighbourSearch.between(queries_df, candidates_df, 3)
    assert (
        0
        < measure_shuffle_amplification(
            spark, points, lambda: search.find(EUCLIDEAN, exact=False)
        )
        < 3
    )


def test_approximate_within_label_search_over_slices_does_not_replicate_vectors_per_tree(
    spark, monkeypatch
):
    monkeypatch.setattr(slices, "VALUES_PER_SLICE", 80_000)
    points = np.random.default_rng(0).normal(size=(3_000, 64))
    rows = []
    search = NeighbourSearch.among(
        make_points_df(spark, "dense", points), 5, within=["label"]
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows.extend(
            collect_rows(search.find(EUCLIDEAN, exact=False).filter("id < 100"))
        ),
    )
    kth_distances = [
        brute_force.find_nearest_neighbours(
            points[i], range(1_500), points[i % 2 :: 2], 6
        )[-1][0]
        for i in range(100)
    ]
    assert (
        np.mean(
            [
                neighbour["distance"] <= kth_distances[row["id"]]
                for row in rows
                for neighbour in row["neighbours"]
            ]
        )
        >= 0.9
    )
    assert all(
        (neighbour["id"] - row["id"]) % 2 == 0
        for row in rows
        for neighbour in row["neighbours"]
    )
    assert 0 < shuffle_bytes < 8 * points.nbytes


def test_extra_tree_passes_give_same_result_without_reshuffling_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(slices, "VALUES_PER_SLICE", 300_000)
    points = np.random.default_rng(0).normal(size=(1_100, 512))
    single_pass_rows = []
    multi_pass_rows = []
    search = NeighbourSearch.among(make_points_df(spark, "dense", points), 2)
    single_pass_bytes = measure_shuffle_bytes(
        spark,
        lambda: single_pass_rows.extend(
            search.find(EUCLIDEAN, exact=False).drop("vector").collect()
        ),
    )
    monkeypatch.setattr(approximate, "TREES_PER_PASS", 4)
    multi_pass_bytes = measure_shuffle_bytes(
        spark,
        lambda: multi_pass_rows.extend(
            search.find(EUCLIDEAN, exact=False).drop("vector").collect()
        ),
    )
    assert sorted(multi_pass_rows) == sorted(single_pass_rows)
    assert multi_pass_bytes - single_pass_bytes < 3 * points.nbytes
