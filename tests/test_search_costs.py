"""Test the shuffle volume of a sparse neighbour search over multiple slices."""

import pytest

from moodmill.operators.neighbours import EUCLIDEAN, MANHATTAN, NeighbourSearch, slices
from tests.test_neighbours import (
    make_points_df,
    measure_shuffle_amplification,
    generate_high_dim_sparse_points,
)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_queries_are_shuffled_once_per_stage(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(slices, "VALUES_PER_SLICE", 10_000)
    points = generate_high_dim_sparse_points(700)
    search = NeighbourSearch.between(
        make_points_df(spark, "sparse", points[100:]),
        make_points_df(spark, "sparse", points[:100]),
        1,
    )
    assert (
        0
        < measure_shuffle_amplification(spark, points, lambda: search.find(MANHATTAN))
        < 2.6
    )


def test_slices_are_reused_across_metrics(spark):
    points = generate_high_dim_sparse_points(500)
    search = NeighbourSearch.across_folds(make_points_df(spark, "sparse", points), 3)
    search.find(MANHATTAN)
    assert (
        0
        < measure_shuffle_amplification(spark, points, lambda: search.find(EUCLIDEAN))
        < 0.5
    )
