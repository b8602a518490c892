"""Test shuffle size and scoring memory use for a large grid of forests on sparse rows."""

import numpy as np

from moodmill.arrays import SparseRows, lengths_to_offsets, pack_pairs
from moodmill.models.trees import blocks, histograms, nodes
from tests.test_tree_costs import build_histogram, make_open_nodes, measure_peak_memory


def test_histogram_bins_of_many_nodes_are_packed_into_few_rows():
    rng = np.random.default_rng(1)
    groups = pack_pairs(
        rng.integers(200, size=50_000), rng.integers(100, size=50_000) * 100
    )
    histogram = build_histogram(
        groups, rng.integers(3, size=50_000), rng.random(50_000)
    )
    partition_ids = histograms.assign_partitions(
        histogram.groups,
        make_open_nodes(200, 10_000, max_features="sqrt"),
        None,
        10_000,
    )
    packed_batch = histogram.to_lines(partition_ids)
    assert packed_batch.num_rows <= 20 and packed_batch.nbytes < 12 * len(
        histogram.groups
    )
    merged_histograms = histograms.merge_partition_histograms(
        iter([packed_batch]), None
    )
    for actual, expected in zip(
        map(np.hstack, zip(*merged_histograms)), histogram, strict=True
    ):
        np.testing.assert_array_equal(actual, expected)


def test_range_bitmap_index_handles_ranges_of_any_length():
    rng = np.random.default_rng(2)
    row_indices = np.concatenate([rng.permutation(10_001) for _ in range(3)]).astype(
        np.int32
    )
    bitmap_index = blocks.RangeBitmapIndex(row_indices, 10_001)
    for start, stop in [
        (0, 0),
        (5, 90),
        (0, 10_001),
        (2_048, 8_192),
        (10_001, 19_000),
        (27_000, 30_003),
    ]:
        assert np.flatnonzero(
            np.unpackbits(bitmap_index.between(start, stop))
        ).tolist() == sorted(row_indices[start:stop])


def test_sparse_rows_are_scored_without_densifying_to_float64():
    rng, levels = np.random.default_rng(3), []
    points = rng.normal(size=(2_000, 2_000)) * (rng.random((2_000, 2_000)) < 0.01)
    for depth in range(9):
        levels.append(
            nodes.create_leaf_nodes(
                np.arange(16).repeat(2**depth), rng.integers(1, 9, (16 * 2**depth, 3))
            )
        )
    for level in levels[:-1]:
        level["feature"] = rng.integers(2_000, size=len(level))
        level["threshold"] = rng.normal(0, 0.3, len(level))
    sparse_rows = SparseRows(
        lengths_to_offsets(np.count_nonzero(points, axis=1)),
        np.nonzero(points)[1],
        points[points != 0],
    )
    probability_sums, peak_bytes = measure_peak_memory(
        lambda: list(
            nodes.accumulate_probabilities(
                sparse_rows, levels, [(nodes.UNLIMITED_DEPTH, 0)]
            )
        )
    )
    assert peak_bytes < 4 * points.size

    node_indices = np.arange(16)[:, None]
    for level in levels[:-1]:
        node_indices = 2 * node_indices + (
            points[np.arange(len(points)), level["feature"][node_indices]]
            > level["threshold"][node_indices]
        )
    leaf_counts = levels[-1]["counts"][node_indices]
    np.testing.assert_array_equal(
        probability_sums[-1][:, 0],
        sum(leaf_counts / leaf_counts.sum(axis=2, keepdims=True)),
    )
