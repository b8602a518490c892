"""Tests for shuffle volume and per-task memory usage during tree training."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from moodmill.arrays import SparseRows, to_sortable_pairs
from moodmill.models.trees import blocks, histograms
from moodmill.models.trees.histograms import Histogram
from moodmill.models.trees.recipes import ForestSettings, sample_weights


def build_histogram(groups, label_codes, values):
    order = np.lexsort((values, groups))
    groups = groups[order]
    label_codes = label_codes[order]
    values = values[order]
    return Histogram.of(
        [
            groups,
            histograms.assign_bins(values, groups, None),
            label_codes,
            np.ones(len(order)),
            values,
        ],
        3,
    )


def test_bins_are_packed_into_few_shuffle_rows_and_merge_to_global_histogram(
    monkeypatch,
):
    monkeypatch.setattr(histograms, "BINS_PER_STEP", 500)
    rng = np.random.default_rng(3)
    entries = (
        rng.integers(20, size=9_000),
        rng.integers(3, size=9_000),
        rng.normal(size=9_000),
    )
    block_histograms = [
        build_histogram(*(column[block::7] for column in entries)) for block in range(7)
    ]
    packed = pa.Table.from_batches(
        [hist.to_lines(hist.groups - hist.groups % 4) for hist in block_histograms]
    ).sort_by("part")
    assert packed.num_rows < sum(len(hist.groups) for hist in block_histograms) / 32

    merged = list(
        histograms.merge_partition_histograms(
            iter(packed.to_batches(max_chunksize=25)), None
        )
    )
    assert [np.unique(hist.groups).tolist() for hist in merged] == np.arange(
        20
    ).reshape(5, 4).tolist()
    for actual, expected in zip(
        map(np.hstack, zip(*merged)), build_histogram(*entries), strict=True
    ):
        np.testing.assert_array_equal(actual, expected)


def build_sorted_block(points):
    n_rows, width = points.shape
    vectors = SparseRows(
        np.arange(n_rows + 1) * width, np.tile(np.arange(width), n_rows), points.ravel()
    )
    columns = dict.fromkeys(("fold", "code", "shard"), np.zeros(n_rows, dtype=np.int32))
    table = pa.table(
        columns | {"id": np.arange(n_rows), "features": vectors.to_arrow()}
    )
    return list(blocks.sort_block(iter(table.to_batches(max_chunksize=7_000))))


def measure_peak_memory(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_reading_presorted_block_avoids_sort_memory_overhead():
    points = np.random.default_rng(4).integers(-50, 50, (20_000, 10)).astype(float)
    batches = build_sorted_block(points)
    (block,), peak_bytes = measure_peak_memory(
        lambda: list(blocks.Block.read(iter(batches)))
    )
    assert peak_bytes < 40 * points.size
    assert block.values.tolist() == [
        value for column in points.T for value in np.sort(column) if value
    ]
    features = np.repeat(np.arange(10), np.count_nonzero(points, axis=0))
    np.testing.assert_array_equal(points[block.owners, features], block.values)


def test_all_zero_rows_still_produce_a_block():
    (block,) = blocks.Block.read(iter(build_sorted_block(np.zeros((5, 2)))))
    assert (block.n_rows, len(block.values)) == (5, 0)
    assert not build_sorted_block(np.zeros((0, 2)))


def make_open_nodes(n_nodes, width, **settings):
    tree_params = ForestSettings(**settings).recipes(width).repeat(n_nodes)
    keys = np.ones(n_nodes, dtype=np.uint64)
    counts = np.ones((n_nodes, 1), dtype=np.int64)
    return blocks.OpenNodes(
        np.arange(n_nodes), keys, counts, np.full(n_nodes, 1 / n_nodes), tree_params
    )


def test_node_using_all_features_scans_whole_columns_in_batches():
    points = 1 + np.random.default_rng(6).random((10_000, 70))
    (block,) = blocks.Block.read(iter(build_sorted_block(points)))
    batches = list(block.visit_features(make_open_nodes(1, 70), [], 70))
    assert max(len(batch.entries) for batch in batches) < points.size / 2
    assert np.concatenate(
        [np.unique(batch.groups) for batch in batches]
    ).tolist() == list(range(70))
    np.testing.assert_array_equal(
        np.concatenate([batch.entries for batch in batches]), np.arange(points.size)
    )


@pytest.mark.parametrize(("highest", "bytes_per_node_and_row"), [(1.005, 1), (1.9, 3)])
def test_range_scan_over_many_small_nodes_uses_bounded_memory(
    highest, bytes_per_node_and_row
):
    points = 1 + np.random.default_rng(7).random((40_000, 8))
    (block,) = blocks.Block.read(iter(build_sorted_block(points)))
    split_history = [
        blocks.Tests(
            np.arange(2**depth), np.full(2**depth, depth), np.full(2**depth, 1.5)
        )
        for depth in range(7)
    ]
    nodes = make_open_nodes(128, 8, bootstrap=True)
    bounds = [to_sortable_pairs(np.full(128, 7), value) for value in (1.0, highest)]
    batches, peak_bytes = measure_peak_memory(
        lambda: list(block.visit_ranges(nodes, split_history, nodes.places, *bounds))
    )
    assert peak_bytes < bytes_per_node_and_row * 128 * len(points)

    groups, entries, weights = map(np.concatenate, zip(*batches))
    bootstrap_weights = sample_weights(
        nodes.recipes["seed"][0], True, np.arange(len(points))
    )
    row_indices = np.flatnonzero((points[:, 7] <= highest) & (bootstrap_weights > 0))
    leaves = (points[row_indices, :7] > 1.5) @ 2 ** np.arange(6, -1, -1)
    assert sorted(zip(block.owners[entries], groups, weights)) == list(
        zip(row_indices, leaves, bootstrap_weights[row_indices])
    )
