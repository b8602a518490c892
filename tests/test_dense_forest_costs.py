"""Test core utilization and per-task memory use of forests trained on a few dense features."""

import numpy as np

from moodmill.models.trees import blocks
from moodmill.models.trees.recipes import sample_weights, sample_features
from tests.test_tree_costs import make_open_nodes, build_sorted_block
from tests.test_trees import generate_noisy_points, make_training_set


def test_block_count_rounds_up_to_multiple_of_parallelism(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(blocks, "parallelism", lambda spark: 4)
    training_blocks = blocks.Blocks.of(
        make_training_set(spark, *generate_noisy_points(500)).with_random_folds(), 100
    )
    assert training_blocks.rows.rdd.getNumPartitions() == 8
    assert sorted(
        row_id
        for chunk in training_blocks.rows.select("ids").collect()
        for row_id in chunk.ids
    ) == list(range(500))


def test_small_nodes_are_scanned_in_batches():
    points = 1 + np.random.default_rng(8).random((40_000, 8))
    (block,) = blocks.Block.read(iter(build_sorted_block(points)))
    split_history = [
        blocks.Tests(
            np.arange(2**depth), np.full(2**depth, depth), np.full(2**depth, 1.5)
        )
        for depth in range(7)
    ]
    nodes = make_open_nodes(128, 8, bootstrap=True, max_features=4)
    batches = list(block.visit_features(nodes, split_history, 8))
    groups, entries, weights = map(np.concatenate, zip(*batches))
    assert max(len(batch.entries) for batch in batches) < len(entries) / 2

    bootstrap_weights = sample_weights(
        nodes.recipes["seed"][0], True, np.arange(len(points))
    )
    leaf_ids = (points[:, :7] > 1.5) @ 2 ** np.arange(6, -1, -1)
    _, candidate_features = sample_features(nodes.recipes[:1], nodes.keys[:1], 8)
    sampled_rows = np.flatnonzero(bootstrap_weights)
    expected = sorted(
        (leaf_ids[row] << 32 | feature, points[row, feature], bootstrap_weights[row])
        for row in sampled_rows
        for feature in candidate_features
    )
    assert list(zip(groups, block.values[entries], weights)) == expected
