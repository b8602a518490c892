"""Tests for trees that evaluate a large number of candidate features at every node."""

import numpy as np

from moodmill.models.trees import blocks, fit_forest, growth, histograms
from moodmill.models.trees.forest import Forest
from moodmill.models.trees.recipes import ForestSettings
from tests.shuffles import measure_shuffle_bytes
from tests.test_trees import rules, make_training_set


def test_wide_tree_finds_exact_thresholds_without_shuffling_feature_values(
    spark, monkeypatch
):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(900, 600)) * (rng.random((900, 600)) < 0.3)
    labels = (points[:, :3] + rng.normal(0, 0.3, (900, 3))).argmax(axis=1)
    points[:, 0], points[:, 1] = 1_000 + points[:, 0] / 100, points[:, 1].round()
    data = make_training_set(spark, points, labels)
    levels = []
    single_block_rules = rules(fit_forest(data, max_depth=3), 600)

    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 450)
    training_blocks = blocks.Blocks.of(data.with_random_folds(), 1)
    tree_params = ForestSettings(max_depth=3).recipes(600)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: levels.extend(growth.grow_trees(training_blocks, tree_params))
    )
    assert rules(Forest(data.classes, levels), 600) == single_block_rules
    assert shuffle_bytes / (len(levels) - 1) < 4 * np.count_nonzero(points)


def test_initial_bin_edges_enclose_values_and_exclude_zero():
    magnitudes = np.array(
        [5e-324, 1e-310, 0.1, 1.0, 1.0625, np.finfo(float).max, np.inf]
    )
    values = np.append(magnitudes, -magnitudes)
    lower_edges, upper_edges = histograms.initial_bin_edges(values)
    assert (lower_edges <= values).all() and (values <= upper_edges).all()
    for edges in (lower_edges, upper_edges):
        assert np.sign(edges).tolist() == np.sign(values).tolist()
        assert (
            histograms.assign_bins(edges, None, None).tolist()
            == histograms.assign_bins(values, None, None).tolist()
        )
