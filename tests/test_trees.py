"""Test that trees match an exhaustive split search, regardless of how rows are partitioned into blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, create_local_df
from moodmill.functions.vectors import VECTOR_TYPE, assemble_vector
from moodmill.models.base import TrainingSet
from moodmill.models.trees import blocks, fit_forest, growth
from moodmill.models.trees.forest import Forest
from moodmill.models.trees.nodes import slice_trees
from moodmill.models.trees.recipes import ForestSettings
from moodmill.operators import reduction
from tests.support import collect_rows


def make_training_set(spark, points, labels):
    rows = (
        {
            "id": i,
            "label": str(label),
            "features": {"indices": np.flatnonzero(point), "values": point[point != 0]},
        }
        for i, (point, label) in enumerate(zip(points, labels))
    )
    df = create_local_df(
        spark, rows, f"id bigint, label string, features {VECTOR_TYPE}"
    )
    return TrainingSet.of(checkpoint(df), points.shape[1])


def generate_noisy_points(n_rows):
    """Return sparse, signed continuous features and noisy labels. The first feature has a very narrow range."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(n_rows, 6)) * (rng.random((n_rows, 6)) < 0.6)
    labels = (points[:, :3] + rng.normal(0, 0.5, (n_rows, 3))).argmax(axis=1)
    points[:, 0] = 1_000 + points[:, 0] / 100
    return points, labels


def impurity(labels, criterion):
    class_probs = np.unique(labels, return_counts=True)[1] / len(labels)
    return len(labels) * (
        1 - class_probs @ class_probs
        if criterion == "gini"
        else -class_probs @ np.log(class_probs)
    )


def rules(forest, width):
    return list(forest.rules(range(width)))


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_merged_and_refined_histograms_find_optimal_splits(
    spark, monkeypatch, criterion
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 200)
    points, labels = generate_noisy_points(600)
    tree = fit_forest(
        make_training_set(spark, points, labels),
        criterion=criterion,
        max_depth=3,
        min_samples_leaf=9,
    )
    node_masks = {1: np.ones(len(points), dtype=bool)}
    for node in rules(tree, 6):
        node_mask = node_masks[node["node_id"]]
        assert node["n_rows"] == node_mask.sum()
        if node["feature"] is None:
            assert node["node_id"] >= 8 or node["gini"] == 0 or node["n_rows"] < 18
        else:
            candidate_masks = [
                node_mask & (values <= threshold)
                for values in points.T
                for threshold in values[node_mask]
            ]
            chosen_mask = node_mask & (points[:, node["feature"]] <= node["threshold"])
            chosen_impurity, *candidate_impurities = (
                impurity(labels[left_mask], criterion)
                + impurity(labels[node_mask & ~left_mask], criterion)
                for left_mask in [chosen_mask, *candidate_masks]
                if 9 <= left_mask.sum() <= node_mask.sum() - 9
            )
            assert chosen_impurity == pytest.approx(min(candidate_impurities))
            node_masks |= {
                2 * node["node_id"]: chosen_mask,
                2 * node["node_id"] + 1: node_mask & ~chosen_mask,
            }


def test_trees_are_independent_of_block_partitioning(spark, monkeypatch):
    data = make_training_set(spark, *generate_noisy_points(400))
    settings = {
        "n_estimators": 5,
        "bootstrap": True,
        "max_depth": 4,
        "max_features": 0.5,
        "criterion": "entropy",
    }
    single_block_rules = rules(fit_forest(data, **settings), 6)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(growth, "MAX_OPENED_BYTES", 2_000)
    monkeypatch.setattr(reduction, "MOST_COLLECTED_PARTS", 3)
    assert rules(fit_forest(data, **settings), 6) == single_block_rules


@pytest.mark.parametrize("rows_per_block", [120, 60])
def test_trees_sharing_split_searches_match_trees_trained_separately(
    spark, monkeypatch, rows_per_block
):
    data = make_training_set(spark, *generate_noisy_points(120)).with_random_folds()
    base_settings = {
        "n_estimators": 3,
        "bootstrap": True,
        "max_depth": 3,
        "max_features": 0.5,
    }
    grid = [base_settings | {"min_samples_leaf": size} for size in (20, 1, 6)] + [
        base_settings | {"criterion": "entropy"}
    ]
    expected = [rules(fit_forest(data, **settings), 6) for settings in grid]
    assert expected[0] != expected[1] != expected[2]

    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", rows_per_block)
    tree_params = np.concatenate(
        [ForestSettings(**settings).recipes(6) for settings in grid]
    )
    levels = growth.grow_trees(blocks.Blocks.of(data, len(tree_params)), tree_params)
    assert [
        rules(Forest(data.classes, slice_trees(levels, start, start + 3)), 6)
        for start in (0, 3, 6, 9)
    ] == expected


def test_split_threshold_is_exact_for_high_cardinality_feature(spark):
    feature = 4 + 4 * F.col("id") / 400_000
    label = F.when(F.col("id") < 200_040, "a").otherwise("b")
    df = spark.range(400_000).select(
        "id",
        label.alias("label"),
        assemble_vector([feature, F.lit(1.0)]).alias("features"),
    )
    nodes = rules(fit_forest(TrainingSet.of(df, 2), max_depth=6, min_samples_leaf=2), 2)
    assert [(node["n_rows"], node["gini"]) for node in nodes[1:]] == [
        (200_040, 0),
        (199_960, 0),
    ]


def test_constant_features_do_not_affect_splits(spark):
    points = np.random.default_rng(1).random((4_000, 32))
    labels = points[:, 7] >= np.sort(points[:, 7])[-30]
    padded_points = np.column_stack(
        (points, np.zeros(len(points)), np.ones(len(points)))
    )
    base_rules, padded_rules = (
        rules(fit_forest(make_training_set(spark, x, labels), max_depth=3), 34)
        for x in (points, padded_points)
    )
    assert base_rules == padded_rules and [node["n_rows"] for node in padded_rules] == [
        4_000,
        3_970,
        30,
    ]


def test_tree_without_max_depth_grows_until_leaves_are_pure(spark):
    values = np.arange(-20.0, 20.0)
    data = make_training_set(spark, values[:, None], values % 2)
    tree = fit_forest(data)
    assert len(tree.levels) == 40
    assert all(
        row["predicted"] == row["label"]
        for row in collect_rows(tree.predict(data.rows))
    )
