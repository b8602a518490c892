"""Test stratified splits, fold assignment, resampling and running totals on generated rows."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.functions.vectors import assemble_vector
from moodmill.models.base import TrainingSet
from moodmill.operators import balancing, lookup, sampling
from moodmill.operators.ranking import with_running_totals
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


def make_scored_df(spark, n_rows):
    return spark.range(n_rows).withColumn(
        "score", F.expr("CAST(greatest(id % 9 - 3, 1) AS INT)")
    )


@pytest.mark.parametrize("n_rows", [0, 1, 7, 20, 50_000])
def test_split_sizes_are_exact(spark, n_rows):
    rows = collect_rows(
        sampling.stratified_split(make_scored_df(spark, n_rows), "score", "id")
    )
    assert len(rows) == n_rows
    split_sizes = Counter((row["score"], row["split"]) for row in rows)
    assert split_sizes == brute_force.compute_split_sizes(row["score"] for row in rows)


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = make_scored_df(spark, 20_000)
    rows = collect_rows(sampling.stratified_split(df, "score", "id"))
    assert_same_rows(
        collect_rows(
            sampling.stratified_split(
                df.orderBy(F.desc("id")).repartition(3), "score", "id"
            )
        ),
        rows,
    )
    assert rows != collect_rows(sampling.stratified_split(df, "score", "id", seed=1))
    assert (
        abs(
            np.corrcoef(
                [row["id"] for row in rows], [row["split"] == "test" for row in rows]
            )[0, 1]
        )
        < 0.03
    )


def test_count_based_boundary_refinement_gives_same_split(spark, monkeypatch):
    df = make_scored_df(spark, 50_000)
    rows = collect_rows(sampling.stratified_split(df, "score", "id"))
    monkeypatch.setattr(sampling, "MAX_SORTED_HASHES", 250)
    assert collect_rows(sampling.stratified_split(df, "score", "id")) == rows


def test_random_folds_differ_by_at_most_one_row_per_label(spark):
    df = make_scored_df(spark, 1_003)
    class_sizes = sampling.count_class_sizes(df, "score")
    fold_sizes = Counter(
        (row["score"], row["fold"])
        for row in collect_rows(
            sampling.assign_random_folds(df, "score", "id", class_sizes)
        )
    )
    assert all(
        fold_sizes[score, fold] in (size // 5, size // 5 + 1)
        for score, size in class_sizes.items()
        for fold in range(5)
    )


def test_sampling_with_replacement_is_uniform_and_can_oversample_tiny_class(
    spark, monkeypatch
):
    df = make_scored_df(spark, 27)
    sample_sizes = {1: 30, 5: 9_000}
    class_sizes = sampling.count_class_sizes(df, "score")
    unsalted_rows = collect_rows(
        sampling.sample_with_replacement(df, "score", "id", class_sizes, sample_sizes)
    )
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    assert_same_rows(
        collect_rows(
            sampling.sample_with_replacement(
                df.repartition(2), "score", "id", class_sizes, sample_sizes
            )
        ),
        unsalted_rows,
    )
    assert sorted(row["j"] for row in unsalted_rows if row["score"] == 5) == list(
        range(9_000)
    )
    draw_counts = Counter(row["id"] for row in unsalted_rows if row["score"] == 5)
    assert draw_counts == pytest.approx(dict.fromkeys((8, 17, 26), 3_000), abs=200)


@pytest.mark.parametrize(
    ("sizes", "action"),
    [
        ({"a": 100, "b": 5}, "none"),
        ({"a": 9_998, "b": 1}, "oversample"),
        ({"a": 9_999, "b": 1}, "undersample"),
        ({}, "none"),
    ],
)
def test_choose_resampling_action(sizes, action):
    assert balancing.choose_resampling_action(sizes) == action


@pytest.mark.parametrize(
    ("method", "sizes"),
    [
        ("undersample", (2, 2)),
        ("oversample", (8, 8)),
        ("smote", (8, 8)),
        ("auto", (8, 2)),
    ],
)
def test_balanced_training_sets_keep_ids_unique(spark, method, sizes):
    df = spark.range(10).withColumns(
        {
            "label": F.expr("if(id < 8, 'Normal', 'Spam')"),
            "features": assemble_vector(["id"]),
        }
    )
    balanced = TrainingSet.of(df, 1).balanced(method)
    assert tuple(balanced.sizes.values()) == sizes
    assert balanced.rows.select("id").distinct().count() == sum(sizes)


def test_running_totals_across_extreme_keys(spark):
    keys = [-(2**63), *range(-5, 300), *range(2**62, 2**62 + 300), 2**63 - 1]
    df = spark.createDataFrame(
        [(key, key % 2, key % 7) for key in keys], "key bigint, own int, amount int"
    )
    rows = sorted(
        collect_rows(
            with_running_totals(df, ["own"], "key", {"total": F.col("amount")})
        ),
        key=lambda row: row["key"],
    )
    for group in (0, 1):
        expected = accumulate(key % 7 for key in keys if key % 2 == group)
        assert [row["total"] for row in rows if row["own"] == group] == list(expected)
