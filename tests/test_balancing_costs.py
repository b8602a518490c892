"""Test the shuffle and checkpoint costs of class balancing on sparse vectors."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.execution import checkpoint
from moodmill.models.base import TrainingSet
from moodmill.operators.smote import generate_synthetic_rows
from tests.shuffles import measure_shuffle_bytes
from tests.test_neighbours import make_points_df, generate_high_dim_sparse_points


def make_nearly_balanced_data(spark, points):
    """Build a two-class training set whose minority class has 20 fewer rows than the majority class."""
    label_col = (
        F.when(F.col("id") < len(points) // 2 - 10, "few")
        .otherwise("many")
        .alias("label")
    )
    labelled_df = make_points_df(spark, "sparse", points).select(
        "id", label_col, F.col("vector").alias("features")
    )
    return TrainingSet.of(checkpoint(labelled_df), points.shape[1])


def test_smote_samples_base_rows_without_shuffling_their_vectors(spark):
    points = generate_high_dim_sparse_points(1_000)
    synthetic_rows = []
    training_set = make_nearly_balanced_data(spark, points)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: synthetic_rows.extend(
            generate_synthetic_rows(
                training_set.rows, training_set.width, training_set.sizes
            ).collect()
        ),
    )
    assert (
        len(synthetic_rows) == 20
        and shuffle_bytes / (12 * np.count_nonzero(points[:490])) < 4
    )


@pytest.mark.parametrize("method, most_copies", [("oversample", 0.5), ("smote", 2.1)])
def test_balancing_does_not_checkpoint_original_rows_again(spark, method, most_copies):
    points = generate_high_dim_sparse_points(1_000)
    training_set = make_nearly_balanced_data(spark, points)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    assert training_set.balanced(method).sizes == {"few": 510, "many": 510}
    added_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert 0 < added_bytes / (12 * np.count_nonzero(points)) < most_copies
