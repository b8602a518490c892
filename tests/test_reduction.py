"""Test summing float32 and float64 partial aggregates, whether collected directly or reduced by Spark."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from moodmill.operators import reduction
from moodmill.operators.reduction import (
    MOST_COLLECTED_PARTS,
    serialize_batches,
    sum_over_partitions,
    deserialize_batches,
)


@pytest.mark.parametrize("n_partitions", [3, MOST_COLLECTED_PARTS + 1])
def test_sums_preserve_array_precision_and_shape(spark, n_partitions):
    float32_values = np.zeros((3, 100), np.float32)
    float32_values[2, 90:] = 0.1
    float64_values = np.array([1 + 2.0**-40, 0.0])

    def aggregate_partition(batches):
        (row_id,) = (value for batch in batches for value in batch["id"].to_pylist())
        return [
            float32_values,
            float64_values,
            None if row_id else np.array([[2**40 + 1]]),
        ]

    sums = sum_over_partitions(
        spark.range(0, n_partitions, 1, n_partitions), n_partitions, aggregate_partition
    )
    expected = [
        n_partitions * float32_values.astype(float),
        n_partitions * float64_values,
        np.array([[2.0**40 + 1]]),
    ]
    assert [array.tolist() for array in sums] == [array.tolist() for array in expected]


def test_batch_serialization_round_trips_with_one_row_per_batch(spark):
    df = spark.range(0, 500, 1, 2).selectExpr(
        "id", "struct(array_repeat(id / 7, int(id % 3)) AS values) AS vector"
    )
    serialized = serialize_batches(df).toArrow()
    assert serialized.num_rows == 2
    assert [
        row
        for batch in deserialize_batches(serialized.to_batches())
        for row in batch.to_pylist()
    ] == df.toArrow().to_pylist()


def test_float32_sums_are_collected_without_upcasting(spark, monkeypatch):
    collected_bytes = []
    original_add_up = reduction._add_up
    monkeypatch.setattr(reduction, "MOST_COLLECTED_PARTS", 1)
    monkeypatch.setattr(
        reduction,
        "_add_up",
        lambda partials: collected_bytes.append(partials.nbytes)
        or original_add_up(partials),
    )
    float32_values = np.random.default_rng(2).random(20_000, np.float32)
    float64_values = np.array([1 + 2.0**-40])
    sums = sum_over_partitions(
        spark.range(0, 3, 1, 3),
        3,
        lambda batches: [float64_values, float32_values],
        np.float32,
    )
    expected = [
        3 * float64_values,
        (3 * float32_values.astype(float)).astype(np.float32),
    ]
    assert [array.tolist() for array in sums] == [array.tolist() for array in expected]
    assert sum(collected_bytes) < 1.25 * float32_values.nbytes


def test_sum_task_releases_unused_memory_on_completion(monkeypatch):
    mock_pool, mock_df = Mock(), Mock()
    monkeypatch.setattr(pa, "system_memory_pool", lambda: mock_pool)
    mock_df.mapInArrow = lambda task, schema: Mock(
        toArrow=lambda: pa.Table.from_batches(list(task(iter([]))))
    )
    (total,) = sum_over_partitions(mock_df, 1, lambda batches: [np.ones(3)])
    assert total.tolist() == [1, 1, 1]
    mock_pool.release_unused.assert_called_once()
