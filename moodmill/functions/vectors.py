"""Sparse feature vectors, represented as a struct of ascending `indices` and their `values`.

Unlike MLlib's vector type, plain structs can be built and accessed with SQL expressions. Absent terms
and indicators are omitted, while numeric input columns are stored even when they are zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_TYPE = "struct<indices: array<int>, values: array<double>>"


def sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse vector from arrays of indices and values."""
    return F.struct(
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def assemble_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble the given columns into a feature vector, preserving their order."""
    return sparse_vector(F.lit(list(range(len(columns)))), F.array(*columns))


def entries(vector: str, index: str = "feature", value: str = "value") -> Column:
    """Explode a vector into one row per stored entry."""
    return F.inline(F.arrays_zip(f"{vector}.indices", f"{vector}.values")).alias(
        index, value
    )


def _as_map(vector: Column) -> Column:
    return F.map_from_arrays(vector["indices"], vector["values"])


def to_dense(vector: Column, width: int) -> Column:
    """Convert a low-dimensional sparse vector to a dense array of length `width`."""
    zero_filled = F.transform(
        F.lit(list(range(width))),
        lambda index: F.coalesce(_as_map(vector)[index], F.lit(0.0)),
    )
    return F.when(F.size(vector["values"]) == width, vector["values"]).otherwise(
        zero_filled
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return F.sqrt(F.aggregate(vector["values"], F.lit(0.0), lambda acc, x: acc + x * x))


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate between two vectors: `start + fraction * (end - start)`."""

    def interpolate_entry(
        _index: Column, start_value: Column, end_value: Column
    ) -> Column:
        origin = F.coalesce(start_value, F.lit(0.0))
        return origin + fraction * (F.coalesce(end_value, F.lit(0.0)) - origin)

    merged = F.sort_array(
        F.map_entries(F.map_zip_with(_as_map(start), _as_map(end), interpolate_entry))
    )
    return sparse_vector(merged["key"], merged["value"])
