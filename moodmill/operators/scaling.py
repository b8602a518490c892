"""Feature scaling for numeric columns, using statistics fitted on the training set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.literals import named
from moodmill.functions.numbers import finite_or_null

METHODS = ("min_max", "max_abs", "standard")


class ColumnStats(NamedTuple):
    """Summary statistics of a column's finite training values. All fields are None if there are no such values."""

    minimum: float | None
    maximum: float | None
    mean: float | None
    deviation: float | None

    def scale(self, value: Column, method: str) -> Column:
        """Scale `value`. A zero divisor is treated as 1, and values outside the training range are not clipped."""
        if self.minimum is None:
            return F.lit(None).cast("double")
        is_constant = self.minimum == self.maximum
        offset, divisor = {
            "min_max": (self.minimum, self.maximum - self.minimum),
            "max_abs": (0.0, max(abs(self.minimum), abs(self.maximum))),
            "standard": (
                (self.minimum, 0.0) if is_constant else (self.mean, self.deviation)
            ),
        }[method]
        return (finite_or_null(value) - offset) / (divisor or 1.0)


def fit_column_stats(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the statistics for all methods in one scan. Unlike MLlib, uses the population standard deviation."""
    if not columns:
        return {}
    values = [finite_or_null(named(name)) for name in columns]
    row = train_df.agg(
        *(F.array(F.min(v), F.max(v), F.avg(v), F.stddev_pop(v)) for v in values)
    ).first()
    return {name: ColumnStats(*stats) for name, stats in zip(columns, row)}


def scale_columns(
    df: DataFrame, column_stats: dict[str, ColumnStats], method: str
) -> DataFrame:
    """Scale every column that has fitted statistics in `column_stats`."""
    return df.withColumns(
        {name: stats.scale(named(name), method) for name, stats in column_stats.items()}
    )


def l2_normalise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each row's `columns` by their L2 norm. All-zero rows are left unchanged."""
    norm = reduce(F.hypot, map(named, columns), F.lit(0.0))
    divisor = F.when(F.col("_length") > 0, F.col("_length")).otherwise(1.0)
    with_norm_df = df.withColumn("_length", norm)
    return with_norm_df.withColumns(
        {name: named(name) / divisor for name in columns}
    ).drop("_length")
