"""Compute fill values for missing-value imputation from training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.execution import checkpoint
from moodmill.functions.literals import named
from moodmill.functions.numbers import finite_or_null
from moodmill.operators.profiling import collect_column_stats, unpivot_non_null
from moodmill.operators.ranking import with_running_totals

# The rank error of the approximate median is at most 1/10,000 of the row count.
MEDIAN_ACCURACY = 10_000


def _mean(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(F.avg("value"))


def _median(values: DataFrame) -> DataFrame:
    """Compute the exact median without collecting a column's values in one task, as `percentile` would."""
    counts = checkpoint(
        values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    ranked = with_running_totals(
        counts, ["column_name"], "value", {"up_to": F.col("n")}
    )
    cum_count, total = F.col("up_to"), F.col("total")
    middle = ranked.join(totals, "column_name").filter(
        (2 * cum_count >= total) & (2 * (cum_count - F.col("n")) <= total)
    )
    return _mean(middle)


def _approximate_median(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name").agg(
        F.percentile_approx("value", 0.5, MEDIAN_ACCURACY)
    )


def _most_frequent(values: DataFrame) -> DataFrame:
    counts = values.groupBy("column_name", "value").count()
    return counts.groupBy("column_name").agg(
        F.min(F.struct(-F.col("count"), "value"))["value"]
    )


STRATEGIES = {
    "mean": _mean,
    "median": _median,
    "approximate_median": _approximate_median,
    "most_frequent": _most_frequent,
}


def numeric_fillers(
    train: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, float | None]:
    """Return the `strategy` statistic of each column's finite values, or None for a column that has none."""
    if not columns:
        return {}
    values = unpivot_non_null(
        train, {name: finite_or_null(named(name)) for name in columns}
    )
    return collect_column_stats(STRATEGIES[strategy](values), columns)


def category_fillers(train: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent value of each string column, breaking ties by ascending code point order."""
    if not columns:
        return {}
    return collect_column_stats(
        _most_frequent(
            unpivot_non_null(train, {name: named(name) for name in columns})
        ),
        columns,
    )
