"""Profile a table before preprocessing: missing values, distinct counts and column roles."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

from moodmill.execution import collect_bounded
from moodmill.functions.hashing import fingerprint
from moodmill.functions.literals import named
from moodmill.functions.numbers import finite_or_null
from moodmill.functions.text import trim_to_null

NUMERIC = "numeric"
CATEGORICAL = "categorical"
TEXT = "text"
TARGET = "target"
OTHER = "other"
FEATURE_ROLES = (NUMERIC, CATEGORICAL, TEXT)
MAX_CATEGORIES = 50
# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6%.
SKETCH_BITS = 15


def string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim the given string columns (all of them by default) and replace empty strings with null."""
    names = string_columns(df) if columns is None else columns
    return df.withColumns({name: trim_to_null(named(name)) for name in names})


def require_columns(df: DataFrame, columns: Sequence[str], purpose: str) -> None:
    """Raise a ValueError that mentions `purpose` if any of `columns` is missing from `df`."""
    if missing_cols := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"Unknown {purpose} {missing_cols}; the input has the columns {df.columns}"
        )


def drop_columns(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Drop `columns`. Unknown columns raise an error if `strict` is set and are ignored otherwise."""
    if strict:
        require_columns(df, columns, "columns to drop")
    return df.drop(*columns)


def is_missing(df: DataFrame, column: str) -> Column:
    """Return a condition that is true where `column` is null, a non-finite number or a blank string."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, FractionalType):
        return finite_or_null(named(column)).isNull()
    if isinstance(data_type, StringType):
        return trim_to_null(named(column)).isNull()
    return named(column).isNull()


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a condition that is true for rows with no missing values in `columns`."""
    return reduce(
        operator.and_, (~is_missing(df, column) for column in columns), F.lit(True)
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of `columns`."""
    return df.filter(is_complete(df, columns))


def count_missing(df: DataFrame) -> DataFrame:
    """Return one row (`column_name`, `n_rows`, `n_missing`) per column, computed in a single scan."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(is_missing(df, name)).alias("n_missing"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def unpivot_non_null(df: DataFrame, value_exprs: Mapping[str, Column]) -> DataFrame:
    """Unpivot `value_exprs` into (`column_name`, `value`) rows, dropping nulls, so that one scan covers all columns."""
    structs = (
        F.struct(F.lit(name).alias("column_name"), expr.alias("value"))
        for name, expr in value_exprs.items()
    )
    return df.select(F.inline(F.array(*structs))).filter(F.col("value").isNotNull())


def collect_column_stats(
    stats_df: DataFrame, columns: Sequence[str], default: object = None
) -> dict:
    """Collect (column name, statistic) rows into a dict, using `default` for any of `columns` without a row."""
    return dict.fromkeys(columns, default) | dict(
        collect_bounded(stats_df, len(columns), "columns")
    )


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the exact number of distinct non-null values in each of the given string columns."""
    if not columns:
        return {}
    unpivoted_df = unpivot_non_null(df, {name: named(name) for name in columns})
    distinct_df = unpivoted_df.select("column_name", fingerprint("value")).distinct()
    return collect_column_stats(distinct_df.groupBy("column_name").count(), columns, 0)


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], threshold: int
) -> dict[str, int]:
    """Estimate distinct counts with HyperLogLog sketches, which shuffle kilobytes rather than every distinct string.

    Columns whose estimate is close to `threshold` are recounted exactly, which is cheap at such low
    cardinality. The result can therefore be compared reliably with `threshold`.
    """
    if not columns:
        return {}
    unpivoted_df = unpivot_non_null(df, {name: named(name) for name in columns})
    sketch = F.hll_sketch_agg(F.xxhash64("value"), SKETCH_BITS)
    estimates = collect_column_stats(
        unpivoted_df.groupBy("column_name").agg(F.hll_sketch_estimate(sketch)),
        columns,
        0,
    )
    borderline_cols = [
        name
        for name in columns
        if abs(estimates[name] - threshold) <= 2 + threshold // 10
    ]
    return estimates | count_distinct_values(df, borderline_cols)


def infer_column_role(
    data_type: DataType, n_distinct: int | None, max_categories: int = MAX_CATEGORIES
) -> str:
    """Infer a column's role from its type. Strings are categorical up to `max_categories` distinct values, else text."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    if isinstance(data_type, StringType):
        return CATEGORICAL if n_distinct <= max_categories else TEXT
    return OTHER
