"""Running totals and row numbers for groups that are too large for a single task.

A window partitioned only by class would send the whole class through one task. Instead, the sort order is split into
buckets: rows are windowed within their bucket, and only the bucket totals are windowed per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, get_num_tasks

BUCKET_COLUMN = "_bucket"
# Buckets are hash-partitioned across tasks, so the load is balanced only with several buckets per task.
BUCKETS_PER_TASK = 2


def with_bucketed_running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of every measure within each group, ordered by (`BUCKET_COLUMN`, `order_col`)."""
    bucket_keys = [*group_cols, BUCKET_COLUMN]
    preceding_buckets = (
        Window.partitionBy(*group_cols)
        .orderBy(BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *bucket_keys,
            *(
                F.sum(name).over(preceding_buckets).alias(f"_before_{name}")
                for name in measures
            ),
        )
    )
    local_totals_df = bucketed_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in measures.items()}
    )
    return local_totals_df.join(offsets_df, bucket_keys).select(
        *(name for name in bucketed_df.columns if name != BUCKET_COLUMN),
        *(
            (F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name)
            for name in measures
        ),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    measures: Mapping[str, Column],
    n_rows: int | None = None,
) -> DataFrame:
    """Add the running sum of every measure within each group, ordered by a column of any sortable type.

    Buckets are range partitions of roughly equal size, and their number scales with the row count.
    `df` is scanned more than once, so it should be cached or checkpointed.
    """
    n_buckets = BUCKETS_PER_TASK * get_num_tasks(
        df.sparkSession, df.count() if n_rows is None else n_rows
    )
    partitioned_df = df.repartitionByRange(n_buckets, *group_cols, order_col)
    return with_bucketed_running_totals(
        checkpoint(partitioned_df.withColumn(BUCKET_COLUMN, F.spark_partition_id())),
        group_cols,
        order_col,
        measures,
    )


def with_row_index(
    df: DataFrame, order_col: str, output_col: str, n_rows: int
) -> DataFrame:
    """Add a 0-based index to the `n_rows` rows, ordered by a unique column of any sortable type."""
    numbered_df = with_running_totals(df, [], order_col, {output_col: F.lit(1)}, n_rows)
    return numbered_df.withColumn(output_col, (F.col(output_col) - 1).cast("int"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `output_col`.

    Spark also applies the limit on the map side, so each task shuffles at most `n` rows of a skewed group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)
