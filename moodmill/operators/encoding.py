"""Ordinal and one-hot encoding of the categories seen in training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import run_concurrently, union_all
from moodmill.functions.literals import named
from moodmill.operators.lookup import LookupTable

UNSEEN_CODE = -1


def code_column_name(column: str) -> str:
    return f"{column}_code"


@dataclass(frozen=True)
class CategoryEncoder:
    """Maps each string column's training values to zero-based codes in code point order."""

    categories: dict[str, LookupTable]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Assign a code to each distinct non-null value of each of the string `columns`."""

        def fit_column(column: str) -> LookupTable:
            values = train.select(named(column).alias("value")).dropna().distinct()
            return LookupTable.numbered(values, "value", "code")

        fitted = run_concurrently(
            train.sparkSession, *(partial(fit_column, column) for column in columns)
        )
        return cls(dict(zip(columns, fitted)))

    def encode(self, df: DataFrame, key: str) -> DataFrame:
        """Add `<column>_code` for every column, using -1 for unseen values and null for missing ones."""
        for column, lookup in self.categories.items():
            entries = lookup.table.select(
                F.col("value").alias("_value"), F.col("code").alias("_code")
            )
            joined = lookup.join(
                df.withColumn("_value", named(column)), entries, "_value", [key]
            )
            code = F.when(
                F.col("_value").isNotNull(), F.coalesce("_code", F.lit(UNSEEN_CODE))
            )
            df = joined.withColumn(code_column_name(column), code).drop(
                "_value", "_code"
            )
        return df

    @property
    def n_indicators(self) -> int:
        return sum(lookup.size for lookup in self.categories.values())

    def indicator_index(self, column: str, code: Column) -> Column:
        """Return the one-hot index of `code` across all columns, or null for an unseen or missing value."""
        offsets = accumulate(
            (lookup.size for lookup in self.categories.values()), initial=0
        )
        return F.when(code >= 0, code + dict(zip(self.categories, offsets))[column])

    def table(self) -> DataFrame:
        """Return all categories as rows of (`column_name`, `value`, `code`, `indicator`, `indicator_index`)."""
        return union_all(
            lookup.table.select(
                F.lit(column).alias("column_name"),
                "value",
                "code",
                one_hot_column_name(column, F.col("value")).alias("indicator"),
                self.indicator_index(column, F.col("code")).alias("indicator_index"),
            )
            for column, lookup in self.categories.items()
        )

    def save(self, path: str) -> None:
        if self.categories:
            self.table().write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> CategoryEncoder:
        def read_lookup(column: str) -> LookupTable:
            entries = spark.read.parquet(path).filter(F.col("column_name") == column)
            return LookupTable.of(entries.select("value", "code"), "value")

        return cls({column: read_lookup(column) for column in columns})


def one_hot_column_name(column: str, value: Column) -> Column:
    """Return the name of the one-hot indicator column for `value`."""
    return F.concat(F.lit(f"{column}_"), value)
