"""Skew-resistant joins against lookup tables, where one join key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from moodmill.arrays import flatten_lists, to_list_array
from moodmill.execution import checkpoint, parallelism
from moodmill.functions.literals import named
from moodmill.operators.ranking import with_row_index

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SLOTS = 2**21
UNSALTED_ROWS = 2**16
FEWEST_ROWS_PER_SALT = 10_000
ROWS_PER_SALT = 250_000


def rows_per_salt(spark: SparkSession, n_rows: int | None) -> int:
    """Return the target row count per salted key: half of `n_rows` per core, clamped to fixed bounds."""
    target_rows = (
        ROWS_PER_SALT if n_rows is None else n_rows // (2 * parallelism(spark))
    )
    return min(max(target_rows, FEWEST_ROWS_PER_SALT), ROWS_PER_SALT)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Return a conservative estimate of a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0).cast("bigint"),
        )
    base_bytes = F.lit(16).cast("bigint")
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return F.coalesce(array_bytes, base_bytes)
    return (
        base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
        if isinstance(data_type, StringType | BinaryType)
        else base_bytes
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table is within the broadcast row and byte limits, measured on the cluster."""
    row_bytes = _estimate_value_bytes(
        F.struct(*map(named, table.columns)), table.schema
    )
    n_rows, n_bytes = table.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def size_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    salt_columns: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Left-join `table` to `rows`, using a broadcast join if its measured size allows and `salted_join` otherwise."""
    table = checkpoint(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, "left")
    return salted_join(rows, table, on, salt_columns, n_rows)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    salt_columns: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Left-join `table` to `rows`, salting hot keys to spread their rows across several tasks.

    Only the `table` rows of hot keys are replicated. `salt_columns` must vary among rows with the same join key.
    Hot key detection is skipped if `n_rows` shows that the whole input fits in one task.
    """
    if n_rows is not None and n_rows <= UNSALTED_ROWS:
        return rows.join(table, on, "left")
    hot_keys = checkpoint(
        rows.groupBy(F.xxhash64(on).alias("_hot"))
        .agg(
            F.ceil(F.count("*") / rows_per_salt(rows.sparkSession, n_rows)).alias(
                "_salts"
            )
        )
        .filter(F.col("_salts") > 1)
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return rows.join(table, on, "left")

    # Hash keys into a fixed number of buckets to bound the broadcast size, however many hot keys there are.
    def get_bucket(key_hash: Column) -> Column:
        return (
            key_hash
            if n_hot_keys <= HOT_KEY_SLOTS
            else F.pmod(key_hash, F.lit(HOT_KEY_SLOTS))
        )

    salt_counts = hot_keys.groupBy(get_bucket(F.col("_hot")).alias("_hot")).agg(
        F.max("_salts").alias("_salts")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(salt_counts),
            get_bucket(F.xxhash64(on)) == F.col("_hot"),
            "left",
        )
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(F.xxhash64(*salt_columns), n_salts))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [on, "_salt"], "left").drop("_salt")


class ArrowTransform(NamedTuple):
    """An Arrow array-to-array function and its Spark return type."""

    compute: Callable[[pa.Array], pa.Array]
    result_type: str


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with a unique key, such as lemmas, a vocabulary, category codes or phrases.

    A table within the broadcast limits is held as an Arrow table and sent to the tasks, so lookups need no
    shuffle. A larger one stays distributed and is applied with salted joins. Both strategies return the
    same rows.
    """

    spark: SparkSession
    key: str
    schema: StructType
    entries: pa.Table | DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> LookupTable:
        """Materialize `df` once, and collect it to the driver only if it is within both broadcast limits."""
        entries = checkpoint(df)
        return cls(
            df.sparkSession,
            key,
            df.schema,
            entries.toArrow() if fits_broadcast(entries) else entries,
        )

    @classmethod
    def numbered(cls, df: DataFrame, key: str, index_column: str) -> LookupTable:
        """Build a lookup table with an additional zero-based index column, assigned in key order."""
        lookup = cls.of(df, key)
        if lookup.is_small:
            indices = pa.array(np.arange(lookup.size, dtype=np.int32))
            entries = lookup.entries.sort_by(key).append_column(index_column, indices)
        else:
            entries = checkpoint(
                with_row_index(lookup.entries, key, index_column, lookup.size)
            )
        return cls(
            lookup.spark,
            key,
            StructType([*lookup.schema, StructField(index_column, IntegerType())]),
            entries,
        )

    @property
    def is_small(self) -> bool:
        return isinstance(self.entries, pa.Table)

    @cached_property
    def size(self) -> int:
        return self.entries.num_rows if self.is_small else self.entries.count()

    @cached_property
    def table(self) -> DataFrame:
        """The entries as a DataFrame, without recomputing them."""
        return (
            self.spark.createDataFrame(self.entries, self.schema)
            if self.is_small
            else self.entries
        )

    def save(self, path: str) -> None:
        (self.table.coalesce(1) if self.is_small else self.table).write.parquet(path)

    def join(
        self,
        rows: DataFrame,
        projection: DataFrame,
        on: str,
        salt_columns: Sequence[str],
    ) -> DataFrame:
        """Left-join a `projection` of `table` to `rows`."""
        if self.is_small:
            return rows.join(F.broadcast(projection), on, "left")
        return salted_join(rows, projection, on, salt_columns)

    def look_up_each(
        self,
        rows: DataFrame,
        row_key: str,
        keys: Column,
        fields: Sequence[str],
        transform: ArrowTransform | None = None,
    ) -> DataFrame:
        """Add `found`, an array with one struct of `fields` per element of `keys`. Unmatched keys get null fields.

        If given, `transform` is applied to these arrays to produce `found`, which avoids a round trip to the JVM.
        """
        found_type = ArrayType(
            StructType([self.schema[name] for name in fields]).toNullable()
        )
        if not self.is_small:
            joined = rows.join(
                self._find_by_join(rows, row_key, keys, fields), row_key, "left"
            )
            found = F.coalesce("found", F.array().cast(found_type))
            return joined.withColumn(
                "found", F.arrow_udf(*transform)(found) if transform else found
            )
        find = self.finder(fields)

        def look_up(key_lists: pa.Array) -> pa.Array:
            found = find(key_lists)
            return transform.compute(found) if transform else found

        return rows.withColumn(
            "found",
            F.arrow_udf(look_up, transform.result_type if transform else found_type)(
                keys
            ),
        )

    def finder(self, fields: Sequence[str]) -> Callable[[pa.Array], pa.Array]:
        """Return an executor-side function that maps lists of keys to `found` arrays. Requires a small table."""
        table_keys = self.entries[self.key].combine_chunks()
        columns = [self.entries[name].combine_chunks() for name in fields]

        def find(key_lists: pa.Array) -> pa.Array:
            offsets, flat_keys = flatten_lists(key_lists)
            indices = pc.index_in(flat_keys, value_set=table_keys)
            return to_list_array(
                offsets,
                pa.StructArray.from_arrays([c.take(indices) for c in columns], fields),
            )

        return find

    def replace_each(
        self, rows: DataFrame, row_key: str, column: str, field: str
    ) -> DataFrame:
        """Replace each element of the array `column` with its `field` value, keeping elements that have none."""
        if not self.is_small:
            found = self.look_up_each(rows, row_key, F.col(column), [field])
            replaced = F.zip_with(
                F.col("found")[field], column, lambda value, key: F.coalesce(value, key)
            )
            return found.withColumn(column, replaced).drop("found")
        table_keys, values = (
            self.entries[name].combine_chunks() for name in (self.key, field)
        )

        def replace(key_lists: pa.Array) -> pa.Array:
            offsets, flat_keys = flatten_lists(key_lists)
            return to_list_array(
                offsets,
                pc.coalesce(
                    values.take(pc.index_in(flat_keys, value_set=table_keys)), flat_keys
                ),
            )

        return rows.withColumn(
            column, F.arrow_udf(replace, ArrayType(self.schema[field].dataType))(column)
        )

    def _find_by_join(
        self, rows: DataFrame, row_key: str, keys: Column, fields: Sequence[str]
    ) -> DataFrame:
        exploded = rows.select(row_key, F.posexplode(keys).alias("_place", "_key"))
        entries = self.table.select(F.col(self.key).alias("_key"), *fields)
        ordered_entries = F.sort_array(
            F.collect_list(F.struct("_place", F.struct(*fields).alias("entry")))
        )
        matched = salted_join(exploded, entries, "_key", [row_key, "_place"])
        return matched.groupBy(row_key).agg(ordered_entries["entry"].alias("found"))
