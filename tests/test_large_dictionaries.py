"""Test that results are unaffected by skewed join keys or lookup tables too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from moodmill.operators import lookup
from moodmill.queries import columns, text
from tests.support import assert_same_rows, collect_rows


def test_lookup_table_size_is_checked_before_collect(spark, monkeypatch):
    long_texts_df = spark.range(10).select(
        "id", F.array(F.struct(F.repeat(F.lit("x"), 1_000))).alias("texts")
    )
    assert lookup.LookupTable.of(long_texts_df, "id").is_small
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.delattr(type(long_texts_df), "toArrow")
    assert lookup.LookupTable.of(long_texts_df, "id").entries.count() == 10


@pytest.mark.parametrize("n_slots", [lookup.HOT_KEY_SLOTS, 1])
def test_salted_join_preserves_hot_null_and_unmatched_keys(spark, monkeypatch, n_slots):
    monkeypatch.setattr(lookup, "HOT_KEY_SLOTS", n_slots)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(3_000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    )
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert_same_rows(
        collect_rows(lookup.salted_join(skewed_df, lookup_df, "key", ["id"])),
        collect_rows(skewed_df.join(lookup_df, "key", "left")),
    )
