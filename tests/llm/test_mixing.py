"""Test target sizes against an iterative redistribution reference, and sampling against its invariants."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from moodmill.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from moodmill.llm.queries import source_mix
from moodmill.operators import lookup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, table


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped.values())
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        targets |= newly_capped


def assert_matches_target_sizes(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_target_sizes(sizes).items():
        source_rows, rate = by_source[source], Fraction(target) / max(sizes[source], 1)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows))
            <= 1
        )
        assert abs(
            sum(row["size"] * row["copies"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)


@pytest.fixture(scope="module")
def skewed(spark):
    texts = (
        [generate_text(seed % 150, 1 + seed % 150) for seed in range(900)]
        + EDGE_CASE_TEXTS
        + [None, "tiny"]
    )
    sources = (
        ["hot", "hot", "é", None, "Z", "hot"] * 150
        + ["odd"] * len(EDGE_CASE_TEXTS)
        + ["A", "\U0001f600"]
    )
    return with_conflicting_columns(
        corpus(spark, texts, [*range(300), *range(300), *[None] * 311], source=sources)
    )


def test_query_matches_targets_on_sample_corpus(spark, sample_folder):
    documents = {row["doc_id"]: row for row in table(sample_folder, "documents")}
    result = source_mix(spark, sample_folder)
    rows = [
        row | {"source": documents[row["doc_id"]]["source"]}
        for row in collect_rows(result)
    ]
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: count_words(row["text"]) for doc_id, row in documents.items()
    }
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_matches_target_sizes(rows)


def test_plan_with_edge_cases_is_independent_of_partitioning(spark, skewed):
    weights = assign_cyclic_weights(skewed, (5, 2, 1))
    rows = collect_rows(plan_mix(skewed, weights))
    assert len(rows) == skewed.count()
    assert_matches_target_sizes(rows)
    assert_same_rows(collect_rows(plan_mix(skewed.repartition(7), weights)), rows)


def test_mix_samples_unmodified_rows_by_weight(spark, skewed):
    weights = spark.sql(
        "SELECT * FROM VALUES ('Z', 3.0), (NULL, 0.5), (NULL, 0.5), ('hot', NULL) AS t(source, weight)"
    )
    input_rows = collect_rows(skewed)
    mixed_rows = collect_rows(mix_documents(skewed, weights, budget_share=0.1))
    word_counts = Counter()
    budget = 0.1 * sum(count_words(row["text"]) for row in input_rows)
    for row in mixed_rows:
        assert row in input_rows
        word_counts[row["source"]] += count_words(row["text"])
    assert word_counts == pytest.approx(
        {"Z": 0.75 * budget, None: 0.25 * budget}, abs=150
    )


def test_plan_matches_targets_for_thousands_of_sources(spark):
    documents = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 2000 % 37 * (id % 2000 % 11)) AS text",
        "'host' || id % 2000 AS source",
    )
    assert_matches_target_sizes(
        collect_rows(plan_mix(documents, assign_cyclic_weights(documents, (5, 2, 1))))
    )


def test_invalid_or_missing_weights_yield_zero_copies(spark):
    documents = corpus(spark, ["two words"] * 5, source=list("abcde"))
    weight_rows = zip("abcd", [math.nan, math.inf, -1.0, 1e-30])
    rows = collect_rows(
        plan_mix(
            documents,
            spark.createDataFrame(weight_rows, "source string, weight double"),
        )
    )
    assert {row["source"]: row["copies"] for row in rows} == {
        "a": 0,
        "b": 0,
        "c": 0,
        "d": 3,
        "e": 0,
    }


def test_heavily_duplicated_row_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(lookup, "UNSALTED_ROWS", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    documents = spark.range(3_000).selectExpr(
        "if(id < 1500, id, NULL) doc_id", "'w' text", "'web' source", "1 _salt"
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        mixed_df = mix_documents(documents, assign_cyclic_weights(documents, [1]))
        rows = collect_rows(mixed_df.withColumn("task", F.spark_partition_id()))
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)
    rows_per_task = Counter(row["task"] for row in rows if row["doc_id"] is None)
    assert mixed_df.columns == documents.columns and len(rows) == 3_000
    assert rows_per_task.total() == 1_500 and max(rows_per_task.values()) < 600


def test_empty_table(spark):
    documents = corpus(spark, [])
    assert (
        mix_documents(documents, assign_cyclic_weights(documents, (5, 2, 1))).count()
        == 0
    )
