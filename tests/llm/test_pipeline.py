"""Test each stage of the corpus pipeline with injected test cases and edge-case rows."""

import zlib
from itertools import accumulate

import numpy as np

import corpus_pipeline
from moodmill.sources.tables import stored
from tests.llm.support import LONG_TEXT, corpus, generate_text, with_conflicting_columns
from tests.llm.test_tokens import reference_token_ids
from tests.support import collect_rows, table


def test_each_stage_processes_previous_stage_output(spark, small_folder, tmp_path):
    benchmark_text = table(small_folder, "benchmark")[0]["text"]
    injected_texts = {
        40: None,
        41: "",
        42: "12 !!",
        43: generate_text(0, 900),
        44: generate_text(1, 900) + " ka",
    }
    injected_texts[45] = f"{generate_text(99, 50)} {benchmark_text}"
    texts = (
        [generate_text(seed, 900) for seed in range(40)]
        + list(injected_texts.values())
        + [generate_text(2, 900), generate_text(98, 9), LONG_TEXT]
    )
    doc_ids = [*range(40), *injected_texts, 2, None, 46]
    sources = ["a", "b", "c", "c", "c", "c", None] * 7
    documents_df = with_conflicting_columns(
        corpus(spark, texts, doc_ids, lang=[None] + ["xx"] * 48, source=sources)
    )

    stage_outputs, columns = [], documents_df.columns
    for name, stage in corpus_pipeline.STAGES:
        documents_df = stored(
            stage(spark, documents_df, small_folder), str(tmp_path / name)
        )
        stage_outputs.append(collect_rows(documents_df))
    filtered, deduplicated, decontaminated, mixed, tokenized = stage_outputs
    assert all(list(rows[0]) == columns for rows in stage_outputs[:-1])
    assert {row["doc_id"] for row in filtered} == {
        *range(40),
        43,
        44,
        45,
        46,
        None,
    } and len(filtered) == 46
    assert {row["doc_id"] for row in deduplicated} == {
        *range(40),
        45,
        46,
        None,
    } and len(deduplicated) == 43
    assert {row["doc_id"] for row in decontaminated} == {*range(40), 46, None}
    assert all(row in decontaminated for row in mixed) and all(
        mixed.count(row) == 3 for row in decontaminated if row["source"] == "a"
    )

    mixed.sort(key=lambda row: -1 if row["doc_id"] is None else row["doc_id"])
    encoded = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids([row["text"] for row in mixed])
    ]
    assert [
        tuple(row.values()) for row in sorted(tokenized, key=lambda row: row["start"])
    ] == [
        (row["doc_id"], start, len(token_ids), zlib.crc32(token_ids))
        for row, token_ids, start in zip(
            mixed, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql("SELECT 1L AS item_id, 'question' AS text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
