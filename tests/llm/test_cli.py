"""CLI tests for the corpus jobs, including models saved by one job and loaded by the next."""

import re

from pyspark.sql import functions as F

from moodmill.llm.cli import main
from moodmill.llm.corpus import read_documents, read_labels
from moodmill.llm.language import LanguageIdentifier
from moodmill.llm.quality import QualityClassifier
from moodmill.llm.queries import TOKENIZER_FILE
from moodmill.llm.token_shards import read_token_shards
from moodmill.llm.tokenizing import resolve_tokenizer_path
from tests.support import assert_same_rows, collect_rows


def run(job, **options):
    main(
        [
            job,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name.replace('_', '-')}", str(value))
            ),
        ]
    )


def test_loaded_models_match_freshly_fitted_models(spark, small_folder, tmp_path):
    data_path = f"{small_folder}/documents.parquet"
    documents = read_documents(spark, small_folder)
    run(
        "fit-quality",
        data=data_path,
        labels=f"{small_folder}/labels.parquet",
        model=tmp_path / "quality",
    )
    run("fit-languages", data=data_path, model=tmp_path / "languages")
    run(
        "score-quality",
        data=data_path,
        model=tmp_path / "quality",
        output=tmp_path / "scored",
    )
    run(
        "identify-languages",
        data=tmp_path / "scored",
        model=tmp_path / "languages",
        output=tmp_path / "both",
    )
    expected_columns = {
        "quality_score": QualityClassifier.fit(
            documents, read_labels(spark, small_folder)
        ).score("text"),
        "identified": LanguageIdentifier.fit(documents).identify("text"),
    }
    actual = collect_rows(spark.read.parquet(f"{tmp_path}/both"))
    assert_same_rows(
        actual, collect_rows(documents.withColumns(expected_columns)), tolerance=0
    )


def test_redaction_removes_emails_and_secrets(spark, sample_folder, tmp_path):
    data_path = f"{sample_folder}/documents.parquet"
    run("fit-secrets", data=data_path, model=tmp_path / "secrets")
    run(
        "redact-private",
        data=data_path,
        model=tmp_path / "secrets",
        output=tmp_path / "redacted",
    )
    redacted_text = " ".join(
        row.text for row in spark.read.parquet(f"{tmp_path}/redacted").collect()
    )
    assert (
        "<EMAIL>" in redacted_text
        and "<ASSIGN>" in redacted_text
        and not re.search("@|[0-9a-f]{24}", redacted_text)
    )


def test_mix_output_is_fingerprinted_and_written_as_token_shards(
    spark, small_folder, tmp_path
):
    mixed_path = tmp_path / "mixed"
    run(
        "mix",
        data=f"{small_folder}/documents.parquet",
        source_weights='{"src1": 1}',
        output=mixed_path,
    )
    run("fingerprint", data=mixed_path, output=tmp_path / "anchors")
    run(
        "write-tokens",
        data=mixed_path,
        tokenizer=resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=49_407,
        output=tmp_path / "tokens",
    )
    selected_ids = [
        row.doc_id
        for row in read_documents(spark, small_folder)
        .filter("source = 'src1'")
        .collect()
    ]
    assert sorted(
        row.key for row in read_token_shards(spark, f"{tmp_path}/tokens").collect()
    ) == sorted(3 * selected_ids)
    assert spark.read.parquet(f"{tmp_path}/anchors").filter(
        F.size("anchors") > 0
    ).count() == 3 * len(selected_ids)
