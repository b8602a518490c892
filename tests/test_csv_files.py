"""Test that CSV output is split into files small enough for a single task to read."""

from moodmill.sources import inputs


def test_large_partition_is_written_as_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "RECORDS_PER_CSV_FILE", 100)
    input_df = spark.range(0, 250, 1, 1).selectExpr(
        "id", "concat('line', char(10), id) AS text"
    )
    reloaded_df = inputs.round_trip_csv(input_df, str(tmp_path / "out"))
    assert len(reloaded_df.inputFiles()) == 3
    assert sorted(reloaded_df.collect()) == input_df.collect()
