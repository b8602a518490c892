"""Model persistence. A saved model is a Parquet table of parameters plus a JSON metadata file."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodmill.sources import files


def save_model(
    spark: SparkSession,
    path: str,
    metadata: dict[str, Any],
    table: pa.Table | DataFrame,
) -> None:
    """Save a model to `path`. The metadata file is written last, so its presence marks a complete write."""
    df = (
        spark.createDataFrame(table).coalesce(1)
        if isinstance(table, pa.Table)
        else table
    )
    df.write.parquet(f"{path}/parameters")
    files.write_json(spark, f"{path}/model.json", metadata)


def read_model(spark: SparkSession, path: str) -> tuple[dict[str, Any], DataFrame]:
    """Return the metadata and parameter table of a saved model."""
    metadata = files.read_json(spark, f"{path}/model.json", "the saved model")
    return metadata, spark.read.parquet(f"{path}/parameters")
