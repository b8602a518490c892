"""Persist fitted models as JSON metadata and a Parquet table of named arrays, for reuse on other corpora."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from moodmill.models.storage import read_model, save_model


def save_arrays(
    spark: SparkSession,
    path: str,
    kind: str,
    arrays: Mapping[str, np.ndarray],
    **settings: Any,
) -> None:
    """Save the arrays and settings of a model of the given `kind` to a new folder."""
    table = pa.table(
        {
            "name": list(arrays),
            "type": [array.dtype.name for array in arrays.values()],
            "shape": pa.array(
                [array.shape for array in arrays.values()], pa.list_(pa.int64())
            ),
            "values": pa.array(
                [array.astype(np.float64).ravel() for array in arrays.values()],
                pa.list_(pa.float64()),
            ),
        }
    )
    save_model(spark, path, {"kind": kind, **settings}, table)


def load_arrays(
    spark: SparkSession, path: str, kind: str
) -> tuple[dict[str, np.ndarray], dict[str, Any]]:
    """Load the arrays and settings written by `save_arrays`."""
    settings, parameters_df = read_model(spark, path)
    if settings["kind"] != kind:
        raise ValueError(
            f"The model at {path} is of the kind {settings['kind']!r}, not {kind!r}"
        )
    table = parameters_df.toArrow()
    entries = zip(table.drop_columns("values").to_pylist(), table["values"])
    arrays = {
        meta["name"]: data.values.to_numpy().astype(meta["type"]).reshape(meta["shape"])
        for meta, data in entries
    }
    return arrays, settings
