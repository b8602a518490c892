"""Small-file utilities for any Hadoop file system the session is configured for. None of them delete files."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Sequence
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError`, citing `description` and `path`, if the path or glob matches nothing."""
    if not exists(spark, path) and not glob_paths(spark, path):
        raise FileNotFoundError(f"Cannot read {description}: nothing found at {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def _create_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    _create_text_file(spark, path, json.dumps(content, indent=2, ensure_ascii=False))


def write_csv(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence[Any]]
) -> None:
    """Write a single CSV file from the driver, for reports whose size does not grow with the data."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *rows])
    _create_text_file(spark, path, buffer.getvalue())


def read_text(spark: SparkSession, path: str, description: str) -> str:
    """Read a small UTF-8 file. `description` is used in the error message if the file is missing."""
    require_path(spark, path, description)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_json(spark: SparkSession, path: str, description: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path, description))
