"""Test helpers for reading tables and comparing results outside Spark."""

import csv
import json
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def read_csv_rows(file_or_dir):
    rows, input_path = [], Path(file_or_dir)
    for path in (
        [input_path] if input_path.is_file() else sorted(input_path.rglob("part-*.csv"))
    ):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_file(path):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _sort_key(row):
    non_float_values = [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return non_float_values, [
        value for _, value in sorted(row.items()) if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[column], expected_row[column], tolerance)
            for column in actual_row
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)
