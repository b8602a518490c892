"""Helpers for column names and for embedding small fitted values and settings as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(existing_names: Iterable[str], candidate: str) -> str:
    """Return a temporary column name that doesn't collide with `existing_names`, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def complex_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested list or dict. Catalyst constant-folds the JSON parsing during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_by_class(
    label: Column, values: Mapping[Any, Any], value_type: str
) -> Column:
    """Look up the row's class label in `values`, returning null if it has no entry."""
    if not values:
        return F.lit(None).cast(value_type)
    position = F.array_position(F.lit(list(values)), label).cast("int")
    return F.get(
        complex_literal(list(values.values()), f"array<{value_type}>"), position - 1
    )
