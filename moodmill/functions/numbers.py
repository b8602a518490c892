"""Numeric expressions that handle missing values and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and +/-infinity with null."""
    return F.when(is_finite(value), value.cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
