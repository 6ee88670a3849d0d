"""Numeric column expressions shared across operators."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Supports Parquet filter pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), value)


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array, sent to the JVM as one JSON string and constant-folded to a literal."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )
