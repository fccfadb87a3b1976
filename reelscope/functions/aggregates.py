"""Aggregate expressions that return null, rather than an error or NaN, when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def as_exact_decimal(column_name: str) -> Column:
    """Cast a counter to decimal so that sums stay exact beyond 64 bits."""
    return col(column_name).cast("decimal(28,0)")


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    is_defined = (
        has_multiple_values(x) & has_multiple_values(y) & correlation.isNotNull()
    )
    return when(is_defined, clip(correlation, -1.0, 1.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to the range ``[low, high]``."""
    return greatest(lit(low), least(lit(high), value))
