"""Column helpers for null, NaN and infinite values.

In the lake, NaN marks a value that was received but is invalid, and null marks a value that does
not apply. Spark sorts NaN above every number and propagates it through most aggregates, so use
these helpers to exclude it explicitly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an expression unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(column(value)) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def finite_or_nan(value: ColumnOrName) -> Column:
    """Replace null and infinite values with NaN."""
    return finite_or_null(value).otherwise(math.nan)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(column(value), F.lit(None).cast("double"))


def null_to_nan(value: ColumnOrName) -> Column:
    """Replace null with NaN."""
    return F.coalesce(column(value), F.lit(math.nan))
