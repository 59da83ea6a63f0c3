"""Helpers for text operators to materialize intermediate results and pass input columns through."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.values import quoted
from barloom.session import materialise, measure

_TUNING_DEFAULTS = {
    # Document rows are large; a default-sized Arrow batch would use most of a worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Split skewed join keys even if the next stage then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tune_session(spark: SparkSession) -> SparkSession:
    """Tune the session for large rows and skewed keys without overriding explicit settings."""
    for key, value in _TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in this context when the action ends.

    Otherwise the files remain until garbage collection, and a multi-step job needs disk space for
    all of its shuffles rather than just the largest. Spark reads this setting when a DataFrame is
    created, so the DataFrame that the action runs on must also be created inside the context.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory and clean up the upstream shuffle files."""
    with releasing_shuffles(tune_session(rows.sparkSession)):
        return materialise(rows.select("*"))


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the given SQL aggregates in the same pass."""
    with releasing_shuffles(tune_session(rows.sparkSession)):
        return measure(rows, **aggregates)


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that it can be joined back to rows with skewed keys.

    Spark splits a skewed join key only if both sides come directly from a shuffle. Without the hint
    it would run the final aggregation in the join's tasks, keeping each key in a single task.
    """
    return aggregated_df.hint("rebalance")


class PassthroughColumns:
    """Alias the input columns to numbered names so they cannot collide with working columns."""

    def __init__(self, rows: DataFrame) -> None:
        tune_session(rows.sparkSession)
        self._rows = rows
        self._hidden = {
            name: f"carried_{index}" for index, name in enumerate(rows.columns)
        }

    def beside(self, **working: Column) -> DataFrame:
        """Select the aliased input columns plus working columns computed from the originals."""
        aliased = (
            F.col(quoted(name)).alias(alias) for name, alias in self._hidden.items()
        )
        return self._rows.select(
            *aliased, *(value.alias(name) for name, value in working.items())
        )

    def column(self, name: str) -> Column:
        """Return the aliased column for an input column name."""
        return F.col(self._hidden[name])

    def without(self, name: str) -> PassthroughColumns:
        """Return a copy that excludes a column the operator has consumed."""
        remaining = copy(self)
        remaining._hidden = {
            original: alias
            for original, alias in self._hidden.items()
            if original != name
        }
        return remaining

    def restore(self, rows: DataFrame, *kept: str, **computed: Column) -> DataFrame:
        """Restore the input columns and append the outputs, replacing inputs of the same name."""
        outputs = {**{name: F.col(name) for name in kept}, **computed}
        columns = {
            name.lower() if name.lower() in outputs else name: F.col(alias)
            for name, alias in self._hidden.items()
        }
        return rows.select(
            *(value.alias(name) for name, value in (columns | outputs).items())
        )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns."""
    passthrough = PassthroughColumns(rows)
    working_df = passthrough.beside(fields=struct)
    field_names = working_df.schema["fields"].dataType.fieldNames()
    return passthrough.restore(
        working_df, **{name: F.col("fields")[name] for name in field_names}
    )
