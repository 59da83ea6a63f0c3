"""Ordered window operations on series that are too large for a single task.

``Window.partitionBy("symbol")`` sends a symbol's whole history to a single task. These helpers
instead split each series into slices, process the slices in parallel, and pass each slice the
minimal state it needs from earlier ones. Results are exact and independent of slice boundaries.
The only per-series step processes a few rows per slice, so its size is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.time import floor_time
from barloom.functions.values import ColumnOrName
from barloom.session import (
    materialise_and_count,
    is_single_partition,
    materialise,
    get_parallelism,
)

SLICE = "_slice"
BORROWED = "_borrowed"
ROWS_BEFORE = "_rows_before"
ROWS_INSIDE = "_rows_inside"
ROWS_TOTAL = "_rows_total"

# Keeps the overhead of a 50-row lookback under 1%, while a year of minute bars yields 64 slices.
ROWS_PER_SLICE = 8_192
_RANGES_PER_SLOT = 4


def slice_span(step: timedelta) -> timedelta:
    """Return the slice duration for a series with at most one row per ``step``."""
    return step * ROWS_PER_SLICE


def with_time_slice(rows: DataFrame, span: timedelta, time: str = "ts") -> DataFrame:
    """Add a ``SLICE`` column identifying each row's time bucket of length ``span``."""
    return rows.withColumn(SLICE, F.unix_micros(floor_time(time, span)))


def with_range_slice(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a ``SLICE`` column by range partitioning on ``order_by`` into similarly sized slices.

    Unlike time buckets, these slices stay balanced when timestamps are skewed. The rows are
    materialised.
    """
    rows, _ = materialise_and_count(rows)
    if is_single_partition(rows):
        return rows.withColumn(SLICE, F.lit(0))
    # Slices are hash partitioned across tasks, so balancing the load takes several per task.
    partitioned = rows.repartitionByRange(
        _RANGES_PER_SLOT * get_parallelism(rows.sparkSession), *order_by
    )
    # Range boundaries are sampled, so materialise to give all downstream plans the same slices.
    return materialise(partitioned.withColumn(SLICE, F.spark_partition_id()))


def slice_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return an ordered window partitioned by ``keys`` and slice."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order_by)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark optimises this pattern into a per-partition limit, so a hot key shuffles at most ``n``
    rows from each input partition (up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def latest_per_key(rows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the latest ``n`` rows per key by ``ts``."""
    return top_per_key(rows, keys, [F.desc("ts")], n, "_age").drop("_age")


def with_lookback(sliced: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Copy the ``n`` preceding rows into each slice, flagging the copies in ``BORROWED``.

    A window over one slice then sees the same ``n`` preceding rows as a window over the whole
    series, even across sparse or empty slices.
    """
    original_rows = sliced.withColumn(BORROWED, F.lit(False))
    if n == 0:
        return original_rows
    # Only the last n rows of a slice can be lookback rows. With those ordered by time, each is
    # needed by exactly the other slices that appear in the next n rows.
    tail_rows = latest_per_key(sliced, [*keys, SLICE], n)
    following_window = Window.partitionBy(*keys).orderBy("ts").rowsBetween(1, n)
    lookback_rows = (
        tail_rows.withColumn(
            "_next_slices", F.collect_set(SLICE).over(following_window)
        )
        .withColumn(SLICE, F.explode(F.array_remove("_next_slices", F.col(SLICE))))
        .drop("_next_slices")
    )
    return original_rows.unionByName(lookback_rows.withColumn(BORROWED, F.lit(True)))


def with_previous_max(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running maximum of ``value`` per key, excluding the current row.

    Slices must follow ``order_by``: every row of an earlier slice sorts before those of later ones.
    """
    carryover_rows = (
        sliced.groupBy(*keys, SLICE)
        .agg(F.max(value).alias(value))
        .withColumns(
            {
                value: F.max(value).over(_preceding_slices_window(keys)),
                BORROWED: F.lit(True),
            }
        )
    )
    preceding_window = slice_window(keys, F.desc(BORROWED), *order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced.withColumn(BORROWED, F.lit(False))
        .unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn(name, F.max(value).over(preceding_window))
        .filter(~F.col(BORROWED))
        .drop(BORROWED, SLICE)
    )


def slice_offsets(
    sliced: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return one row per slice with row counts for the slice, earlier slices and whole series."""
    slice_size = F.count("*") if weight is None else F.sum(weight)
    preceding_window = _preceding_slices_window(keys)
    series_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced.groupBy(*keys, SLICE)
        .agg(slice_size.alias(ROWS_INSIDE))
        .withColumns(
            {
                ROWS_BEFORE: F.coalesce(
                    F.sum(ROWS_INSIDE).over(preceding_window), F.lit(0)
                ),
                ROWS_TOTAL: F.sum(ROWS_INSIDE).over(series_window),
            }
        )
    )


def number_rows_from_offsets(
    sliced: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Number rows like ``number_rows``, using precomputed ``slice_offsets``."""
    row_no = F.col(ROWS_BEFORE) + F.row_number().over(slice_window(keys, "ts"))
    return (
        # The window needs this shuffle anyway, so a broadcast would save nothing.
        sliced.join(offsets.hint("shuffle_hash"), [*keys, SLICE])
        .withColumns({"row_no": row_no, "n_rows": F.col(ROWS_TOTAL)})
        .drop(SLICE, ROWS_BEFORE, ROWS_INSIDE, ROWS_TOTAL)
    )


def number_rows(rows: DataFrame, keys: Sequence[str], span: timedelta) -> DataFrame:
    """Add a 1-based ``row_no`` ordered by ``ts`` and the row count ``n_rows`` for each series."""
    sliced = with_time_slice(rows, span)
    return number_rows_from_offsets(sliced, slice_offsets(sliced, keys), keys)
