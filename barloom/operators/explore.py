"""Exploratory queries on stored series: filtering, pagination, time ranges and chart data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.time import MINUTE, timestamp_literal
from barloom.functions.values import column, finite_or_null, is_finite, quoted
from barloom.operators.dedupe import SERIES_KEY
from barloom.operators.ranks import rows_between_ranks
from barloom.operators.slices import (
    ROWS_BEFORE,
    ROWS_INSIDE,
    ROWS_TOTAL,
    SLICE,
    latest_per_key,
    number_rows_from_offsets,
    slice_offsets,
    slice_span,
    with_range_slice,
    with_time_slice,
    slice_window,
)
from barloom.session import broadcast_if_small, measure

LEAST_CHART_POINTS = 100
# Series label used when the table has no series column.
WHOLE_SERIES = "all"

# Pages that end within this many rows use a top-k query; deeper pages use range partitioning.
_TOP_K_DEPTH = 10_000


def _in_time_range(time: str, start: datetime | None, end: datetime | None) -> Column:
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(time) >= timestamp_literal(start)
    if end is not None:
        condition &= F.col(time) <= timestamp_literal(end)
    return condition


def select_series(
    rows: DataFrame,
    symbols: Sequence[str] = (),
    start: datetime | None = None,
    end: datetime | None = None,
    columns: Sequence[str] = (),
    *,
    time: str = "ts",
) -> DataFrame:
    """Filter by symbol and by time (``start`` to ``end`` inclusive), then select ``columns``.

    Empty ``symbols`` matches all. Unknown columns are ignored; if none remain, all are returned.
    """
    if symbols:
        rows = rows.filter(F.col("symbol").isin(*symbols))
    if start is not None or end is not None:
        rows = rows.filter(_in_time_range(time, start, end))
    return rows.selectExpr(*map(quoted, _known(rows, columns))) if columns else rows


def _known(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name for name in dict.fromkeys(columns) if name in rows.columns
    ] or rows.columns


def page(
    rows: DataFrame,
    page_number: int = 1,
    size: int = 50,
    *,
    order_by: str | None = None,
    descending: bool = True,
    columns: Sequence[str] = (),
    symbols: Sequence[str] = (),
    start: datetime | None = None,
    end: datetime | None = None,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return one page of the filtered, sorted rows, with ``row_no`` and ``total_rows`` columns.

    An unknown sort column falls back to the first column. Nulls sort last, and ``keys`` break
    ties, so successive pages neither overlap nor skip a row.
    """
    if page_number < 1 or size < 1:
        raise ValueError("pages count from 1 and hold at least one row")
    output_cols = _known(rows, columns)
    sort_col = order_by if order_by in rows.columns else rows.columns[0]
    tie_breakers = [key for key in keys if key in rows.columns and key != sort_col]
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    order = [direction(column(sort_col)), *map(F.asc_nulls_last, tie_breakers)]

    rows = select_series(
        rows, symbols, start, end, [*output_cols, sort_col, *tie_breakers]
    )
    offset = (page_number - 1) * size
    if offset + size <= _TOP_K_DEPTH:
        position = F.row_number().over(Window.orderBy(*order)).cast("long")
        page_df = rows.orderBy(*order).offset(offset).limit(size)
        page_df = page_df.withColumn("row_no", offset + position)
    else:
        page_df = rows_between_ranks(rows, order, offset + 1, offset + size).orderBy(
            "row_no"
        )
    total_rows = rows.select(F.count("*")).scalar()
    return page_df.select(
        "row_no", *map(column, output_cols), total_rows.alias("total_rows")
    )


def last_bars(bars: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` bars per symbol, numbered oldest first in ``bar_no``."""
    symbol_window = Window.partitionBy("symbol").orderBy("ts")
    latest = latest_per_key(bars, ["symbol"], n)
    return latest.withColumn("bar_no", F.row_number().over(symbol_window))


def extent(
    rows: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return each symbol's row count, time bounds and row count within ``[start, end]``."""
    return rows.groupBy("symbol").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(_in_time_range("ts", start, end)).alias("n_in_range"),
    )


def _with_strides(
    offsets: DataFrame, max_points: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Materialise the offsets and derive a stride per ``max_points`` from mean series length."""
    offsets, totals = measure(
        offsets, rows=f"sum({ROWS_INSIDE})", series=f"count_if({ROWS_BEFORE} = 0)"
    )
    average_length = totals["rows"] // totals["series"] if totals["series"] else 0
    return offsets, [max(1, average_length // points) for points in max_points]


def downsample(
    rows: DataFrame, max_points: Sequence[int] = (2_000,), step: timedelta = MINUTE
) -> DataFrame:
    """Downsample series for charts by keeping every ``stride``-th row, once per ``max_points``.

    All symbols share a stride, chosen so that a series of average length keeps about that many
    points. Longer series keep more, so all series in a chart have the same point density.
    """
    if not max_points or min(max_points) < LEAST_CHART_POINTS:
        raise ValueError(f"max_points must be at least {LEAST_CHART_POINTS}")
    sliced = with_time_slice(rows, slice_span(step))
    offsets, strides = _with_strides(slice_offsets(sliced, ["symbol"]), max_points)
    resolutions = [
        F.struct(
            F.lit(points).alias("max_points"),
            F.lit(stride).cast("long").alias("stride"),
        )
        for points, stride in zip(max_points, strides, strict=True)
    ]
    return (
        number_rows_from_offsets(sliced, offsets, ["symbol"])
        .select("*", F.inline(F.array(*resolutions)))
        .filter(F.col("row_no") % F.col("stride") == 0)
        .select("max_points", *map(column, rows.columns), "stride")
    )


@dataclass(frozen=True)
class ChartSeries:
    """A time series view of an arbitrary table, for charting.

    The ``series`` column, cast to string, identifies each series; without it the table is a single
    series. Dates in the ``time`` column are treated as midnight UTC. ``only`` filters by series,
    and ``start`` and ``end`` set an inclusive time range.
    """

    rows: DataFrame
    series: str | None = "symbol"
    time: str = "ts"
    only: Sequence[object] = ()
    start: datetime | None = None
    end: datetime | None = None

    def bounds(self) -> DataFrame:
        """Return the row count and time bounds per series. Bounds are null with no time column."""
        return (
            self._chosen([])
            .groupBy("series")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("point_ts").alias("first_ts"),
                F.max("point_ts").alias("last_ts"),
            )
        )

    def points(self, measures: Sequence[str], max_points: int = 2_000) -> DataFrame:
        """Return every ``stride``-th row per series, with ``point_no`` and the series' ``bounds``.

        Rows are ordered by time and then by the measures, nulls last. The stride is computed as in
        ``downsample``. Unknown measures are ignored, and an unknown time column gives no points.
        """
        if max_points < 1:
            raise ValueError("max_points must be at least 1")
        measure_cols = [
            name for name in dict.fromkeys(measures) if name in self.rows.columns
        ]
        selected = self._chosen(measure_cols).filter(
            F.lit(self.time in self.rows.columns)
        )
        value_cols = selected.columns[2:]
        order = list(map(F.asc_nulls_last, ["point_ts", *value_cols]))
        # Any number of rows may share a timestamp, so collapse duplicates and range-partition.
        counts = selected.groupBy(*selected.columns).agg(F.count("*").alias("_n"))
        sliced = with_range_slice(
            counts.withColumn("_key", F.struct("series")), ["_key", *order]
        )
        offsets = slice_offsets(sliced, ["_key"], F.col("_n"))
        offsets, (stride,) = _with_strides(offsets, [max_points])
        bounds = sliced.groupBy("_key").agg(
            F.min("point_ts").alias("first_ts"), F.max("point_ts").alias("last_ts")
        )
        running_count = F.sum("_n").over(slice_window(["_key"], *order))
        first = F.expr(f"(_last - _n) DIV {stride} + 1")
        last = F.expr(f"_last DIV {stride}")
        return (
            sliced.join(offsets.hint("shuffle_hash"), ["_key", SLICE])
            .withColumn("_last", F.col(ROWS_BEFORE) + running_count)
            .filter(first <= last)
            .withColumn("_nth", F.explode(F.sequence(first, last)))
            .join(bounds, "_key")
            .select(
                "series",
                (F.col("_nth") * stride).alias("point_no"),
                "point_ts",
                *(
                    F.col(c).alias(name)
                    for c, name in zip(value_cols, measure_cols, strict=True)
                ),
                F.lit(stride).cast("long").alias("stride"),
                F.col(ROWS_TOTAL).alias("n_rows"),
                "first_ts",
                "last_ts",
            )
        )

    def _chosen(self, measures: Sequence[str]) -> DataFrame:
        rows = self.rows
        timestamp = timestamp_literal(None)
        if self.time in rows.columns:
            rows = select_series(rows, (), self.start, self.end, time=quoted(self.time))
            timestamp = column(self.time).try_cast("timestamp")
        label = column(self.series) if self.series else F.lit(WHOLE_SERIES)
        if self.only:
            rows = rows.filter(label.isin(*self.only))
        values = (column(name).alias(f"_value_{i}") for i, name in enumerate(measures))
        return rows.select(
            label.cast("string").alias("series"), timestamp.alias("point_ts"), *values
        )


def rebase(rows: DataFrame, measures: Sequence[str], level: float = 100.0) -> DataFrame:
    """Add ``<measure>_rebased``: the series scaled so that its base value equals ``level``.

    The base is the first finite, non-zero value. Non-finite values become null.
    """
    base_exprs = [
        F.min_by(name, F.when(is_finite(name) & (F.col(name) != 0), F.col("ts"))).alias(
            name
        )
        for name in measures
    ]
    base_values = rows.groupBy("symbol").agg(F.struct(*base_exprs).alias("_base"))
    rebased = {
        f"{name}_rebased": finite_or_null(name) / F.col("_base")[name] * level
        for name in measures
    }
    return (
        rows.join(broadcast_if_small(base_values), "symbol")
        .withColumns(rebased)
        .drop("_base")
    )


def pivot(
    rows: DataFrame, symbols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot to one row per timestamp, with a ``<measure>_<lowercase symbol>`` column per pair.

    A value is null if its symbol has no row at that exact timestamp; there is no forward fill.
    """
    if not symbols or len({symbol.lower() for symbol in symbols}) < len(symbols):
        raise ValueError(
            "choose at least one symbol, and no two that differ only in case"
        )
    agg_exprs = [
        F.max(F.when(F.col("symbol") == symbol, column(name))).alias(
            f"{name}_{symbol.lower()}"
        )
        for symbol in symbols
        for name in measures
    ]
    return select_series(rows, symbols).groupBy("ts").agg(*agg_exprs)


def chart(
    rows: DataFrame,
    symbols: Sequence[str],
    measures: Sequence[str],
    max_points: int = 2_000,
    *,
    rebased: bool = False,
) -> DataFrame:
    """Build chart data: downsample, optionally rebase to the first point, then pivot."""
    series = select_series(rows, symbols, columns=[*SERIES_KEY, *measures])
    points = downsample(series, [max_points])
    if rebased:
        return pivot(
            rebase(points, measures), symbols, [f"{name}_rebased" for name in measures]
        )
    return pivot(points, symbols, measures)
