"""Point-in-time reconstruction of bars from out-of-order minute data.

A late minute changes its own bar and the lookback windows of the next few bars. It can also create
a new bar between two others. A micro-batch may contain any number of arrival times, so they are
replayed: each symbol is partitioned into time slices, and each slice is swept in arrival order.

A slice carries over from earlier slices only the bars that were within its lookback at some point.
This reduces decades of history that arrived early, or all at once, to a few bars.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe
from barloom.operators.bars import bar_aggregates
from barloom.operators.slices import SLICE, slice_span, with_time_slice

_BY_BAR_AND_ARRIVAL = [("ts", "ascending"), ("arrived_at", "ascending")]
# Sentinel row index that marks a sweep event as a bar close rather than a new version.
_CLOSE_EVENT = -1


def bar_versions(minutes: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Return a cumulative version of each bar for every distinct ``arrived_at`` of its minutes.

    ``is_final`` flags the version that includes them all. A bar has at most one version per minute.
    """
    parts = minutes.groupBy(
        "symbol", timeframe.start("ts").alias("ts"), "arrived_at"
    ).agg(
        *bar_aggregates(minutes.columns),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    window_sql = "OVER (PARTITION BY symbol, ts ORDER BY arrived_at)"
    return parts.select(
        *("symbol", "ts", "arrived_at"),
        *bar_aggregates(
            parts.columns, first="first_ts", last="last_ts", over=window_sql
        ),
        F.expr(f"lead(arrived_at) {window_sql} IS NULL AS is_final"),
    )


def _to_epoch_micros(table: pa.Table, column: str) -> np.ndarray:
    return table[column].cast(pa.int64()).to_numpy()


def _lookback_candidates(versions: pa.Table, n: int) -> pa.Table:
    """Return the versions of bars that are among the last ``n`` at any time after all have closed.

    A bar qualifies if fewer than ``n`` later bars exist when it first arrives or when the last bar
    closes, whichever is later.
    """
    versions = versions.sort_by(_BY_BAR_AND_ARRIVAL)
    times = _to_epoch_micros(versions, "ts")
    last_close = _to_epoch_micros(versions, "closed_at").max()
    bars, first_rows = np.unique(times, return_index=True)
    first_arrivals = np.maximum(
        _to_epoch_micros(versions, "arrived_at")[first_rows], last_close
    )
    # The n earliest first arrivals among the later bars, negated to form a max-heap.
    heap, candidates = [-np.inf] * n, []
    for bar, first_arrival in zip(
        bars[::-1].tolist(), first_arrivals[::-1].tolist(), strict=True
    ):
        if -heap[0] <= last_close:
            break
        if first_arrival < -heap[0]:
            heapq.heapreplace(heap, -first_arrival)
            candidates.append(bar)
    return versions.filter(np.isin(times, candidates))


def _build_slice_lookbacks(versions: pa.Table, n: int) -> pa.Table:
    """Build each slice's lookback from the ``_lookback_candidates`` of a symbol's prior slices."""
    carryover, lookbacks = versions[:0], []
    for slice_id in np.unique(versions[SLICE]).tolist():
        slice_ids = pa.array([slice_id] * len(carryover), pa.int64())
        lookbacks.append(carryover.drop_columns(SLICE).append_column(SLICE, slice_ids))
        slice_versions = versions.filter(pc.field(SLICE) == slice_id)
        carryover = _lookback_candidates(
            pa.concat_tables([carryover, slice_versions]), n
        )
    return pa.concat_tables(lookbacks)


def _sweep_windows(versions: pa.Table, n: int) -> list[tuple[int, int, int]]:
    """Return (version row index, target bar, as-of time) for all windows that may have changed."""
    times, arrivals, close_times = (
        _to_epoch_micros(versions, name).tolist()
        for name in ("ts", "arrived_at", "closed_at")
    )
    watched_rows = np.flatnonzero(versions["is_watched"]).tolist()
    events = {(close_times[row], times[row], _CLOSE_EVENT) for row in watched_rows}
    if events:
        events |= set(zip(arrivals, times, range(len(times)), strict=True))
    bars = []
    latest_rows = {}
    closed_bars = set()
    results = []
    for as_of, event_group in groupby(sorted(events), itemgetter(0)):
        changed_bars = []
        for _, bar, row in event_group:
            if row == _CLOSE_EVENT:
                closed_bars.add(bar)
            else:
                if bar not in latest_rows:
                    insort(bars, bar)
                latest_rows[bar] = row
            changed_bars.append(bar)
        starts = {bisect_left(bars, bar) for bar in changed_bars if bar in latest_rows}
        for index in {
            i for start in starts for i in range(start, min(start + n + 1, len(bars)))
        }:
            if bars[index] in closed_bars:
                window = bars[max(index - n, 0) : index + 1]
                results += [
                    (latest_rows[window_bar], bars[index], as_of)
                    for window_bar in window
                ]
    return results


def point_in_time_windows(
    versions: DataFrame, timeframe: Timeframe, lookback: int
) -> DataFrame:
    """Return each closed bar's lookback window as of every time that it may have changed.

    ``versions`` is the output of ``bar_versions`` plus ``closed_at``, which must be non-decreasing
    from one bar to the next, and ``is_watched``. It is read twice.

    The result has a window for each watched ``bar`` and ``as_of`` time at which it first becomes
    both closed and non-empty, or at which it or one of the preceding ``lookback`` bars receives a
    minute. A window's rows are the versions of those bars that were current at that time.
    """
    sliced = with_time_slice(versions, slice_span(timeframe.length))
    schema = sliced.schema.toNullable()
    if lookback:
        lookback_df = (
            sliced.groupBy("symbol", SLICE)
            .applyInArrow(lambda table: _lookback_candidates(table, lookback), schema)
            .groupBy("symbol")
            .applyInArrow(lambda table: _build_slice_lookbacks(table, lookback), schema)
        )
        sliced = sliced.unionByName(lookback_df.withColumn("is_watched", F.lit(False)))

    def build_windows(table: pa.Table) -> pa.Table:
        indices, bars, as_of = (
            np.array(_sweep_windows(table, lookback), np.int64).reshape(-1, 3).T
        )
        bars, as_of = (
            pa.array(micros).cast(table["ts"].type) for micros in (bars, as_of)
        )
        return (
            table.take(indices).append_column("bar", bars).append_column("as_of", as_of)
        )

    out_schema = sliced.withColumns(
        {"bar": F.col("ts"), "as_of": F.col("ts")}
    ).schema.toNullable()
    return (
        sliced.groupBy("symbol", SLICE)
        .applyInArrow(build_windows, out_schema)
        .drop(SLICE)
    )
