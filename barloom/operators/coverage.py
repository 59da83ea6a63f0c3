"""Time series coverage: gap detection and high-water marks for incremental downloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import MINUTE, elapsed, shift_time
from barloom.operators.slices import (
    BORROWED,
    slice_span,
    with_lookback,
    with_time_slice,
    slice_window,
)


def find_gaps(df: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Return one row per gap in a symbol's history, with its first and last missing timestamps."""
    times = with_time_slice(df.select("symbol", "ts").distinct(), slice_span(step))
    elapsed_steps = elapsed("_previous", "ts", step)
    return (
        with_lookback(times, ["symbol"], 1)
        .withColumn("_previous", F.lag("ts").over(slice_window(["symbol"], "ts")))
        .filter(~F.col(BORROWED) & (elapsed_steps > 1))
        .select(
            "symbol",
            shift_time("_previous", step).alias("gap_start"),
            shift_time("ts", -step).alias("gap_end"),
            (elapsed_steps.cast("long") - 1).alias("n_missing"),
        )
    )


def high_water_marks(
    df: DataFrame, keys: Sequence[str] = ("symbol",), step: timedelta = MINUTE
) -> DataFrame:
    """Return each key's latest timestamp (``last_ts``) and the next to fetch (``resume_from``)."""
    latest = df.groupBy(*keys).agg(F.max("ts").alias("last_ts"))
    return latest.withColumn("resume_from", shift_time("last_ts", step))
