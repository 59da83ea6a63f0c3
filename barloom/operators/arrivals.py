"""Reading a feed in arrival order: which rows move a series forward, and which close a bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe, elapsed_millis
from barloom.operators.dedupe import first_arrival
from barloom.operators.profile import approximate_quartiles
from barloom.operators.slices import with_previous_max, with_range_slice


def advancing(records: DataFrame) -> DataFrame:
    """Return the records whose ``ts`` is later than any in the symbol's earlier payloads.

    Duplicate and out-of-order records are dropped. ``previous_ts`` is the timestamp of the
    previously accepted record, or null for a symbol's first record.
    """
    order = ["ingested_at", "payload_id", "ts"]
    # Slice by range instead of by day, because a backlog or replay is ingested all at once.
    sliced = with_range_slice(first_arrival(records), ["symbol", *order])
    prev_ts = F.col("previous_ts")
    return (
        with_previous_max(sliced, ["symbol"], order, "ts", "previous_ts")
        .filter(prev_ts.isNull() | (F.col("ts") > prev_ts))
        .drop("payload_id", "position")
    )


def filter_advancing_from_previous(records: DataFrame) -> DataFrame:
    """Apply ``advancing``, resuming from each symbol's nullable high-water mark in ``previous``."""
    prev_ts = F.col("previous")
    accepted = advancing(records.filter(prev_ts.isNull() | (F.col("ts") > prev_ts)))
    return accepted.withColumn("previous_ts", F.coalesce("previous_ts", prev_ts)).drop(
        "previous"
    )


def bar_closings(accepted: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Return ``ingested_at``, ``latency_ms`` and ``live`` for each bar the accepted candles close.

    A non-empty bar is closed by the first candle at or after its last minute. That is either the
    bar's own last minute, in which case ``live`` is true, or the first candle of a later bar.
    """
    bar_starts = F.array_distinct(
        F.array(timeframe.start("previous_ts"), timeframe.start("ts"))
    )
    ts = F.col("ts")
    prev_ts = F.col("previous_ts")
    last_minute = timeframe.last_minute("bar")
    return (
        accepted.withColumn("bar", F.explode(bar_starts))
        .filter((ts >= last_minute) & (prev_ts.isNull() | (prev_ts < last_minute)))
        .select(
            "symbol",
            F.col("bar").alias("ts"),
            "ingested_at",
            (ts == last_minute).alias("live"),
            elapsed_millis(timeframe.end("bar"), "ingested_at").alias("latency_ms"),
        )
    )


def latency_summary(bars: DataFrame) -> DataFrame:
    """Summarise bar latency per symbol: exact min, max and mean, and approximate quartiles."""
    latency = F.col("latency_ms")
    quartiles = approximate_quartiles("latency_ms")
    return (
        bars.filter(latency.isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            F.min(latency).alias("min_ms"),
            F.max(latency).alias("max_ms"),
            F.avg(latency).alias("mean_ms"),
            *(F.expr(f"{expr} AS {name}_ms") for name, expr in quartiles.items()),
        )
    )
