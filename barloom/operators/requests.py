"""Build each bar once, when a poll requests it, from the rows that had arrived by then.

These semantics are defined per poll, but a micro-batch may contain days of polls. Each row and
request therefore gets an arrival-order key (``moment``), which reduces the logic to two joins: find
the first request at or after a bar's first row, then aggregate the rows received up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe, timestamp_literal
from barloom.operators.bars import bar_aggregates
from barloom.operators.dedupe import SERIES_KEY
from barloom.session import broadcast_if_small


def moment(received_at: Column, payload_id: Column | None = None) -> Column:
    """A place in the arrival order. Without an id it lies before all payloads of that time."""
    return F.struct(
        received_at.alias("received_at"),
        F.lit(payload_id).cast("long").alias("payload_id"),
    )


def last_bar_requests(polled_df: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Map each row to its payload's ``request`` for the most recently ended bar."""
    return polled_df.select(
        "symbol",
        timeframe.last_ended("ingested_at").alias("ts"),
        moment(F.col("ingested_at"), F.col("payload_id")).alias("request"),
    )


def bar_parts(df: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Compute a partial aggregate (part) per bar and payload, with its ``arrival`` key.

    Rows without a ``payload_id`` are pre-existing history. They collapse to one part per bar, so
    downstream joins never process the individual minutes.
    """
    received_at = F.when(F.col("payload_id").isNotNull(), F.col("ingested_at"))
    arrival_cols = (received_at.alias("received_at"), "payload_id")
    return (
        df.groupBy("symbol", timeframe.start("ts").alias("ts"), *arrival_cols)
        .agg(
            *bar_aggregates(df.columns),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("arrival", moment(F.col("received_at"), F.col("payload_id")))
        .drop("received_at", "payload_id")
    )


def compact_parts(parts: DataFrame, before: Column) -> DataFrame:
    """Compact each bar's parts received ``before`` a cutoff into one part of pre-existing history.

    Results are unchanged for requests at or after the cutoff.
    """
    is_recent = F.col("arrival.received_at") >= before
    arrival = F.when(is_recent, F.col("arrival")).otherwise(
        moment(timestamp_literal(None))
    )
    return _merge_parts_by_arrival(parts.withColumn("arrival", arrival))


def resample_parts(parts: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Resample ``bar_parts`` to ``timeframe`` from a shorter timeframe that divides it evenly."""
    return _merge_parts_by_arrival(parts.withColumn("ts", timeframe.start("ts")))


def _merge_parts_by_arrival(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SERIES_KEY, "arrival").agg(
        *bar_aggregates(parts.columns, first="first_ts", last="last_ts"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def build_requested_bars(parts: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the requested bars; ``built`` is the arrival-order key of the triggering request.

    Both joins are many-to-one on the bar key, so a bar can have any number of parts and requests
    without fan-out. ``parts`` is read twice.
    """
    join_keys = list(SERIES_KEY)
    first_arrivals = parts.groupBy(*join_keys).agg(F.min("arrival").alias("since"))
    first_requests = (
        requests.join(broadcast_if_small(first_arrivals), join_keys)
        .filter("request >= since")
        .groupBy(*join_keys)
        .agg(F.min("request").alias("built"))
    )
    return (
        parts.join(broadcast_if_small(first_requests), join_keys)
        .filter("arrival <= built")
        .groupBy(*join_keys, "built")
        .agg(*bar_aggregates(parts.columns, first="first_ts", last="last_ts"))
    )
