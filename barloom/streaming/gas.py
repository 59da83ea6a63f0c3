"""Aggregate live gas fee snapshots into hourly candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe
from barloom.operators.bars import samples_to_ohlc
from barloom.operators.requests import (
    bar_parts,
    build_requested_bars,
    last_bar_requests,
)
from barloom.operators.spans import Spans
from barloom.plans.ingest import load_payloads, store_silver
from barloom.session import run_in_parallel, materialise
from barloom.sources.gas import decode_snapshots
from barloom.sources.payloads import filter_valid_records
from barloom.storage import Lake, catalog
from barloom.streaming.runner import LiveJob


def hourly_gas(lake: Lake, snapshots: DataFrame) -> LiveJob:
    """Create a job that stores snapshots in bronze and inserts each completed hour into silver once.

    Each snapshot requests the candle for the hour before the one it was received in. The first
    request that finds samples builds the candle, and its receive time becomes ``ingested_at``.
    Late samples do not revise it. The open hour is persisted in bronze, so a restart loses no data.
    """
    hour = Timeframe.H1

    def process_batch(batch_df: DataFrame, _: int) -> None:
        decoded_df = materialise(batch_df)
        requests_df = last_bar_requests(filter_valid_records(decoded_df), hour)
        requested_spans_df = requests_df.groupBy("symbol").agg(
            F.min("ts").alias("start"), hour.end(F.max("ts")).alias("end")
        )
        spans, _ = run_in_parallel(
            lake.spark,
            lambda: Spans(requested_spans_df),
            lambda: load_payloads(lake, decoded_df, catalog.BRONZE_GAS_SNAPSHOTS),
        )
        samples_df = lake.table(catalog.BRONZE_GAS_SNAPSHOTS).between(spans)
        hourly_bars_df = build_requested_bars(
            bar_parts(samples_to_ohlc(samples_df), hour), requests_df
        )
        silver_df = hourly_bars_df.withColumn("ingested_at", F.col("built.received_at"))
        store_silver(lake, materialise(silver_df), catalog.SILVER_GAS)

    return LiveJob(lake, "hourly_gas", decode_snapshots(snapshots), process_batch)
