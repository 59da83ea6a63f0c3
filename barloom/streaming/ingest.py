"""Streaming ingestion into bronze and silver.

Rows are deduplicated against the stored table rather than within a watermark, so duplicates are
dropped and new rows are inserted no matter how late they arrive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.arrivals import advancing
from barloom.operators.dedupe import SERIES_KEY
from barloom.plans.ingest import load_payloads, report_unreadable, store, store_silver
from barloom.plans.prices import load_quote_bars
from barloom.session import broadcast_if_small, materialise
from barloom.sources import crops, exchange, gas, macro, weather
from barloom.sources.payloads import deduplicate_keeping_failures, filter_valid_records
from barloom.storage import Lake, TableSpec, catalog
from barloom.streaming.runner import LiveJob


def create_payload_ingest_job(
    lake: Lake,
    decoded_df: DataFrame,
    bronze: TableSpec,
    silver: TableSpec | None = None,
) -> LiveJob:
    """Create a job that ingests records from any decoder as they arrive."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_payloads(lake, batch_df, bronze, silver)

    return LiveJob(lake, f"load/{bronze.name}", decoded_df, process_batch)


def create_candle_ingest_job(lake: Lake, messages: DataFrame) -> LiveJob:
    """Create a job that ingests closed candles from the exchange's push feed."""
    decoded_df = exchange.decode_messages(messages)
    return create_payload_ingest_job(
        lake, decoded_df, catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE
    )


def create_snapshot_ingest_job(lake: Lake, snapshots: DataFrame) -> LiveJob:
    """Create a job that ingests polled gas fee snapshots."""
    return create_payload_ingest_job(
        lake, gas.decode_snapshots(snapshots), catalog.BRONZE_GAS_SNAPSHOTS
    )


def weather_loader(lake: Lake, responses: DataFrame) -> LiveJob:
    """Create a job that ingests each state's missing days from overlapping weather polls."""
    decoded_df = weather.decode_days(responses)
    return create_payload_ingest_job(
        lake, decoded_df, catalog.BRONZE_WEATHER, catalog.SILVER_WEATHER
    )


def acreage_loader(
    lake: Lake, responses: DataFrame, *, last_day: date = date.max
) -> LiveJob:
    """Create a job that ingests newly published planted acreage through the year of ``last_day``."""
    decoded_df = crops.decode_acreage(responses, last_year=last_day.year)
    return create_payload_ingest_job(
        lake, decoded_df, catalog.BRONZE_ACREAGE, catalog.SILVER_ACREAGE
    )


def create_quote_ingest_job(lake: Lake, quotes: DataFrame) -> LiveJob:
    """Create a job that deduplicates overlapping quote polls by minute into each vendor's bronze table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_quote_bars(lake, batch_df)

    return LiveJob(lake, "load/quotes", quotes, process_batch)


def macro_loader(
    lake: Lake,
    responses: DataFrame,
    *,
    last_day: date = date.max,
    release: macro.ReleaseTime = macro.AFTER_MARKET_CLOSE,
) -> LiveJob:
    """Create a job that appends observations dated after each macro series' high-water mark.

    Observations first published out of order are ignored, because storing them would break
    point-in-time correctness for earlier bars.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = materialise(deduplicate_keeping_failures(batch_df))
        report_unreadable(lake, catalog.BRONZE_MACRO.name, deduplicated_df)
        valid_df = filter_valid_records(deduplicated_df)
        high_water_marks_df = broadcast_if_small(
            lake.table(catalog.SILVER_MACRO).marks(valid_df)
        )
        incremental_df = valid_df.join(high_water_marks_df, "symbol", "left").filter(
            F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts"))
        )
        store(
            lake,
            materialise(advancing(incremental_df.select(*valid_df.columns))),
            catalog.BRONZE_MACRO,
        )
        # Load silver from bronze, since a partial silver write already advances the high-water marks.
        bronze_df = lake.table(catalog.BRONZE_MACRO).around(valid_df)
        store_silver(
            lake,
            bronze_df.join(valid_df, list(SERIES_KEY), "left_semi"),
            catalog.SILVER_MACRO,
        )

    decoded_df = macro.decode_releases(responses, last_day=last_day, release=release)
    return LiveJob(lake, "load/macro", decoded_df, process_batch)
