"""Monitor fetcher health using the payloads in the landing zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.dedupe import union_all
from barloom.plans.feeds import decode_gas_history
from barloom.sources import (
    broker,
    crops,
    datafeed,
    exchange,
    gas,
    macro,
    rasters,
    weather,
)
from barloom.sources.landing import Landing


def _source_columns_by_table() -> dict[str, tuple[str, Column]]:
    """Map each payload table to its ID column and an expression identifying each row's source."""
    path = F.col("file_path")
    vendor = F.col("vendor")
    feed = F.col("feed")
    source_from_path = (
        F.when(path.rlike("(^|/)klines/"), "exchange_archives")
        .when(path.rlike("(^|/)datafeed/"), datafeed.VENDOR)
        .when(path.rlike("(^|/)land_cover/"), "land_cover")
        .otherwise("other_files")
    )
    source_from_vendor = F.when(vendor == exchange.VENDOR, "exchange_pages").otherwise(
        vendor
    )
    source_from_feed = F.when(feed == gas.HOURLY_HISTORY.feed, "gas_history").otherwise(
        feed
    )
    return {
        "price_files": ("file_id", source_from_path),
        "price_pages": ("page_id", source_from_vendor),
        "feed_responses": ("response_id", source_from_feed),
        "kline_messages": ("message_id", F.lit("exchange_push")),
        "gas_snapshots": ("snapshot_id", F.lit("gas_snapshots")),
    }


def _decode_payloads(landing: Landing, clock: datetime) -> dict[str, list[DataFrame]]:
    """Map each payload table to the outputs of all decoders that read it."""
    files = landing.read("price_files")
    pages = landing.read("price_pages")
    instruments = landing.read("instruments")
    responses = landing.read("feed_responses")
    return {
        "price_files": [
            exchange.decode_archives(files),
            datafeed.decode_sides(datafeed.day_files(files, instruments)),
            rasters.decode_tiles(files),
        ],
        "price_pages": [
            exchange.decode_pages(pages),
            broker.decode_pages(pages, instruments),
        ],
        "feed_responses": [
            macro.decode_releases(responses),
            weather.decode_days(responses),
            decode_gas_history(responses, clock),
            gas.decode_candles(responses),
            *(crops.decode_reports(responses, feed) for feed in crops.FEEDS),
        ],
        "kline_messages": [exchange.decode_messages(landing.read("kline_messages"))],
        "gas_snapshots": [gas.decode_snapshots(landing.read("gas_snapshots"))],
    }


def landing_health(landing: Landing, clock: datetime) -> DataFrame:
    """Report total, unreadable and skipped payload counts and latest arrival times per source.

    Each landed payload is counted once, even if redelivered. It counts as skipped if no decoder
    handles it, such as an unlisted instrument code, a Saturday file or an unknown feed.
    """
    payload_records = []
    decoded = _decode_payloads(landing, clock)
    for table, (id_column, source) in _source_columns_by_table().items():
        landed = landing.read(table).select(
            F.col(id_column).alias("payload_id"), source.alias("source"), "received_at"
        )
        decode_statuses = (
            rows.select("payload_id", "readable") for rows in decoded[table]
        )
        payload_records.append(
            union_all([landed, *decode_statuses]).withColumn("table", F.lit(table))
        )

    readable = F.col("readable")
    received_at = F.col("received_at")
    return (
        union_all(payload_records)
        .groupBy("table", "payload_id")
        .agg(
            *(F.min(name).alias(name) for name in ("source", "received_at", "readable"))
        )
        .groupBy("source")
        .agg(
            F.count("*").alias("n_payloads"),
            F.count_if(~readable).alias("n_unreadable"),
            F.count_if(readable.isNull()).alias("n_skipped"),
            F.max(F.when(readable, received_at)).alias("last_readable_at"),
            F.max(F.when(~readable, received_at)).alias("last_unreadable_at"),
        )
    )
