"""Decode the datafeed's compressed daily bid and ask files into mid-price bars."""

from __future__ import annotations

import lzma

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.cleaning import MEASURES, PRICES
from barloom.operators.dedupe import ARRIVAL_COLUMNS, SERIES_KEY
from barloom.sources.compressed import decode_files
from barloom.sources.instruments import with_symbols
from barloom.sources.payloads import (
    ENVELOPE_COLUMNS,
    explode_records,
    to_payloads,
    filter_valid_records,
)

VENDOR = "datafeed"

# Layout of a 24-byte, big-endian record. Note that close is the second price, unlike OHLC order.
_RECORD_DTYPE = np.dtype(
    [
        ("second", ">u4"),
        ("open", ">u4"),
        ("close", ">u4"),
        ("low", ">u4"),
        ("high", ">u4"),
        ("volume", ">f4"),
    ]
)
# Capture groups: instrument code, year, zero-based month, day and side.
_PATH_PATTERN = (
    r"(?:^|.*/)datafeed/(.+)/(\d{4})/(\d{2})/(\d{2})/(BID|ASK)_candles_min_1\.bi5$"
)
_SATURDAY = 5


def day_files(files: DataFrame, instruments: DataFrame) -> DataFrame:
    """Select the day files in ``price_files`` and add their ``symbol``, ``day`` and ``side``.

    Files stay compressed so that unneeded days can be filtered out first. Saturdays are excluded
    because the market is closed.
    """

    def extract_group(group: int) -> Column:
        return F.regexp_extract("subject", _PATH_PATTERN, group)

    year, month, day = (extract_group(group).try_cast("int") for group in (2, 3, 4))
    day_start = F.try_make_timestamp(
        year, month + 1, day, *[F.lit(0)] * 3, F.lit("UTC")
    )
    payloads = (
        to_payloads(
            files.filter(F.col("file_path").rlike(_PATH_PATTERN)),
            "file_id",
            "file_path",
            "content",
        )
        .withColumns(
            {
                "code": extract_group(1),
                "day": day_start,
                "side": F.lower(extract_group(5)),
            }
        )
        .filter(F.weekday("day") != _SATURDAY)
    )
    scale = F.col("price_scale")
    return with_symbols(
        payloads, instruments.filter((scale > 0) & ~F.isnan(scale)), VENDOR
    )


def to_landing_rows(files: DataFrame) -> DataFrame:
    """Map ``day_files`` output back to the landing schema, plus ``symbol`` and the day as ``ts``."""
    return files.selectExpr(
        *("symbol", "day AS ts", "payload_id AS file_id", "subject AS file_path"),
        *("ingested_at AS received_at", "body AS content"),
    )


def _read_records(content: bytes) -> dict[str, np.ndarray]:
    decompressor = lzma.LZMADecompressor()
    data = decompressor.decompress(content)
    if not decompressor.eof:
        raise EOFError("the file ends before its last record")
    records = np.frombuffer(
        data, _RECORD_DTYPE, count=len(data) // _RECORD_DTYPE.itemsize
    )
    return {name: records[name].astype(np.float64) for name in _RECORD_DTYPE.names}


def unpack_day_files(files: DataFrame) -> DataFrame:
    """Decompress ``day_files`` output into one array column per field and a ``readable`` flag."""
    schema_ddl = ", ".join(f"{name} array<double>" for name in _RECORD_DTYPE.names)
    unpacked_files = decode_files(files, _read_records, schema_ddl)
    return unpacked_files.withColumn("readable", F.col("second").isNotNull())


def decode_sides(files: DataFrame) -> DataFrame:
    """Decode ``day_files`` output into separate bid and ask candles."""
    return explode_sides(unpack_day_files(files))


def explode_sides(unpacked_files: DataFrame) -> DataFrame:
    """Explode ``unpack_day_files`` output into separate bid and ask candles."""
    records = explode_records(unpacked_files, F.arrays_zip(*_RECORD_DTYPE.names))
    record = F.col("record")
    return records.select(
        *ENVELOPE_COLUMNS,
        "symbol",
        "side",
        F.timestamp_seconds(
            F.unix_seconds("day") + record["second"].cast("long")
        ).alias("ts"),
        *((record[name] / F.col("price_scale")).alias(name) for name in PRICES),
        record["volume"].alias("volume"),
    )


def build_mid_bars(candles: DataFrame) -> DataFrame:
    """Build a mid-price bar for each minute with both sides, using the first arrival of each.

    A single aggregation deduplicates and pairs bids with asks, avoiding the shuffles of a join.
    """

    def get_first_arrival(side: str) -> Column:
        arrival_order = F.when(F.col("side") == side, F.struct(*ARRIVAL_COLUMNS))
        return F.min_by(F.struct(*MEASURES, "ingested_at"), arrival_order).alias(side)

    bid, ask = F.col("bid"), F.col("ask")
    return (
        filter_valid_records(candles)
        .groupBy(*SERIES_KEY)
        .agg(get_first_arrival("bid"), get_first_arrival("ask"))
        .filter(bid.isNotNull() & ask.isNotNull())
        .select(
            *SERIES_KEY,
            *(((bid[name] + ask[name]) / 2).alias(name) for name in PRICES),
            (bid["volume"] + ask["volume"]).alias("volume"),
            (ask["open"] - bid["open"]).alias("spread_open"),
            (ask["close"] - bid["close"]).alias("spread_close"),
            F.greatest(bid["ingested_at"], ask["ingested_at"]).alias("ingested_at"),
        )
    )
