"""Decode the broker's bid/ask price pages into mid-price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.parsing import iso_instant, number
from barloom.operators.cleaning import PRICES
from barloom.sources.instruments import with_symbols
from barloom.sources.json_bodies import json_object_schema, parse_json_records
from barloom.sources.payloads import ENVELOPE_COLUMNS, page_payloads

VENDOR = "broker"

_SIDES = ("bid", "ask")
_ENTRY_SCHEMA = json_object_schema(
    "snapshotTimeUTC",
    "lastTradedVolume",
    **{f"{price}Price": json_object_schema(*_SIDES) for price in PRICES},
)


def _mid_price(price: str) -> Column:
    bid = F.col(f"bid_{price}")
    ask = F.col(f"ask_{price}")
    return F.coalesce((bid + ask) / 2, bid, ask)


def decode_pages(pages: DataFrame, instruments: DataFrame) -> DataFrame:
    """Decode the broker pages in ``price_pages`` into mid-price bars with canonical symbols.

    If the bid or ask is missing, the price falls back to the other side and the spread is null.
    """
    payloads = page_payloads(pages, VENDOR).withColumn("code", F.col("subject"))
    entries = parse_json_records(
        with_symbols(payloads, instruments, VENDOR), ["prices"], _ENTRY_SCHEMA
    )
    entry = F.col("record")
    bid_ask_columns = {
        f"{side}_{price}": number(entry[f"{price}Price"][side])
        for price in PRICES
        for side in _SIDES
    }
    return entries.withColumns(bid_ask_columns).select(
        *ENVELOPE_COLUMNS,
        "symbol",
        iso_instant(entry["snapshotTimeUTC"]).alias("ts"),
        *(_mid_price(price).alias(price) for price in PRICES),
        F.coalesce(number(entry["lastTradedVolume"]), F.lit(0.0)).alias("volume"),
        (F.col("ask_open") - F.col("bid_open")).alias("spread_open"),
        (F.col("ask_close") - F.col("bid_close")).alias("spread_close"),
    )
