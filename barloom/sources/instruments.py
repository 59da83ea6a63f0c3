"""Mapping from vendor codes to symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_symbols(df: DataFrame, instruments: DataFrame, vendor: str) -> DataFrame:
    """Add ``symbol`` and ``price_scale`` by joining to the vendor's instruments on ``code``.

    Unmatched rows are dropped; a code mapped to several symbols produces one row per symbol.
    """
    vendor_instruments = instruments.filter(
        (F.col("vendor") == vendor) & (F.col("code") != "")
    )
    return df.join(vendor_instruments.select("code", "symbol", "price_scale"), "code")
