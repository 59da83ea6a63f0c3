"""Builders for small test inputs. All symbols, prices and payloads are synthetic."""

from __future__ import annotations

import io
import json
import lzma
import math
import os
import struct
import time
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.time import utc
from barloom.sources.landing import SCHEMAS

NAN, INF = math.nan, math.inf
START = utc("2024-01-01")
CANDLE_SCHEMA = (
    "symbol string, ts timestamp, open double, high double, low double, close double"
)
MINUTES_SCHEMA = f"{CANDLE_SCHEMA}, volume double"

# Deliberately malformed response bodies.
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"error": true}',
    "null",
    "17",
    '{"cut": [1,',
]


def at(minutes: float = 0, *, hours: float = 0, days: float = 0) -> datetime:
    return START + timedelta(minutes=minutes, hours=hours, days=days)


def to_epoch_millis(ts: datetime) -> int:
    return int(ts.timestamp() * 1000)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of a landing table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_landing_file(
    landing_dir: Path, name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append one Parquet file to a landing table."""
    table_dir = landing_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[name], rows)
    )
    name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Streams order files by modification time, which is too coarse to separate back-to-back writes.
    time.sleep(0.01)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def get_file_mtimes(path: str | Path) -> dict[str, int]:
    """Return the modification times of a table's data files, keyed by relative path."""
    files = (
        file for file in Path(path).rglob("*.parquet") if "_rewrites" not in file.parts
    )
    return {str(file.relative_to(path)): file.stat().st_mtime_ns for file in files}


@contextmanager
def unreadable_files(*folders: str | Path) -> Iterator[None]:
    """Temporarily corrupt the existing Parquet files so that any attempt to read them fails."""
    contents = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    }

    def overwrite(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    for file, content in contents.items():
        overwrite(file, bytes(len(content)))
    yield
    for file, content in contents.items():
        overwrite(file, content)


def make_rising_minutes(symbol: str, count: int = 60) -> list[tuple]:
    return [
        (symbol, at(i), 10.0 + i, 12.0 + i, 9.0 + i, 11.0 + i, 2.0)
        for i in range(count)
    ]


def delivered(minute: Sequence, fetched: datetime | None = None) -> tuple:
    """Convert a minute bar to an ``exchange_bars`` row."""
    symbol, ts, *values = minute
    ts_close = ts + timedelta(milliseconds=59_999)
    return (symbol, ts, ts_close, *values, fetched or ts + timedelta(minutes=2))


def push_body(minute: Sequence, **changes) -> str:
    symbol, ts, *values = minute
    ohlcv_fields = dict(
        zip("ohlcv", (value and str(value) for value in values), strict=True)
    )
    candle = {
        "t": to_epoch_millis(ts),
        "T": to_epoch_millis(ts) + 59_999,
        "s": symbol,
        "x": True,
        "V": "-1",
    }
    return json.dumps({"data": {"k": candle | ohlcv_fields | changes}})


def make_broker_entry(ts: datetime, price: float, **changes) -> dict:
    def make_bid_ask(mid: float) -> dict:
        return {"bid": mid - 0.25, "ask": mid + 0.25}

    entry = {
        "snapshotTimeUTC": ts.strftime("%Y-%m-%dT%H:%M:%S"),
        "openPrice": make_bid_ask(price),
        "highPrice": make_bid_ask(price + 1),
        "lowPrice": make_bid_ask(price - 1),
        "closePrice": make_bid_ask(price),
        "lastTradedVolume": 3,
    }
    return entry | changes


def make_responses(
    spark: SparkSession, feed: str, symbol: str, bodies: Sequence
) -> DataFrame:
    """Create one response per body, a minute apart. JSON-encode all but string and None bodies."""
    payloads = (
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    )
    rows = [(i, feed, symbol, at(i), payload) for i, payload in enumerate(payloads)]
    return frame(spark, "feed_responses", rows)


def make_zip(*members: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, text in enumerate(members):
            archive.writestr(f"member-{9 - index}.csv", text)
    return buffer.getvalue()


def make_day_file(records: Iterable[Sequence], trailing: bytes = b"") -> bytes:
    packed = b"".join(struct.pack(">5If", *record) for record in records)
    return lzma.compress(packed + trailing, lzma.FORMAT_ALONE)
