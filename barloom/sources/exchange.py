"""Decoders for the exchange's one-minute candles: monthly archives, history pages and live feed."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

from barloom.functions.parsing import (
    MICROS_PER_SECOND,
    MILLIS_PER_SECOND,
    epoch_to_timestamp,
    integer,
    empty_to_null,
    number,
)
from barloom.operators.cleaning import MEASURES
from barloom.sources.compressed import decode_files
from barloom.sources.json_bodies import (
    parse_json_document,
    json_object_schema,
    parse_json_records,
)
from barloom.sources.payloads import (
    ENVELOPE_COLUMNS,
    explode_records,
    page_payloads,
    to_payloads,
)

VENDOR = "exchange"

# The leading fields of a candle in archives and pages; the five trailing fields are unused.
_FIELDS = ("open_time", "open", "high", "low", "close", "volume", "close_time")
_CSV_SCHEMA = ", ".join(
    f"{name} string" for name in (*_FIELDS, *(f"spare_{n}" for n in range(5)))
)
# Maps the JSON keys of a live-feed candle to field names.
_MESSAGE_FIELD_MAP = {
    "s": "symbol",
    "t": "open_time",
    "T": "close_time",
    "o": "open",
    "h": "high",
    "l": "low",
    "c": "close",
    "v": "volume",
}
_ARCHIVE_PATH_PATTERN = r"(?:^|/)klines/([^/]+)/1m/[^/]+\.zip$"
# An archive's timestamps are epoch microseconds if any of its open times exceeds this value.
_MAX_EPOCH_MILLIS = 10**15


def _candle_columns(
    symbol: Column, fields: Column, ticks_per_second: Column | int
) -> list[Column]:
    return [
        symbol.alias("symbol"),
        epoch_to_timestamp(integer(fields["open_time"]), ticks_per_second).alias("ts"),
        epoch_to_timestamp(integer(fields["close_time"]), ticks_per_second).alias(
            "ts_close"
        ),
        *(number(fields[name]).alias(name) for name in MEASURES),
    ]


def _read_first_zip_member(content: bytes) -> dict[str, str]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if not (members := archive.infolist()):
            raise zipfile.BadZipFile("the archive has no members")
        return {"text": archive.read(members[0]).decode("utf-8-sig", errors="replace")}


def decode_archives(files: DataFrame) -> DataFrame:
    """Decode candles from the monthly ZIP archives in ``price_files``."""
    archives = files.filter(F.col("file_path").rlike(_ARCHIVE_PATH_PATTERN))
    extracted = decode_files(
        to_payloads(archives, "file_id", "file_path", "content"),
        _read_first_zip_member,
        "text string",
    )
    lines = F.transform(
        F.split("text", r"\r\n?|\n"), lambda line: F.from_csv(line, _CSV_SCHEMA)
    )
    is_epoch_micros = F.exists(
        "lines", lambda line: integer(line["open_time"]) > _MAX_EPOCH_MILLIS
    )
    parsed = extracted.withColumn("lines", lines).withColumns(
        {
            "symbol": F.regexp_extract("subject", _ARCHIVE_PATH_PATTERN, 1),
            "ticks": F.when(is_epoch_micros, MICROS_PER_SECOND).otherwise(
                MILLIS_PER_SECOND
            ),
        }
    )
    return explode_records(parsed, F.col("lines")).select(
        *ENVELOPE_COLUMNS,
        *_candle_columns(F.col("symbol"), F.col("record"), F.col("ticks")),
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Decode candles from the exchange's pages in ``price_pages``."""
    fields = F.struct(
        *(F.get("record", i).alias(name) for i, name in enumerate(_FIELDS))
    )
    return parse_json_records(
        page_payloads(pages, VENDOR), [], ArrayType(StringType())
    ).select(
        *ENVELOPE_COLUMNS, *_candle_columns(F.col("subject"), fields, MILLIS_PER_SECOND)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode closed candles from ``kline_messages``.

    In-progress candles and replies yield no valid record. A message's subject is its symbol,
    falling back to the vendor name.
    """
    candle_schema = json_object_schema(*_MESSAGE_FIELD_MAP, x=BooleanType())
    documents = parse_json_document(
        to_payloads(messages, "message_id", F.lit(VENDOR)),
        json_object_schema(data=json_object_schema(k=candle_schema)),
    )
    # Spark resolves names case-insensitively, so t and T are ambiguous. Cast to rename by position.
    candle = F.col("document.data.k").cast(
        json_object_schema(*_MESSAGE_FIELD_MAP.values(), closed=BooleanType())
    )
    record = F.col("record")
    subject = F.coalesce(record["symbol"], "subject")
    records = documents.withColumn("record", candle).withColumn("subject", subject)
    return records.select(
        *ENVELOPE_COLUMNS,
        *_candle_columns(
            F.when(record["closed"], empty_to_null(record["symbol"])),
            record,
            MILLIS_PER_SECOND,
        ),
    )
