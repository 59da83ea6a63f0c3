"""Decoders for per-network transaction fees ("gas"): polled snapshots and aggregated candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from barloom.functions.parsing import epoch_to_timestamp, iso_instant, number
from barloom.functions.values import null_to_nan
from barloom.operators.cleaning import PRICES
from barloom.sources.json_bodies import (
    parse_json_document,
    json_object_schema,
    parse_json_records,
)
from barloom.sources.payloads import ENVELOPE_COLUMNS, feed_payloads, to_payloads
from barloom.sources.query_results import SavedQuery

CANDLE_FEED = "gas_candles"
HOURLY_HISTORY = SavedQuery(
    "gas_query", "timestamp_1h", {f"{name}_gwei": name for name in PRICES}
)

# Maps the JSON keys of a snapshot's network averages to output column names.
_AVERAGE_FIELD_MAP = {"avgGas": "avg_gas", "avgTime": "avg_time", "avgTx": "avg_tx"}
_SNAPSHOT_KEYS = ("timestamp", "speeds", *_AVERAGE_FIELD_MAP)


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Decode one sample per snapshot, using the first speed tier's maximum fee as the price.

    A missing or invalid timestamp falls back to the ingestion time. An object with none of the
    expected keys, such as an error response, is marked unreadable.
    """
    documents = parse_json_document(
        to_payloads(snapshots, "snapshot_id", "symbol"),
        json_object_schema(*_SNAPSHOT_KEYS),
    )
    body = F.col("document")
    is_readable = F.coalesce(*(body[key] for key in _SNAPSHOT_KEYS)).isNotNull()
    max_fee = F.get_json_object(body["speeds"], "$[0].maxFeePerGas")
    return documents.withColumn("readable", is_readable).select(
        *ENVELOPE_COLUMNS,
        F.col("subject").alias("symbol"),
        F.when(
            is_readable, F.coalesce(iso_instant(body["timestamp"]), "ingested_at")
        ).alias("ts"),
        null_to_nan(number(max_fee)).alias("price"),
        *(
            F.coalesce(number(body[key]), F.lit(0.0)).alias(name)
            for key, name in _AVERAGE_FIELD_MAP.items()
        ),
    )


def decode_candles(responses: DataFrame) -> DataFrame:
    """Decode fee candles without cleaning them.

    Timestamps are ISO strings or epoch seconds; a missing one falls back to the ingestion time.
    """
    schema = json_object_schema(
        "samples", timestamp=VariantType(), gasPrice=json_object_schema(*PRICES)
    )
    candle = F.col("record")
    raw_ts = candle["timestamp"].cast("string")
    prices = candle["gasPrice"]
    is_epoch = (F.schema_of_variant(candle["timestamp"]) != "STRING") | raw_ts.rlike(
        r"^\d+$"
    )
    epoch_seconds = F.when(is_epoch, number(raw_ts))
    ts = F.when(raw_ts.isNull(), F.col("ingested_at")).otherwise(
        F.coalesce(
            iso_instant(raw_ts, zone_required=True), epoch_to_timestamp(epoch_seconds)
        )
    )
    return parse_json_records(
        feed_payloads(responses, CANDLE_FEED), ["candles"], schema
    ).select(
        *ENVELOPE_COLUMNS,
        F.col("subject").alias("symbol"),
        F.when(prices.isNotNull(), ts).alias("ts"),
        *(number(prices[name]).alias(name) for name in PRICES),
        F.coalesce(number(candle["samples"]).try_cast("long"), F.lit(0)).alias(
            "samples"
        ),
    )
