"""Daily weather per state. Archive downloads and forecast polls share the same schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from barloom.functions.parsing import iso_date, number
from barloom.functions.values import finite_or_nan
from barloom.sources.json_bodies import parse_json_document, json_object_schema
from barloom.sources.payloads import ENVELOPE_COLUMNS, explode_records, feed_payloads

FEED = "weather"

# Maps the JSON keys of the vendor's parallel arrays to output column names.
_MEASURE_FIELD_MAP = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "precipitation_sum": "precip",
    "wind_speed_10m_max": "wind_speed_max",
}
_BODY_SCHEMA = json_object_schema(
    daily=json_object_schema(
        **dict.fromkeys(["time", *_MEASURE_FIELD_MAP], ArrayType(StringType()))
    )
)


def decode_days(responses: DataFrame) -> DataFrame:
    """Decode one row per day, at UTC midnight. Missing or invalid measures become NaN."""
    daily = F.col("document.daily")
    daily_records = F.arrays_zip(
        daily["time"].alias("time"),
        *(F.coalesce(daily[key], F.array()).alias(key) for key in _MEASURE_FIELD_MAP),
    )
    record = F.col("record")
    return (
        explode_records(
            parse_json_document(feed_payloads(responses, FEED), _BODY_SCHEMA).drop(
                "position"
            ),
            daily_records,
        )
        .select(
            *ENVELOPE_COLUMNS,
            F.col("subject").alias("symbol"),
            iso_date(record["time"]).cast("timestamp").alias("ts"),
            *(
                number(record[key]).alias(name)
                for key, name in _MEASURE_FIELD_MAP.items()
            ),
        )
        .withColumns(
            {name: finite_or_nan(name) for name in _MEASURE_FIELD_MAP.values()}
        )
    )
