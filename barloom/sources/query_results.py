"""Decode the saved results of a hosted query into a time series."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.parsing import iso_instant, number
from barloom.functions.time import timestamp_literal
from barloom.sources.json_bodies import json_object_schema, parse_json_records
from barloom.sources.payloads import ENVELOPE_COLUMNS, feed_payloads


@dataclass(frozen=True)
class SavedQuery:
    """A saved query's feed name, timestamp column and rename mapping for numeric columns."""

    feed: str
    time_column: str
    renames: Mapping[str, str]


def decode_rows(
    responses: DataFrame, query: SavedQuery, *, start: datetime, end: datetime
) -> DataFrame:
    """Decode the query's result rows from ``start`` to ``end``, inclusive.

    If a row already has a value under a column's new name, that value takes precedence.
    """
    renames = query.renames
    schema = json_object_schema(query.time_column, *renames, *renames.values())
    record, ts = F.col("record"), F.col("ts")
    return (
        parse_json_records(
            feed_payloads(responses, query.feed), ["result", "rows"], schema
        )
        .select(
            *ENVELOPE_COLUMNS,
            F.col("subject").alias("symbol"),
            iso_instant(record[query.time_column]).alias("ts"),
            *(
                number(F.coalesce(record[new], record[old])).alias(new)
                for old, new in renames.items()
            ),
        )
        .withColumn(
            "ts",
            F.when(ts.between(timestamp_literal(start), timestamp_literal(end)), ts),
        )
    )
