"""Shared helpers for payload decoders.

A decoder returns one row per record, with its typed fields and envelope columns: ``payload_id``,
``subject``, ``ingested_at``, ``position`` and ``readable``. A payload without records still yields
one row with null fields, so that a single pass can both load the data and report unreadable
payloads. Rejected records have a null in at least one key column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.values import ColumnOrName, column
from barloom.operators.dedupe import SERIES_KEY, first_arrival

# Lineage columns identify a payload; the envelope adds the decoder's per-record metadata.
LINEAGE_COLUMNS = ("payload_id", "subject", "ingested_at")
ENVELOPE_COLUMNS = (*LINEAGE_COLUMNS, "position", "readable")
# SQL aggregate used to check whether there are unreadable payloads to report.
N_UNREADABLE = "count_if(NOT readable)"


def to_payloads(
    raw_df: DataFrame, id_column: str, subject: ColumnOrName, body_column: str = "body"
) -> DataFrame:
    """Select and rename landing table columns to the names that all decoders expect."""
    return raw_df.select(
        F.col(id_column).alias("payload_id"),
        column(subject).alias("subject"),
        F.col("received_at").alias("ingested_at"),
        F.col(body_column).alias("body"),
    )


def feed_payloads(responses: DataFrame, feed: str) -> DataFrame:
    """Return one feed's payloads from ``feed_responses``; the subject is the requested symbol."""
    return to_payloads(responses.filter(F.col("feed") == feed), "response_id", "symbol")


def page_payloads(pages: DataFrame, vendor: str) -> DataFrame:
    """Return one vendor's payloads from ``price_pages``; the subject is the vendor's code."""
    return to_payloads(pages.filter(F.col("vendor") == vendor), "page_id", "code")


def explode_records(payloads: DataFrame, records: Column) -> DataFrame:
    """Explode ``records`` into one ``record`` per row; a null array marks an unreadable payload."""
    return (
        payloads.withColumn("_records", records)
        .withColumn("readable", F.col("_records").isNotNull())
        .select("*", F.posexplode_outer("_records").alias("position", "record"))
        .drop("_records")
    )


def filter_valid_records(
    decoded: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """The records that have their whole key, repeats included, with their arrival order."""
    return decoded.dropna(subset=list(keys)).drop("subject", "readable")


def deduplicate_records(
    decoded: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """One record per key, the first in arrival order, stamped with its ``ingested_at``."""
    return first_arrival(filter_valid_records(decoded, keys), keys).drop(
        "payload_id", "position"
    )


def deduplicate_keeping_failures(
    decoded: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Deduplicate decoder output, keeping the first record per key and all unreadable payloads."""
    is_unreadable = ~F.col("readable")
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    flagged = (
        decoded.filter(has_key | is_unreadable)
        .withColumn("_failure", F.when(is_unreadable, F.col("payload_id")))
        .withColumn("subject", F.when(is_unreadable, F.col("subject")))
    )
    return first_arrival(flagged, [*keys, "_failure", "subject"]).drop("_failure")


def filter_unreadable(decoded: DataFrame) -> DataFrame:
    """Return one row per payload that could not be decoded."""
    return decoded.filter(~F.col("readable")).select(*LINEAGE_COLUMNS).distinct()
