"""Shared ingestion logic for loading any source into bronze and silver."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.values import ColumnOrName, column
from barloom.operators.cleaning import clean
from barloom.operators.dedupe import SERIES_KEY, first_arrival, first_per_key
from barloom.operators.schema import conform_to_schema, with_ingested_at
from barloom.operators.spans import Span
from barloom.session import (
    materialise_and_count,
    materialise_with_stats,
    run_in_parallel,
    materialise,
    measure,
    part_of,
)
from barloom.sources.payloads import (
    N_UNREADABLE,
    deduplicate_keeping_failures,
    filter_unreadable,
    filter_valid_records,
)
from barloom.storage import Lake, Table, TableSpec, catalog

log = logging.getLogger(__name__)


def _conform_and_clean(rows: DataFrame, silver: TableSpec) -> DataFrame:
    # Conform before cleaning so that measures missing from this source are stored as NaN.
    return clean(conform_to_schema(rows, silver.columns) if silver.columns else rows)


def store_silver(lake: Lake, rows: DataFrame, silver: TableSpec) -> DataFrame:
    """Conform, clean and insert rows that are unique by key, and return the inserted rows."""
    return lake.table(silver).insert_new(_conform_and_clean(rows, silver))


def store(
    lake: Lake,
    rows: DataFrame,
    bronze: TableSpec,
    silver: TableSpec | None = None,
    *,
    period: Span | None = None,
) -> DataFrame:
    """Insert raw rows into bronze and cleaned rows into silver. Rows must be unique by key.

    Each table inserts only missing keys, so a rerun recovers from a failure between the two writes.
    ``rows`` are read several times and should be cheap to compute; pass their ``period`` if it is
    already known. Returns the rows inserted into bronze.
    """
    return _store_in_layers(lake, rows, bronze, silver, period)[0]


def _store_in_layers(
    lake: Lake,
    rows: DataFrame,
    bronze: TableSpec,
    silver: TableSpec | None,
    period: Span | None = None,
) -> list[DataFrame]:
    writes = [lambda: lake.table(bronze).insert_new(rows, period=period)]
    if silver:
        cleaned = _conform_and_clean(rows, silver)
        writes.append(lambda: lake.table(silver).insert_new(cleaned, period=period))
    return run_in_parallel(lake.spark, *writes)


def store_initial_load(
    lake: Lake, rows: DataFrame, bronze: TableSpec, silver: TableSpec
) -> None:
    """Append rows known to be new to both bronze and silver. Not idempotent: call only once."""
    run_in_parallel(
        lake.spark,
        lambda: lake.table(bronze).append(rows),
        lambda: lake.table(silver).append(
            part_of(rows, _conform_and_clean(rows, silver))
        ),
    )


def store_in_bulk(
    lake: Lake,
    rows: DataFrame,
    bronze: TableSpec,
    silver: TableSpec | None = None,
    *,
    laid_out: bool = False,
) -> None:
    """Insert like ``store``, for rows that are expensive to compute. Bronze must keep all columns.

    An initial load skips the shuffle if the rows already match the bronze layout (``laid_out``).
    """
    bronze_table = lake.table(bronze)
    if bronze_table.exists():
        store(lake, materialise(rows), bronze, silver)
        return
    # An initial load may span the full history, so silver reads from bronze to avoid another copy.
    bronze_table.insert_new(rows, laid_out=laid_out)
    if silver:
        silver_table = lake.table(silver)
        same_layout = silver_table.spec.layout == bronze_table.spec.layout
        silver_table.insert_new(
            _conform_and_clean(bronze_table.read(), silver), laid_out=same_layout
        )


def load_deliveries(
    lake: Lake, records: DataFrame, bronze: TableSpec, silver: TableSpec | None = None
) -> None:
    """Load the earliest record per key by ``ingested_at``, ignoring later revisions."""
    bronze_table = lake.table(bronze)
    is_initial_load = not bronze_table.exists()
    deduplicated = first_arrival(
        records,
        bronze.keys,
        bronze_table.first_per_key if is_initial_load else first_per_key,
    )
    store_in_bulk(lake, deduplicated, bronze, silver, laid_out=is_initial_load)


def report_unreadable(lake: Lake, source: str, decoded: DataFrame) -> None:
    """Log and record unreadable payloads without failing the job."""
    failures, n_failures = materialise_and_count(filter_unreadable(decoded))
    if n_failures:
        table = lake.table(catalog.unreadable_payloads_spec(source))
        table.insert_new(failures)
        log.warning(
            "%s: skipped %d unreadable payloads; see %s", source, n_failures, table.path
        )


def load_payloads(
    lake: Lake, decoded: DataFrame, bronze: TableSpec, silver: TableSpec | None = None
) -> DataFrame:
    """Load the first decoded record per key and report unreadable payloads."""
    return load_in_layers(lake, decoded, bronze, silver)[0]


def load_in_layers(
    lake: Lake, decoded: DataFrame, bronze: TableSpec, silver: TableSpec | None
) -> list[DataFrame]:
    """Load like ``load_payloads``, returning the inserted rows per layer: bronze, then silver."""
    deduplicated, stats = materialise_with_stats(
        deduplicate_keeping_failures(decoded, bronze.keys), failures=N_UNREADABLE
    )
    writes = [
        lambda: _store_in_layers(
            lake, filter_valid_records(deduplicated, bronze.keys), bronze, silver
        )
    ]
    if stats["failures"]:
        writes.append(lambda: report_unreadable(lake, bronze.name, deduplicated))
    return run_in_parallel(lake.spark, *writes)[0]


def ingest_source(
    lake: Lake,
    name: str,
    rows: DataFrame,
    clock: datetime,
    *,
    first_by: Sequence[ColumnOrName] = ("ingested_at",),
) -> Table:
    """Ingest any series into bronze and silver tables called ``name``; return the silver table.

    Rows must have a ``symbol`` and a ``ts``. All other columns are stored too, and double columns
    are cleaned. Later loads may add columns but not change their types. Duplicate keys are
    resolved by keeping the first row ordered by ``first_by``, with nulls last.
    """
    if missing_keys := [key for key in SERIES_KEY if key not in rows.columns]:
        raise ValueError(f"the source {name!r} lacks the columns {missing_keys}")
    typed_rows = with_ingested_at(rows, clock).withColumns(
        {"symbol": F.col("symbol").cast("string"), "ts": F.col("ts").cast("timestamp")}
    )
    order_by = [
        expr
        for sort_column in map(column, first_by)
        for expr in (sort_column.isNull(), sort_column)
    ]
    deduplicated, stats = measure(
        first_per_key(typed_rows, SERIES_KEY, order_by),
        keyless="count_if(symbol IS NULL OR ts IS NULL)",
    )
    if stats["keyless"]:
        raise ValueError(f"every row of the source {name!r} needs a symbol and a time")

    bronze = TableSpec(catalog.BRONZE, name)
    silver = replace(bronze, layer=catalog.SILVER)
    # Cleaning can mask a type change, so validate first or silver could accept rows bronze rejects.
    lake.table(bronze).validate(deduplicated)
    store(lake, deduplicated, bronze, silver)
    return lake.table(silver)
