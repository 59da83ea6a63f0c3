"""Load minute bars from the exchange and the two quote vendors, and splice the vendor series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import (
    DAY,
    MICROSECOND,
    MINUTE,
    Timeframe,
    timestamp_literal,
    shift_time,
    utc,
)
from barloom.operators.cleaning import clean
from barloom.operators.coverage import high_water_marks
from barloom.operators.dedupe import first_arrival, first_per_key, union_all
from barloom.operators.schema import empty_dataframe
from barloom.operators.spans import Spans
from barloom.operators.splice import (
    difference_counts,
    month_start,
    offsets_from_counts,
    splice,
)
from barloom.plans.ingest import (
    load_deliveries,
    load_payloads,
    report_unreadable,
    store,
    store_silver,
)
from barloom.session import (
    broadcast_if_small,
    materialise_and_count,
    run_in_parallel,
    materialise,
)
from barloom.sources import broker, datafeed, exchange
from barloom.sources.payloads import deduplicate_keeping_failures, filter_valid_records
from barloom.storage import Lake, Table, catalog
from barloom.storage.bookmarks import Bookmark

# The broker's retention period for minute bars, and the lookback window re-read at startup.
BROKER_HISTORY = timedelta(days=31)
SYNC_WINDOW = timedelta(days=7)

# Search this much recent history for a symbol's high-water mark before scanning older data.
_USUAL_BACKLOG = timedelta(days=31)


def _filter_decoded_records(decoded: DataFrame, wanted: Column) -> DataFrame:
    """Filter decoded records, retaining unreadable-payload markers for error reporting."""
    return decoded.filter(wanted | ~F.col("readable"))


def _last_closed_minute(clock: datetime) -> datetime:
    return Timeframe.M1.floor(clock) - MINUTE


def _is_closed_minute(start: datetime, clock: datetime) -> Column:
    """Return a predicate for minutes that begin at or after ``start`` and close by ``clock``."""
    first_minute = Timeframe.M1.floor(utc(start) - MICROSECOND) + MINUTE
    return F.col("ts").between(
        timestamp_literal(first_minute), timestamp_literal(_last_closed_minute(clock))
    )


def _read_high_water_marks(
    table: Table, symbols: DataFrame, clock: datetime
) -> DataFrame:
    return table.marks(symbols, expected_since=utc(clock) - _USUAL_BACKLOG)


def _spans_to_load(watermarks_df: DataFrame, first: datetime, last: datetime) -> Spans:
    """Return each symbol's span from the minute after its high-water mark through ``last``.

    Symbols without a high-water mark start at ``first``.
    """
    start = F.coalesce("resume_from", timestamp_literal(first))
    return Spans(
        watermarks_df.withColumns(
            {"start": start, "end": timestamp_literal(last + MICROSECOND)}
        )
    )


def load_exchange_bars(lake: Lake, deliveries: DataFrame) -> None:
    """Write delivered exchange candles to bronze and silver."""
    load_deliveries(lake, deliveries, catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE)


def catch_up_exchange(lake: Lake, deliveries: DataFrame, clock: datetime) -> DataFrame:
    """Load each silver symbol through the last closed minute; return the new high-water marks.

    Earlier gaps are not filled, and new symbols are not added.
    """
    silver = lake.table(catalog.SILVER_EXCHANGE)
    watermarks_df = materialise(high_water_marks(silver.read()))
    spans = _spans_to_load(watermarks_df, clock, _last_closed_minute(clock))
    missing_df = materialise(
        first_arrival(spans.clip(deliveries)).withColumn("filled", F.lit(True))
    )
    store(lake, missing_df, catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE)
    return high_water_marks(
        union_all([watermarks_df.withColumnRenamed("last_ts", "ts"), missing_df])
    )


def backfill_exchange(
    lake: Lake, files: DataFrame, pages: DataFrame, *, start: datetime, clock: datetime
) -> None:
    """Backfill exchange bars from ``start`` through the last closed minute.

    Archives exist only for completed months, so the month of ``clock`` is loaded from pages.
    """
    current_month = Timeframe.D1.floor(clock).replace(day=1)
    ts = F.col("ts")
    archive_bars_df = _filter_decoded_records(
        exchange.decode_archives(files),
        (ts >= timestamp_literal(start)) & (ts < timestamp_literal(current_month)),
    )
    page_bars_df = _filter_decoded_records(
        exchange.decode_pages(pages),
        _is_closed_minute(max(utc(start), current_month), clock),
    )
    load_payloads(
        lake,
        archive_bars_df.unionByName(page_bars_df),
        catalog.BRONZE_EXCHANGE,
        catalog.SILVER_EXCHANGE,
    )


def load_exchange_records(lake: Lake, decoded: DataFrame, *, start: datetime) -> None:
    """Load candles at or after ``start`` from already decoded archives or pages."""
    filtered_df = _filter_decoded_records(
        decoded, F.col("ts") >= timestamp_literal(start)
    )
    load_payloads(lake, filtered_df, catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE)


def backfill_broker(
    lake: Lake, pages: DataFrame, instruments: DataFrame, *, clock: datetime
) -> DataFrame:
    """Load each symbol's new broker bars through the last closed minute; return the inserted rows.

    New symbols start at the broker's retention limit. Earlier gaps are left to ``sync_broker``.
    """
    return resume_broker(lake, broker.decode_pages(pages, instruments), clock=clock)


def resume_broker(lake: Lake, decoded: DataFrame, *, clock: datetime) -> DataFrame:
    """Run the ``backfill_broker`` load on already decoded pages."""
    decoded = materialise(decoded)
    watermarks_df = _read_high_water_marks(
        lake.table(catalog.BRONZE_BROKER), decoded, clock
    )
    retention_start = Timeframe.D1.floor(clock) - BROKER_HISTORY
    new_bars_df = _spans_to_load(
        watermarks_df, retention_start, _last_closed_minute(clock)
    ).clip(decoded)
    unreadable_df = decoded.filter(~F.col("readable"))
    return load_payloads(
        lake, new_bars_df.unionByName(unreadable_df), catalog.BRONZE_BROKER
    )


def backfill_datafeed(
    lake: Lake,
    files: DataFrame,
    instruments: DataFrame,
    *,
    start: datetime,
    clock: datetime,
) -> DataFrame:
    """Load each symbol's new datafeed bars through the end of yesterday; return the inserted rows.

    New symbols begin at ``start``. Files for days that are already loaded are not decompressed.
    """
    day_files_df = datafeed.day_files(files, instruments)
    table = lake.table(catalog.BRONZE_DATAFEED)
    end_of_yesterday = Timeframe.D1.floor(clock) - MINUTE
    spans = _spans_to_load(
        _read_high_water_marks(table, day_files_df, clock), start, end_of_yesterday
    )
    overlaps_span = (shift_time("day", DAY) > F.col("_start")) & (
        F.col("day") < F.col("_end")
    )
    # Materialising one row per file is far cheaper than one row per minute and quote side.
    unpacked_df = materialise(
        datafeed.unpack_day_files(spans.attach(day_files_df).filter(overlaps_span))
    )
    sides_df = datafeed.explode_sides(unpacked_df)
    inserted_df, _ = run_in_parallel(
        lake.spark,
        lambda: store(
            lake, materialise(datafeed.build_mid_bars(spans.clip(sides_df))), table.spec
        ),
        lambda: report_unreadable(lake, table.spec.name, unpacked_df),
    )
    return inserted_df


def resume_datafeed(
    lake: Lake,
    files: DataFrame,
    instruments: DataFrame,
    *,
    start: datetime,
    clock: datetime,
) -> None:
    """Run ``backfill_datafeed`` incrementally on newly landed files that will not be redelivered.

    A day's bid and ask files may land separately, or before the day ends. Files for days that
    extend past their symbol's high-water mark are therefore staged, still compressed, and included
    in later runs while that holds. The result matches a backfill over all files received so far.
    """
    bronze = lake.table(catalog.BRONZE_DATAFEED)
    pending = lake.table(catalog.PENDING_DAY_FILES)

    def get_incomplete_day_spans(symbols: DataFrame) -> Spans:
        bounds = Timeframe.D1.start("resume_from").alias("start"), timestamp_literal(
            None
        ).alias("end")
        return Spans(
            _read_high_water_marks(bronze, symbols, clock).select("symbol", *bounds)
        )

    input_files_df = files
    if pending.exists():
        pending_df = pending.between(get_incomplete_day_spans(pending.read()))
        input_files_df = files.unionByName(pending_df.select(*files.columns))
    backfill_datafeed(lake, input_files_df, instruments, start=start, clock=clock)

    day_files_df = datafeed.to_landing_rows(datafeed.day_files(files, instruments))
    incomplete_df = get_incomplete_day_spans(day_files_df).clip(day_files_df)
    incomplete_df, incomplete_count = materialise_and_count(
        incomplete_df.dropDuplicates(list(pending.spec.keys))
    )
    if incomplete_count:
        pending.insert_new(incomplete_df)


def sync_broker(
    lake: Lake,
    pages: DataFrame,
    instruments: DataFrame,
    *,
    clock: datetime,
    window: timedelta = SYNC_WINDOW,
) -> DataFrame:
    """Insert recent broker bars missed by polling into bronze and the spliced silver table.

    Returns the cleaned bars. ``fills_hole`` distinguishes gap fills from bars extending the series.
    """
    is_recent = _is_closed_minute(utc(clock) - window, clock)
    decoded_df = _filter_decoded_records(
        broker.decode_pages(pages, instruments), is_recent
    )
    deduplicated_df = materialise(deduplicate_keeping_failures(decoded_df))
    bronze = lake.table(catalog.BRONZE_BROKER)
    missing_df, watermarks_df, _ = run_in_parallel(
        lake.spark,
        lambda: materialise(
            bronze.missing(
                filter_valid_records(deduplicated_df).drop("payload_id", "position")
            )
        ),
        lambda: broadcast_if_small(
            _read_high_water_marks(bronze, deduplicated_df, clock)
        ),
        lambda: report_unreadable(lake, bronze.spec.name, deduplicated_df),
    )
    # Missing rows are detected against bronze, so write it last to make a failed run safe to retry.
    store_silver(lake, missing_df, catalog.SILVER_SPLICED)
    bronze.insert_new(missing_df)
    fills_gap = F.coalesce(F.col("ts") < F.col("last_ts"), F.lit(False)).alias(
        "fills_hole"
    )
    return (
        clean(missing_df)
        .join(watermarks_df, "symbol")
        .select(*missing_df.columns, fills_gap)
    )


def save_offsets(lake: Lake, offsets_df: DataFrame, clock: datetime) -> DataFrame:
    """Upsert measured price offsets for auditing, and return them materialised."""
    offsets_df = materialise(offsets_df)
    timestamped_df = offsets_df.withColumn("measured_at", timestamp_literal(clock))
    # Exclude the mean from change detection: its floating-point value depends on summation order.
    lake.table(catalog.VENDOR_OFFSETS).upsert(timestamped_df, ignoring=["mean_offset"])
    return offsets_df


def _expand_to_whole_months(spans: Spans) -> Spans:
    last_month = month_start(shift_time("end", -MICROSECOND))
    bounds = {
        "start": month_start("start"),
        "end": last_month + F.make_ym_interval(months=F.lit(1)),
    }
    return Spans(spans.rows.withColumns(bounds))


def splice_vendors(lake: Lake, clock: datetime) -> DataFrame:
    """Splice the quotes added to bronze since the last run; return the inserted minute bars.

    For each symbol with new quotes, the exact offset is recomputed over its full bronze history.
    This uses stored counts of price differences, refreshed only for the months that changed.
    Existing silver rows keep the offset they were spliced with.
    """
    silver = lake.table(catalog.SILVER_SPLICED)
    counts_table = lake.table(catalog.VENDOR_DIFFERENCES)
    bronze_specs = (
        catalog.BRONZE_QUOTES,
        catalog.BRONZE_BROKER,
        catalog.BRONZE_DATAFEED,
    )
    quotes_table, *vendor_tables = map(lake.table, bronze_specs)
    bookmark = Bookmark(lake, silver.spec.folder, bronze_specs)
    if not quotes_table.exists() or (
        silver.exists() and not bookmark.has_changed(*bronze_specs)
    ):
        return empty_dataframe(lake.spark, silver.schema)
    changed_spans = month_spans = full_history_spans = None
    if silver.exists() and (changes_df := bookmark.spans(*bronze_specs)) is not None:
        changed_spans = Spans(changes_df)
        month_spans = _expand_to_whole_months(changed_spans)
        full_history_spans = Spans(
            changed_spans.rows.withColumns(
                {"start": timestamp_literal(None), "end": timestamp_literal(None)}
            )
        )

    def read_tables(spans: Spans | None, *tables: Table) -> list[DataFrame]:
        return [
            table.read() if spans is None else table.between(spans) for table in tables
        ]

    # Bronze is append-only, so recounting a month overwrites all of its stored counts.
    counts_table.upsert(difference_counts(*read_tables(month_spans, *vendor_tables)))
    offsets_df = save_offsets(
        lake, offsets_from_counts(*read_tables(full_history_spans, counts_table)), clock
    )
    is_initial_load = not silver.exists()
    deduplicate = silver.first_per_key if is_initial_load else first_per_key
    inserted_df = silver.insert_new(
        splice(*read_tables(changed_spans, *vendor_tables), offsets_df, deduplicate),
        laid_out=is_initial_load,
    )
    bookmark.advance()
    return inserted_df


def load_quote_bars(
    lake: Lake, deliveries: DataFrame, vendors: Sequence[str] = ()
) -> None:
    """Load delivered mid bars for ``vendors`` (all by default) into bronze in a single write."""
    if vendors:
        deliveries = deliveries.filter(F.col("vendor").isin(*vendors))
    load_deliveries(lake, deliveries, catalog.BRONZE_QUOTES)
