"""Minute price queries: loads, backfills, upserts, vendor splicing and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.time import timestamp_literal, utc
from barloom.operators import coverage
from barloom.operators.bars import late_bars, resample
from barloom.operators.cleaning import MEASURES, PRICES, quality_report, find_revisions
from barloom.operators.dedupe import SERIES_KEY
from barloom.operators.splice import (
    largest_divergences,
    join_overlapping_closes,
    price_offsets,
)
from barloom.plans import prices
from barloom.plans.ingest import ingest_source, load_deliveries
from barloom.queries.inputs import (
    AS_OF_TIME,
    read_both_vendor_quotes,
    exchange_minutes,
    create_lake,
)
from barloom.sources import broker, datafeed, exchange
from barloom.sources.landing import Landing
from barloom.storage import TableSpec, catalog
from barloom.storage.layout import BY_SYMBOL_AND_MONTH

_SILVER_COLUMNS = (*SERIES_KEY, "ts_close", *MEASURES, "year", "month", "ingested_at")
_QUOTE_COLUMNS = (*SERIES_KEY, *MEASURES, "spread_open", "spread_close")
_VENDOR_CLOSES = {"primary_close": "broker_close", "secondary_close": "datafeed_close"}
_BAR_DDL = ", ".join(
    ["symbol string, ts timestamp", *(f"{name} double" for name in MEASURES)]
)


def silver_exchange_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all candles and return the silver exchange table, partitioned by symbol, year and month."""
    lake = create_lake(spark, symbol_folders=True)
    prices.load_exchange_bars(lake, Landing(spark, data_dir).read("exchange_bars"))
    return lake.read(catalog.SILVER_EXCHANGE).select(*_SILVER_COLUMNS)


def backfill_exchange_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver exchange table, backfilled since February from archives and API pages."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    files_df = landing.read("price_files")
    pages_df = landing.read("price_pages")
    prices.backfill_exchange(
        lake, files_df, pages_df, start=utc("2026-02-01"), clock=AS_OF_TIME
    )
    return lake.read(catalog.SILVER_EXCHANGE).select(*_SILVER_COLUMNS)


def backfill_broker_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker minute bars backfilled from API pages past each symbol's high-water mark."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    prices.load_quote_bars(lake, landing.read("quote_bars"), [broker.VENDOR])
    pages_df = landing.read("price_pages")
    instruments_df = landing.read("instruments")
    inserted_df = prices.backfill_broker(
        lake, pages_df, instruments_df, clock=AS_OF_TIME
    )
    return inserted_df.select(*_QUOTE_COLUMNS, "ingested_at")


def backfill_datafeed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date datafeed bars backfilled from daily files past each symbol's high-water mark."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    prices.load_quote_bars(lake, landing.read("quote_bars"), [datafeed.VENDOR])
    files_df = landing.read("price_files")
    instruments_df = landing.read("instruments")
    start = utc("2026-01-01")
    inserted_df = prices.backfill_datafeed(
        lake, files_df, instruments_df, start=start, clock=AS_OF_TIME
    )
    return inserted_df.select(*_QUOTE_COLUMNS)


def sync_recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the missing broker minute bars from the last seven days."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    prices.load_quote_bars(lake, landing.read("quote_bars"), [broker.VENDOR])
    pages_df = landing.read("price_pages")
    instruments_df = landing.read("instruments")
    inserted_df = prices.sync_broker(lake, pages_df, instruments_df, clock=AS_OF_TIME)
    return inserted_df.select(*SERIES_KEY, *PRICES, "fills_hole")


def splice_vendor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice both quote vendors' bronze tables and return the resulting silver table."""
    lake = create_lake(spark)
    prices.load_quote_bars(lake, Landing(spark, data_dir).read("quote_bars"))
    prices.splice_vendors(lake, AS_OF_TIME)
    spliced_df = lake.read(catalog.SILVER_SPLICED)
    return spliced_df.select(*SERIES_KEY, *PRICES, "year", "month", "ingested_at")


def vendor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and mean price offsets between the two vendors, as saved for auditing."""
    offsets_df = price_offsets(*read_both_vendor_quotes(Landing(spark, data_dir)))
    return prices.save_offsets(create_lake(spark), offsets_df, AS_OF_TIME)


def vendor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every minute quoted by both vendors, with the difference between their close prices."""
    return join_overlapping_closes(
        *read_both_vendor_quotes(Landing(spark, data_dir))
    ).withColumnsRenamed(_VENDOR_CLOSES)


def top_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five minutes per symbol where the two vendors' close prices differ most."""
    divergences_df = largest_divergences(
        *read_both_vendor_quotes(Landing(spark, data_dir))
    )
    result_df = divergences_df.select("symbol", "place", "ts", *_VENDOR_CLOSES, "diff")
    return result_df.withColumnsRenamed(_VENDOR_CLOSES)


def upsert_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table after three overlapping loads; ``load_no`` shows which load inserted each row."""
    lake = create_lake(spark)
    schema = f"{_BAR_DDL}, ingested_at timestamp, load_no int"
    spec = TableSpec(catalog.BRONZE, "loads", schema, SERIES_KEY, BY_SYMBOL_AND_MONTH)
    ingested_at = F.col("ingested_at")
    load_no_col = (
        F.when(ingested_at < timestamp_literal("2026-06-01 00:00"), 1)
        .when(ingested_at < timestamp_literal("2026-06-03 06:00"), 2)
        .otherwise(3)
    )
    raw_bars_df = (
        Landing(spark, data_dir)
        .read("exchange_bars")
        .withColumn("load_no", load_no_col)
    )
    for load_no in (1, 2, 3):
        load_deliveries(lake, raw_bars_df.filter(F.col("load_no") == load_no), spec)
    return lake.read(spec).drop("year", "month")


def upsert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly bars as of 06:20, then upsert corrections for late-arriving minutes.

    ``outcome`` shows whether the correction kept, updated or inserted a bar.
    """
    schema = f"{_BAR_DDL}, outcome string"
    spec = TableSpec(
        catalog.GOLD, "corrected/1h", schema, SERIES_KEY, BY_SYMBOL_AND_MONTH
    )
    table = create_lake(spark).table(spec)
    minute_bars_df = exchange_minutes(Landing(spark, data_dir))
    first_run_ts = utc("2026-06-03 06:20")
    initial_bars_df = resample(
        minute_bars_df.filter(F.col("ingested_at") < timestamp_literal(first_run_ts)),
        "1h",
    )
    table.upsert(initial_bars_df.withColumn("outcome", F.lit("kept")))

    outcome = F.when(F.col("is_new"), "inserted").otherwise("updated")
    table.upsert(
        late_bars(minute_bars_df, "1h", first_run_ts).withColumn("outcome", outcome)
    )
    return table.read().drop("year", "month")


def ingest_custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a custom source (an event log with one measure) and return its silver table."""
    lake = create_lake(spark)
    events_df = spark.read.parquet(Landing(spark, data_dir).path("events"))
    series_df = events_df.filter(
        F.col("ts").isNotNull() & (F.col("event_type") != "")
    ).select(F.col("event_type").alias("symbol"), "ts", "value", "event_id")
    dedupe_order = ["event_id", F.col("value").isNull(), "value"]
    silver_table = ingest_source(
        lake, "events", series_df, AS_OF_TIME, first_by=dedupe_order
    )
    return silver_table.read().select(*SERIES_KEY, "value", "year", "month")


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per symbol, duplicate records and minute bars whose values cleaning has to mask."""
    return quality_report(Landing(spark, data_dir).read("exchange_bars"))


def revised_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored exchange minute bars that the vendor later resent with different values."""
    return find_revisions(Landing(spark, data_dir).read("exchange_bars"))


def minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing exchange minute bars that should be refetched."""
    return coverage.find_gaps(Landing(spark, data_dir).read("exchange_bars"))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest minute and the next download's start time for each source and symbol."""
    landing = Landing(spark, data_dir)
    candles_df = landing.read("exchange_bars").select(
        F.lit(exchange.VENDOR), *SERIES_KEY
    )
    quotes_df = landing.read("quote_bars").select(
        F.col("vendor").alias("source"), *SERIES_KEY
    )
    return coverage.high_water_marks(quotes_df.union(candles_df), ["source", "symbol"])
