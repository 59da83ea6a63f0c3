"""Batch queries that build gold tables from stored silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.features import Sma
from barloom.functions.time import DAY, HOUR, timestamp_literal, utc
from barloom.operators.schema import conform_to_schema
from barloom.plans import strategies
from barloom.plans.gold import Strategy, build_closed_bar, rebuild_gold
from barloom.plans.prices import load_quote_bars, splice_vendors
from barloom.plans.refresh import refresh_lake
from barloom.plans.topup import load_exchange_incremental, load_vendors_incremental
from barloom.plans.updates import update_gold
from barloom.queries.inputs import (
    AS_OF_TIME,
    exchange_minutes,
    create_seeded_lake,
    create_lake,
)
from barloom.session import materialise
from barloom.sources.landing import Landing
from barloom.storage import Lake, catalog

# DDL fragments used to compose the output schemas.
KEY = "symbol string, ts timestamp"
END = "ts_close timestamp"
PRICES = "open double, high double, low double, close double"
VOLUME = "volume double"
AVERAGES = "close_sma_20 double, close_ema_20 double"
RATE_SCHEMA = "rate double, rate_age_hours double, rate_entropy_50 double, rate_skewness_50 double"
GAS_SCHEMA = "gas_open double, gas_high double, gas_low double, gas_close double"
STRESS_SCHEMA = f"stress_index double, total_acres double, n_states long, {AVERAGES}, stress_sma_30 double"
LIVE_SCHEMA = "live boolean"
LATENCY_SCHEMA = "latency_ms long"


def read_gold_bars(lake: Lake, strategy: Strategy, *columns: str) -> DataFrame:
    """Read the key and ``columns`` from a gold table, which may not exist if no bar has closed."""
    return conform_to_schema(lake.read(strategy.gold), ", ".join([KEY, *columns]))


def rebuild_and_read_bars(lake: Lake, strategy: Strategy, *columns: str) -> DataFrame:
    """Rebuild the gold table at ``AS_OF_TIME`` and read it with ``read_gold_bars``."""
    rebuild_gold(lake, strategy, AS_OF_TIME)
    return read_gold_bars(lake, strategy, *columns)


def gold_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build closed five-minute exchange bars with a 20-bar SMA and EMA."""
    lake = create_seeded_lake(Landing(spark, data_dir), catalog.SILVER_EXCHANGE)
    return rebuild_and_read_bars(
        lake,
        strategies.momentum(),
        END,
        PRICES,
        VOLUME,
        AVERAGES,
        LIVE_SCHEMA,
        LATENCY_SCHEMA,
    )


def gold_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build closed hourly bars from the spliced quote history with a 20-bar SMA and EMA."""
    lake = create_seeded_lake(Landing(spark, data_dir), catalog.SILVER_SPLICED)
    return rebuild_and_read_bars(
        lake, strategies.fx(), END, PRICES, AVERAGES, LIVE_SCHEMA, LATENCY_SCHEMA
    )


def gold_macro_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly quote bars with the last released term spread, its age, entropy and skewness."""
    lake = create_seeded_lake(
        Landing(spark, data_dir), catalog.SILVER_SPLICED, catalog.SILVER_MACRO
    )
    return rebuild_and_read_bars(
        lake, strategies.macro_overlay(lake), PRICES, AVERAGES, RATE_SCHEMA
    )


def gold_gas_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly exchange bars with the main network's latest fee candle."""
    lake = create_seeded_lake(
        Landing(spark, data_dir), catalog.SILVER_EXCHANGE, catalog.SILVER_GAS
    )
    return rebuild_and_read_bars(
        lake, strategies.gas_overlay(lake), PRICES, VOLUME, GAS_SCHEMA, AVERAGES
    )


def gold_crop_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily quote bars with the national drought index and its 30-bar SMA."""
    sources = (catalog.SILVER_SPLICED, catalog.SILVER_WEATHER, catalog.SILVER_ACREAGE)
    lake = create_seeded_lake(Landing(spark, data_dir), *sources)
    return rebuild_and_read_bars(
        lake, strategies.crop_stress(lake), PRICES, STRESS_SCHEMA
    )


def gold_build_with_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a user-defined strategy with a bar range transform and an SMA of that range."""

    def add_range(bars: DataFrame) -> DataFrame:
        return bars.withColumn("bar_range", F.col("high") - F.col("low"))

    range_sma = Sma("bar_range", 5, "range_sma_5")
    strategy = Strategy(
        "ranges", catalog.SILVER_EXCHANGE, "15m", [range_sma], add_range
    )
    lake = create_seeded_lake(Landing(spark, data_dir), strategy.source)
    range_schema = "bar_range double, range_sma_5 double"
    return rebuild_and_read_bars(
        lake, strategy, END, PRICES, VOLUME, range_schema, LIVE_SCHEMA, LATENCY_SCHEMA
    )


def incremental_closed_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars added by two scheduled runs for the hour that closed at 10:00.

    Each run sees only the minute bars ingested by its run time, and gold is current up to that
    hour. The second run builds only the symbols whose data arrived too late for the first.
    """
    lake = create_lake(spark)
    strategy = strategies.momentum("1h")
    silver = lake.table(strategy.source)
    minute_bars = materialise(exchange_minutes(Landing(spark, data_dir)))
    ingested_at = F.col("ingested_at")
    first_run = utc("2026-06-03 10:05")

    silver.insert_new(minute_bars.filter(ingested_at <= timestamp_literal(first_run)))
    rebuild_gold(lake, strategy, first_run - HOUR)
    build_closed_bar(lake, strategy, first_run)

    is_new = (ingested_at > timestamp_literal(first_run)) & (
        ingested_at <= timestamp_literal(AS_OF_TIME)
    )
    silver.insert_new(minute_bars.filter(is_new))
    build_closed_bar(lake, strategy, AS_OF_TIME)
    return read_gold_bars(
        lake, strategy, PRICES, VOLUME, AVERAGES, LIVE_SCHEMA, LATENCY_SCHEMA
    ).filter("live")


def gold_late_minute_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the momentum table at 06:20, then repair it with all late-arriving minute bars."""
    lake = create_lake(spark)
    strategy = strategies.momentum()
    silver = lake.table(strategy.source)
    built_at = utc("2026-06-03 06:20")
    minute_bars = materialise(exchange_minutes(Landing(spark, data_dir)))
    is_late = F.col("ingested_at") >= timestamp_literal(built_at)

    silver.insert_new(minute_bars.filter(~is_late))
    update_gold(lake, strategy, built_at)
    silver.insert_new(minute_bars.filter(is_late))
    update_gold(lake, strategy, AS_OF_TIME)
    return read_gold_bars(
        lake, strategy, END, PRICES, VOLUME, AVERAGES, LIVE_SCHEMA, LATENCY_SCHEMA
    )


def refresh_whole_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new lake and report the row count and time range of each silver and gold table."""
    return refresh_lake(Landing(spark, data_dir), create_lake(spark), AS_OF_TIME).drop(
        "last_update"
    )


def top_up_vendor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly quote gold table after an incremental load of new pages and files.

    ``n_new_minutes`` counts the minute bars that this load added to each hour.
    """
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    strategy = strategies.fx()
    load_quote_bars(lake, landing.read("quote_bars"))
    splice_vendors(lake, AS_OF_TIME)
    update_gold(lake, strategy, AS_OF_TIME)

    inserted = load_vendors_incremental(
        landing, lake, AS_OF_TIME, start=utc("2026-01-01")
    )
    hourly_counts = inserted.groupBy(
        "symbol", strategy.timeframe.start("ts").alias("ts")
    ).count()
    bars = read_gold_bars(lake, strategy, PRICES, AVERAGES).join(
        hourly_counts, ["symbol", "ts"], "left"
    )
    return bars.withColumn("n_new_minutes", F.coalesce("count", F.lit(0))).drop("count")


def top_up_exchange_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the momentum table after two daily incremental loads of exchange archives and pages.

    The second load skips processed payloads and builds only the bars for the day between runs.
    """
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    strategy = strategies.momentum()
    for as_of in (AS_OF_TIME - DAY, AS_OF_TIME):
        load_exchange_incremental(
            landing, lake, as_of, start=utc("2026-02-01"), built=[strategy]
        )
    return read_gold_bars(lake, strategy, END, PRICES, VOLUME, AVERAGES)
