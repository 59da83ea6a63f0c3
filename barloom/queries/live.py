"""Streaming queries, each run until it has processed all data in the landing zone."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.time import timestamp_literal, utc
from barloom.functions.values import nan_to_null
from barloom.operators.dedupe import union_all
from barloom.operators.schema import conform_to_schema
from barloom.plans import strategies
from barloom.plans.crops import read_vegetation_curve
from barloom.plans.models import save_model, train_models_by_symbol
from barloom.plans.prices import load_quote_bars
from barloom.queries.gold import (
    AVERAGES,
    END,
    GAS_SCHEMA,
    KEY,
    LATENCY_SCHEMA,
    LIVE_SCHEMA,
    PRICES,
    RATE_SCHEMA,
    STRESS_SCHEMA,
    VOLUME,
    read_gold_bars,
)
from barloom.queries.inputs import (
    AS_OF_TIME,
    exchange_minutes,
    create_seeded_lake,
    create_lake,
)
from barloom.queries.models import SUPPLIED_MODEL
from barloom.sources.landing import SCHEMAS, Landing
from barloom.storage import catalog
from barloom.streaming import ingest
from barloom.streaming.emit import get_strategy_feed
from barloom.streaming.gas import hourly_gas
from barloom.streaming.jobs import (
    FEED_INTERVALS,
    live_gap_filler,
    create_live_jobs,
    create_live_revision_job,
    create_live_strategy_job,
    read_candle_stream,
    create_overlay_feed_jobs,
)
from barloom.streaming.pushed import create_push_strategy_job
from barloom.streaming.vegetation import create_curve_update_job


def stream_ingest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all closed candles from the push feed and return the silver table."""
    lake = create_lake(spark)
    ingest.create_candle_ingest_job(
        lake, Landing(spark, data_dir).stream("kline_messages")
    ).catch_up()
    return lake.read(catalog.SILVER_EXCHANGE).drop("filled", "year", "month")


def stream_overlap_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's bronze quotes, deduplicated to the first arrival of each polled minute."""
    lake = create_lake(spark)
    ingest.create_quote_ingest_job(
        lake, Landing(spark, data_dir).stream("quote_bars")
    ).catch_up()
    return conform_to_schema(lake.read(catalog.BRONZE_QUOTES), SCHEMAS["quote_bars"])


def compact_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a week of daily loads and return the bronze quotes with before/after file counts."""
    lake = create_lake(spark)
    quotes_df = Landing(spark, data_dir).read("quote_bars")
    first_midnight, num_days = utc("2026-05-28"), 7
    batch_col = F.least(
        F.datediff("ingested_at", timestamp_literal(first_midnight)) + 1,
        F.lit(num_days),
    )
    for batch_id in range(num_days + 1):
        load_quote_bars(
            lake, quotes_df.filter(F.greatest(batch_col, F.lit(0)) == batch_id)
        )

    table = lake.table(catalog.BRONZE_QUOTES)
    files_before = table.file_count()
    table.compact(128 << 20)
    file_counts = {"files_before": files_before, "files_after": table.file_count()}
    return conform_to_schema(table.read(), SCHEMAS["quote_bars"]).withColumns(
        {name: F.lit(count).cast("long") for name, count in file_counts.items()}
    )


def poll_gas_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polled gas fee snapshots and return the bronze table."""
    lake = create_lake(spark)
    ingest.create_snapshot_ingest_job(
        lake, Landing(spark, data_dir).stream("gas_snapshots")
    ).catch_up()
    return lake.read(catalog.BRONZE_GAS_SNAPSHOTS).drop("payload_id", "year", "month")


def poll_macro_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest polled macro releases and return the silver table."""
    lake = create_lake(spark)
    responses_df = Landing(spark, data_dir).stream("feed_responses")
    ingest.macro_loader(lake, responses_df, last_day=AS_OF_TIME.date()).catch_up()
    return lake.read(catalog.SILVER_MACRO).drop("year", "month")


def poll_weather_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polled weather data and return the bronze table."""
    lake = create_lake(spark)
    ingest.weather_loader(
        lake, Landing(spark, data_dir).stream("feed_responses")
    ).catch_up()
    return lake.read(catalog.BRONZE_WEATHER).drop("year", "month")


def stream_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the push feed's silver minute bars, with gaps backfilled from history."""
    lake = create_lake(spark)
    live_gap_filler(Landing(spark, data_dir), lake).catch_up()
    return lake.read(catalog.SILVER_EXCHANGE).drop(
        "ts_close", "ingested_at", "year", "month"
    )


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute bars built only from the push feed, with their completion latency."""
    lake = create_lake(spark)
    strategy = strategies.plain_bars()
    create_push_strategy_job(
        lake, read_candle_stream(Landing(spark, data_dir)), strategy
    ).catch_up()
    return read_gold_bars(
        lake, strategy, END, PRICES, VOLUME, "n_minutes long", LATENCY_SCHEMA
    )


def stream_gas_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly gas fee candles aggregated from live snapshots, with their build times."""
    lake = create_lake(spark)
    hourly_gas(lake, Landing(spark, data_dir).stream("gas_snapshots")).catch_up()
    return lake.read(catalog.SILVER_GAS).select(
        "symbol",
        "ts",
        "open",
        "high",
        "low",
        "close",
        F.col("ingested_at").alias("built_at"),
    )


def stream_asof_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join live five-minute bars to the latest gas fee candle available when they closed."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    strategy = strategies.known_gas(lake)
    hourly_gas(lake, landing.stream("gas_snapshots")).catch_up()
    create_push_strategy_job(lake, read_candle_stream(landing), strategy).catch_up()
    bars_df = read_gold_bars(
        lake,
        strategy,
        "close double, ingested_at timestamp, gas_ts timestamp",
        GAS_SCHEMA,
    )
    return bars_df.withColumnRenamed("ingested_at", "emitted_at")


def stream_vegetation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vegetation curves after processing all tiles."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    create_curve_update_job(
        lake, landing.stream("pixels"), partial(landing.read, "scenes")
    ).catch_up()
    return read_vegetation_curve(lake).drop("year", "month")


def live_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the momentum gold table, rebuilt from history and then updated from the push feed."""
    lake = create_lake(spark)
    strategy = strategies.momentum()
    create_live_strategy_job(Landing(spark, data_dir), lake, strategy).catch_up()
    return read_gold_bars(lake, strategy, END, PRICES, VOLUME, AVERAGES, LIVE_SCHEMA)


def live_start_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the momentum gold table after an outage at 09:00 and a restart at 10:02."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    strategy = strategies.momentum()
    is_before_outage = F.col("ingested_at") < timestamp_literal("2026-06-03 09:00")
    lake.table(strategy.source).insert_new(
        exchange_minutes(landing).filter(is_before_outage)
    )
    create_live_strategy_job(
        landing, lake, strategy, catch_up_to=utc("2026-06-03 10:02")
    ).catch_up()
    return read_gold_bars(lake, strategy, PRICES, VOLUME, AVERAGES, LIVE_SCHEMA)


def live_models_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live five-minute bars scored with the saved model for each symbol."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    train_models_by_symbol(lake, exchange_minutes(landing), AS_OF_TIME)
    strategy = strategies.own_ml_signal(lake)
    create_live_strategy_job(landing, lake, strategy).catch_up()
    return read_gold_bars(
        lake, strategy, PRICES, VOLUME, "ml_signal double", LIVE_SCHEMA
    )


def live_gas_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly gold table with gas fee candles, updated from the push feed."""
    landing = Landing(spark, data_dir)
    lake = create_seeded_lake(landing, catalog.SILVER_GAS)
    strategy = strategies.gas_overlay(lake)
    create_live_strategy_job(landing, lake, strategy).catch_up()
    return read_gold_bars(
        lake, strategy, PRICES, VOLUME, GAS_SCHEMA, AVERAGES, LIVE_SCHEMA
    )


def live_ml_signal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed of scored bars published by the live scoring job."""
    lake = create_lake(spark)
    save_model(lake, SUPPLIED_MODEL, AS_OF_TIME)
    strategy = strategies.ml_signal(lake)
    create_live_strategy_job(Landing(spark, data_dir), lake, strategy).catch_up()
    return get_strategy_feed(lake, strategy).read()


def live_fx_polled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly gold table built from polled broker quotes."""
    landing = Landing(spark, data_dir)
    lake = create_seeded_lake(landing, catalog.SILVER_SPLICED)
    strategy = strategies.fx()
    create_live_strategy_job(landing, lake, strategy).catch_up()
    return read_gold_bars(lake, strategy, END, PRICES, AVERAGES, LIVE_SCHEMA)


def live_macro_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled hourly gold table with the term spread and its age, entropy and skewness."""
    landing = Landing(spark, data_dir)
    lake = create_seeded_lake(landing, catalog.SILVER_SPLICED, catalog.SILVER_MACRO)
    strategy = strategies.macro_overlay(lake)
    create_live_strategy_job(landing, lake, strategy).catch_up()
    return read_gold_bars(lake, strategy, PRICES, AVERAGES, RATE_SCHEMA, LIVE_SCHEMA)


def live_strategy_with_slow_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polled hourly bars with the term spread the same job had ingested as of build time."""
    landing = Landing(spark, data_dir)
    lake = create_seeded_lake(landing, catalog.SILVER_SPLICED)
    strategy = strategies.known_macro(lake)
    feed_jobs = create_overlay_feed_jobs(
        landing, lake, strategy, last_day=AS_OF_TIME.date()
    )
    create_live_strategy_job(landing, lake, strategy, feeds=feed_jobs).catch_up()
    return read_gold_bars(
        lake, strategy, PRICES, AVERAGES, RATE_SCHEMA, LIVE_SCHEMA, "built_at timestamp"
    )


def live_crop_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled daily gold table with the national drought index."""
    landing = Landing(spark, data_dir)
    source_tables = (
        catalog.SILVER_SPLICED,
        catalog.SILVER_WEATHER,
        catalog.SILVER_ACREAGE,
    )
    lake = create_seeded_lake(landing, *source_tables)
    strategy = strategies.crop_stress(lake)
    create_live_strategy_job(landing, lake, strategy).catch_up()
    return read_gold_bars(lake, strategy, PRICES, STRESS_SCHEMA, LIVE_SCHEMA)


def live_late_minute_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scored bar revision published as late minutes were backfilled from history."""
    lake = create_lake(spark)
    save_model(lake, SUPPLIED_MODEL, AS_OF_TIME)
    strategy = strategies.ml_signal(lake)
    create_live_revision_job(Landing(spark, data_dir), lake, strategy).catch_up()
    schema_parts = (
        KEY,
        "revision int, published_at timestamp",
        PRICES,
        VOLUME,
        "ml_signal double",
    )
    return conform_to_schema(
        lake.read(catalog.published_revisions_spec(strategy.gold)),
        ", ".join(schema_parts),
    )


def live_polled_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hourly quote bar revision published as polls delivered late-arriving minutes.

    The EMA is corrected in gold but not published, because a correction affects all later bars.
    """
    landing = Landing(spark, data_dir)
    lake = create_seeded_lake(landing, catalog.SILVER_SPLICED)
    strategy = replace(strategies.fx(), published=("close", "close_sma_20"))
    create_live_revision_job(landing, lake, strategy).catch_up()
    revision_schema = "revision int, published_at timestamp"
    schema_parts = (KEY, revision_schema, PRICES, "n_minutes long, close_sma_20 double")
    return conform_to_schema(
        lake.read(catalog.published_revisions_spec(strategy.gold)),
        ", ".join(schema_parts),
    )


def _summarize_output(
    job_name: str, df: DataFrame, measure_col: str, *, has_live: bool = False
) -> DataFrame:
    """Summarize a job's output per symbol: row counts, time range and the mean of one measure."""
    return (
        conform_to_schema(df, f"{KEY}, {LIVE_SCHEMA}, {measure_col} double")
        .groupBy(F.lit(job_name).alias("job"), "symbol")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.when(F.lit(has_live), F.count_if("live")).alias("n_live"),
            F.avg(nan_to_null(measure_col)).alias("mean_value"),
        )
    )


def live_whole_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six strategies and three low-frequency feeds on one lake and summarize each output."""
    landing = Landing(spark, data_dir)
    lake = create_seeded_lake(landing, catalog.SILVER_SPLICED, catalog.SILVER_ACREAGE)
    save_model(lake, SUPPLIED_MODEL, AS_OF_TIME)
    signal_strategy = strategies.ml_signal(lake)
    ema_strategies = {
        "live_momentum": strategies.momentum(),
        "live_gas_overlay": strategies.gas_overlay(lake),
        "live_fx_polled": strategies.fx(),
        "live_macro_overlay": strategies.macro_overlay(lake),
        "live_crop_stress": strategies.crop_stress(lake),
    }
    feed_tables = (catalog.SILVER_MACRO, catalog.SILVER_WEATHER, catalog.SILVER_GAS)
    poll_intervals = {table: FEED_INTERVALS[table] for table in feed_tables}
    feed_jobs = create_overlay_feed_jobs(
        landing,
        lake,
        *ema_strategies.values(),
        last_day=AS_OF_TIME.date(),
        intervals=poll_intervals,
    )
    create_live_jobs(
        landing, lake, signal_strategy, *ema_strategies.values(), feeds=feed_jobs
    ).catch_up()
    return union_all(
        [
            *(
                _summarize_output(
                    job_name, lake.read(strategy.gold), "close_ema_20", has_live=True
                )
                for job_name, strategy in ema_strategies.items()
            ),
            _summarize_output(
                "live_ml_signal_feed",
                get_strategy_feed(lake, signal_strategy).read(),
                "ml_signal",
            ),
            _summarize_output(
                "poll_macro_releases", lake.read(catalog.SILVER_MACRO), "value"
            ),
            _summarize_output(
                "poll_weather_refresh", lake.read(catalog.BRONZE_WEATHER), "precip"
            ),
            _summarize_output(
                "stream_gas_hourly", lake.read(catalog.SILVER_GAS), "close"
            ),
        ]
    )
