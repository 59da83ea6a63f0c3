"""Queries for low-frequency feeds (macro, weather, crops, gas fees) and drought metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.features import stress
from barloom.operators.asof import latest_at_each_step, overlay
from barloom.operators.cleaning import clean
from barloom.operators.seasons import stage_dates
from barloom.plans import feeds
from barloom.plans.strategies import GAS_NETWORK
from barloom.queries.inputs import (
    AS_OF_TIME,
    daily_weather,
    exchange_minutes,
    read_gas_samples,
    create_seeded_lake,
    create_lake,
    planted_acreage,
)
from barloom.sources import crops, gas
from barloom.sources.landing import Landing
from barloom.sources.payloads import deduplicate_records
from barloom.storage import catalog


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("feed_responses")


def ingest_macro_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver macro table with each observation as first published, at its release time."""
    lake = create_lake(spark)
    feeds.load_macro(lake, _read_responses(spark, data_dir), clock=AS_OF_TIME)
    releases = lake.read(catalog.SILVER_MACRO)
    return releases.select("symbol", "ts", "value", "year", "month", "ingested_at")


def ingest_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver weather table with one row per state and day."""
    lake = create_lake(spark)
    feeds.load_weather(lake, _read_responses(spark, data_dir))
    return lake.read(catalog.SILVER_WEATHER).drop("year", "month")


def ingest_planted_acreage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver acreage table by state, crop and year, timestamped at publication."""
    lake = create_lake(spark)
    feeds.load_acreage(lake, _read_responses(spark, data_dir), clock=AS_OF_TIME)
    return lake.read(catalog.SILVER_ACREAGE).drop("month", "ingested_at")


def ingest_gas_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver gas table from historical hourly candles."""
    lake = create_lake(spark)
    feeds.load_gas_history(lake, _read_responses(spark, data_dir), clock=AS_OF_TIME)
    return lake.read(catalog.SILVER_GAS).drop("year", "month", "ingested_at")


def composite_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver gas table from history, extended with hourly rollups of snapshots."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)
    responses = landing.read("feed_responses")
    snapshots = landing.read("gas_snapshots")
    feeds.build_composite_gas(lake, responses, snapshots, clock=AS_OF_TIME)
    return lake.read(catalog.SILVER_GAS).drop("year", "month", "ingested_at")


def gas_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly fee candles, including late snapshots, for comparison with the live candles."""
    hourly_bars = feeds.gas_hours(
        read_gas_samples(Landing(spark, data_dir)), AS_OF_TIME
    )
    return clean(hourly_bars).drop("ingested_at")


def parse_gas_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fee service's candles and deduplicate them by network and timestamp."""
    return deduplicate_records(
        gas.decode_candles(_read_responses(spark, data_dir))
    ).drop("ingested_at")


def parse_crop_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weekly winter wheat progress per state and stage."""
    return crops.weekly_progress(_read_responses(spark, data_dir))


def parse_county_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse winter wheat yields per county and year."""
    return crops.county_yields(_read_responses(spark, data_dir))


def crop_stage_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks when each state's winter wheat reached 50% headed and 50% harvested."""
    return stage_dates(parse_crop_progress(spark, data_dir))


def asof_gas_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the main network's latest fee snapshot and its age onto exchange minute bars."""
    landing = Landing(spark, data_dir)
    return overlay(
        exchange_minutes(landing).select("symbol", "ts", "close"),
        latest_at_each_step(read_gas_samples(landing, GAS_NETWORK)),
        GAS_NETWORK,
        {"price": "gas_price", "avg_gas": "avg_gas"},
        time_as="gas_ts",
        age_as="gas_age_hours",
    )


def rolling_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's daily drought stress relative to its overall mean precipitation."""
    return stress.rain_stress(daily_weather(Landing(spark, data_dir)))


def climatology_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of drought stress relative to each state's day-of-year climatology."""
    lake = create_seeded_lake(Landing(spark, data_dir), catalog.SILVER_WEATHER)
    feeds.build_seasonal_stress(lake)
    return lake.read(catalog.SILVER_SEASONAL_STRESS).drop("year", "month")


def asof_acreage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the latest published winter wheat acreage onto each state's daily stress."""
    acreage = planted_acreage(Landing(spark, data_dir))
    daily_stress = rolling_stress(spark, data_dir).select("state_code", "ts", "stress")
    return stress.with_acreage(daily_stress, acreage)


def weighted_stress_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily national drought index, weighted by acreage."""
    landing = Landing(spark, data_dir)
    return stress.stress_index(daily_weather(landing), planted_acreage(landing))
