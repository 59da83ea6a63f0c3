"""Shared query inputs: a fixed as-of time and silver DataFrames built from landing tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.time import utc
from barloom.operators.cleaning import clean
from barloom.operators.dedupe import first_arrival, union_by_priority
from barloom.operators.explore import select_series
from barloom.operators.splice import price_offsets, splice
from barloom.plans.feeds import decode_gas_history, gas_hours
from barloom.plans.ingest import store_silver
from barloom.session import run_in_parallel, new_scratch_path
from barloom.sources import broker, crops, datafeed, gas, macro, weather
from barloom.sources.landing import Landing
from barloom.sources.payloads import deduplicate_records
from barloom.storage import Lake, TableSpec, catalog

# Used in place of the current time so that query results are reproducible.
AS_OF_TIME = utc("2026-06-03 10:57:30")


def create_lake(spark: SparkSession, *, symbol_folders: bool = False) -> Lake:
    """Create an empty lake in the session's shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"), symbol_folders=symbol_folders)


def exchange_minutes(landing: Landing) -> DataFrame:
    """Return cleaned exchange minute bars, deduplicated by earliest arrival."""
    return clean(first_arrival(landing.read("exchange_bars")))


def read_vendor_quotes(landing: Landing, vendor: str) -> DataFrame:
    """Return one vendor's uncleaned minute quotes, deduplicated by earliest arrival."""
    return first_arrival(
        landing.read("quote_bars").filter(F.col("vendor") == vendor).drop("vendor")
    )


def read_both_vendor_quotes(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Return quotes from the primary (broker) and secondary (datafeed) vendors."""
    return read_vendor_quotes(landing, broker.VENDOR), read_vendor_quotes(
        landing, datafeed.VENDOR
    )


def spliced_minutes(landing: Landing) -> DataFrame:
    """Splice both vendors' quotes into one cleaned history adjusted to the broker's price level."""
    primary, secondary = read_both_vendor_quotes(landing)
    return splice(primary, secondary, price_offsets(primary, secondary))


def macro_releases(landing: Landing) -> DataFrame:
    """Return the first release of each macro observation up to the as-of date."""
    decoded = macro.decode_releases(
        landing.read("feed_responses"), last_day=AS_OF_TIME.date()
    )
    return deduplicate_records(decoded)


def daily_weather(landing: Landing) -> DataFrame:
    """Return daily weather per state, deduplicated by earliest arrival."""
    return deduplicate_records(weather.decode_days(landing.read("feed_responses")))


def planted_acreage(landing: Landing) -> DataFrame:
    """Return the first published annual acreage per state and crop, up to the as-of year."""
    decoded = crops.decode_acreage(
        landing.read("feed_responses"), last_year=AS_OF_TIME.year
    )
    return deduplicate_records(decoded, catalog.SILVER_ACREAGE.keys)


def read_gas_samples(landing: Landing, *networks: str) -> DataFrame:
    """Return deduplicated fee samples for ``networks``, or for all networks if none are given."""
    snapshots = select_series(landing.read("gas_snapshots"), networks)
    return deduplicate_records(gas.decode_snapshots(snapshots))


def gas_candles(landing: Landing) -> DataFrame:
    """Return historical hourly fee candles, filling missing hours from aggregated samples."""
    history = deduplicate_records(
        decode_gas_history(landing.read("feed_responses"), AS_OF_TIME)
    )
    return union_by_priority(
        [history, gas_hours(read_gas_samples(landing), AS_OF_TIME)]
    )


_SILVER_LOADERS: dict[TableSpec, Callable[[Landing], DataFrame]] = {
    catalog.SILVER_EXCHANGE: exchange_minutes,
    catalog.SILVER_SPLICED: spliced_minutes,
    catalog.SILVER_MACRO: macro_releases,
    catalog.SILVER_WEATHER: daily_weather,
    catalog.SILVER_ACREAGE: planted_acreage,
    catalog.SILVER_GAS: gas_candles,
}


def create_seeded_lake(
    landing: Landing, *specs: TableSpec, symbol_folders: bool = False
) -> Lake:
    """Create a lake seeded with only the given silver tables."""
    lake = create_lake(landing.spark, symbol_folders=symbol_folders)

    def seed_table(spec: TableSpec) -> None:
        store_silver(lake, _SILVER_LOADERS[spec](landing), spec)

    run_in_parallel(lake.spark, *(partial(seed_table, spec) for spec in specs))
    return lake
