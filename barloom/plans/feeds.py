"""Load the low-frequency feeds: macro releases, weather, acreage and transaction fees."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from barloom.features.stress import seasonal_stress
from barloom.functions.time import Timeframe, timestamp_literal, utc
from barloom.operators.bars import filter_to_closed_bars, samples_to_bars
from barloom.operators.spans import Spans
from barloom.plans.ingest import load_payloads, store_silver
from barloom.plans.updates import BarBookmark
from barloom.session import run_in_parallel, materialise
from barloom.sources import crops, gas, macro, weather
from barloom.sources.query_results import SavedQuery, decode_rows
from barloom.storage import Lake, catalog

GAS_HISTORY_START = datetime(2020, 1, 1, tzinfo=UTC)


def load_macro(
    lake: Lake,
    responses: DataFrame,
    *,
    clock: datetime,
    first_day: date = macro.FIRST_DAY,
    release: macro.ReleaseTime = macro.AFTER_MARKET_CLOSE,
) -> None:
    """Load each observation as first published, so that backtests never see a later revision."""
    decoded = macro.decode_releases(
        responses, first_day=first_day, last_day=utc(clock).date(), release=release
    )
    load_payloads(lake, decoded, catalog.BRONZE_MACRO, catalog.SILVER_MACRO)


def load_weather(lake: Lake, responses: DataFrame) -> None:
    """Load daily weather per state, keeping the first arrival when downloads and polls overlap."""
    decoded = weather.decode_days(responses)
    load_payloads(lake, decoded, catalog.BRONZE_WEATHER, catalog.SILVER_WEATHER)


def load_acreage(
    lake: Lake,
    responses: DataFrame,
    *,
    clock: datetime,
    first_year: int = crops.FIRST_ACREAGE_YEAR,
) -> None:
    """Load planted acreage. The key includes the state, so late-reporting states are inserted."""
    decoded = crops.decode_acreage(
        responses, first_year=first_year, last_year=utc(clock).year
    )
    load_payloads(lake, decoded, catalog.BRONZE_ACREAGE, catalog.SILVER_ACREAGE)


def decode_gas_history(responses: DataFrame, clock: datetime) -> DataFrame:
    """Decode hourly fee candles using the same defaults as ``load_gas_history``."""
    return decode_rows(
        responses, gas.HOURLY_HISTORY, start=GAS_HISTORY_START, end=clock
    )


def load_gas_history(
    lake: Lake,
    responses: DataFrame,
    *,
    clock: datetime,
    start: datetime = GAS_HISTORY_START,
    query: SavedQuery = gas.HOURLY_HISTORY,
) -> None:
    """Load a saved query's hourly fee candles into bronze and the shared silver gas table."""
    decoded = decode_rows(responses, query, start=start, end=clock)
    load_payloads(lake, decoded, catalog.BRONZE_GAS_HISTORY, catalog.SILVER_GAS)


def load_gas_snapshots(lake: Lake, snapshots: DataFrame) -> None:
    """Load polled fee snapshots into bronze."""
    load_payloads(lake, gas.decode_snapshots(snapshots), catalog.BRONZE_GAS_SNAPSHOTS)


def gas_hours(samples: DataFrame, clock: datetime) -> DataFrame:
    """Aggregate fee samples into hourly candles for hours that have closed as of ``clock``."""
    hourly_bars = samples_to_bars(
        filter_to_closed_bars(samples, Timeframe.H1, clock), Timeframe.H1
    )
    return hourly_bars.withColumn("ingested_at", timestamp_literal(clock))


def roll_up_gas(lake: Lake, clock: datetime) -> None:
    """Aggregate stored snapshots to fill in hours missing from the silver gas table.

    Each network's samples are read incrementally, starting at its first unprocessed hour.
    """
    source = catalog.BRONZE_GAS_SNAPSHOTS
    silver = catalog.SILVER_GAS
    if not lake.table(source).exists():
        return

    def store_hourly_bars(samples: DataFrame) -> None:
        # Materialise the bars: an insert reads its input twice, and they are far fewer than samples.
        store_silver(lake, materialise(gas_hours(samples, clock)), silver)

    bookmark = BarBookmark(
        lake, silver.folder, source, timeframe=Timeframe.H1, clock=clock
    )
    if (
        not lake.table(silver).exists()
        or (stale_ranges := bookmark.stale_bars()) is None
    ):
        store_hourly_bars(lake.read(source))
    elif spans := Spans(stale_ranges):
        store_hourly_bars(lake.table(source).between(spans))
    bookmark.advance()


def build_composite_gas(
    lake: Lake, responses: DataFrame, snapshots: DataFrame, *, clock: datetime
) -> None:
    """Build the silver gas table from both sources. History loads first, so it takes precedence."""
    run_in_parallel(
        lake.spark,
        lambda: load_gas_history(lake, responses, clock=clock),
        lambda: load_gas_snapshots(lake, snapshots),
    )
    roll_up_gas(lake, clock)


def build_seasonal_stress(lake: Lake) -> None:
    """Upsert seasonal drought stress per state. New weather changes earlier days' baselines."""
    stress = seasonal_stress(lake.read(catalog.SILVER_WEATHER))
    lake.table(catalog.SILVER_SEASONAL_STRESS).upsert(stress)
