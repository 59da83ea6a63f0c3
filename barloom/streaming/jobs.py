"""Factories for live price jobs that read from a landing zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from barloom.functions.time import DAY, HOUR, MINUTE
from barloom.plans.gold import Strategy
from barloom.plans.prices import sync_broker
from barloom.sources import broker, exchange
from barloom.sources.landing import Landing
from barloom.storage import Lake, TableSpec, catalog
from barloom.streaming import ingest
from barloom.streaming.gas import hourly_gas
from barloom.streaming.polled import create_polled_strategy_job
from barloom.streaming.pushed import gap_filler, create_push_strategy_job
from barloom.streaming.revising import (
    create_polled_revision_job,
    create_push_revision_job,
)
from barloom.streaming.runner import LiveJob, LiveJobs

# How often each overlay table's feed polls for new files.
FEED_INTERVALS = {
    catalog.SILVER_MACRO: HOUR,
    catalog.SILVER_ACREAGE: DAY,
    catalog.SILVER_WEATHER: 6 * HOUR,
    catalog.SILVER_GAS: MINUTE,
}


def read_candle_stream(landing: Landing) -> DataFrame:
    """Read the push feed from the landing zone as a stream of decoded candles."""
    return exchange.decode_messages(landing.stream("kline_messages"))


def live_gap_filler(landing: Landing, lake: Lake) -> LiveJob:
    """Create a job that ingests the push feed and backfills gaps from history in the landing zone."""
    return gap_filler(
        lake, read_candle_stream(landing), partial(landing.read, "exchange_bars")
    )


def create_overlay_feed_jobs(
    landing: Landing,
    lake: Lake,
    *strategies: Strategy,
    last_day: date = date.max,
    intervals: Mapping[TableSpec, timedelta] = FEED_INTERVALS,
) -> list[LiveJob]:
    """Create an ingest job for each table in ``intervals`` that the strategies use as an overlay."""
    loaders = {
        catalog.SILVER_MACRO: partial(ingest.macro_loader, last_day=last_day),
        catalog.SILVER_ACREAGE: partial(ingest.acreage_loader, last_day=last_day),
        catalog.SILVER_WEATHER: ingest.weather_loader,
        catalog.SILVER_GAS: hourly_gas,
    }

    def create_feed_job(table: TableSpec) -> LiveJob:
        source = "gas_snapshots" if table == catalog.SILVER_GAS else "feed_responses"
        job = loaders[table](lake, landing.stream(source))
        return replace(
            job, every=intervals[table], landed=partial(landing.file_marker, source)
        )

    overlay_tables = {table for strategy in strategies for table in strategy.overlays}
    return [create_feed_job(table) for table in intervals if table in overlay_tables]


def create_live_strategy_job(
    landing: Landing,
    lake: Lake,
    *strategies: Strategy,
    feeds: Sequence[LiveJob] = (),
    warm_start: bool = False,
    catch_up_to: datetime | None = None,
    rebuild: bool = False,
) -> LiveJob:
    """Create a job that runs strategies on their source's feed: exchange pushes or broker polls.

    Strategies that share a source must run in one job, making it that table's only writer. ``feeds``,
    usually from ``create_overlay_feed_jobs``, run alongside it, and each micro-batch waits for them.

    On startup, gold tables are rebuilt for new or changed strategies, or for all if ``rebuild`` is set.
    With ``warm_start``, a symbol's first push resumes from its stored gold rows without a rebuild.
    ``catch_up_to`` is the restart time after an outage: minutes missed up to then are backfilled
    first, from the exchange's history or by syncing the last week of broker data.
    """
    if strategies and strategies[0].source == catalog.SILVER_SPLICED:
        instruments_df = landing.read("instruments")

        def sync_broker_history() -> None:
            sync_broker(
                lake, landing.read("price_pages"), instruments_df, clock=catch_up_to
            )

        quotes_df = broker.decode_pages(landing.stream("price_pages"), instruments_df)
        job = create_polled_strategy_job(
            lake,
            quotes_df,
            *strategies,
            sync=sync_broker_history if catch_up_to else None,
            rebuild=rebuild,
        )
    else:
        job = create_push_strategy_job(
            lake,
            read_candle_stream(landing),
            *strategies,
            history=partial(landing.read, "exchange_bars"),
            warm_start=warm_start,
            catch_up_to=catch_up_to,
            rebuild=rebuild,
        )
    return replace(job, feeds=feeds)


def create_live_jobs(
    landing: Landing,
    lake: Lake,
    *strategies: Strategy,
    feeds: Sequence[LiveJob] = (),
    **startup_options: object,
) -> LiveJobs:
    """Create jobs that run strategies from any source concurrently with ``feeds`` on one lake.

    Each price feed gets one job, so each minute is stored once no matter how many strategies read
    it. A job waits for the overlay feeds only if one of its strategies reads them ``as_known``.
    ``startup_options`` are passed to ``create_live_strategy_job``.
    """
    jobs = []
    for source in dict.fromkeys(strategy.source for strategy in strategies):
        source_strategies = [
            strategy for strategy in strategies if strategy.source == source
        ]
        required_feeds = (
            feeds if any(strategy.as_known for strategy in source_strategies) else ()
        )
        jobs.append(
            create_live_strategy_job(
                landing,
                lake,
                *source_strategies,
                feeds=required_feeds,
                **startup_options,
            )
        )
    return LiveJobs(jobs, feeds)


def create_live_revision_job(
    landing: Landing,
    lake: Lake,
    *strategies: Strategy,
    feeds: Sequence[LiveJob] = (),
    rebuild: bool = False,
) -> LiveJob:
    """Create a job that runs strategies on their source's feed and revises bars for late minutes.

    Use it instead of ``create_live_strategy_job`` for that source's tables. Exchange strategies read
    both the push feed and the history. Each of their micro-batches consumes all available files,
    because rate-limited reads of the two tables would not end at the same timestamp.
    """
    if strategies and strategies[0].source == catalog.SILVER_SPLICED:
        quotes_df = broker.decode_pages(
            landing.stream("price_pages"), landing.read("instruments")
        )
        job = create_polled_revision_job(lake, quotes_df, *strategies, rebuild=rebuild)
    else:
        candles_df = exchange.decode_messages(
            landing.stream("kline_messages", in_pieces=False)
        )
        history_df = landing.stream("exchange_bars", in_pieces=False)
        job = create_push_revision_job(
            lake, candles_df, history_df, *strategies, rebuild=rebuild
        )
    return replace(job, feeds=feeds)
