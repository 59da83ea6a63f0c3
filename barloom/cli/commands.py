"""Handlers for the CLI subcommands."""

from __future__ import annotations

import argparse
import signal
import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from barloom.operators import explore
from barloom.operators.coverage import find_gaps
from barloom.operators.profile import profile
from barloom.plans import feeds, models, prices, strategies
from barloom.plans.crops import load_land_cover, refresh_crops
from barloom.plans.gold import Strategy, build_closed_bar, rebuild_gold
from barloom.plans.health import landing_health
from barloom.plans.refresh import refresh_lake
from barloom.plans.topup import load_exchange_incremental, load_vendors_incremental
from barloom.plans.updates import update_gold
from barloom.sources.landing import Landing, read_downloads
from barloom.storage import Lake, Table, catalog
from barloom.streaming import ingest
from barloom.streaming.gas import hourly_gas
from barloom.streaming.jobs import (
    live_gap_filler,
    create_live_jobs,
    create_live_revision_job,
    create_overlay_feed_jobs,
)
from barloom.streaming.runner import LiveJob, LiveJobs
from barloom.streaming.vegetation import create_curve_update_job

BACKFILLS = ("exchange", "broker", "datafeed", "macro", "weather", "acreage", "gas")

STRATEGIES: dict[str, Callable[[Lake], Strategy]] = {
    "bars": lambda lake: strategies.plain_bars(),
    "momentum": lambda lake: strategies.momentum(),
    "fx": lambda lake: strategies.fx(),
    "macro-overlay": strategies.macro_overlay,
    "gas-overlay": strategies.gas_overlay,
    "crop-stress": strategies.crop_stress,
    "ml-signal": strategies.ml_signal,
    "own-ml-signal": strategies.own_ml_signal,
}
# The additional strategies need each bar's processing time, which only live jobs provide.
LIVE_STRATEGIES = {
    **STRATEGIES,
    "known-macro": strategies.known_macro,
    "known-gas": strategies.known_gas,
}

LOADERS: dict[str, Callable[[Landing, Lake], LiveJob]] = {
    "candles": lambda landing, lake: ingest.create_candle_ingest_job(
        lake, landing.stream("kline_messages")
    ),
    "candles-filled": live_gap_filler,
    "quotes": lambda landing, lake: ingest.create_quote_ingest_job(
        lake, landing.stream("quote_bars")
    ),
    "macro": lambda landing, lake: ingest.macro_loader(
        lake, landing.stream("feed_responses")
    ),
    "weather": lambda landing, lake: ingest.weather_loader(
        lake, landing.stream("feed_responses")
    ),
    "gas": lambda landing, lake: ingest.create_snapshot_ingest_job(
        lake, landing.stream("gas_snapshots")
    ),
    "gas-hours": lambda landing, lake: hourly_gas(
        lake, landing.stream("gas_snapshots")
    ),
    "vegetation": lambda landing, lake: create_curve_update_job(
        lake, landing.stream("pixels"), lambda: landing.read("scenes")
    ),
}


@dataclass(frozen=True)
class Commands:
    """One handler method per subcommand. The CLI outputs any DataFrame a handler returns."""

    lake: Lake
    options: argparse.Namespace

    @property
    def landing(self) -> Landing:
        """The landing zone, which only some commands need."""
        if not self.options.landing:
            raise SystemExit("this command needs --landing")
        files_per_batch = getattr(self.options, "files_per_batch", None)
        return Landing(
            self.lake.spark, self.options.landing, files_per_batch=files_per_batch
        )

    def refresh(self) -> DataFrame:
        """Ingest landing zone data and update the five feature strategies."""
        options = self.options
        return refresh_lake(
            self.landing, self.lake, options.clock, rebuild=options.rebuild
        )

    def topup(self) -> None:
        """Incrementally load quote payloads into fx gold, or exchange payloads into momentum."""
        load_args = (self.landing, self.lake, self.options.clock)
        start = self.options.start
        if self.options.source == "exchange":
            load_exchange_incremental(
                *load_args, start=start, built=[strategies.momentum()]
            )
        else:
            load_vendors_incremental(*load_args, start=start)

    def rasters(self) -> None:
        """Load per-pixel land cover for every crop area from a directory of raster tiles."""
        files = read_downloads(self.lake.spark, self.options.folder)
        load_land_cover(self.lake, files, self.landing.read("crop_areas"))

    def crops(self) -> DataFrame:
        """Rebuild the vegetation curves, their anomalies and the yield comparison."""
        return refresh_crops(self.landing, self.lake)

    def backfill(self) -> None:
        """Backfill historical data for one source."""
        lake, read = self.lake, self.landing.read
        start = self.options.start
        clock = self.options.clock
        match self.options.source:
            case "exchange":
                files = read("price_files")
                pages = read("price_pages")
                prices.backfill_exchange(lake, files, pages, start=start, clock=clock)
            case "broker":
                prices.backfill_broker(
                    lake, read("price_pages"), read("instruments"), clock=clock
                )
            case "datafeed":
                files = read("price_files")
                instruments = read("instruments")
                prices.backfill_datafeed(
                    lake, files, instruments, start=start, clock=clock
                )
            case "macro":
                feeds.load_macro(lake, read("feed_responses"), clock=clock)
            case "weather":
                feeds.load_weather(lake, read("feed_responses"))
                feeds.build_seasonal_stress(lake)
            case "acreage":
                feeds.load_acreage(lake, read("feed_responses"), clock=clock)
            case "gas":
                responses = read("feed_responses")
                snapshots = read("gas_snapshots")
                feeds.build_composite_gas(lake, responses, snapshots, clock=clock)

    def splice(self) -> None:
        """Extend the spliced history from both quote vendors' bronze tables."""
        prices.splice_vendors(self.lake, self.options.clock)

    def sync(self) -> None:
        """Insert broker minute bars from the last week that polling missed."""
        pages = self.landing.read("price_pages")
        instruments = self.landing.read("instruments")
        prices.sync_broker(self.lake, pages, instruments, clock=self.options.clock)

    def gold(self) -> None:
        """Rebuild gold tables, update them incrementally, or add only the latest closed bar."""
        clock = self.options.clock
        for strategy in self._strategies():
            if self.options.last_bar:
                build_closed_bar(self.lake, strategy, clock)
            elif self.options.update:
                update_gold(self.lake, strategy, clock)
            else:
                rebuild_gold(self.lake, strategy, clock)

    def train(self) -> DataFrame:
        """Train and save the direction model on the silver exchange table."""
        train_fn = (
            models.train_models_by_symbol
            if self.options.by_symbol
            else models.train_model
        )
        return train_fn(
            self.lake, self.lake.read(catalog.SILVER_EXCHANGE), self.options.clock
        )

    def stream(self) -> None:
        """Run streaming ingestion for one feed."""
        self._run(LOADERS[self.options.feed](self.landing, self.lake))

    def live(self) -> None:
        """Run strategies live, concurrently if they read different price feeds."""
        options = self.options
        job_args = (self.landing, self.lake, *self._strategies())
        overlay_jobs = create_overlay_feed_jobs(*job_args) if options.with_feeds else ()
        job_kwargs = {"feeds": overlay_jobs, "rebuild": options.rebuild}
        if options.revise and (options.warm_start or options.catch_up):
            raise SystemExit(
                "--revise reads all history itself; drop --warm-start and --catch-up"
            )
        if options.revise:
            self._run(create_live_revision_job(*job_args, **job_kwargs))
        else:
            clock = options.clock if options.catch_up else None
            self._run(
                create_live_jobs(
                    *job_args,
                    warm_start=options.warm_start,
                    catch_up_to=clock,
                    **job_kwargs,
                )
            )

    def health(self) -> DataFrame:
        """Count each source's landed and unparseable payloads."""
        return landing_health(self.landing, self.options.clock)

    def tables(self) -> DataFrame:
        """List the stored tables using Parquet footer metadata."""
        tables_df = (
            self.lake.summary() if self.options.with_symbols else self.lake.inventory()
        )
        return tables_df.orderBy("layer", "table_name")

    def extent(self) -> DataFrame:
        """Show the row count and time range of each series in a table."""
        return self._curves().bounds().orderBy("series")

    def points(self) -> DataFrame:
        """Downsample any table's series for charting, with configurable series and time columns."""
        downsampled_df = self._curves().points(
            self.options.measures, self.options.points
        )
        return downsampled_df.orderBy("series", "point_no")

    def gaps(self) -> DataFrame:
        """List the ranges of missing bars within each symbol's history."""
        return find_gaps(self._rows(), self.options.timeframe.length).orderBy(
            "symbol", "gap_start"
        )

    def show(self) -> DataFrame:
        """Print one page of a table."""
        options, spec = self.options, self._table().spec
        return explore.page(
            self._rows(),
            options.page,
            options.size,
            order_by=options.order_by or spec.time,
            descending=not options.ascending,
            columns=options.columns,
            keys=spec.keys,
        )

    def chart(self) -> DataFrame:
        """Downsample the selected symbols' series and align them by timestamp."""
        options = self.options
        chart_df = explore.chart(
            self._rows(),
            options.symbols,
            options.measures,
            options.points,
            rebased=options.rebase,
        )
        return chart_df.orderBy("ts")

    def profile(self) -> DataFrame:
        """Print column statistics for a table."""
        return profile(self._rows(), exact=self.options.exact)

    def compact(self) -> None:
        """Compact the small files written by live jobs. Stop those jobs first."""
        stored_tables = self.lake.stored_tables()
        gold_specs = (
            table.spec for table in stored_tables if table.spec.layer == catalog.GOLD
        )
        revision_tables = (
            self.lake.table(catalog.published_revisions_spec(spec))
            for spec in gold_specs
        )
        time_range = (
            (self.options.since, self.options.clock) if self.options.since else ()
        )
        for table in (*stored_tables, *filter(Table.exists, revision_tables)):
            n_partitions = table.compact(self.options.file_mb << 20, *time_range)
            print(f"{table.path}: {n_partitions} folders compacted")

    def _strategies(self) -> list[Strategy]:
        timeframe = self.options.timeframe
        symbols = self.options.symbols
        selected_strategies = (
            LIVE_STRATEGIES[name](self.lake) for name in self.options.strategies
        )
        return [
            replace(
                strategy, timeframe=timeframe or strategy.timeframe, symbols=symbols
            )
            for strategy in selected_strategies
        ]

    def _table(self) -> Table:
        layer, _, name = self.options.table.partition("/")
        return self.lake.find(layer, name)

    def _rows(self) -> DataFrame:
        return self._table().scan(
            self.options.symbols, self.options.start, self.options.end
        )

    def _curves(self) -> explore.ChartSeries:
        options, table = self.options, self._table()
        series_col = options.series or (
            "symbol" if "symbol" in table.schema.names else None
        )
        symbols = options.symbols if series_col == "symbol" else ()
        df = (
            table.scan(symbols)
            if options.time
            else table.scan(symbols, options.start, options.end)
        )
        time_col = options.time or table.spec.time
        return explore.ChartSeries(
            df, series_col, time_col, options.symbols, options.start, options.end
        )

    def _run(self, job: LiveJob | LiveJobs) -> None:
        if self.options.once:
            job.catch_up()
            return
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        running_job = job.start(timedelta(seconds=self.options.every))
        running_job.wait(until=stop_event.is_set)
        running_job.shut_down()
