"""Test live jobs against reference SQL, with a restart per input chunk and one injected crash."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barloom.plans import feeds, strategies
from barloom.plans.crops import read_vegetation_curve
from barloom.plans.gold import build_gold_bars, rebuild_gold
from barloom.plans.ingest import store_silver
from barloom.plans.models import save_model
from barloom.queries import live_sql
from barloom.queries.inputs import AS_OF_TIME, spliced_minutes
from barloom.queries.models import SUPPLIED_MODEL
from barloom.sources.exchange import decode_messages
from barloom.sources.landing import Landing
from barloom.storage import Lake, TableSpec, catalog
from barloom.storage.files import TableFiles
from barloom.streaming import ingest
from barloom.streaming.emit import get_strategy_feed
from barloom.streaming.feed import JsonFeed
from barloom.streaming.gas import hourly_gas
from barloom.streaming.jobs import live_gap_filler, create_live_strategy_job
from barloom.streaming.pushed import create_push_strategy_job
from barloom.streaming.runner import LiveJob
from barloom.streaming.vegetation import create_curve_update_job
from tests import unruly_feeds
from tests.builders import (
    MINUTES_SCHEMA,
    NAN,
    at,
    get_file_mtimes,
    frame,
    write_landing_file,
    push_body,
    make_rising_minutes,
)
from tests.compare import assert_rows_equal, run_sql, collect_tuples


@dataclass
class Replay:
    lake: Lake
    folder: Path
    monkeypatch: pytest.MonkeyPatch

    @property
    def landing(self) -> Landing:
        return Landing(self.lake.spark, self.folder)

    def candles(self):
        return decode_messages(self.landing.stream("kline_messages"))

    def feed(
        self,
        dataset: str,
        rows: Sequence[tuple],
        job_factory: Callable[[], LiveJob],
        *,
        cuts: Sequence[int] | None = None,
        crash_after: TableSpec | None = None,
    ) -> None:
        """Land and process rows in chunks, optionally crashing after a write in a later chunk."""
        cuts = cuts or [len(rows) // 3, 2 * len(rows) // 3]
        chunks = [rows[start:end] for start, end in pairwise([0, *cuts, len(rows)])]
        for chunk in chunks:
            write_landing_file(self.folder, dataset, chunk)
            if crash_after and chunk is max(chunks[1:], key=len):
                self._crash(job_factory(), crash_after)
            job_factory().catch_up()

    def _crash(self, job: LiveJob, spec: TableSpec) -> None:
        original_append = TableFiles.append

        def append_then_fail(files, df, **options):
            original_append(files, df, **options)
            if files.path == self.lake.table(spec).path:
                raise InterruptedError("stopped by the test")

        with self.monkeypatch.context() as patch:
            patch.setattr(TableFiles, "append", append_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.catch_up()

    def assert_holds(self, actual_df, reference_sql: str) -> None:
        expected = run_sql(self.folder, reference_sql)
        assert expected.num_rows
        assert_rows_equal(
            actual_df.select(*expected.column_names), collect_tuples(expected)
        )


@pytest.fixture
def replay(lake, tmp_path, monkeypatch) -> Replay:
    return Replay(lake, tmp_path / "landing", monkeypatch)


def test_closed_candles_are_ingested_exactly_once(replay, lake):
    def create_job():
        return ingest.create_candle_ingest_job(
            lake, replay.landing.stream("kline_messages")
        )

    messages = unruly_feeds.make_push_messages()
    replay.feed(
        "kline_messages", messages, create_job, crash_after=catalog.BRONZE_EXCHANGE
    )
    replay.assert_holds(
        lake.read(catalog.SILVER_EXCHANGE), live_sql.STREAM_INGEST_CANDLES
    )


def test_gaps_are_filled_across_restarts(replay, lake):
    write_landing_file(
        replay.folder, "exchange_bars", unruly_feeds.make_exchange_history()
    )
    messages = unruly_feeds.make_push_messages()
    outage_index = sum(
        received_at < unruly_feeds.moment(75) for _, received_at, _ in messages
    )

    def create_job():
        return live_gap_filler(replay.landing, lake)

    silver = catalog.SILVER_EXCHANGE
    replay.feed(
        "kline_messages", messages, create_job, cuts=[outage_index], crash_after=silver
    )
    replay.assert_holds(lake.read(silver), live_sql.STREAM_GAP_FILL)


def test_out_of_order_candle_is_ignored_after_restart(replay, lake):
    write_landing_file(replay.folder, "exchange_bars", [])
    minutes = make_rising_minutes("A", 4)
    messages = [
        (i, at(5 + i), push_body(minutes[m])) for i, m in enumerate([0, 2, 1, 3])
    ]
    replay.feed(
        "kline_messages",
        messages,
        lambda: live_gap_filler(replay.landing, lake),
        cuts=[2],
    )
    assert_rows_equal(
        lake.read(catalog.SILVER_EXCHANGE).select("ts"), [(at(0),), (at(2),), (at(3),)]
    )


def test_push_strategies_resume_after_restarts_and_publish_exactly_once(replay, lake):
    write_landing_file(
        replay.folder, "exchange_bars", unruly_feeds.make_exchange_history()
    )
    save_model(lake, SUPPLIED_MODEL, AS_OF_TIME)
    momentum = strategies.momentum()
    signal = strategies.ml_signal(lake)

    def create_job():
        return create_live_strategy_job(replay.landing, lake, momentum, signal)

    replay.feed(
        "kline_messages",
        unruly_feeds.make_push_messages(),
        create_job,
        crash_after=signal.gold,
    )
    replay.assert_holds(lake.read(momentum.gold), live_sql.LIVE_MOMENTUM)
    replay.assert_holds(
        get_strategy_feed(lake, signal).read(), live_sql.PUBLISHED_SIGNALS
    )


def test_job_rejects_strategies_with_different_sources(replay, lake):
    write_landing_file(replay.folder, "kline_messages", [])
    with pytest.raises(ValueError, match="must read the table 'exchange'"):
        create_live_strategy_job(
            replay.landing, lake, strategies.momentum(), strategies.fx()
        )


def test_retry_completes_partially_published_batch(spark, lake):
    feed = JsonFeed(spark, lake.feed_path("closes"), ["close"])
    rows = [("A", at(), NAN), ('"B"', at(), 1.5)]
    for batch_rows in (rows[:1], rows):
        feed.publish(
            frame(spark, "symbol string, ts timestamp, close double", batch_rows), 7
        )
    lines = [
        '{"symbol":"A","timestamp":"2024-01-01T00:00:00+00:00","close":null}',
        '{"symbol":"\\"B\\"","timestamp":"2024-01-01T00:00:00+00:00","close":1.5}',
    ]
    assert_rows_equal(
        feed.read(), [("A", at(), None, lines[0]), ('"B"', at(), 1.5, lines[1])]
    )


def test_bars_join_newly_ingested_overlay_rows(replay, lake):
    strategy = strategies.known_gas(lake)
    messages = unruly_feeds.make_push_messages()
    snapshots = unruly_feeds.gas_snapshots()
    for start, end in pairwise(map(unruly_feeds.moment, (-999, 102, 999))):
        write_landing_file(
            replay.folder,
            "gas_snapshots",
            [row for row in snapshots if start <= row[2] < end],
        )
        write_landing_file(
            replay.folder,
            "kline_messages",
            [row for row in messages if start <= row[1] < end],
        )
        hourly_gas(lake, replay.landing.stream("gas_snapshots")).catch_up()
        create_push_strategy_job(lake, replay.candles(), strategy).catch_up()
    bars_df = lake.read(strategy.gold).withColumnRenamed("ingested_at", "emitted_at")
    replay.assert_holds(bars_df, live_sql.STREAM_BARS)
    replay.assert_holds(bars_df, live_sql.STREAM_ASOF_OVERLAY)


def test_warm_start_resumes_mid_bar_from_existing_gold(spark, replay):
    lake = Lake(spark, replay.lake.root, symbol_folders=True)
    strategy = strategies.momentum()
    minutes = [
        (*row[:5], row[5] - i % 7, row[6])
        for i, row in enumerate(make_rising_minutes("A", 140))
    ]
    store_silver(lake, frame(spark, MINUTES_SCHEMA, minutes[:122]), strategy.source)
    gold = rebuild_gold(lake, strategy, at(122))
    mtimes_before = get_file_mtimes(gold.path)

    def create_job():
        return create_push_strategy_job(
            lake, replay.candles(), strategy, warm_start=True
        )

    messages = [(i, at(i + 1), push_body(minutes[i])) for i in range(122, 140)]
    replay.feed("kline_messages", messages, create_job, cuts=[1, 10])
    expected = build_gold_bars(frame(spark, MINUTES_SCHEMA, minutes), strategy, at(140))
    columns = ["ts", "open", "close", "volume", "close_sma_20", "close_ema_20"]
    assert_rows_equal(
        gold.read().select(*columns), collect_tuples(expected.select(*columns))
    )
    assert mtimes_before.items() < get_file_mtimes(gold.path).items()


def test_polled_bars_are_built_exactly_once(replay, lake):
    write_landing_file(
        replay.folder,
        "instruments",
        [(code, "broker", code, 1.0) for code in ("OLD", "NEW")],
    )
    write_landing_file(replay.folder, "quote_bars", unruly_feeds.make_stored_quotes())
    write_landing_file(
        replay.folder, "feed_responses", unruly_feeds.make_overlay_responses()
    )
    store_silver(lake, spliced_minutes(replay.landing), catalog.SILVER_SPLICED)
    feeds.load_macro(lake, replay.landing.read("feed_responses"), clock=AS_OF_TIME)
    macro = strategies.macro_overlay(lake)
    fx = replace(strategies.fx(), published=["close"])

    def create_job():
        return create_live_strategy_job(replay.landing, lake, macro, fx)

    pages = unruly_feeds.make_broker_pages()
    startup_index = sum(page[3] < unruly_feeds.moment(5.5) for page in pages)
    replay.feed(
        "price_pages",
        pages,
        create_job,
        cuts=[2, startup_index, 60],
        crash_after=fx.source,
    )
    replay.assert_holds(lake.read(macro.gold), live_sql.LIVE_MACRO_OVERLAY)
    live_bars_sql = f"SELECT symbol, ts FROM ({live_sql.LIVE_FX_POLLED}) WHERE live"
    replay.assert_holds(get_strategy_feed(lake, fx).read(), live_bars_sql)
    assert lake.read(catalog.unreadable_payloads_spec("broker")).count() == 7


def test_hourly_gas_candles_are_built_exactly_once(replay, lake):
    def create_job():
        return hourly_gas(lake, replay.landing.stream("gas_snapshots"))

    snapshots = unruly_feeds.gas_snapshots()
    split_indices = [5, 30, 31, 70]
    replay.feed(
        "gas_snapshots",
        snapshots,
        create_job,
        cuts=split_indices,
        crash_after=catalog.SILVER_GAS,
    )
    hourly_df = lake.read(catalog.SILVER_GAS).withColumnRenamed(
        "ingested_at", "built_at"
    )
    replay.assert_holds(hourly_df, live_sql.STREAM_GAS_HOURLY)


def test_macro_polls_append_only_newer_observations(replay, lake):
    def create_job():
        return ingest.macro_loader(lake, replay.landing.stream("feed_responses"))

    responses = unruly_feeds.make_overlay_responses()
    replay.feed(
        "feed_responses", responses, create_job, crash_after=catalog.BRONZE_MACRO
    )
    for table in (catalog.BRONZE_MACRO, catalog.SILVER_MACRO):
        replay.assert_holds(lake.read(table), live_sql.POLL_MACRO_RELEASES)


def test_weather_polls_backfill_earlier_dates(replay, lake):
    def create_job():
        return ingest.weather_loader(lake, replay.landing.stream("feed_responses"))

    replay.feed("feed_responses", unruly_feeds.make_overlay_responses(), create_job)
    replay.assert_holds(
        lake.read(catalog.BRONZE_WEATHER), live_sql.POLL_WEATHER_REFRESH
    )


def test_quotes_are_deduplicated_regardless_of_lateness(replay, lake):
    def make_quote(vendor, minute, close, delay_days):
        return (
            "A",
            vendor,
            at(minute),
            None,
            1.0,
            2.0,
            close,
            0.0,
            0.0,
            0.0,
            at(days=delay_days),
        )

    def create_job():
        return ingest.create_quote_ingest_job(lake, replay.landing.stream("quote_bars"))

    quotes = [
        make_quote("broker", 5, 1.0, 1),
        make_quote("broker", 5, 2.0, 90),
        make_quote("broker", 0, 3.0, 90),
    ]
    replay.feed(
        "quote_bars",
        [*quotes, make_quote("new/vendor", 5, 4.0, 91)],
        create_job,
        cuts=[1],
    )
    bronze_df = lake.read(catalog.BRONZE_BROKER).select("open", "close")
    assert_rows_equal(bronze_df, [(None, 1.0), (None, 3.0)])
    assert_rows_equal(
        lake.read(catalog.bronze_quotes_spec("new/vendor")).select("close"), [(4.0,)]
    )


def test_ingests_many_vendors_in_one_micro_batch(replay, lake):
    quotes = [("A", f"v{n}", at(), *[float(n)] * 7, at(1)) for n in range(150)]
    write_landing_file(replay.folder, "quote_bars", quotes)
    ingest.create_quote_ingest_job(lake, replay.landing.stream("quote_bars")).catch_up()
    assert lake.read(catalog.BRONZE_QUOTES).count() == 150
    assert_rows_equal(
        lake.read(catalog.bronze_quotes_spec("v149")).select("close"), [(149.0,)]
    )


def test_late_tile_updates_or_removes_curve_point(replay, lake):
    write_landing_file(
        replay.folder,
        "scenes",
        [(scene, at(), 0.0, 0.0, 0.0, 1.0, 1.0) for scene in range(9)],
    )
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    previous_may = date(2023, 5, 1)
    initial_pixels = [
        (1, 5, may, 0, 0, 1000, 3000, 4),
        (1, 5, may, 0, 1, 1000, 3000, 4),
    ]
    initial_pixels += [
        (1, 6, june, 0, 0, 1000, 3000, 4),
        (1, 7, previous_may, 0, 0, 0, 0, 4),
    ]
    late_pixels = [
        (1, 1, may, 0, 0, 1000, 1000, 4),
        (1, 2, june, 0, 0, 1000, 3000, 9),
        initial_pixels[1],
    ]

    def create_job():
        pixels_df = replay.landing.stream("pixels")
        return create_curve_update_job(
            lake, pixels_df, lambda: replay.landing.read("scenes")
        )

    replay.feed(
        "pixels",
        initial_pixels + late_pixels,
        create_job,
        cuts=[4],
        crash_after=catalog.BRONZE_PIXELS,
    )
    curve_df = read_vegetation_curve(lake).select("scene_date", "ndvi", "n_pixels")
    assert_rows_equal(curve_df, [(may, 0.25, 2), (previous_may, 0.0, 1)])


def test_shutdown_drains_pending_landing_files(replay, lake):
    messages = [
        (i, at(i + 1), push_body(row))
        for i, row in enumerate(make_rising_minutes("A", 4))
    ]
    write_landing_file(replay.folder, "kline_messages", messages[:1])
    job = ingest.create_candle_ingest_job(lake, replay.landing.stream("kline_messages"))
    running_job = job.start(every=timedelta(seconds=0.5))
    write_landing_file(replay.folder, "kline_messages", messages[1:])
    running_job.shut_down()
    assert not running_job.query.isActive
    assert lake.read(catalog.SILVER_EXCHANGE).count() == 4
