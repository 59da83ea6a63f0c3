"""Incremental runs detect new data automatically and produce the same result as a full rebuild."""

import json
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from barloom.features import Sma
from barloom.operators.splice import price_offsets
from barloom.plans import feeds, prices, refresh, strategies
from barloom.plans.gold import build_gold_bars
from barloom.plans.ingest import store_silver
from barloom.plans.topup import load_vendors_incremental
from barloom.plans.updates import update_gold
from barloom.session import run_in_parallel
from barloom.sources.landing import Landing
from barloom.storage import Lake, Table, TableSpec, catalog
from barloom.storage.bookmarks import Bookmark
from barloom.storage.files import TableFiles
from tests.builders import (
    CANDLE_SCHEMA,
    MINUTES_SCHEMA,
    NAN,
    at,
    make_broker_entry,
    get_file_mtimes,
    make_day_file,
    frame,
    write_landing_file,
    make_rising_minutes,
    unreadable_files,
)
from tests.compare import assert_rows_equal, collect_tuples
from tests.costs import cost_of

SILVER = catalog.SILVER_EXCHANGE
MICROSECOND_IN_MINUTES = 1 / 60e6


def store(lake, rows, spec=SILVER, schema=MINUTES_SCHEMA):
    store_silver(lake, frame(lake.spark, schema, rows), spec)


def assert_matches_full_rebuild(lake, strategy, clock):
    expected = build_gold_bars(lake.read(strategy.source), strategy, clock).drop(
        "ingested_at"
    )
    assert_rows_equal(
        lake.read(strategy.gold).select(*expected.columns), collect_tuples(expected)
    )


def get_keys_ingested_at(lake, strategy, clock):
    return (
        lake.read(strategy.gold)
        .filter(F.col("ingested_at") == clock)
        .select("symbol", "ts")
    )


def quotes(spark, vendor, start, stop, symbol="Q"):
    """Generate synthetic hourly quotes whose offset between vendors cycles through a few values."""
    hour = F.col("id")
    price = 100 + (F.pmod("id", 7) ** 2 if vendor == "broker" else F.lit(0.0))
    ts = F.timestamp_seconds(int(at().timestamp()) + 3600 * hour)
    metadata_columns = {
        "vendor": F.lit(vendor),
        "symbol": F.lit(symbol),
        "ts": ts,
        "ingested_at": ts,
    }
    price_columns = dict.fromkeys(("open", "high", "low", "close"), price)
    return (
        spark.range(start, stop)
        .withColumns(metadata_columns | price_columns)
        .drop("id")
    )


def test_bookmark_reports_all_writes_per_job_until_advanced(lake):
    def get_changes(job):
        bookmark = Bookmark(lake, job, [SILVER])
        return bookmark, bookmark.spans(SILVER)

    a = make_rising_minutes("A")
    b = make_rising_minutes("B")
    store(lake, a[10:20])
    for job in ("eager", "lazy"):
        bookmark, spans = get_changes(job)
        assert spans is None
        bookmark.advance()

    store(lake, [*a[15:22], b[3]])
    bookmark, spans = get_changes("eager")
    assert_rows_equal(
        spans,
        [
            ("A", at(20), at(21 + MICROSECOND_IN_MINUTES)),
            ("B", at(3), at(3 + MICROSECOND_IN_MINUTES)),
        ],
    )
    store(lake, a[:1])
    bookmark.advance()
    assert_rows_equal(
        get_changes("eager")[1], [("A", at(0), at(MICROSECOND_IN_MINUTES))]
    )
    assert_rows_equal(
        get_changes("lazy")[1],
        [
            ("A", at(0), at(21 + MICROSECOND_IN_MINUTES)),
            ("B", at(3), at(3 + MICROSECOND_IN_MINUTES)),
        ],
    )

    get_changes("eager")[0].advance()
    store(lake, a[:1])
    lake.table(SILVER).compact()
    assert not get_changes("eager")[0].has_changed(SILVER)


def test_update_does_not_advance_bookmark_past_in_flight_write(lake, monkeypatch):
    def update_and_append(files, rows, append=TableFiles.append, **options):
        if files.path == lake.table(SILVER).path:
            update_gold(lake, strategy, at(60))
        append(files, rows, **options)

    strategy = strategies.plain_bars()
    minutes = make_rising_minutes("A")
    store(lake, minutes[7:])
    monkeypatch.setattr(TableFiles, "append", update_and_append)
    store(lake, minutes[:7])
    update_gold(lake, strategy, at(60))
    assert_matches_full_rebuild(lake, strategy, at(60))


def test_concurrent_vendor_writes_are_both_spliced(spark, lake):
    quotes_df = quotes(spark, "broker", 0, 2).union(quotes(spark, "datafeed", 0, 2))
    prices.load_quote_bars(lake, quotes_df)
    prices.splice_vendors(lake, at())
    writes = (
        partial(
            lake.table(catalog.bronze_quotes_spec(vendor)).append,
            quotes(spark, vendor, n, n + 1),
        )
        for vendor, n in (("broker", 5), ("datafeed", -5))
    )
    run_in_parallel(spark, *writes)
    assert_rows_equal(
        prices.splice_vendors(lake, at()).select("ts"),
        [(at(hours=-5),), (at(hours=5),)],
    )


def test_late_minute_rebuilds_only_its_symbol_from_affected_bar(spark, lake):
    strategy = strategies.momentum("3m")
    a = make_rising_minutes("A", 93)
    late_row = a.pop(77)
    store(lake, a + make_rising_minutes("B", 93))
    update_gold(lake, strategy, at(90))
    with cost_of(spark) as noop_cost:
        update_gold(lake, strategy, at(91))
    assert noop_cost.jobs == 0

    store(lake, [late_row])
    update_gold(lake, strategy, at(92))
    assert_rows_equal(
        get_keys_ingested_at(lake, strategy, at(92)),
        [("A", at(m)) for m in range(75, 90, 3)],
    )
    update_gold(lake, strategy, at(93))
    assert_rows_equal(
        get_keys_ingested_at(lake, strategy, at(93)), [("A", at(90)), ("B", at(90))]
    )
    assert_matches_full_rebuild(lake, strategy, at(93))


def test_failure_between_silver_and_gold_loses_no_changes(lake, monkeypatch):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    strategy = replace(strategies.momentum(), features=[Sma("close", 2)])
    a = make_rising_minutes("A")
    store(lake, a[10:30])
    update_gold(lake, strategy, at(60))
    store(lake, a[:10])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", raise_interrupted)
        update_gold(lake, strategy, at(60))
    store(lake, a[30:])
    # Running with an earlier clock must not leave the later bars stale.
    update_gold(lake, strategy, at(20))
    assert_matches_full_rebuild(lake, strategy, at(60))


def test_late_overlay_row_updates_later_bars_without_reading_minutes(lake):
    def store_fee(network, hour):
        store(
            lake,
            [(network, at(hours=hour), *[float(hour)] * 4)],
            catalog.SILVER_GAS,
            CANDLE_SCHEMA,
        )

    strategy = strategies.gas_overlay(lake)
    store(lake, make_rising_minutes("A", 240) + make_rising_minutes("B", 180))
    store_fee("MAIN", 0)
    store_fee("MAIN", 3)
    mtimes_before = get_file_mtimes(update_gold(lake, strategy, at(240)).path)
    with unreadable_files(lake.table(SILVER).path):
        store_fee("OTHER", 1)
        assert (
            get_file_mtimes(update_gold(lake, strategy, at(241)).path) == mtimes_before
        )
        store_fee("MAIN", 2)
        update_gold(lake, strategy, at(242))
    assert_rows_equal(
        get_keys_ingested_at(lake, strategy, at(242)), [("A", at(120)), ("B", at(120))]
    )

    store_fee("MAIN", 1)
    store(lake, make_rising_minutes("B", 240)[200:])
    update_gold(lake, strategy, at(243))
    assert_matches_full_rebuild(lake, strategy, at(243))


def test_changed_settings_and_untracked_sources_trigger_rebuild(lake):
    source = TableSpec("silver", "mine")
    strategy = replace(strategies.plain_bars(), source=source)
    for rows in (make_rising_minutes("A")[7:], make_rising_minutes("A")[:7]):
        store(lake, rows, source)
        update_gold(lake, strategy, at(60))
    assert_matches_full_rebuild(lake, strategy, at(60))
    sma_strategy = replace(strategy, features=[Sma("close", 3)])
    update_gold(lake, sma_strategy, at(60))
    assert_matches_full_rebuild(lake, sma_strategy, at(60))


def test_offsets_from_stored_counts_match_full_recompute(spark, lake):
    daily_batches = [
        [("broker", -900, 0), ("datafeed", -1_500, -800), ("datafeed", 0, 9, "ALONE")],
        [("datafeed", -800, 30), ("broker", 5, 20, "ALONE")],
        [("broker", -1_400, -1_390), ("broker", 0, 3)],
    ]
    for day, batches in enumerate(daily_batches):
        for batch in batches:
            prices.load_quote_bars(lake, quotes(spark, *batch))
        prices.splice_vendors(lake, at(days=day))
        stored_df = lake.read(catalog.VENDOR_OFFSETS).filter(
            F.col("measured_at") == at(days=day)
        )
        recomputed_df = price_offsets(
            lake.read(catalog.BRONZE_BROKER), lake.read(catalog.BRONZE_DATAFEED)
        )
        expected = [
            row for row in collect_tuples(recomputed_df) if day < 2 or row[0] == "Q"
        ]
        assert_rows_equal(stored_df.select(*recomputed_df.columns), expected)
    bronze_keys_df = lake.read(catalog.BRONZE_QUOTES).select("symbol", "ts").distinct()
    assert_rows_equal(
        lake.read(catalog.SILVER_SPLICED).select("symbol", "ts"),
        collect_tuples(bronze_keys_df),
    )


def test_incremental_load_does_not_rescan_history(spark, tmp_path):
    def count_records_read(hours):
        landing_dir = tmp_path / f"landing{hours}"
        lake = Lake(spark, tmp_path / f"lake{hours}")
        write_landing_file(landing_dir, "instruments", [("Q", "broker", "Q", 1.0)])
        write_landing_file(landing_dir, "price_files", [])
        history_df = quotes(spark, "broker", -hours, 200).union(
            quotes(spark, "datafeed", -hours, 210)
        )
        prices.load_quote_bars(lake, history_df)
        for hour in (200, 211):
            body = json.dumps({"prices": [make_broker_entry(at(hours=hour), 50.0)]})
            with unreadable_files(landing_dir / "price_pages.parquet"), cost_of(
                spark
            ) as cost:
                write_landing_file(
                    landing_dir,
                    "price_pages",
                    [(hour, "broker", "Q", at(5, hours=hour), body)],
                )
                load_vendors_incremental(
                    Landing(spark, landing_dir), lake, at(hours=hour + 1), start=at()
                )
        assert_matches_full_rebuild(lake, strategies.fx(), at(hours=212))
        assert_rows_equal(
            get_keys_ingested_at(lake, strategies.fx(), at(hours=212)).agg(
                F.count("*")
            ),
            [(10,)],
        )
        return cost.records_read

    # Only the counts table adds reads as history grows: 7 rows for each month of 1,460 quotes.
    assert count_records_read(40_000) <= count_records_read(4_000) + 7 * 50


def test_future_records_are_deferred_until_due_and_decoded_once(lake, tmp_path):
    def make_feed_responses(value):
        acres = {"state_alpha": "KS", "reference_period_desc": "YEAR", "Value": value}
        fees = dict.fromkeys(("open", "high", "low", "close"), value)
        days = ("2023-12-31", "2024-01-01")
        bodies = {
            "macro": {"observations": [{"date": day, "value": value} for day in days]},
            "acreage": {"data": [{"year": day[:4], **acres} for day in days]},
            "gas_query": {
                "result": {
                    "rows": [
                        {"timestamp_1h": f"{day} 00:00:00", **fees} for day in days
                    ]
                }
            },
        }
        return [
            (int(value), feed, "X", at(-9), json.dumps(body))
            for feed, body in bodies.items()
        ]

    def refresh_and_collect(clock):
        refresh.refresh_silver(Landing(lake.spark, tmp_path), lake, clock)
        value_columns = {
            catalog.SILVER_MACRO: "value",
            catalog.SILVER_ACREAGE: "planted_acres",
            catalog.SILVER_GAS: "close",
        }
        return [
            collect_tuples(lake.read(table).select(name))
            for table, name in value_columns.items()
        ]

    for name in ("exchange_bars", "quote_bars", "gas_snapshots"):
        write_landing_file(tmp_path, name, [])
    write_landing_file(tmp_path, "feed_responses", make_feed_responses("1"))
    assert refresh_and_collect(at(-1)) == [[(1.0,)]] * 3
    with unreadable_files(tmp_path / "feed_responses.parquet"):
        # The macro revision arrives later, so the deferred record takes precedence.
        write_landing_file(tmp_path, "feed_responses", make_feed_responses("2")[:1])
        assert refresh_and_collect(at()) == [[(1.0,), (1.0,)]] * 3


def test_deferred_minute_is_ingested_without_new_pages(spark, lake, tmp_path):
    write_landing_file(tmp_path, "instruments", [("Q", "broker", "Q", 1.0)])
    write_landing_file(tmp_path, "price_files", [])
    body = json.dumps(
        {"prices": [make_broker_entry(at(minute), 50.0) for minute in range(3)]}
    )
    write_landing_file(tmp_path, "price_pages", [(1, "broker", "Q", at(3), body)])
    for clock, minutes in ((2.5, [0, 1]), (3, [2]), (4, [])):
        inserted_df = load_vendors_incremental(
            Landing(spark, tmp_path), lake, at(clock), start=at()
        )
        assert_rows_equal(
            inserted_df.select("ts"), [(at(minute),) for minute in minutes]
        )


def test_day_files_are_ingested_after_bid_and_ask_land_and_day_ends(
    spark, lake, tmp_path
):
    def land_and_load(side, clock):
        paths = [
            f"datafeed/Q/2024/00/0{day}/{side}_candles_min_1.bi5"
            for day in "12"
            if side
        ]
        if paths:
            content = make_day_file([(0, 1, 1, 1, 1, 0.0)])
            write_landing_file(
                tmp_path,
                "price_files",
                [(hash(path), path, at(), content) for path in paths],
            )
        return collect_tuples(
            load_vendors_incremental(Landing(spark, tmp_path), lake, clock, start=at())
        )

    write_landing_file(tmp_path, "instruments", [("Q", "datafeed", "Q", 1.0)])
    write_landing_file(tmp_path, "price_pages", [])
    assert land_and_load("BID", at(days=1)) == []
    assert [row[1] for row in land_and_load("ASK", at(days=1))] == [at()]
    with cost_of(spark) as noop_cost:
        assert land_and_load(None, at(1, days=1)) == []
    assert noop_cost.records_read == 0
    assert [row[1] for row in land_and_load(None, at(days=2))] == [at(days=1)]


def test_gas_rollup_includes_newly_closed_and_late_arriving_hours(spark, lake):
    def insert_and_roll_up(minutes, clock):
        samples = [("MAIN", at(minute), float(minute)) for minute in minutes]
        samples_df = frame(spark, "symbol string, ts timestamp, price double", samples)
        lake.table(catalog.BRONZE_GAS_SNAPSHOTS).insert_new(samples_df)
        feeds.roll_up_gas(lake, at(clock))
        return sorted(
            collect_tuples(lake.read(catalog.SILVER_GAS).select("open", "close"))
        )

    assert insert_and_roll_up([70, 130], 140) == [(70, 70)]
    assert insert_and_roll_up([150], 160) == [(70, 70)]
    assert insert_and_roll_up([], 180) == [(70, 70), (130, 150)]
    assert insert_and_roll_up([10, 80], 181) == [(10, 10), (70, 70), (130, 150)]


def test_gas_rollup_reads_each_sample_once(spark, lake):
    store(lake, [("MAIN", at(), *[7.0] * 4)], catalog.SILVER_GAS, CANDLE_SCHEMA)
    for network in ("MAIN", "LATE"):
        samples = [(network, at(minute), 1.0 + minute) for minute in range(1_200)]
        samples_df = frame(spark, "symbol string, ts timestamp, price double", samples)
        lake.table(catalog.BRONZE_GAS_SNAPSHOTS).insert_new(samples_df)
        with cost_of(spark) as cost:
            feeds.roll_up_gas(lake, at(days=1))
        assert len(samples) <= cost.records_read < 1.1 * len(samples)
    assert lake.read(catalog.SILVER_GAS).count() == 40


def test_gas_rollup_handles_no_closed_hours_and_null_prices(spark, lake):
    samples = [("MAIN", at(5), 3.0), ("MAIN", at(65), None), ("MAIN", at(70), 4.0)]
    samples_df = frame(spark, "symbol string, ts timestamp, price double", samples)
    lake.table(catalog.BRONZE_GAS_SNAPSHOTS).insert_new(samples_df)
    feeds.roll_up_gas(lake, at(30))
    assert lake.read(catalog.SILVER_GAS).isEmpty()
    store(lake, [("MAIN", at(), *[7.0] * 4)], catalog.SILVER_GAS, CANDLE_SCHEMA)
    feeds.roll_up_gas(lake, at(120))
    hourly_df = lake.read(catalog.SILVER_GAS).select("ts", "open", "close")
    assert_rows_equal(hourly_df, [(at(), 7.0, 7.0), (at(60), NAN, 4.0)])
