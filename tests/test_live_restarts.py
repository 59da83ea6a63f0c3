"""Tests for live strategies across restarts, configuration changes and overlay updates."""

import json
import threading
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barloom.features import Sma
from barloom.models.direction import DirectionModel
from barloom.plans import strategies
from barloom.plans.gold import build_gold_bars
from barloom.plans.ingest import store_silver
from barloom.plans.models import save_model
from barloom.plans.settings import signature
from barloom.queries.models import SUPPLIED_MODEL
from barloom.sources.landing import Landing
from barloom.storage import catalog
from barloom.streaming import ingest
from barloom.streaming.emit import get_strategy_feed
from barloom.streaming.jobs import create_live_strategy_job, create_overlay_feed_jobs
from tests.builders import (
    CANDLE_SCHEMA,
    MINUTES_SCHEMA,
    at,
    make_broker_entry,
    frame,
    write_landing_file,
    push_body,
    make_rising_minutes,
)
from tests.compare import assert_rows_equal, collect_tuples


@pytest.fixture
def landing(spark, tmp_path):
    write_landing_file(tmp_path, "exchange_bars", [])
    write_landing_file(tmp_path, "instruments", [("A", "broker", "A", 1.0)])
    return Landing(spark, tmp_path)


def land_push_messages(landing_dir, minutes):
    arrival_times = (row[1] + timedelta(minutes=1) for row in minutes)
    write_landing_file(
        landing_dir,
        "kline_messages",
        zip(range(len(minutes)), arrival_times, map(push_body, minutes)),
    )


def poll(landing_dir, received_at, *minutes):
    body = json.dumps(
        {"prices": [make_broker_entry(minute, 50.0) for minute in minutes]}
    )
    write_landing_file(
        landing_dir,
        "price_pages",
        [(int(received_at.timestamp()), "broker", "A", received_at, body)],
    )


def run_in_two_micro_batches(job, between_batches):
    """Run the job before and after ``between_batches``, reusing the same strategy instance."""
    job.catch_up()
    between_batches()
    job.catch_up()


def test_added_strategies_and_symbols_are_backfilled_without_publishing_duplicates(
    spark, lake, landing, tmp_path
):
    save_model(lake, SUPPLIED_MODEL, at())
    signal = strategies.ml_signal(lake)
    momentum = replace(strategies.momentum(), features=[Sma("close", 3)])
    minutes = sorted(
        make_rising_minutes("A", 45) + make_rising_minutes("B", 45),
        key=lambda row: row[1],
    )
    land_push_messages(tmp_path, minutes[:64])
    create_live_strategy_job(landing, lake, replace(signal, symbols=["A"])).catch_up()
    land_push_messages(tmp_path, minutes[64:])
    create_live_strategy_job(landing, lake, signal, momentum).catch_up()

    for strategy, feature in ((signal, "ml_signal"), (momentum, "close_sma_3")):
        expected = build_gold_bars(
            frame(spark, MINUTES_SCHEMA, minutes), strategy, at(45)
        )
        columns = ["symbol", "ts", "volume", feature]
        assert_rows_equal(
            lake.read(strategy.gold).select(*columns),
            collect_tuples(expected.select(*columns)),
        )
    expected_feed = [
        (s, at(m)) for s, start in (("A", 0), ("B", 30)) for m in range(start, 45, 5)
    ]
    assert_rows_equal(
        get_strategy_feed(lake, signal).read().select("symbol", "ts"), expected_feed
    )


def test_feed_batch_numbering_continues_with_new_checkpoint(
    spark, lake, landing, tmp_path
):
    def run_job(checkpoint_name, *rows):
        land_push_messages(tmp_path, sorted(rows, key=lambda row: row[1]))
        replace(
            create_live_strategy_job(landing, lake, strategy), name=checkpoint_name
        ).catch_up()

    strategy = replace(
        strategies.momentum(), features=[Sma("close", 2)], published=["close"]
    )
    a_rows = make_rising_minutes("A", 20)
    b_rows = make_rising_minutes("B", 5)
    run_job("lost", *a_rows[:5])
    run_job("lost", *a_rows[5:10])
    run_job("new", *a_rows[10:15], *b_rows)
    run_job("new", *a_rows[15:])

    batch_id_col = F.regexp_extract(F.input_file_name(), r"batch=(\d+)", 1).cast("int")
    published_df = (
        get_strategy_feed(lake, strategy).read().select("symbol", "ts", batch_id_col)
    )
    expected = [("A", 0, 0), ("A", 5, 1), ("A", 10, 2), ("B", 0, 2), ("A", 15, 3)]
    assert_rows_equal(
        published_df,
        [(symbol, at(minute), batch_id) for symbol, minute, batch_id in expected],
    )


def test_signature_is_deterministic_and_changes_with_settings(lake):
    def generate_variants():
        momentum = strategies.momentum()
        yield momentum
        yield replace(momentum, symbols=["A"])
        yield replace(
            momentum, features=[Sma("close", 21, "close_sma_20"), momentum.features[1]]
        )
        yield strategies.macro_overlay(lake)
        yield strategies.macro_overlay(lake, "OTHER")
        for intercept in (0.0, 0.1):
            save_model(lake, DirectionModel(intercept, (1.0,) * 5), at())
            yield strategies.ml_signal(lake)

    first_run, second_run = (
        list(map(signature, generate_variants())) for _ in range(2)
    )
    assert first_run == second_run and len(set(first_run)) == len(first_run)


def test_polled_catch_up_backfills_bars_missed_during_outage(lake, landing, tmp_path):
    poll(tmp_path, at(61), at(0))
    create_live_strategy_job(landing, lake, strategies.fx()).catch_up()
    poll(tmp_path, at(hours=4), *(at(minute) for minute in (60, 120, 180)))
    create_live_strategy_job(
        landing, lake, strategies.fx(), catch_up_to=at(hours=4)
    ).catch_up()
    bars_df = lake.read(strategies.fx().gold).select("ts", "live")
    assert_rows_equal(bars_df, [(at(hours=hour), hour == 3) for hour in range(4)])


def test_bars_join_macro_releases_ingested_by_same_job(lake, landing, tmp_path):
    def land_release(day, value, received_at):
        body = json.dumps({"observations": [{"date": day, "value": value}]})
        write_landing_file(
            tmp_path,
            "feed_responses",
            [(int(value), "macro", "TERMSPREAD", received_at, body)],
        )

    def land_second_batch():
        land_release("2023-12-29", "2", at(100))
        poll(tmp_path, at(121), at(60))
        land_release("2023-12-30", "3", at(122))

    latest = strategies.macro_overlay(lake)
    point_in_time = strategies.known_macro(lake)
    land_release("2023-12-28", "1", at())
    poll(tmp_path, at(61), at(0))
    feeds = create_overlay_feed_jobs(landing, lake, latest, point_in_time)
    run_in_two_micro_batches(
        create_live_strategy_job(landing, lake, latest, point_in_time, feeds=feeds),
        land_second_batch,
    )
    assert_rows_equal(
        lake.read(latest.gold).select("ts", "rate"), [(at(0), 1.0), (at(60), 3.0)]
    )
    assert_rows_equal(
        lake.read(point_in_time.gold).select("built_at", "rate"),
        [(at(61), 1.0), (at(121), 2.0)],
    )


def test_bars_join_gas_candles_ingested_between_micro_batches(
    spark, lake, landing, tmp_path
):
    def write_hourly_inputs(hour):
        candle = ("MAIN", at(hours=hour), *[float(hour)] * 4)
        store_silver(lake, frame(spark, CANDLE_SCHEMA, [candle]), catalog.SILVER_GAS)
        land_push_messages(tmp_path, [make_rising_minutes("A", 60 * hour + 60)[-1]])

    strategy = strategies.gas_overlay(lake)
    write_hourly_inputs(0)
    run_in_two_micro_batches(
        create_live_strategy_job(landing, lake, strategy),
        lambda: write_hourly_inputs(1),
    )
    assert_rows_equal(
        lake.read(strategy.gold).select("ts", "gas_close"),
        [(at(0), 0.0), (at(60), 1.0)],
    )


def test_bars_join_weather_ingested_between_micro_batches(
    spark, lake, landing, tmp_path
):
    def write_daily_inputs(days):
        rows = [("KS", at(days=day), 1.0) for day in days]
        rainfall_df = frame(spark, "symbol string, ts timestamp, precip double", rows)
        store_silver(lake, rainfall_df, weather)
        poll(tmp_path, at(1, days=days[-1] + 1), at(days=days[-1]))

    strategy = strategies.crop_stress(lake)
    weather, acreage = strategy.overlays
    acreage_row = ("KS", "WHEAT", "WINTER", 2023, at(days=-300), 9.0, at())
    store_silver(lake, frame(spark, acreage.columns, [acreage_row]), acreage)
    write_daily_inputs(range(-29, 1))
    run_in_two_micro_batches(
        create_live_strategy_job(landing, lake, strategy),
        lambda: write_daily_inputs([1]),
    )
    bars_df = lake.read(strategy.gold).select("ts", "stress_index", "total_acres")
    assert_rows_equal(bars_df, [(at(days=day), 0.0, 9.0) for day in (0, 1)])


def test_shutdown_completes_while_files_keep_arriving(lake, landing, tmp_path):
    minutes = iter(make_rising_minutes("A", 1_000))
    stop_event = threading.Event()

    def produce_messages():
        for minute in minutes:
            land_push_messages(tmp_path, [minute])
            if stop_event.wait(0.1):
                return

    land_push_messages(tmp_path, [next(minutes)])
    job = ingest.create_candle_ingest_job(lake, landing.stream("kline_messages"))
    running_job = job.start(every=timedelta(seconds=0.1))
    land_push_messages(tmp_path, [next(minutes)])
    producer = threading.Thread(target=produce_messages)
    producer.start()
    try:
        running_job.shut_down()
        assert producer.is_alive() and not running_job.query.isActive
    finally:
        stop_event.set()
        producer.join()
    assert lake.read(catalog.SILVER_EXCHANGE).count() >= 2
