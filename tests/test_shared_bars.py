"""Tests that strategies run together share one minute-bar read and match their standalone output."""

import json
from dataclasses import replace

import pytest

from barloom.features import Sma
from barloom.plans.gold import Strategy, build_gold_bars, rebuild_gold
from barloom.plans.ingest import store_silver
from barloom.plans.refresh import refresh_gold
from barloom.plans.shared import rebuilding_together
from barloom.plans.strategies import feature_strategies
from barloom.sources.landing import Landing
from barloom.storage import Lake, Table, catalog
from barloom.streaming.jobs import create_live_strategy_job
from tests.builders import (
    MINUTES_SCHEMA,
    NAN,
    at,
    make_broker_entry,
    delivered,
    frame,
    write_landing_file,
    push_body,
)
from tests.compare import assert_rows_equal, collect_tuples
from tests.costs import cost_of

EXCHANGE = catalog.SILVER_EXCHANGE
SPLICED = catalog.SILVER_SPLICED


def make_dirty_minutes(symbol, minutes):
    """Build synthetic minute bars, some with null or invalid prices."""

    def make_ohlc(minute):
        price = 100 + minute**2 % 17 / 7
        valid_ohlc = [price, price + 1, price - 1, price + 0.5]
        return {0: [None] * 4, 4: [NAN, -1.0, *valid_ohlc[2:]]}.get(
            minute % 11, valid_ohlc
        )

    return [
        (symbol, at(minute), *make_ohlc(minute), 0.1 * (minute % 7))
        for minute in minutes
    ]


def make_strategies(source, short_timeframe, long_timeframe):
    plain = Strategy("plain", source, short_timeframe)
    averaged = replace(plain, name="averaged", features=[Sma("close", 2)])
    return [Strategy("longer", source, long_timeframe), plain, averaged]


def assert_same_gold(lake, expected_lake, strategy):
    expected = collect_tuples(expected_lake.read(strategy.gold))
    assert expected
    assert_rows_equal(lake.read(strategy.gold), expected, tolerance=0)


def land_pushes(landing_dir, minutes):
    messages = [(i, row[1], push_body(row)) for i, row in enumerate(minutes)]
    write_landing_file(
        landing_dir, "kline_messages", [*messages, messages[0], (-1, at(), None)]
    )


def land_polls(landing_dir, poll_minutes, symbols="AB"):
    def make_page(minute, symbol):
        entries = [
            make_broker_entry(at(m), 50.0 + m**2 % 13)
            for m in range(minute - 9, minute + 1)
        ]
        body = json.dumps({"prices": entries})
        return 100 * minute + ord(symbol), "broker", symbol, at(minute), body

    pages = [make_page(minute, symbol) for minute in poll_minutes for symbol in symbols]
    write_landing_file(
        landing_dir, "price_pages", [*pages, pages[0], (-1, "broker", "A", at(), None)]
    )


@pytest.fixture
def silver_reads(monkeypatch):
    """Record the table name for each `Table.between` call on a silver table."""
    reads, original_between = [], Table.between

    def spy_between(table, spans):
        if table.spec.layer == catalog.SILVER:
            reads.append(table.spec.name)
        return original_between(table, spans)

    monkeypatch.setattr(Table, "between", spy_between)
    return reads


def test_push_strategies_with_same_timeframe_read_history_once(
    spark, lake, tmp_path, silver_reads
):
    landing = Landing(spark, tmp_path)
    strategies = make_strategies(EXCHANGE, "5m", "15m")[1:]
    write_landing_file(
        tmp_path,
        "exchange_bars",
        map(delivered, 2 * make_dirty_minutes("A", range(-50, 20))),
    )
    land_pushes(
        tmp_path,
        make_dirty_minutes("A", range(8, 33)) + make_dirty_minutes("B", [3, 4, 17]),
    )
    create_live_strategy_job(landing, lake, *strategies).catch_up()
    assert silver_reads == ["exchange"]
    for strategy in strategies:
        standalone_lake = Lake(spark, tmp_path / strategy.name)
        create_live_strategy_job(landing, standalone_lake, strategy).catch_up()
        assert_same_gold(lake, standalone_lake, strategy)


def test_warm_start_resumes_each_strategy_from_its_own_gold_table(
    spark, lake, tmp_path
):
    _, up_to_date, lagging = make_strategies(EXCHANGE, "5m", "15m")
    store_silver(
        lake, frame(spark, MINUTES_SCHEMA, make_dirty_minutes("A", range(30))), EXCHANGE
    )
    rebuild_gold(lake, up_to_date, at(30))
    rebuild_gold(lake, lagging, at(10))
    write_landing_file(tmp_path, "exchange_bars", [])
    land_pushes(tmp_path, make_dirty_minutes("A", range(30, 41)))
    create_live_strategy_job(
        Landing(spark, tmp_path), lake, up_to_date, lagging, warm_start=True
    ).catch_up()
    for strategy in (up_to_date, lagging):
        assert_rows_equal(
            lake.read(strategy.gold).select("ts"), [(at(m),) for m in range(0, 40, 5)]
        )


def test_polling_strategies_read_history_once_across_timeframes(
    spark, tmp_path, silver_reads
):
    def run_in_new_lake(name, *job_strategies):
        lake = Lake(spark, tmp_path / name)
        history = make_dirty_minutes("A", range(-50, 5)) + make_dirty_minutes(
            "UNPOLLED", range(9)
        )
        store_silver(lake, frame(spark, MINUTES_SCHEMA, history), SPLICED)
        create_live_strategy_job(
            Landing(spark, tmp_path), lake, *job_strategies
        ).catch_up()
        return lake

    write_landing_file(
        tmp_path, "instruments", [(symbol, "broker", symbol, 1.0) for symbol in "AB"]
    )
    land_polls(tmp_path, [12, 16, 23, 31])
    strategies = [
        *make_strategies(SPLICED, "5m", "15m"),
        Strategy("some", SPLICED, "5m", symbols=["B"]),
    ]
    shared_lake = run_in_new_lake("together", *strategies)
    # The three strategies without a symbol filter share a single read.
    assert silver_reads == ["spliced"] * 2
    for strategy in strategies:
        assert_same_gold(
            shared_lake, run_in_new_lake(strategy.name, strategy), strategy
        )


def assert_matches_standalone_build(lake, strategy, clock):
    expected_df = build_gold_bars(lake.read(strategy.source), strategy, clock)
    assert_rows_equal(
        lake.read(strategy.gold).select(*expected_df.columns),
        collect_tuples(expected_df),
        tolerance=0,
    )


def test_refresh_reads_quotes_once_for_hourly_and_daily_tables(spark, lake):
    minutes = make_dirty_minutes("A", range(3_000)) + make_dirty_minutes(
        None, [0, 11, 1_500]
    )
    store_silver(lake, frame(spark, MINUTES_SCHEMA, minutes), SPLICED)
    with cost_of(spark) as cost:
        refresh_gold(lake, at(2_990))
    assert cost.records_read <= len(minutes)
    for strategy in feature_strategies(lake):
        if strategy.source == SPLICED:
            assert_matches_standalone_build(lake, strategy, at(2_990))
        else:
            assert not lake.table(strategy.gold).exists()


@pytest.mark.parametrize("source", [EXCHANGE, SPLICED], ids=["with volume", "without"])
def test_shared_rebuilds_match_standalone_builds_for_mixed_timeframes(
    spark, lake, source
):
    store_silver(
        lake, frame(spark, MINUTES_SCHEMA, make_dirty_minutes("A", range(600))), source
    )
    strategies = [
        *make_strategies(source, "3m", "15m"),
        Strategy("uneven", source, "5m"),
    ]
    with rebuilding_together(lake, strategies):
        for strategy in strategies:
            rebuild_gold(lake, strategy, at(598))
            assert_matches_standalone_build(lake, strategy, at(598))


def test_shared_bars_are_not_reused_after_write_or_clock_change(spark, lake):
    longer, plain, averaged = strategies = make_strategies(SPLICED, "5m", "15m")
    store_silver(
        lake, frame(spark, MINUTES_SCHEMA, make_dirty_minutes("A", range(60))), SPLICED
    )
    with rebuilding_together(lake, strategies):
        rebuild_gold(lake, plain, at(30))
        store_silver(
            lake,
            frame(spark, MINUTES_SCHEMA, make_dirty_minutes("B", range(60))),
            SPLICED,
        )
        for strategy, clock in ((averaged, at(30)), (longer, at(60))):
            rebuild_gold(lake, strategy, clock)
            assert_matches_standalone_build(lake, strategy, clock)
