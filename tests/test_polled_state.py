"""Tests that bars built from keyed state by polled strategies match a batch build."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barloom import session
from barloom.features import Ema, Sma
from barloom.plans.gold import Strategy, build_gold_bars, rebuild_gold
from barloom.plans.ingest import store_silver
from barloom.sources.landing import Landing
from barloom.storage import Table, catalog
from barloom.streaming.jobs import create_live_strategy_job
from barloom.streaming.state import VersionedStateStore
from tests.builders import (
    CANDLE_SCHEMA,
    at,
    make_broker_entry,
    frame,
    write_landing_file,
    unreadable_files,
)
from tests.compare import assert_rows_equal, collect_tuples

QUOTES_STRATEGY = Strategy(
    "quotes", catalog.SILVER_SPLICED, "5m", [Sma("close", 3), Ema("close", 2)]
)


@pytest.fixture
def poll(spark, lake, tmp_path):
    """Return a function that lands one price page per symbol and runs a new job to process them."""
    write_landing_file(
        tmp_path, "instruments", [(symbol, "broker", symbol, 1.0) for symbol in "AB"]
    )

    def make_page(received_minute, symbol, minutes):
        body = json.dumps(
            {"prices": [make_broker_entry(at(m), 50.0 + m**2 % 13) for m in minutes]}
        )
        return (
            100 * received_minute + ord(symbol),
            "broker",
            symbol,
            at(received_minute),
            body,
        )

    def run_poll(received_minute, minutes_by_symbol, **overrides):
        write_landing_file(
            tmp_path,
            "price_pages",
            [make_page(received_minute, *item) for item in minutes_by_symbol.items()],
        )
        replace(
            create_live_strategy_job(Landing(spark, tmp_path), lake, QUOTES_STRATEGY),
            **overrides
        ).catch_up()

    return run_poll


def assert_matches_batch_build(lake, end_minute):
    columns = [
        "symbol",
        "ts",
        "open",
        "high",
        "low",
        "close",
        "n_minutes",
        "is_first_bar",
    ]
    columns += [
        name for feature in QUOTES_STRATEGY.features for name in feature.outputs
    ]
    expected_df = build_gold_bars(
        lake.read(QUOTES_STRATEGY.source), QUOTES_STRATEGY, at(end_minute)
    ).select(*columns)
    assert_rows_equal(
        lake.read(QUOTES_STRATEGY.gold).select(*columns), collect_tuples(expected_df)
    )


@pytest.mark.parametrize(
    "few_rows", [session.FEW_ROWS, 0], ids=["one task", "shuffled"]
)
def test_symbols_with_state_skip_gold_and_stored_price_reads(
    lake, poll, monkeypatch, few_rows
):
    monkeypatch.setattr(session, "FEW_ROWS", few_rows)
    poll(18, {"A": [*range(15), 16, 17], "B": range(12, 18)})
    with monkeypatch.context() as patch, unreadable_files(Path(lake.root, "gold")):
        patch.delattr(Table, "between")
        poll(21, {"A": range(10, 21)})
        poll(22, {"A": range(10, 22), "B": range(17, 22)})
        poll(25, {"A": range(20, 26), "B": [24]})
    assert_matches_batch_build(lake, 25)
    latest_state_path = max(Path(lake.state_path(QUOTES_STRATEGY.gold.name)).iterdir())
    assert lake.spark.read.parquet(str(latest_state_path)).count() <= 2 * (
        1 + 4 + QUOTES_STRATEGY.tail_length
    )


def test_new_symbol_initialises_alongside_existing_state_and_late_minute_is_ignored(
    lake, poll
):
    poll(8, {"A": range(8)})
    poll(11, {"A": [9, 10], "B": range(11)})
    assert_matches_batch_build(lake, 11)
    rows_before = collect_tuples(lake.read(QUOTES_STRATEGY.gold))
    poll(12, {"A": [8]})
    assert_rows_equal(lake.read(QUOTES_STRATEGY.gold), rows_before)


def test_backfilled_tables_take_precedence_over_stale_state(spark, lake, poll):
    poll(8, {"A": range(8)})
    backfilled = [("A", at(minute), *[500.0] * 4) for minute in range(8, 17)]
    store_silver(lake, frame(spark, CANDLE_SCHEMA, backfilled), QUOTES_STRATEGY.source)
    rebuild_gold(lake, QUOTES_STRATEGY, at(15))
    poll(11, {"A": range(11)})
    poll(16, {"A": range(16)})
    with unreadable_files(Path(lake.root, "gold")):
        poll(20, {"A": range(20)})
    assert_matches_batch_build(lake, 20)


def test_retry_is_idempotent_when_batch_fails_after_appending_bars(
    lake, poll, monkeypatch
):
    def fail_save(*_):
        raise InterruptedError("stopped by the test")

    poll(8, {"A": range(8)})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(VersionedStateStore, "save", fail_save)
        poll(12, {"A": range(12)})
    poll(15, {"A": range(15)})
    assert_matches_batch_build(lake, 15)
