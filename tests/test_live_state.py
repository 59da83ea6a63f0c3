"""Tests for keyed open-bar and feature state, which can always be reseeded from the tables."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barloom import session
from barloom.features import Ema, Entropy, Sma
from barloom.plans import strategies
from barloom.plans.gold import Strategy, build_gold_bars, rebuild_gold
from barloom.plans.ingest import store_silver
from barloom.queries import live_sql
from barloom.sources.landing import Landing
from barloom.storage import catalog
from barloom.streaming.jobs import create_live_strategy_job
from barloom.streaming.state import VersionedStateStore
from tests import unruly_feeds
from tests.builders import (
    MINUTES_SCHEMA,
    at,
    delivered,
    frame,
    write_landing_file,
    push_body,
    unreadable_files,
)
from tests.compare import assert_rows_equal, run_sql, collect_tuples

RANGES_STRATEGY = Strategy(
    "ranges",
    catalog.SILVER_EXCHANGE,
    "3m",
    [Sma("close", 4), Ema("range", 3), Entropy("range", 3)],
    lambda bars: bars.withColumn("range", F.col("high") - F.col("low")),
)
FEATURE_COLUMNS = [
    name for feature in RANGES_STRATEGY.features for name in feature.outputs
]


def candles(symbol, minutes, level=100.0):
    prices = ((minute, level + minute**2 % 17) for minute in minutes)
    return [
        (symbol, at(m), price, price + m % 5, price - 1, price, 1.0 + m)
        for m, price in prices
    ]


@pytest.fixture
def push(spark, lake, tmp_path):
    """Return a helper that lands candles and processes them in a new job, simulating a restart."""
    write_landing_file(
        tmp_path, "exchange_bars", map(delivered, candles("A", range(60)))
    )

    def land_and_process(rows, **job_overrides):
        write_landing_file(
            tmp_path, "kline_messages", [(0, row[1], push_body(row)) for row in rows]
        )
        replace(
            create_live_strategy_job(Landing(spark, tmp_path), lake, RANGES_STRATEGY),
            **job_overrides
        ).catch_up()

    return land_and_process


def assert_matches_batch_build(lake, end_minute):
    columns = [
        "symbol",
        "ts",
        "open",
        "close",
        "volume",
        "n_minutes",
        "is_first_bar",
        *FEATURE_COLUMNS,
    ]
    expected = build_gold_bars(
        lake.read(RANGES_STRATEGY.source), RANGES_STRATEGY, at(end_minute)
    ).select(*columns)
    assert_rows_equal(
        lake.read(RANGES_STRATEGY.gold).select(*columns), collect_tuples(expected)
    )
    for minutes_df in map(
        lake.read, (catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE)
    ):
        assert minutes_df.groupBy("symbol", "ts").count().filter("count > 1").isEmpty()


def all_tables_unreadable(lake):
    return unreadable_files(
        *(Path(lake.root, layer) for layer in ("bronze", "silver", "gold"))
    )


@pytest.mark.parametrize(
    "few_rows", [session.FEW_ROWS, 0], ids=["one task", "shuffled"]
)
def test_symbols_with_state_close_bars_and_fill_gaps_without_table_reads(
    lake, push, monkeypatch, few_rows
):
    monkeypatch.setattr(session, "FEW_ROWS", few_rows)
    push(candles("A", [18, 19]) + candles("B", range(14, 21)))
    with all_tables_unreadable(lake):
        push(candles("A", range(20, 25)))
        push(candles("A", [31, 32]) + candles("B", [22, 30, 32]))
    assert_matches_batch_build(lake, 33)
    assert lake.read(RANGES_STRATEGY.source).filter("symbol = 'A'").count() == 33


def test_state_is_reseeded_after_checkpoint_loss(lake, push):
    push(candles("A", range(10, 14)))
    push(candles("A", range(14, 17)), name="new")
    with all_tables_unreadable(lake):
        push(candles("A", range(17, 21)), name="new")
    assert_matches_batch_build(lake, 21)


def test_writes_from_other_jobs_take_precedence_over_state(spark, lake, push):
    push(candles("B", [*range(9), 10]))
    backfill_rows = candles("B", [9, 11, 14, 15], level=500.0)
    store_silver(
        lake, frame(spark, MINUTES_SCHEMA, backfill_rows), RANGES_STRATEGY.source
    )
    rebuild_gold(lake, RANGES_STRATEGY, at(18))
    for minutes in ([11, 12], [13, 14, 15], [16, 17]):
        push(candles("B", minutes))
    with all_tables_unreadable(lake):
        push(candles("B", range(18, 21)))
    assert_matches_batch_build(lake, 21)
    assert lake.read(RANGES_STRATEGY.source).filter("open >= 500").count() == 4


def test_batch_replay_after_state_save_is_idempotent(lake, push, monkeypatch):
    def save_then_fail(
        state_store, df, batch_id, original_save=VersionedStateStore.save
    ):
        original_save(state_store, df, batch_id)
        raise InterruptedError("stopped by the test")

    push(candles("A", [9]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(VersionedStateStore, "save", save_then_fail)
        push(candles("A", [10, 11, 12]))
    push(candles("A", [13, 14]))
    assert_matches_batch_build(lake, 15)


def test_single_run_over_unreliable_feed_retains_one_state_version(
    spark, lake, tmp_path
):
    write_landing_file(tmp_path, "exchange_bars", unruly_feeds.make_exchange_history())
    messages = unruly_feeds.make_push_messages()
    strategy = strategies.momentum()
    for start, end in pairwise([0, 1, 30, 31, 140, 300, 450, len(messages)]):
        write_landing_file(tmp_path, "kline_messages", messages[start:end])
    create_live_strategy_job(
        Landing(spark, tmp_path, files_per_batch=1), lake, strategy
    ).catch_up()
    expected = run_sql(tmp_path, live_sql.LIVE_MOMENTUM)
    assert_rows_equal(
        lake.read(strategy.gold).select(*expected.column_names),
        collect_tuples(expected),
    )
    (version_dir,) = Path(lake.state_path(strategy.gold.name)).iterdir()
    assert spark.read.parquet(str(version_dir)).count() <= 3 * 20
