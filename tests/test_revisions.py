"""Tests for revising and republishing bars when minute data arrives late."""

import json
import math
import random
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barloom.features import Ema, Sma
from barloom.functions.time import Timeframe
from barloom.operators import revisions, slices
from barloom.plans import strategies
from barloom.plans.gold import Strategy, build_gold_bars
from barloom.plans.models import save_model
from barloom.queries.live_sql import LIVE_LATE_MINUTE_REPAIR
from barloom.queries.models import SUPPLIED_MODEL
from barloom.sources.landing import Landing
from barloom.storage import catalog
from barloom.storage.bookmarks import Bookmark
from barloom.streaming.feed import RevisionFeed
from barloom.streaming.jobs import create_live_revision_job
from barloom.streaming.revising import get_revision_feed
from tests import unruly_feeds
from tests.builders import (
    make_arrow_table,
    at,
    delivered,
    frame,
    write_landing_file,
    push_body,
    make_rising_minutes,
)
from tests.compare import assert_rows_equal, run_sql, collect_tuples

VERSIONS_SCHEMA = "symbol string, ts timestamp, arrived_at timestamp, closed_at timestamp, is_watched boolean"


def reference_windows(versions, lookback):
    """Recompute every window at each arrival or close time and yield the rows of changed windows."""
    previous_windows = {}
    for as_of in sorted({row[2] for row in versions} | {row[3] for row in versions}):
        snapshot = sorted(
            {row[1]: row for row in sorted(versions) if row[2] <= as_of}.values()
        )
        for index, (symbol, bar_ts, _, closed_at, is_watched) in enumerate(snapshot):
            window = snapshot[max(index - lookback, 0) : index + 1]
            if (
                is_watched
                and closed_at <= as_of
                and previous_windows.get(bar_ts) != window
            ):
                previous_windows[bar_ts] = window
                yield from ((symbol, bar_ts, as_of, *row[1:3]) for row in window)


@pytest.mark.parametrize(("rows_per_slice", "lookback"), [(2, 3), (9, 2), (4, 0)])
def test_point_in_time_windows_match_brute_force(
    spark, monkeypatch, rows_per_slice, lookback
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(lookback)
    series = [
        [
            (symbol, at(5 * bar), at(arrival), at(max(bar, 25)), bar >= 25)
            for bar in range(70)
            for arrival in rng.sample(range(90), rng.choice(version_counts))
        ]
        for symbol, version_counts in (("DENSE", [1, 1, 3]), ("THIN", [0, 0, 0, 2]))
    ]
    versions_df = frame(
        spark, VERSIONS_SCHEMA, [row for rows in series for row in rows]
    )
    result_df = revisions.point_in_time_windows(versions_df, Timeframe.M5, lookback)
    expected = [row for rows in series for row in reference_windows(rows, lookback)]
    assert_rows_equal(
        result_df.select("symbol", "bar", "as_of", "ts", "arrived_at"), expected
    )


@pytest.mark.parametrize("arrival", [lambda bar: at(bar), lambda bar: at(9_999)])
def test_lookback_keeps_only_latest_bars_of_early_or_bulk_loaded_history(
    spark, arrival
):
    history = [("A", at(bar), arrival(bar), at(5_000), False) for bar in range(1_000)]
    assert (
        collect_tuples(
            revisions._lookback_candidates(
                make_arrow_table(VERSIONS_SCHEMA, history), 5
            )
        )
        == history[-5:]
    )


def make_late_history():
    """Yield synthetic history with arrival times ranging from before each candle to hours after."""
    rng = random.Random(7)
    for row in unruly_feeds.make_exchange_history():
        minute = max((row[1] - unruly_feeds.ORIGIN).total_seconds() / 60, -20)
        yield (
            *row[:-1],
            unruly_feeds.moment(minute + rng.choice([1, 1, 2, 30, 30, 150])),
        )


def test_revisions_are_published_exactly_once_after_failures_and_checkpoint_loss(
    spark, lake, tmp_path, monkeypatch
):
    def run_job(checkpoint):
        replace(
            create_live_revision_job(Landing(spark, tmp_path), lake, strategy),
            name=checkpoint,
        ).catch_up()

    def run_with_failure(target_class, method_name, *, fail_after_call):
        def inject_failure(*args, original=getattr(target_class, method_name)):
            if fail_after_call:
                original(*args)
            raise InterruptedError("stopped by the test")

        expect_failure = pytest.raises(
            StreamingQueryException, match="stopped by the test"
        )
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(target_class, method_name, inject_failure)
            run_job("first")

    save_model(lake, SUPPLIED_MODEL, at())
    base_strategy = strategies.ml_signal(lake)
    strategy = replace(
        base_strategy, features=[*base_strategy.features, Ema("close", 4)]
    )
    messages = unruly_feeds.make_push_messages()
    history = list(make_late_history())
    batch_boundaries = map(unruly_feeds.moment, (-99, 2, 75, 160, 999))
    for batch_index, (start, end) in enumerate(pairwise(batch_boundaries)):
        write_landing_file(
            tmp_path,
            "kline_messages",
            [row for row in messages if start <= row[1] < end],
        )
        write_landing_file(
            tmp_path,
            "exchange_bars",
            [row for row in history if start <= row[-1] < end],
        )
        if batch_index == 2:
            run_with_failure(Bookmark, "advance", fail_after_call=False)
        if batch_index == 3:
            run_with_failure(RevisionFeed, "publish", fail_after_call=True)
        run_job("first" if batch_index < 3 else "second")

    expected = run_sql(tmp_path, LIVE_LATE_MINUTE_REPAIR)
    assert max(expected["revision"].to_pylist()) > 3
    published_df = lake.read(catalog.published_revisions_spec(strategy.gold))
    assert_rows_equal(
        published_df.select(*expected.column_names), collect_tuples(expected)
    )
    feed_df = get_revision_feed(lake, strategy).read()
    reference_rows = collect_tuples(expected.select(feed_df.columns[:-1]))
    expected_feed_rows = [
        (*row[:3], None if math.isnan(row[3]) else row[3], row[4])
        for row in reference_rows
    ]
    assert_rows_equal(feed_df.drop("payload"), expected_feed_rows)
    payload_keys = {"symbol", "timestamp", "revision", "close", "ml_signal"}
    assert json.loads(feed_df.first().payload).keys() == payload_keys

    columns = ["symbol", "ts", "open", "close", "volume", "ml_signal", "close_ema_4"]
    last_published_df = published_df.groupBy("symbol").agg(F.max("ts").alias("last"))
    rebuilt_df = build_gold_bars(
        lake.read(strategy.source), strategy, unruly_feeds.moment(999)
    )
    expected_gold_df = rebuilt_df.join(last_published_df, "symbol").filter("ts <= last")
    assert_rows_equal(
        lake.read(strategy.gold).select(*columns),
        collect_tuples(expected_gold_df.select(*columns)),
    )


def test_late_minute_does_not_affect_earlier_bars_or_other_symbols(
    spark, lake, tmp_path
):
    def add_doubled_close(df):
        return df.withColumn("twice", 2 * F.col("close"))

    sma = Sma("twice", 2, "mean")
    strategy = Strategy(
        "means", catalog.SILVER_EXCHANGE, "5m", [sma], add_doubled_close, ["mean"]
    )
    minutes = make_rising_minutes("A", 25) + make_rising_minutes("B", 25)
    late_minute = minutes.pop(9)
    write_landing_file(
        tmp_path, "kline_messages", [(0, row[1], push_body(row)) for row in minutes]
    )
    write_landing_file(tmp_path, "exchange_bars", [])
    create_live_revision_job(Landing(spark, tmp_path), lake, strategy).catch_up()
    rows_before = set(map(repr, collect_tuples(lake.read(strategy.gold))))

    # The arrival time is out of order, so each revision keeps the previous version's published_at.
    write_landing_file(tmp_path, "exchange_bars", [delivered(late_minute, at(9))] * 2)
    create_live_revision_job(Landing(spark, tmp_path), lake, strategy).catch_up()
    changed_keys = [
        row[:2]
        for row in collect_tuples(lake.read(strategy.gold))
        if repr(row) not in rows_before
    ]
    assert sorted(changed_keys) == [("A", at(5)), ("A", at(10))]
    revised_df = lake.read(catalog.published_revisions_spec(strategy.gold)).filter(
        "revision > 0"
    )
    expected = [(at(5), 1, at(10), 35.0), (at(10), 1, at(14), 45.0)]
    assert_rows_equal(
        revised_df.select("ts", "revision", "published_at", "mean"), expected
    )


def test_revision_job_rejects_published_feature_with_unbounded_lookback(
    spark, lake, tmp_path
):
    for name in ("kline_messages", "exchange_bars"):
        write_landing_file(tmp_path, name, [])
    strategy = replace(strategies.momentum(), published=["close_ema_20"])
    with pytest.raises(ValueError, match="close_ema_20"):
        create_live_revision_job(Landing(spark, tmp_path), lake, strategy)
