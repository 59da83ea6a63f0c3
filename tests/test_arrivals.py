"""Tests for logic that depends on payload arrival order."""

import random

from barloom.functions.time import Timeframe
from barloom.operators.arrivals import advancing, bar_closings, latency_summary
from barloom.operators.bars import samples_to_ohlc
from barloom.operators.requests import (
    bar_parts,
    build_requested_bars,
    last_bar_requests,
)
from barloom.plans.health import landing_health
from barloom.sources.landing import SCHEMAS, Landing
from tests.builders import MALFORMED_BODIES, at, frame, write_landing_file
from tests.compare import assert_rows_equal

DELIVERY_SCHEMA = "symbol string, ts timestamp, ingested_at timestamp, payload_id long"


def test_latency_is_measured_to_arrival_of_closing_candle(spark):
    # Minute 4 is duplicated, 3 arrives out of order, 9 is missing, and the bar at 20 stays open.
    arrivals = [(0, 1), (4, 5.5), (4, 6), (3, 7), (7, 8), (14, 15), (20, 21)]
    rows = [
        ("A", at(minute), at(received), i)
        for i, (minute, received) in enumerate(arrivals)
    ]
    closings = bar_closings(
        advancing(frame(spark, DELIVERY_SCHEMA, rows)), Timeframe.M5
    )
    expected = [(at(0), True, 30_000), (at(5), False, 300_000), (at(10), True, 0)]
    assert_rows_equal(closings.select("ts", "live", "latency_ms"), expected)
    expected_summary = ("A", 3, 0, 300_000, 110_000.0, 0.0, 30_000.0, 300_000.0)
    assert_rows_equal(latency_summary(closings), [expected_summary])


def test_requested_bars_match_sequential_poll_processing(spark):
    rng, hour = random.Random(7), Timeframe.H1
    history = [("A", at(minute + 0.5), at(days=9), None, 50.0) for minute in (3, 200)]
    polls = [
        (
            "A",
            at(minute),
            at(minute // 20 * 20 + rng.choice([0, 20, 60, 200])),
            i,
            rng.random(),
        )
        for i, minute in enumerate(rng.sample(range(2_000), 90))
    ]

    stored_samples = [(ts, price) for _, ts, _, _, price in history]
    expected_bars = {}
    for _, ts, received_at, _, price in sorted(polls, key=lambda poll: poll[2:4]):
        stored_samples.append((ts, price))
        start = hour.floor(received_at) - hour.length
        if prices := [
            value for time, value in sorted(stored_samples) if hour.floor(time) == start
        ]:
            bar = (start, received_at, prices[0], max(prices), min(prices), prices[-1])
            expected_bars.setdefault(start, bar)

    samples = frame(spark, f"{DELIVERY_SCHEMA}, price double", history + polls)
    requests = last_bar_requests(samples.filter("payload_id IS NOT NULL"), hour)
    bars = build_requested_bars(bar_parts(samples_to_ohlc(samples), hour), requests)
    actual = bars.select("ts", "built.received_at", "open", "high", "low", "close")
    assert_rows_equal(actual, expected_bars.values())


def test_landing_health_counts_duplicate_payloads_once(spark, tmp_path):
    bodies = ['{"observations": []}', *MALFORMED_BODIES]
    polls = [(i, "macro", "R", at(i), body) for i, body in enumerate(bodies)]
    for name in SCHEMAS:
        write_landing_file(
            tmp_path, name, polls * 2 if name == "feed_responses" else []
        )
    health = landing_health(Landing(spark, tmp_path), at())
    assert_rows_equal(health, [("macro", 8, 7, 0, at(0), at(7))])
