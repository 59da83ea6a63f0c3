"""Tests for price jobs and low-frequency feeds running concurrently on independent triggers."""

import json
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barloom.functions.time import DAY
from barloom.plans import strategies
from barloom.sources.landing import Landing
from barloom.storage import catalog
from barloom.streaming.jobs import create_live_jobs, create_overlay_feed_jobs
from barloom.streaming.runner import LiveJob, LiveJobs
from tests.builders import (
    at,
    make_broker_entry,
    write_landing_file,
    push_body,
    make_rising_minutes,
)
from tests.compare import assert_rows_equal

SHORT_INTERVAL = timedelta(seconds=0.3)
TIMEOUT_SECONDS = 240


@pytest.fixture
def landing(spark, tmp_path):
    write_landing_file(tmp_path, "instruments", [("Q", "broker", "Q", 1.0)])
    for name in ("exchange_bars", "kline_messages", "price_pages", "feed_responses"):
        (tmp_path / f"{name}.parquet").mkdir()
    yield Landing(spark, tmp_path)
    leaked_queries = spark.streams.active
    for query in leaked_queries:
        query.stop()
    assert not leaked_queries


def land_macro_release(landing_dir, day, value, received_at):
    body = json.dumps({"observations": [{"date": f"2023-12-{day}", "value": value}]})
    write_landing_file(
        landing_dir, "feed_responses", [(day, "macro", "TERMSPREAD", received_at, body)]
    )


def poll(landing_dir, received_at, bar_ts):
    body = json.dumps({"prices": [make_broker_entry(bar_ts, 50.0)]})
    write_landing_file(
        landing_dir,
        "price_pages",
        [(int(received_at.timestamp()), "broker", "Q", received_at, body)],
    )


def wait_for_rows(running_jobs, lake, *specs, min_rows=1):
    def tables_have_rows():
        return all(
            lake.table(spec).exists() and lake.read(spec).count() >= min_rows
            for spec in specs
        )

    deadline = time.monotonic() + TIMEOUT_SECONDS
    running_jobs.wait(until=lambda: tables_have_rows() or time.monotonic() > deadline)
    assert tables_have_rows()


def test_feed_writes_while_price_streams_are_idle_and_shutdown_stops_all_jobs(
    lake, landing, tmp_path
):
    macro_strategy = strategies.macro_overlay(lake)
    push_strategy = strategies.plain_bars()
    feeds = create_overlay_feed_jobs(
        landing, lake, macro_strategy, intervals={catalog.SILVER_MACRO: SHORT_INTERVAL}
    )
    jobs = create_live_jobs(
        landing, lake, macro_strategy, push_strategy, strategies.fx(), feeds=feeds
    )
    running_jobs = jobs.start(SHORT_INTERVAL)
    queries = running_jobs.queries
    assert set(queries) == {"strategies/spliced", "strategies/exchange", "load/macro"}

    write_landing_file(
        tmp_path,
        "feed_responses",
        [(0, "macro", "TERMSPREAD", at(), "<html>busy</html>")],
    )
    land_macro_release(tmp_path, 28, "1", at())
    wait_for_rows(running_jobs, lake, catalog.SILVER_MACRO)
    poll(tmp_path, at(61), at(0))
    write_landing_file(
        tmp_path, "kline_messages", [(0, at(5), push_body(make_rising_minutes("A")[4]))]
    )
    wait_for_rows(running_jobs, lake, macro_strategy.gold, push_strategy.gold)
    assert all(query.isActive for query in queries.values())

    land_macro_release(tmp_path, 29, "2", at(70))
    running_jobs.shut_down()
    assert lake.read(catalog.SILVER_MACRO).count() == 2
    poll(tmp_path, at(121), at(60))
    jobs.catch_up()
    assert_rows_equal(
        lake.read(macro_strategy.gold).select("ts", "rate"),
        [(at(0), 1.0), (at(60), 2.0)],
    )
    assert_rows_equal(
        lake.read(catalog.BRONZE_BROKER).select("ts"), [(at(0),), (at(60),)]
    )


def test_point_in_time_bar_does_not_wait_for_next_feed_trigger(lake, landing, tmp_path):
    strategy = strategies.known_macro(lake)
    land_macro_release(tmp_path, 28, "1", at())
    feeds = create_overlay_feed_jobs(
        landing, lake, strategy, intervals={catalog.SILVER_MACRO: 365 * DAY}
    )
    running_jobs = create_live_jobs(landing, lake, strategy, feeds=feeds).start(
        SHORT_INTERVAL
    )
    running_jobs.wait(
        until=lambda: "Waiting" in running_jobs.queries["load/macro"].status["message"]
    )
    land_macro_release(tmp_path, 29, "2", at(60))
    poll(tmp_path, at(61), at(0))
    wait_for_rows(running_jobs, lake, strategy.gold)
    assert running_jobs.queries["load/macro"].isActive
    running_jobs.shut_down()
    assert_rows_equal(lake.read(strategy.gold).select("rate"), [(2.0,)])


def test_job_failure_stops_other_jobs(lake, landing, tmp_path):
    def fail(*_):
        raise OSError("failed by the test")

    healthy_job = LiveJob(lake, "sound", landing.stream("price_pages"), lambda *_: None)
    failing_job = LiveJob(
        lake, "broken", landing.stream("feed_responses"), fail, every=SHORT_INTERVAL
    )
    running_jobs = LiveJobs([healthy_job], [failing_job]).start()
    land_macro_release(tmp_path, 28, "1", at())
    with pytest.raises(StreamingQueryException, match="failed by the test"):
        wait_for_rows(running_jobs, lake, catalog.SILVER_MACRO)


def test_two_jobs_cannot_share_a_checkpoint(lake, landing):
    job = LiveJob(lake, "twice", landing.stream("price_pages"), lambda *_: None)
    with pytest.raises(ValueError, match="a name each"):
        LiveJobs([job, replace(job)])
