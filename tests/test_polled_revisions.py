"""Tests for revising and republishing bars when an overlapping poll delivers late minutes."""

import json
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barloom.features import Sma
from barloom.plans import strategies
from barloom.plans.gold import Strategy, build_gold_bars
from barloom.plans.prices import load_quote_bars, splice_vendors
from barloom.queries.live_sql import LIVE_POLLED_REPAIR
from barloom.sources.landing import Landing
from barloom.storage import catalog
from barloom.streaming.feed import RevisionFeed
from barloom.streaming.jobs import create_live_revision_job
from barloom.streaming.revising import get_revision_feed
from tests import unruly_feeds
from tests.builders import NAN, at, make_broker_entry, write_landing_file
from tests.compare import assert_rows_equal, run_sql, collect_tuples


@pytest.fixture
def landing(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "instruments",
        [(symbol, "broker", symbol, 1.0) for symbol in ("OLD", "NEW")],
    )
    return Landing(spark, tmp_path)


def test_late_minute_revises_its_bar_and_dependent_bars(landing, lake, tmp_path):
    sma = Sma("close", 2, "mean")
    strategy = Strategy(
        "means", catalog.SILVER_SPLICED, "5m", [sma], published=["mean"]
    )
    # Minute 5 is still open in the poll at 5. The poll at 17 has a new price for a stored minute.
    polls = {5: {3: 10, 5: 99}, 10: {9: 20}, 15: {14: 30}, 16: {4: 12}, 17: {9: 99}}
    entries = {
        t: [make_broker_entry(at(m), price) for m, price in polls[t].items()]
        for t in polls
    }
    pages = [
        (t, "broker", "NEW", at(t), json.dumps({"prices": entries[t]})) for t in polls
    ]
    write_landing_file(tmp_path, "price_pages", pages)
    create_live_revision_job(landing, lake, strategy).catch_up()
    published_df = lake.read(catalog.published_revisions_spec(strategy.gold))
    assert_rows_equal(
        published_df.select("ts", "revision", "published_at", "n_minutes", "mean"),
        [
            (at(0), 0, at(5), 1, NAN),
            (at(5), 0, at(10), 1, 15.0),
            (at(10), 0, at(15), 1, 25.0),
            (at(0), 1, at(16), 2, NAN),
            (at(5), 1, at(16), 1, 16.0),
        ],
    )


def test_revisions_are_published_exactly_once_after_failure_and_checkpoint_loss(
    landing, lake, tmp_path, monkeypatch
):
    def run_job(checkpoint):
        replace(
            create_live_revision_job(landing, lake, strategy), name=checkpoint
        ).catch_up()

    def publish_then_fail(*args, publish=RevisionFeed.publish):
        publish(*args)
        raise InterruptedError("stopped by the test")

    strategy = replace(strategies.fx(), published=("close", "close_sma_20"))
    write_landing_file(tmp_path, "quote_bars", unruly_feeds.make_stored_quotes())
    load_quote_bars(lake, landing.read("quote_bars"))
    splice_vendors(lake, unruly_feeds.moment(0))
    pages = unruly_feeds.make_broker_pages()
    for batch_index, (start, end) in enumerate(
        pairwise(map(unruly_feeds.moment, (-9, 230, 650, 999)))
    ):
        write_landing_file(
            tmp_path, "price_pages", [row for row in pages if start <= row[3] < end]
        )
        if batch_index == 2:
            expect_failure = pytest.raises(
                StreamingQueryException, match="stopped by the test"
            )
            with monkeypatch.context() as patch, expect_failure:
                patch.setattr(RevisionFeed, "publish", publish_then_fail)
                run_job("first")
        run_job("first" if batch_index < 2 else "second")

    expected = run_sql(tmp_path, LIVE_POLLED_REPAIR)
    assert max(expected["revision"].to_pylist()) > 1
    published_df = lake.read(catalog.published_revisions_spec(strategy.gold))
    assert_rows_equal(
        published_df.select(*expected.column_names), collect_tuples(expected)
    )
    keys = ["symbol", "ts", "revision"]
    assert_rows_equal(
        get_revision_feed(lake, strategy).read().select(*keys),
        collect_tuples(expected.select(keys)),
    )

    columns = [
        "symbol",
        "ts",
        "open",
        "close",
        "n_minutes",
        "close_sma_20",
        "close_ema_20",
    ]
    last_published_df = published_df.groupBy("symbol").agg(F.max("ts").alias("last"))
    rebuilt_df = build_gold_bars(
        lake.read(strategy.source), strategy, unruly_feeds.moment(999)
    )
    expected_gold_df = rebuilt_df.join(last_published_df, "symbol").filter("ts <= last")
    assert_rows_equal(
        lake.read(strategy.gold).select(*columns),
        collect_tuples(expected_gold_df.select(*columns)),
    )
