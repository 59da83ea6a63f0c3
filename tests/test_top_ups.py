"""Tests that incremental loads read each landing file once and store the same rows as a backfill."""

import json

import pytest

from barloom.plans import prices, strategies
from barloom.plans.gold import build_gold_bars
from barloom.plans.topup import load_exchange_incremental, load_vendors_incremental
from barloom.queries import gold
from barloom.queries.inputs import AS_OF_TIME
from barloom.queries.prices import backfill_exchange_bars
from barloom.sources.landing import Landing
from barloom.storage import catalog
from tests.builders import (
    at,
    make_day_file,
    write_landing_file,
    to_epoch_millis,
    unreadable_files,
    make_zip,
)
from tests.compare import assert_rows_equal, collect_tuples
from tests.costs import cost_of

MOMENTUM_STRATEGY = strategies.momentum()
DECEMBER = at(days=-3)
JANUARY = at()
LAST_OF_JANUARY = at(-1, days=31)
FEBRUARY = at(days=31)


def make_candle(ts, price):
    return [
        to_epoch_millis(ts),
        *[price] * 4,
        1,
        to_epoch_millis(ts) + 59_999,
        *[0] * 5,
    ]


def make_archive(file_id, price, *minutes):
    csv_text = "\n".join(",".join(map(str, make_candle(ts, price))) for ts in minutes)
    return (
        file_id,
        f"klines/A/1m/A-1m-{minutes[0]:%Y-%m}.zip",
        at(file_id),
        make_zip(csv_text),
    )


def page(page_id, price, *minutes):
    return (
        page_id,
        "exchange",
        "A",
        at(page_id),
        json.dumps([make_candle(ts, price) for ts in minutes]),
    )


@pytest.fixture
def top_up(spark, lake, tmp_path):
    """Return a function that writes landing files and runs an incremental exchange load.

    The function makes all earlier files unreadable during the load and returns the stored
    close prices by timestamp.
    """
    landing_dir = tmp_path / "landing"

    def run_load(clock, files=(), pages=()):
        with unreadable_files(*landing_dir.glob("*")):
            for name, rows in (("price_files", files), ("price_pages", pages)):
                if rows or not (landing_dir / f"{name}.parquet").exists():
                    write_landing_file(landing_dir, name, rows)
            load_exchange_incremental(
                Landing(spark, landing_dir),
                lake,
                clock,
                start=DECEMBER,
                built=[MOMENTUM_STRATEGY],
            )
        return dict(
            collect_tuples(lake.read(catalog.SILVER_EXCHANGE).select("ts", "close"))
        )

    return run_load


def test_exchange_load_defers_bars_until_due_and_leaves_no_gap_at_month_boundary(
    spark, lake, top_up
):
    archives = [
        make_archive(1, 1, at(days=-4), DECEMBER),
        make_archive(2, 2, JANUARY, at(7)),
    ]
    # Deliberately truncated ZIP file.
    corrupt_archive = (3, "klines/A/1m/A-1m-2023-11.zip", at(3), b"PK")
    pages = [page(4, 4, at(days=-2), JANUARY, at(10))]
    expected_closes = {DECEMBER: 1, JANUARY: 4}
    assert top_up(at(10.5), [*archives, corrupt_archive], pages) == expected_closes
    assert lake.read(catalog.unreadable_payloads_spec("exchange")).count() == 1

    expected_closes |= {at(7): 2, at(10): 4, LAST_OF_JANUARY: 5, FEBRUARY: 5}
    clock = at(5, days=31)
    assert (
        top_up(clock, pages=[page(5, 5, at(10), LAST_OF_JANUARY, FEBRUARY)])
        == expected_closes
    )
    expected_df = build_gold_bars(
        lake.read(MOMENTUM_STRATEGY.source), MOMENTUM_STRATEGY, clock
    ).drop("ingested_at")
    assert_rows_equal(
        lake.read(MOMENTUM_STRATEGY.gold).select(*expected_df.columns),
        collect_tuples(expected_df),
    )


def test_exchange_load_reads_nothing_without_new_data_and_backfills_on_earlier_start(
    spark, lake, tmp_path
):
    def run_load(start):
        load_exchange_incremental(
            Landing(spark, tmp_path),
            lake,
            at(60),
            start=start,
            built=[MOMENTUM_STRATEGY],
        )

    write_landing_file(
        tmp_path, "price_files", [make_archive(1, 1, at(days=-4), DECEMBER)]
    )
    write_landing_file(tmp_path, "price_pages", [page(2, 2, JANUARY)])
    run_load(DECEMBER)
    with cost_of(spark) as cost:
        run_load(DECEMBER)
    assert cost.records_read == 0
    run_load(at(days=-9))
    assert_rows_equal(
        lake.read(MOMENTUM_STRATEGY.gold).select("ts"),
        [(at(days=-4),), (DECEMBER,), (JANUARY,)],
    )


def test_two_incremental_exchange_loads_match_single_backfill(spark, small_data_dir):
    actual_df = gold.top_up_exchange_history(spark, small_data_dir)
    expected_df = build_gold_bars(
        backfill_exchange_bars(spark, small_data_dir), MOMENTUM_STRATEGY, AS_OF_TIME
    )
    assert not actual_df.isEmpty()
    assert_rows_equal(actual_df, collect_tuples(expected_df.select(*actual_df.columns)))


def side(day, quote_side):
    path = f"datafeed/Q/2024/00/{day + 1:02d}/{quote_side}_candles_min_1.bi5"
    content = make_day_file([(second, 9, 9, 9, 9, 1.0) for second in (0, 86_340)])
    return 2 * day + (quote_side == "ASK"), path, at(days=day), content


def test_day_files_stay_pending_until_paired_and_due(
    spark, lake, tmp_path, monkeypatch
):
    def run_load(day):
        inserted_df = load_vendors_incremental(
            Landing(spark, tmp_path), lake, at(days=day), start=at()
        )
        return sorted(
            {(row[0] - at()).days for row in collect_tuples(inserted_df.select("ts"))}
        )

    def load_new_files(day, *files):
        with unreadable_files(tmp_path / "price_files.parquet"):
            if files:
                write_landing_file(tmp_path, "price_files", files)
            return run_load(day)

    def backfill_then_fail(*args, backfill=prices.backfill_datafeed, **kwargs):
        backfill(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    write_landing_file(tmp_path, "instruments", [("Q", "datafeed", "Q", 1.0)])
    write_landing_file(tmp_path, "price_pages", [])
    write_landing_file(
        tmp_path, "price_files", [side(0, "BID"), side(0, "ASK"), side(1, "BID")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(prices, "backfill_datafeed", backfill_then_fail)
        run_load(2)
    assert run_load(2) == [0]
    assert_rows_equal(lake.read(catalog.PENDING_DAY_FILES).select("file_id"), [(2,)])
    assert load_new_files(2, side(1, "ASK"), side(2, "BID"), side(2, "ASK")) == [1]
    assert load_new_files(3) == [2]
