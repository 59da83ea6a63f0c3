"""Tests that the cost of reruns and later micro-batches scales with changed data, not table size."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barloom.operators import spans as spans_module
from barloom.operators.spans import Spans
from barloom.plans import refresh, strategies, updates
from barloom.plans.gold import build_gold_bars, rebuild_gold, read_lookback_bars
from barloom.plans.ingest import store_silver
from barloom.sources.landing import Landing
from barloom.storage import Lake, catalog
from barloom.streaming.jobs import create_live_strategy_job
from tests.builders import (
    MINUTES_SCHEMA,
    at,
    get_file_mtimes,
    delivered,
    frame,
    write_landing_file,
    push_body,
    make_rising_minutes,
)
from tests.compare import assert_rows_equal, collect_tuples
from tests.costs import cost_of

HISTORY_MINUTES = 150_000
BOUNDS_SCHEMA = "symbol string, start timestamp, end timestamp"


def make_long_history(spark, minutes=HISTORY_MINUTES):
    """Return ``minutes`` one-minute bars for symbol A leading up to the base test timestamp."""
    ts = F.timestamp_seconds(int(at().timestamp()) + 60 * F.col("id"))
    ohlcv_columns = (
        F.lit(1.0).alias(name) for name in ("open", "high", "low", "close", "volume")
    )
    return spark.range(-minutes, 0).select(
        F.lit("A").alias("symbol"),
        ts.alias("ts"),
        *ohlcv_columns,
        ts.alias("ingested_at"),
    )


@pytest.mark.parametrize("named", [spans_module.NAMED_SPANS, 10])
def test_new_and_dormant_symbols_do_not_scan_history_of_other_symbols(
    spark, lake, monkeypatch, named
):
    monkeypatch.setattr(spans_module, "NAMED_SPANS", named)
    table = lake.table(catalog.SILVER_EXCHANGE)
    dormant_row = ("DORMANT", at(days=-400), *[1.0] * 5)
    table.insert_new(make_long_history(spark))
    table.insert_new(
        frame(spark, MINUTES_SCHEMA, [*make_rising_minutes("A", 5), dormant_row])
    )
    active_bounds = [
        (symbol, at(), at(5)) for symbol in ["A", *(f"S{n}" for n in range(2_500))]
    ]
    bounds = [*active_bounds, ("NEW", None, at(5)), ("DORMANT", at(days=-401), at(5))]
    with cost_of(spark) as cost:
        assert table.between(Spans(frame(spark, BOUNDS_SCHEMA, bounds))).count() == 6
    assert cost.records_read < HISTORY_MINUTES / 20


def test_lookback_for_recent_symbol_skips_older_gold_partitions(spark, tmp_path):
    lake = Lake(spark, tmp_path, buckets=1)
    strategy = strategies.momentum()
    store_silver(lake, make_long_history(spark), strategy.source)
    store_silver(
        lake,
        frame(spark, MINUTES_SCHEMA, make_rising_minutes("YOUNG", 15)),
        strategy.source,
    )
    gold = rebuild_gold(lake, strategy, at(15))
    for name in get_file_mtimes(gold.path):
        if "month=10" in name:
            # Deliberately corrupt the file so that the lookback fails if it opens it.
            Path(gold.path, name).write_bytes(b"not parquet")
    end_times_df = frame(spark, "symbol string, end timestamp", [("YOUNG", at(15))])
    assert read_lookback_bars(lake, strategy, end_times_df).count() == 3


def test_steady_state_micro_batch_has_bounded_cost_and_leaks_no_checkpoints(
    spark, lake, tmp_path
):
    write_landing_file(tmp_path, "exchange_bars", make_long_history(spark).toArrow())
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def run_micro_batch(start_minute, *symbols):
        rows = [
            row
            for s in symbols
            for row in make_rising_minutes(s)[start_minute : start_minute + 5]
        ]
        messages = [
            (n, at(start_minute + 5), push_body(row)) for n, row in enumerate(rows)
        ]
        write_landing_file(tmp_path, "kline_messages", messages)
        with cost_of(spark) as cost:
            create_live_strategy_job(
                Landing(spark, tmp_path), lake, strategies.momentum()
            ).catch_up()
        return cost

    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert run_micro_batch(0, "A").records_read > HISTORY_MINUTES
    steady_state_cost = run_micro_batch(5, "A")
    assert steady_state_cost.jobs <= 13 and steady_state_cost.records_read < 100
    assert (
        run_micro_batch(10, "A", "NEW").records_read
        < steady_state_cost.records_read + 100
    )
    assert set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before


def test_late_row_rewrites_one_bucket_and_noop_rebuild_rewrites_none(spark, lake):
    def write_silver(rows, ingested_at):
        minutes_df = frame(spark, MINUTES_SCHEMA, rows).withColumn(
            "ingested_at", F.lit(ingested_at)
        )
        store_silver(lake, minutes_df, strategy.source)

    strategy = strategies.momentum()
    late_row, *minutes = (
        row for symbol in "ABCDEF" for row in make_rising_minutes(symbol, 10)
    )
    write_silver(minutes, at())
    gold = updates.update_gold(lake, strategy, at(10))
    mtimes_before = get_file_mtimes(gold.path)
    assert get_file_mtimes(rebuild_gold(lake, strategy, at(11)).path) == mtimes_before

    write_silver([late_row], at(12))
    updates.update_gold(lake, strategy, at(13))
    changed_partitions = {
        Path(name).parent
        for name in mtimes_before.keys() ^ get_file_mtimes(gold.path).keys()
    }
    assert len(changed_partitions) == 1 < len(mtimes_before)


def test_subsequent_refreshes_are_incremental(spark, lake, tmp_path, monkeypatch):
    backdated_row, *minutes = make_rising_minutes("A", 140)
    quotes = [
        ("Q", "broker", at(minute), *[1.0] * 7, at(120)) for minute in range(-9, 120)
    ]
    write_landing_file(tmp_path, "exchange_bars", map(delivered, minutes[:120]))
    write_landing_file(tmp_path, "quote_bars", quotes)
    write_landing_file(tmp_path, "feed_responses", [])
    write_landing_file(tmp_path, "gas_snapshots", [])
    rebuilt_names = []
    momentum = strategies.momentum()

    def rebuild_spy(lake, strategy, clock):
        rebuilt_names.append(strategy.name)
        rebuild_gold(lake, strategy, clock)

    def refresh_and_list_rebuilds(clock):
        rebuilt_names.clear()
        refresh.refresh_lake(Landing(spark, tmp_path), lake, clock)
        expected = build_gold_bars(lake.read(momentum.source), momentum, clock).drop(
            "ingested_at"
        )
        assert_rows_equal(
            lake.read(momentum.gold).select(*expected.columns), collect_tuples(expected)
        )
        return sorted(rebuilt_names)

    def get_non_audit_mtimes():
        return {
            name: mtime
            for name, mtime in get_file_mtimes(lake.root).items()
            if "audit" not in name
        }

    monkeypatch.setattr(updates, "rebuild_gold", rebuild_spy)
    assert len(refresh_and_list_rebuilds(at(123))) == 5
    mtimes_before = get_non_audit_mtimes()
    # Deliberately corrupt the file so that the refresh fails if it rereads it.
    next((tmp_path / "exchange_bars.parquet").iterdir()).write_bytes(b"not parquet")
    assert refresh_and_list_rebuilds(at(124)) == []
    assert get_non_audit_mtimes() == mtimes_before

    write_landing_file(
        tmp_path, "exchange_bars", [delivered(row, at(140)) for row in minutes[120:]]
    )
    assert refresh_and_list_rebuilds(at(141)) == []
    write_landing_file(tmp_path, "exchange_bars", [delivered(backdated_row)])
    assert refresh_and_list_rebuilds(at(142)) == []
