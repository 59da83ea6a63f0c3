import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barloom.features import Sma
from barloom.operators.schema import SchemaConflictError
from barloom.plans import feeds, prices, strategies
from barloom.plans.gold import Strategy, build_closed_bar, build_gold_bars, rebuild_gold
from barloom.plans.ingest import ingest_source, store_silver
from barloom.plans.refresh import refresh_lake
from barloom.plans.topup import load_vendors_incremental
from barloom.plans.updates import update_gold
from barloom.queries.gold_sql import REFRESH_WHOLE_LAKE
from barloom.queries.inputs import AS_OF_TIME
from barloom.sources.landing import Landing
from barloom.storage import Table, catalog
from tests.builders import (
    INF,
    MINUTES_SCHEMA,
    NAN,
    at,
    make_broker_entry,
    get_file_mtimes,
    make_day_file,
    frame,
    to_epoch_millis,
    make_responses,
    make_rising_minutes,
    make_zip,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_tuples


def store_minutes(lake, rows, spec=catalog.SILVER_EXCHANGE):
    store_silver(lake, frame(lake.spark, MINUTES_SCHEMA, rows), spec)


def assert_idempotent(lake, job):
    mtimes_before = get_file_mtimes(lake.root)
    job()
    assert get_file_mtimes(lake.root) == mtimes_before


def test_custom_source_is_cleaned_only_in_silver(spark, lake):
    df = frame(
        spark, "symbol string, ts timestamp, level double", [("é", at(), INF)] * 2
    )
    silver = ingest_source(lake, "levels", df, at(5))
    assert_rows_equal(silver.read(), [("é", at(), NAN, at(5), 2024, 1)])
    assert_rows_equal(lake.find("bronze", "levels").read().select("level"), [(INF,)])
    assert_idempotent(lake, lambda: ingest_source(lake, "levels", df, at(9)))


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("symbol string, ts timestamp", (None, at())),
        ("symbol string, time timestamp", ("A", at())),
    ],
)
def test_custom_source_with_null_or_missing_key_is_rejected(spark, lake, schema, row):
    with pytest.raises(ValueError, match="source 'bad'"):
        ingest_source(lake, "bad", frame(spark, schema, [row]), at())
    assert not Path(lake.root).exists()


def test_custom_source_accepts_any_schema_but_rejects_type_changes(spark, lake):
    schema = "symbol string, ts timestamp, high int, low int, volume long, ingested_at timestamp"
    rows = [
        ("A", at(), 1, 2, -1, None),
        ("B", at(), 7, 7, 7, None),
        ("B", at(), 5, 4, 3, at()),
    ]
    silver = ingest_source(lake, "ranges", frame(spark, schema, rows), at())
    measures = ["high", "low", "volume"]
    assert_rows_equal(
        silver.read().select(*measures), [(NAN, NAN, NAN), (5.0, 4.0, 3.0)]
    )
    assert_rows_equal(
        lake.find("bronze", "ranges").read().select(*measures), [(1, 2, -1), (5, 4, 3)]
    )

    def load_with_conflicting_type():
        conflicting_df = frame(
            spark, schema.replace("long", "int"), [("C", at(), 1, 1, 1, None)]
        )
        with pytest.raises(SchemaConflictError, match="volume"):
            ingest_source(lake, "ranges", conflicting_df, at())

    assert_idempotent(lake, load_with_conflicting_type)


def test_incremental_vendor_load_is_idempotent(spark, lake, small_data_dir):
    def run_incremental_load():
        return load_vendors_incremental(
            Landing(spark, small_data_dir), lake, AS_OF_TIME, start=at()
        )

    assert not run_incremental_load().isEmpty()
    assert_idempotent(lake, run_incremental_load)


def test_exchange_backfill_switches_from_archives_to_pages_at_current_month(
    spark, lake
):
    def make_candle(minute, price):
        return [to_epoch_millis(at(minute)), price, 1, 2, price, 1, 0, 0, 0, 0, 0, 0]

    csv_text = "\n".join(
        ",".join(map(str, make_candle(minute, 5))) for minute in range(-3, 3)
    )
    archives = [make_zip(csv_text), b"damaged"]
    path = "klines/A/1m/A-1m-2023-12.zip"
    files = frame(
        spark, "price_files", [(i, path, at(), body) for i, body in enumerate(archives)]
    )
    body = json.dumps([make_candle(minute, 6) for minute in range(-3, 3)])
    pages = frame(spark, "price_pages", [(1, "exchange", "A", at(), body)])

    def backfill():
        prices.backfill_exchange(lake, files, pages, start=at(-2), clock=at(2.5))

    backfill()
    expected_closes = [(at(-2), 5.0), (at(-1), 5.0), (at(0), 6.0), (at(1), 6.0)]
    assert_rows_equal(
        lake.read(catalog.BRONZE_EXCHANGE).select("ts", "close"), expected_closes
    )
    assert_rows_equal(lake.read(catalog.SILVER_EXCHANGE).select("close"), [(NAN,)] * 4)
    assert_rows_equal(
        lake.read(catalog.unreadable_payloads_spec("exchange")),
        [(1, path, at(), 2024, 1)],
    )
    assert_idempotent(lake, backfill)


def test_broker_backfill_appends_and_sync_fills_gaps(spark, lake):
    lake.table(catalog.BRONZE_BROKER).insert_new(
        frame(spark, MINUTES_SCHEMA, make_rising_minutes("A", 3)[::2])
    )
    instruments = frame(spark, "instruments", [("A", "broker", "A", 1.0)])
    body = json.dumps(
        {"prices": [make_broker_entry(at(minute), 50.0) for minute in range(6)]}
    )
    pages = frame(spark, "price_pages", [(1, "broker", "A", at(6), body)])

    backfilled = prices.backfill_broker(lake, pages, instruments, clock=at(4.5))
    assert_rows_equal(backfilled.select("ts"), [(at(3),)])
    assert prices.backfill_broker(lake, pages, instruments, clock=at(4.5)).isEmpty()

    synced = prices.sync_broker(lake, pages, instruments, clock=at(5))
    assert_rows_equal(
        synced.select("ts", "fills_hole"), [(at(1), True), (at(4), False)]
    )
    assert_rows_equal(
        lake.read(catalog.SILVER_SPLICED).select("ts"), [(at(1),), (at(4),)]
    )
    assert prices.sync_broker(lake, pages, instruments, clock=at(5)).isEmpty()


def test_datafeed_backfill_resumes_and_stops_at_midnight(spark, lake):
    lake.table(catalog.BRONZE_DATAFEED).insert_new(
        frame(spark, MINUTES_SCHEMA, make_rising_minutes("A", 1))
    )
    instruments = frame(spark, "instruments", [("A", "datafeed", "A", 1.0)])
    content = make_day_file([(second, 1, 1, 1, 1, 0.0) for second in (0, 86_340)])
    paths = [
        f"datafeed/A/2024/00/0{d}/{s}_candles_min_1.bi5"
        for d in "12"
        for s in ("BID", "ASK")
    ]
    files = frame(
        spark, "price_files", [(i, path, at(), content) for i, path in enumerate(paths)]
    )

    def backfill():
        return prices.backfill_datafeed(
            lake, files, instruments, start=at(), clock=at(days=1.5)
        )

    assert_rows_equal(backfill().select("ts"), [(at(-1, days=1),)])
    assert_idempotent(lake, backfill)


def test_acreage_load_inserts_late_arriving_state(spark, lake):
    for state in ("KS", "OK"):
        record = {
            "state_alpha": state,
            "year": 2020,
            "reference_period_desc": "YEAR",
            "Value": "1",
        }
        responses = make_responses(spark, "acreage", "CORN", [{"data": [record]}])
        feeds.load_acreage(lake, responses, clock=at())
    assert_rows_equal(
        lake.read(catalog.SILVER_ACREAGE).select("state_code"), [("KS",), ("OK",)]
    )


def test_gold_is_not_written_when_silver_is_missing(lake):
    assert not Path(rebuild_gold(lake, strategies.momentum(), at()).path).exists()


def test_transform_runs_on_closed_bars_before_features(lake):
    def add_doubled_close(bars):
        assert collect_tuples(bars.agg(F.max("ts"))) == [(at(5),)]
        return bars.withColumn("twice", F.col("close") * 2)

    store_minutes(lake, make_rising_minutes("A", 14))
    strategy = Strategy(
        "mine", catalog.SILVER_EXCHANGE, "5m", [Sma("twice", 2)], add_doubled_close
    )
    table = rebuild_gold(lake, strategy, at(14))
    audit_columns = ["ts_close", "ingested_at", "live", "latency_ms", "year", "month"]
    shared_audit_values = (at(14), False, None, 2024, 1)
    expected = [
        (NAN, at(5), *shared_audit_values),
        (35.0, at(10), *shared_audit_values),
    ]
    assert_rows_equal(table.read().select("twice_sma_2", *audit_columns), expected)
    assert table.path.endswith("gold/mine/5m")


def test_missing_overlay_tables_produce_null_columns(lake):
    for source in (catalog.SILVER_EXCHANGE, catalog.SILVER_SPLICED):
        store_minutes(lake, make_rising_minutes("A", 1), source)
    cases = [
        (strategies.macro_overlay(lake), {"rate": None, "rate_entropy_50": NAN}),
        (strategies.gas_overlay(lake), {"gas_open": None, "gas_close": None}),
        (strategies.crop_stress(lake), {"n_states": None, "stress_sma_30": NAN}),
    ]
    for strategy, expected in cases:
        bars = rebuild_gold(lake, strategy, at(days=1)).read()
        assert_rows_equal(bars.select(*expected), [tuple(expected.values())])


def test_closed_bars_append_to_gold_and_rebuild_applies_late_data(lake):
    strategy = strategies.momentum("3m")
    minutes = make_rising_minutes("A", 72)
    late_row = minutes.pop()
    store_minutes(lake, minutes)
    columns = ["ts", "close", "close_sma_20", "close_ema_20"]

    def recompute_gold_rows():
        return collect_tuples(
            build_gold_bars(lake.read(strategy.source), strategy, at(72)).select(
                *columns
            )
        )

    gold = rebuild_gold(lake, strategy, at(69))
    build_closed_bar(lake, strategy, at(72.5))
    assert_rows_equal(gold.read().select(*columns), recompute_gold_rows())
    assert_rows_equal(
        gold.read().filter("live").select("ts", "latency_ms"), [(at(69), 30_000)]
    )

    store_minutes(lake, [late_row])
    assert_idempotent(lake, lambda: build_closed_bar(lake, strategy, at(73)))
    rebuild_gold(lake, strategy, at(73))
    assert_rows_equal(gold.read().select(*columns), recompute_gold_rows())


def test_incremental_update_matches_rebuild_without_rewriting_earlier_partitions(
    spark, lake
):
    def write_silver(rows, ingested_at):
        minutes = frame(spark, MINUTES_SCHEMA, rows).withColumn(
            "ingested_at", F.lit(ingested_at)
        )
        store_silver(lake, minutes, strategy.source)

    strategy = strategies.momentum("3m")
    minutes = [
        ("A", at(i - 70), *row[2:])
        for i, row in enumerate(make_rising_minutes("A", 100))
    ]
    late_rows = [minutes.pop(75), *make_rising_minutes("NEW", 4)]
    write_silver(minutes, at())
    gold = update_gold(lake, strategy, at(20))
    december_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(gold.path).items()
        if "year=2023" in path
    }

    write_silver(late_rows, at(25))
    update_gold(lake, strategy, at(29))
    rebuilt = build_gold_bars(lake.read(strategy.source), strategy, at(29)).drop(
        "ingested_at"
    )
    assert_rows_equal(gold.read().select(*rebuilt.columns), collect_tuples(rebuilt))
    assert (
        december_mtimes and december_mtimes.items() < get_file_mtimes(gold.path).items()
    )
    assert_idempotent(lake, lambda: update_gold(lake, strategy, at(29.5)))


def test_strategy_processes_only_configured_symbols(lake):
    store_minutes(lake, make_rising_minutes("A", 10) + make_rising_minutes("B", 10))
    strategy = replace(strategies.plain_bars(), symbols=["B"])
    gold = rebuild_gold(lake, strategy, at(5))
    build_closed_bar(lake, strategy, at(10))
    assert_rows_equal(gold.read().select("symbol", "ts"), [("B", at(0)), ("B", at(5))])


def test_interrupted_refresh_completes_on_rerun(
    spark, lake, small_data_dir, monkeypatch
):
    landing = Landing(spark, small_data_dir)
    original_insert_new = Table.insert_new

    def fail_on_selected_tables(table, rows, **options):
        if table.spec in (
            catalog.SILVER_EXCHANGE,
            catalog.BRONZE_QUOTES,
            catalog.SILVER_GAS,
        ):
            raise InterruptedError
        return original_insert_new(table, rows, **options)

    expect_interruption = pytest.raises(
        StreamingQueryException, match="InterruptedError"
    )
    with monkeypatch.context() as patch, expect_interruption:
        patch.setattr(Table, "insert_new", fail_on_selected_tables)
        refresh_lake(landing, lake, AS_OF_TIME)
    report = refresh_lake(landing, lake, AS_OF_TIME).drop("last_update")
    assert_matches_sql(report, small_data_dir, REFRESH_WHOLE_LAKE)
