"""Tests comparing each built-in query with its reference SQL or a brute-force implementation."""

import importlib
import inspect
import json
import math
from collections import defaultdict

import numpy as np
import pytest

from barloom.queries import (
    explore,
    explore_sql,
    gold,
    live,
    live_sql,
    models,
    models_sql,
    prices,
    prices_sql,
    sql_parts,
)
from tests import brute_force
from tests.ahead import submit_selected_cases
from tests.builders import write_landing_file
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql, collect_tuples


def iter_queries_with_reference_sql():
    for topic in (
        "prices",
        "feeds",
        "features",
        "gold",
        "models",
        "explore",
        "vegetation",
        "live",
    ):
        module = importlib.import_module(f"barloom.queries.{topic}")
        sql_module = importlib.import_module(f"barloom.queries.{topic}_sql")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            is_query = query.__module__ == module.__name__ and not name.startswith("_")
            if is_query and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def compare(query, statement):
        assert_matches_sql(query(spark, data_dir), data_dir, statement)

    yield from submit_selected_cases(request, compare)


@pytest.mark.parametrize(
    ("query", "statement"), list(iter_queries_with_reference_sql())
)
def test_query_matches_reference_sql(request, comparisons, query, statement):
    comparisons[request.node.nodeid].result()


def test_exchange_backfill(spark, data_dir):
    expected = brute_force.exchange_backfill(data_dir)
    assert expected
    assert_rows_equal(prices.backfill_exchange_bars(spark, data_dir), expected)


def test_datafeed_backfill(spark, data_dir):
    expected = brute_force.datafeed_backfill(data_dir)
    assert expected
    assert_rows_equal(prices.backfill_datafeed_candles(spark, data_dir), expected)


@pytest.fixture(scope="module")
def examples(data_dir):
    return run_sql(data_dir, models_sql.DIRECTION_TRAINING_TABLE).to_pandas()


def get_return_features(examples):
    return examples[["f0", "f1", "f2", "f3", "f4"]].to_numpy()


def fit_reference_model(examples):
    train = examples[~examples.is_test]
    if train.label.nunique() < 2:
        return None
    return brute_force.fit_logistic_regression(
        get_return_features(train), train.label.to_numpy()
    )


def assert_fitted(report, examples):
    n_train, n_test, positive_rate, *coefficients, train_accuracy, test_accuracy = (
        report
    )
    assert (n_train, n_test) == ((~examples.is_test).sum(), examples.is_test.sum())
    assert positive_rate == pytest.approx(examples.label.mean())
    if (reference_model := fit_reference_model(examples)) is None:
        assert {*coefficients, train_accuracy, test_accuracy} == {None}
        return
    assert coefficients == pytest.approx(reference_model, abs=5e-5)
    is_correct = (
        coefficients[0] + get_return_features(examples) @ coefficients[1:] > 0
    ) == examples.label
    assert train_accuracy == pytest.approx(is_correct[~examples.is_test].mean())
    assert test_accuracy == pytest.approx(is_correct[examples.is_test].mean())


def expected_signals(data_dir, get_model, bar_returns_sql=models_sql.BAR_RETURNS):
    statement = f"SELECT symbol, ts, f0, f1, f2, f3, f4 FROM ({bar_returns_sql})"
    for symbol, ts, *returns in collect_tuples(run_sql(data_dir, statement)):
        model = get_model(symbol)
        can_score = model is not None and None not in returns
        yield symbol, ts, (
            1 / (1 + math.exp(-np.dot(model, [1, *returns]))) if can_score else None
        )


def test_pooled_model_matches_reference_fit(spark, data_dir, examples):
    (report,) = collect_tuples(models.train_direction_model(spark, data_dir))
    assert_fitted(report, examples)


def test_per_symbol_models_match_reference_fits(spark, data_dir, examples):
    reports = collect_tuples(models.train_direction_per_symbol(spark, data_dir))
    assert sorted(report[0] for report in reports) == sorted(examples.symbol.unique())
    for symbol, *report in reports:
        assert_fitted(report, examples[examples.symbol == symbol])


def test_gold_signal_uses_trained_model(spark, data_dir, examples):
    reference_model = fit_reference_model(examples)
    signals_df = models.gold_ml_signal(spark, data_dir).select(
        "symbol", "ts", "ml_signal"
    )
    assert_rows_equal(
        signals_df,
        expected_signals(data_dir, lambda symbol: reference_model),
        tolerance=1e-4,
    )


def test_each_symbol_is_scored_by_its_own_model(spark, data_dir, examples):
    reference_models = {
        symbol: fit_reference_model(group)
        for symbol, group in examples.groupby("symbol")
    }
    signals_df = models.score_direction_per_symbol(spark, data_dir).drop("close")
    assert_rows_equal(
        signals_df, expected_signals(data_dir, reference_models.get), tolerance=1e-4
    )


def test_approximate_profile_matches_exact_profile_within_tolerance(spark, data_dir):
    profile = explore.profile_columns_approx(spark, data_dir).toArrow()
    dtypes = dict(collect_tuples(profile.select(["column_name", "dtype"])))
    exact = run_sql(data_dir, explore_sql.exact_profile_sql("exchange_bars", dtypes))
    approx_columns = ["n_distinct", "q25", "q50", "q75"]
    assert_rows_equal(
        collect_tuples(profile.drop_columns(approx_columns)),
        collect_tuples(exact.drop_columns(approx_columns)),
    )

    distinct_counts = dict(collect_tuples(exact.select(["column_name", "n_distinct"])))
    candles = run_sql(data_dir, "FROM exchange_bars")
    assert list(dtypes) == candles.column_names
    for name, n_distinct, *quartiles in collect_tuples(
        profile.select(["column_name", *approx_columns])
    ):
        assert n_distinct == pytest.approx(distinct_counts[name], rel=0.03)
        if dtypes[name] != "double":
            assert quartiles == [None] * 3
            continue
        values = candles[name].to_numpy()
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            low, high = np.quantile(
                values[np.isfinite(values)], [quantile - 0.002, quantile + 0.002]
            )
            assert low <= estimate <= high


def test_latency_summary(spark, data_dir):
    latencies = defaultdict(list)
    statement = (
        f"SELECT symbol, latency_ms FROM ({live_sql.STREAM_BARS}) ORDER BY latency_ms"
    )
    for symbol, latency in collect_tuples(run_sql(data_dir, statement)):
        latencies[symbol].append(latency)
    expected = [
        (symbol, len(values), values[0], values[-1], sum(values) / len(values))
        + tuple(
            float(values[math.ceil(quantile * len(values)) - 1])
            for quantile in (0.25, 0.5, 0.75)
        )
        for symbol, values in latencies.items()
    ]
    assert_rows_equal(explore.feed_latency_quartiles(spark, data_dir), expected)


def test_signal_feed_publishes_rows_as_json(spark, data_dir):
    feed_df = live.live_ml_signal_feed(spark, data_dir)
    assert_matches_sql(feed_df.drop("payload"), data_dir, live_sql.PUBLISHED_SIGNALS)
    for symbol, ts, close, signal, payload in collect_tuples(feed_df):
        expected = {
            "symbol": symbol,
            "timestamp": ts.isoformat(),
            "close": close,
            "ml_signal": signal,
        }
        assert json.loads(payload) == expected


def test_live_bars_are_scored_by_per_symbol_models(spark, data_dir, examples):
    reference_models = {
        symbol: fit_reference_model(group)
        for symbol, group in examples.groupby("symbol")
    }
    bars_df = live.live_models_per_symbol(spark, data_dir)
    excluded_columns = "ts_close, close_sma_20, close_ema_20"
    unscored_sql = (
        f"SELECT * EXCLUDE ({excluded_columns}) FROM ({live_sql.LIVE_MOMENTUM})"
    )
    assert_matches_sql(bars_df.drop("ml_signal"), data_dir, unscored_sql)
    signals = expected_signals(
        data_dir, reference_models.get, models_sql.with_returns(unscored_sql)
    )
    assert_rows_equal(
        bars_df.select("symbol", "ts", "ml_signal"), signals, tolerance=1e-4
    )


def test_compaction_reduces_file_count_and_preserves_rows(spark, data_dir):
    result_df = live.compact_live_tables(spark, data_dir)
    quotes_df = result_df.drop("files_before", "files_after")
    assert_matches_sql(quotes_df, data_dir, live_sql.STREAM_OVERLAP_DEDUPE)
    ((files_before, files_after),) = collect_tuples(
        result_df.select("files_before", "files_after").distinct()
    )
    partitions = run_sql(
        data_dir, "SELECT DISTINCT vendor, date_trunc('month', ts) FROM quote_bars"
    )
    assert files_before > files_after == partitions.num_rows


def test_incremental_load_applies_new_offset_only_to_new_minutes(
    spark, data_dir, tmp_path
):
    stored = run_sql(data_dir, prices_sql.SPLICE_VENDOR_HISTORY)
    quotes = collect_tuples(run_sql(data_dir, prices_sql.FIRST_QUOTES))
    broker_quotes = collect_tuples(run_sql(data_dir, prices_sql.BACKFILL_BROKER_QUOTES))
    quotes += [(symbol, "broker", *rest) for symbol, *rest in broker_quotes]
    quotes += [
        (s, "datafeed", *rest, None)
        for s, *rest in brute_force.datafeed_backfill(data_dir)
    ]
    write_landing_file(tmp_path, "stored", stored)
    write_landing_file(tmp_path, "quote_bars", quotes)
    minutes_sql = f"""
        SELECT *, false AS is_new FROM "stored"
        UNION ALL
        SELECT *, true
        FROM ({prices_sql.SPLICE_VENDOR_HISTORY}) ANTI JOIN "stored" USING (symbol, ts)
    """
    aggregates = f"{sql_parts.BAR_PRICES}, count(*) FILTER (is_new) AS n_new_minutes"
    hourly_bars_sql = sql_parts.with_moving_averages(
        sql_parts.closed_bars(minutes_sql, 60, aggregates)
    )
    statement = f"SELECT * EXCLUDE (ts_close, n_new_minutes), n_new_minutes FROM ({hourly_bars_sql})"
    assert_matches_sql(gold.top_up_vendor_history(spark, data_dir), tmp_path, statement)


def test_feed_health_counts_every_payload(spark, data_dir):
    health = {
        source: counts
        for source, *counts in collect_tuples(explore.feed_health(spark, data_dir))
    }
    required_keys = {
        "macro": "observations",
        "weather": "daily",
        "gas_candles": "candles",
    }
    required_keys |= dict.fromkeys(["acreage", "crop_progress", "crop_yield"], "data")
    for source, key in required_keys.items():
        statement = f"""
            SELECT count(*), count(*) FILTER (NOT good), 0, max(received_at) FILTER (good),
                   max(received_at) FILTER (NOT good)
            FROM (
                SELECT DISTINCT response_id, received_at,
                       coalesce(json_valid(body) AND contains(body, '"{key}"'), false) AS good
                FROM feed_responses WHERE feed = '{source}'
            )
        """
        assert [tuple(health[source])] == collect_tuples(run_sql(data_dir, statement))
    tables = (
        "price_files",
        "price_pages",
        "feed_responses",
        "kline_messages",
        "gas_snapshots",
    )
    n_payloads = sum(
        run_sql(data_dir, f"SELECT DISTINCT #1 FROM {table}").num_rows
        for table in tables
    )
    assert sum(counts[0] for counts in health.values()) == n_payloads
