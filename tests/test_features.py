import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.features import (
    Ema,
    Entropy,
    Skewness,
    Sma,
    WindowFeature,
    add_features,
    lookback_of,
)
from barloom.operators.slices import latest_per_key
from barloom.queries.features import RunningPeak
from tests import brute_force
from tests.builders import NAN, at, frame
from tests.compare import assert_rows_equal

CLOSES_SCHEMA = "symbol string, ts timestamp, close double"
FEATURES = [
    Sma("close", 1),
    Sma("close", 12),
    Ema("close", 7),
    Entropy("close", 9),
    Skewness("close", 9),
    RunningPeak(),
]


def make_irregular_series(symbol: str, length: int) -> list[tuple]:
    """Generate a price series with bursts, gaps of over a year, constant runs, NaNs and nulls."""
    rng, minute, rows = random.Random(symbol), 0, []
    for _ in range(length):
        minute += rng.choice([1] * 12 + [40, 9_000, 700_000])
        close = rng.choices([rng.uniform(90, 110), NAN, None], [40, 1, 1])[0]
        rows.append((symbol, at(minute), 100.0 if 100 <= len(rows) < 125 else close))
    return rows


def with_expected_features(rows: list[tuple]) -> list[tuple]:
    closes = [NAN if close is None else close for *_, close in rows]
    columns = (
        brute_force.sma(closes, 1),
        brute_force.sma(closes, 12),
        brute_force.ema(closes, 7),
        brute_force.entropy(closes, 9),
        brute_force.skewness(closes, 9),
        *brute_force.running_peak(closes),
    )
    return [(*row, *values) for row, *values in zip(rows, *columns, strict=True)]


SERIES = [
    make_irregular_series("A", 400),
    make_irregular_series("B", 150),
    make_irregular_series("C", 3),
]
ROWS = [row for series in SERIES for row in series]
EXPECTED = [row for series in SERIES for row in with_expected_features(series)]


@pytest.mark.parametrize(
    "step", [timedelta(milliseconds=30), timedelta(minutes=1), timedelta(9)]
)
def test_features_are_independent_of_slice_size(spark, step):
    bars = frame(spark, CLOSES_SCHEMA, ROWS).repartition(5)
    assert_rows_equal(add_features(bars, FEATURES, step=step), EXPECTED)


@pytest.mark.parametrize("step", [timedelta(milliseconds=30), timedelta(9)])
def test_window_function_sma_matches_numpy(spark, step):
    bars = frame(spark, CLOSES_SCHEMA, ROWS).repartition(5)
    assert_rows_equal(
        add_features(bars, FEATURES[:2], step=step), [row[:5] for row in EXPECTED]
    )


@pytest.mark.parametrize("step", [timedelta(milliseconds=30), timedelta(9)])
def test_fixed_window_features_require_only_lookback_bars(spark, step):
    fixed_features = [FEATURES[1], *FEATURES[3:5]]
    cutoff = SERIES[1][110][1]
    expected = [(*row[:3], row[4], *row[6:8]) for row in EXPECTED]
    bars = frame(spark, CLOSES_SCHEMA, ROWS).repartition(5)
    assert_rows_equal(add_features(bars, fixed_features, step=step), expected)

    stored = latest_per_key(
        bars.filter(F.col("ts") < cutoff), ["symbol"], lookback_of(fixed_features)
    )
    actual = add_features(
        bars.filter(F.col("ts") >= cutoff), fixed_features, step=step, stored=stored
    )
    assert_rows_equal(actual, [row for row in expected if row[1] >= cutoff])


class CloseDiff(WindowFeature):
    inputs, outputs, lookback = ("close",), ("change",), 1

    def columns(self, series):
        return [F.col("close") - F.lag("close").over(series)]


def test_window_and_stateful_features_resume_together_from_stored_bars(spark):
    features = [CloseDiff(), Ema("close", 2)]
    stored = frame(
        spark, f"{CLOSES_SCHEMA}, close_ema_2 double", [("A", at(0), 3.0, 6.0)]
    )
    bars = frame(
        spark,
        CLOSES_SCHEMA,
        [("A", at(1), 9.0), ("A", at(days=99), 2.0), ("B", at(1), 1.0)],
    )
    actual = add_features(bars, features, stored=stored).drop("ts", "close")
    assert_rows_equal(actual, [("A", 6.0, 8.0), ("A", -7.0, 4.0), ("B", None, NAN)])


def test_incremental_features_match_full_recompute(spark):
    cutoff = SERIES[1][110][1]
    new_symbol_rows = [
        ("D", cutoff + timedelta(minutes=i), float(i % 5)) for i in range(15)
    ]
    bars = frame(spark, CLOSES_SCHEMA, ROWS + new_symbol_rows)
    history = add_features(bars.filter(F.col("ts") < cutoff), FEATURES)
    stored = latest_per_key(history, ["symbol"], lookback_of(FEATURES))
    actual = add_features(bars.filter(F.col("ts") >= cutoff), FEATURES, stored=stored)
    expected = [row for row in EXPECTED if row[1] >= cutoff] + with_expected_features(
        new_symbol_rows
    )
    assert_rows_equal(actual, expected)


def run_in_chunks(feature, values, split_indices=()):
    state = feature.start(
        dict.fromkeys([*feature.inputs, *feature.outputs], np.empty(0))
    )
    outputs = []
    for chunk in filter(
        len, np.split(np.array(values, dtype=float), sorted(split_indices))
    ):
        outputs.append(feature.run(state, {"close": chunk}))
        state = feature.advance(state, feature.summarise({"close": chunk}))
    return np.concatenate(outputs, axis=1)


@settings(deadline=None, max_examples=200, database=None)
@given(
    values=st.lists(
        st.sampled_from([NAN, *map(float, range(12))]), min_size=1, max_size=60
    ),
    cuts=st.sets(st.integers(0, 60), max_size=8),
    window=st.integers(3, 8),
)
def test_chunked_computation_matches_sequential_result(values, cuts, window):
    cases = [
        (Ema("close", 1), [brute_force.ema(values, 1)]),
        (Ema("close", window), [brute_force.ema(values, window)]),
        (Entropy("close", window), [brute_force.entropy(values, window)]),
        (Skewness("close", window), [brute_force.skewness(values, window)]),
        (RunningPeak(), brute_force.running_peak(values)),
    ]
    for feature, expected in cases:
        np.testing.assert_allclose(
            run_in_chunks(feature, values, cuts), expected, atol=1e-12
        )


def test_ema_is_seeded_with_sma():
    averages = run_in_chunks(Ema("close", 3), [2, 4, 6, 12, 4])
    np.testing.assert_allclose(averages, [[NAN, NAN, 4, 8, 6]])


def test_ema_propagates_spike_across_many_chunks():
    closes = [1e200] * 20 + [1.0] * 4_000
    averages = run_in_chunks(Ema("close", 20), closes, range(0, 4_000, 100))
    np.testing.assert_allclose(averages, [brute_force.ema(closes, 20)], rtol=1e-10)


def test_skewness_is_numerically_stable_at_high_prices():
    closes = [1e9 + random.Random(i).expovariate(1e4) for i in range(60)]
    actual = run_in_chunks(Skewness("close", 50), closes)
    np.testing.assert_allclose(actual, [brute_force.skewness(closes, 50)], rtol=1e-10)


@pytest.mark.parametrize(
    ("features", "message"),
    [
        ([Sma("volume", 3)], "lack"),
        ([Sma("close", 3), Ema("close", 3, "close_sma_3")], "own"),
    ],
)
def test_add_features_rejects_missing_inputs_and_duplicate_outputs(
    spark, features, message
):
    with pytest.raises(ValueError, match=message):
        add_features(frame(spark, CLOSES_SCHEMA, []), features)
