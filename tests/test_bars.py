from pyspark.sql import functions as F

from barloom.operators.bars import (
    filter_to_closed_bars,
    resample,
    resample_many,
    samples_to_bars,
)
from barloom.operators.coverage import find_gaps
from barloom.operators.spans import Spans
from tests.builders import MINUTES_SCHEMA, NAN, at, frame, make_rising_minutes
from tests.compare import assert_rows_equal, collect_tuples


def test_resamples_to_five_minute_bars(spark):
    bars = resample(frame(spark, MINUTES_SCHEMA, make_rising_minutes("A")), "5m")
    starts = range(0, 60, 5)
    expected = [
        ("A", at(m), 10.0 + m, 16.0 + m, 9.0 + m, 15.0 + m, 10.0, 5) for m in starts
    ]
    assert_rows_equal(bars, expected)
    assert filter_to_closed_bars(bars, "5m", at(57)).count() == 11
    assert filter_to_closed_bars(bars, "5m", at(60)).count() == 12


def test_resample_ignores_nan_only_for_high_and_low(spark):
    minutes = [
        ("A", at(0), NAN, NAN, NAN, NAN, 1.0),
        ("A", at(1), 5.0, 6.0, 4.0, 5.0, NAN),
        ("A", at(2), 5.0, NAN, 3.0, NAN, 1.0),
        ("A", at(12), NAN, NAN, NAN, NAN, 0.0),
    ]
    expected = [
        ("A", at(0), NAN, 6.0, 3.0, NAN, NAN, 3),
        ("A", at(10), NAN, NAN, NAN, NAN, 0.0, 1),
    ]
    assert_rows_equal(resample(frame(spark, MINUTES_SCHEMA, minutes), "5m"), expected)


def test_resample_many_matches_direct_resampling(spark):
    minutes = frame(spark, MINUTES_SCHEMA, make_rising_minutes("A", 3000)[::7])
    all_bars = resample_many(minutes, ["1d", "3m", "5m", "15m", "4h"])
    for timeframe in ("5m", "15m", "1d"):
        bars = all_bars.filter(F.col("timeframe") == timeframe).drop("timeframe")
        assert_rows_equal(bars, collect_tuples(resample(minutes, timeframe)))


def test_aggregates_samples_into_ohlc_bars(spark):
    samples = [
        ("A", at(59.9), 2.0),
        ("A", at(0), NAN),
        ("A", at(30), 7.0),
        ("A", at(60), 1.0),
    ]
    bars = samples_to_bars(
        frame(spark, "symbol string, ts timestamp, price double", samples), "1h"
    )
    assert_rows_equal(
        bars, [("A", at(0), NAN, 7.0, 2.0, 2.0), ("A", at(60), 1.0, 1.0, 1.0, 1.0)]
    )


def test_finds_gaps_of_any_length(spark):
    rows = [("A", at(minute)) for minute in (0, 1, 1, 3, 800 * 1440)] + [("B", at(9))]
    gaps = find_gaps(frame(spark, "symbol string, ts timestamp", rows))
    assert_rows_equal(
        gaps, [("A", at(2), at(2), 1), ("A", at(4), at(-1, days=800), 800 * 1440 - 4)]
    )


def test_spans_are_half_open_and_per_symbol(spark):
    bounds = [("A", at(1), at(3)), ("B", None, at(1)), ("C", at(3), None)]
    spans = Spans(frame(spark, "symbol string, start timestamp, end timestamp", bounds))
    keys = [(symbol, at(minute)) for symbol in "ABCD" for minute in range(4)]
    df = frame(spark, "symbol string, ts timestamp", keys)
    assert_rows_equal(
        spans.clip(df), [("A", at(1)), ("A", at(2)), ("B", at(0)), ("C", at(3))]
    )
