import math
import random
import statistics
from datetime import timedelta

import pytest

from barloom.operators.asof import (
    asof_join,
    latest_at_each_step,
    overlay,
    overlay_point_in_time,
)
from barloom.operators.boxes import join_intersecting
from barloom.operators.ranks import exact_median, exact_quantiles
from barloom.operators.splice import largest_divergences, price_offsets, splice
from tests.builders import CANDLE_SCHEMA, INF, NAN, at, frame
from tests.compare import assert_rows_equal

SERIES_SCHEMA = "symbol string, ts timestamp"


@pytest.mark.parametrize("span", [timedelta(minutes=7), timedelta(days=30)])
def test_asof_join_takes_all_columns_from_latest_matching_row(spark, span):
    rng = random.Random(1)
    left = [(rng.choice("ABC"), at(rng.randrange(600)), i) for i in range(300)]
    right = [
        (key, at(minute), rng.choice([None, NAN, float(minute)]))
        for key in "ABD"
        for minute in rng.sample(range(50, 600), 25)
    ]
    expected = []
    for key, ts, n in left:
        candidates = [
            (since, value)
            for right_key, since, value in right
            if right_key == key and since <= ts
        ]
        expected.append((key, ts, n, *max(candidates, default=(None, None))))
    joined_df = asof_join(
        frame(spark, f"{SERIES_SCHEMA}, n int", left),
        frame(spark, "symbol string, since timestamp, value double", right),
        by=["symbol"],
        right_time="since",
        span=span,
    )
    assert_rows_equal(joined_df, expected)


def test_overlay_returns_age_of_matched_row(spark):
    bars_df = frame(spark, SERIES_SCHEMA, [("A", at(hours=hour)) for hour in range(4)])
    releases = [("R", at(60), 5.0), ("R", at(150), 6.0), ("OTHER", at(0), 9.0)]
    rates_df = frame(spark, f"{SERIES_SCHEMA}, value double", releases)
    joined_df = overlay(
        bars_df, rates_df, "R", {"value": "rate"}, time_as="since", age_as="age"
    )
    assert_rows_equal(
        joined_df.select("rate", "age"),
        [(None, None), (5.0, 0.0), (5.0, 1.0), (6.0, 0.5)],
    )


def test_downsampling_keeps_latest_row_as_of_each_minute(spark):
    samples_df = frame(
        spark,
        SERIES_SCHEMA,
        [("G", at(minute)) for minute in (0.2, 0.7, 1, 1.1, 1.9, 5.5)],
    )
    assert_rows_equal(
        latest_at_each_step(samples_df), [("G", at(1)), ("G", at(1.9)), ("G", at(5.5))]
    )


def test_point_in_time_overlay_excludes_rows_ingested_after_bar(spark):
    ingested_schema = f"{SERIES_SCHEMA}, ingested_at timestamp"
    fees = [
        ("G", at(0), at(61), 1.0),
        ("G", at(60), at(140), 2.0),
        ("G", at(120), at(181), 3.0),
    ]
    bars = [("A", at(50), at(55)), ("A", at(130), at(135)), ("A", at(135), at(140))]
    bars.append(("B", at(70), at(500)))
    joined_df = overlay_point_in_time(
        frame(spark, ingested_schema, bars),
        frame(spark, f"{ingested_schema}, close double", fees),
        "G",
        {"close": "fee"},
        time_as="since",
    )
    expected = [(at(50), None), (at(130), 1.0), (at(135), 2.0), (at(70), 2.0)]
    assert_rows_equal(joined_df.select("ts", "fee"), expected)


def test_exact_median_and_quantiles(spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.choice([0.5, rng.random()]) for _ in range(3_000)],
        "odd": [rng.random() for _ in range(41)],
        "two": [1.0, 2.0],
        "one": [-3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values_df = frame(spark, "key string, value double", [*rows, ("empty", None)])
    medians = [(key, statistics.median(group)) for key, group in groups.items()]
    assert_rows_equal(exact_median(values_df, ["key"], "value", "median"), medians)

    probabilities = {"q25": 0.25, "q75": 0.75, "top": 1.0}
    quantiles = [
        (
            key,
            *(
                sorted(group)[math.ceil(p * len(group)) - 1]
                for p in probabilities.values()
            ),
        )
        for key, group in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(values_df, ["key"], "value", probabilities), quantiles
    )


@pytest.fixture(scope="module")
def vendors(spark):
    def make_quotes(closes):
        rows = [
            (symbol, at(minute), *[close] * 4, at()) for symbol, minute, close in closes
        ]
        return frame(spark, f"{CANDLE_SCHEMA}, ingested_at timestamp", rows)

    primary = [
        ("A", 1, 13.0),
        ("A", 2, 14.0),
        ("A", 3, 24.0),
        ("A", 4, INF),
        ("P", 0, 1.0),
    ]
    secondary = [*(("A", minute, 10.0 + minute) for minute in range(5)), ("S", 0, 7.0)]
    return make_quotes(primary), make_quotes([*secondary, ("A", 5, -1.0)])


def test_median_offset_is_robust_to_outliers(vendors):
    assert_rows_equal(
        price_offsets(*vendors), [("A", 3, 2.0, 5.0), ("S", 0, 0.0, None)]
    )
    divergences_df = largest_divergences(*vendors, n=2).select("place", "ts", "diff")
    assert_rows_equal(divergences_df, [(1, at(3), 11.0), (2, at(1), 2.0)])


def test_splice_applies_offset_before_cleaning_and_prefers_primary_vendor(vendors):
    spliced_df = splice(*vendors, price_offsets(*vendors)).select(
        "symbol", "ts", "close"
    )
    closes = [
        ("A", at(i), close)
        for i, close in enumerate([12.0, 13.0, 14.0, 24.0, NAN, 1.0])
    ]
    assert_rows_equal(spliced_df, [*closes, ("P", at(), 1.0), ("S", at(), 7.0)])


def test_spatial_join_returns_each_intersecting_pair_once_for_any_box_size(spark):
    rng = random.Random(3)

    def generate_boxes(count):
        for box_id in range(count):
            x, y = (float(rng.randrange(-40, 40) * 16) for _ in "xy")
            width, height = (rng.choice([0, 16, 32, 64, 1_000]) for _ in "xy")
            yield box_id, x, y, x + width, y + height

    left = [*generate_boxes(150), (-1, -1e12, -1e12, 1e12, 1e12)]
    right = [*generate_boxes(150), (-1, -INF, 0.0, INF, 0.0)]
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    ]
    bbox_schema = "min_x double, min_y double, max_x double, max_y double"
    input_dfs = frame(spark, f"a int, {bbox_schema}", left), frame(
        spark, f"b int, {bbox_schema}", right
    )
    assert_rows_equal(join_intersecting(*input_dfs).select("a", "b"), expected)
