from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from barloom import session
from barloom.operators import explore
from barloom.operators.profile import profile
from tests.builders import INF, NAN, at, frame
from tests.compare import assert_rows_equal, collect_tuples

CLOSES_SCHEMA = "symbol string, ts timestamp, close double"


@pytest.mark.parametrize("top_k_depth", [10_000, 0])
def test_pagination_returns_each_row_exactly_once(spark, monkeypatch, top_k_depth):
    monkeypatch.setattr(explore, "_TOP_K_DEPTH", top_k_depth)
    rows = [(symbol, at(i), float(i % 3) or None) for symbol in "bBa" for i in range(9)]
    sorted_rows = sorted(rows, key=lambda row: (-(row[2] or 0), row[0], row[1]))
    df = frame(spark, CLOSES_SCHEMA, rows)
    pages = [
        collect_tuples(explore.page(df, number, 10, order_by="close"))
        for number in (1, 2, 3, 4)
    ]
    assert sum(pages, []) == [
        (n, *row, 27) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_page_ignores_unknown_columns_and_validates_page_number(spark):
    df = frame(
        spark, CLOSES_SCHEMA, [("A", at(0), 2.0), ("A", at(1), 1.0), ("B", at(0), 0.0)]
    )
    actual = explore.page(
        df, order_by="nope", descending=False, columns=["what", "close"], symbols=["A"]
    )
    assert collect_tuples(actual) == [(1, 2.0, 2), (2, 1.0, 2)]
    assert explore.page(df, size=50_000).count() == 3
    with pytest.raises(ValueError, match="pages count from 1"):
        explore.page(df, 0)


def test_downsample_uses_same_stride_for_all_symbols(spark):
    row_counts = {"A": 890, "B": 8, "C": 2}
    rows = [
        (symbol, at(i * 500), 1.0)
        for symbol, n in row_counts.items()
        for i in range(1, n + 1)
    ]
    downsampled = explore.downsample(frame(spark, CLOSES_SCHEMA, rows), [100])
    expected_keys = [
        (s, at(i * 500)) for s, n in row_counts.items() for i in range(3, n + 1, 3)
    ]
    assert_rows_equal(downsampled, [(100, *key, 1.0, 3) for key in expected_keys])
    with pytest.raises(ValueError, match="max_points"):
        explore.downsample(frame(spark, CLOSES_SCHEMA, rows), [99])


@pytest.mark.parametrize("few_rows", [session.FEW_ROWS, 0])
def test_chart_series_supports_arbitrary_schemas(spark, monkeypatch, few_rows):
    monkeypatch.setattr(session, "FEW_ROWS", few_rows)
    levels = [None, NAN, 3.0, 1.0, 1.0, 1.0, 1.0, 2.0]
    rows = [(7, date(2024, 1, 1), level) for level in levels]
    rows += [(None, date(2024, 1, day), 9.0) for day in (2, 3, 4, 5)]
    chart = explore.ChartSeries(
        frame(spark, "area int, day date, `a.b` double", rows), "area", "day"
    )
    expected = [
        ("7", 2 * n + 2, at(), v, 2, 8, at(), at())
        for n, v in enumerate([1, 1, 3, None])
    ]
    expected += [
        (None, n, at(days=n), 9.0, 2, 4, at(days=1), at(days=4)) for n in (2, 4)
    ]
    assert sorted(collect_tuples(chart.points(["a.b", "what"], 3)), key=str) == sorted(
        expected, key=str
    )
    assert_rows_equal(
        replace(chart, start=at(days=3)).bounds(), [(None, 2, at(days=3), at(days=4))]
    )
    chart_without_time = replace(chart, time="nope", only=[7])
    assert_rows_equal(chart_without_time.bounds(), [("7", 8, None, None)])
    assert chart_without_time.points(["a.b"]).isEmpty()


def test_rebase_uses_first_nonzero_non_nan_close(spark):
    closes = {"A": [NAN, 0.0, 4.0, 5.0], "B": [0.0, NAN]}
    rows = [
        (s, at(i), close)
        for s, series in closes.items()
        for i, close in enumerate(series)
    ]
    rebased = explore.rebase(frame(spark, CLOSES_SCHEMA, rows), ["close"])
    expected = [None, 0.0, 100.0, 125.0, None, None]
    assert_rows_equal(
        rebased, [(*row, value) for row, value in zip(rows, expected, strict=True)]
    )


def test_pivot_distinguishes_nan_from_missing_rows(spark):
    rows = [("A.1", at(0), NAN), ("B", at(1), 2.0), ("OTHER", at(2), 3.0)]
    pivoted = explore.pivot(
        frame(spark, CLOSES_SCHEMA, rows), ["A.1", "B", "C"], ["close"]
    )
    assert pivoted.columns == ["ts", "close_a.1", "close_b", "close_c"]
    assert_rows_equal(pivoted, [(at(0), NAN, None, None), (at(1), None, 2.0, None)])


@pytest.mark.parametrize("exact", [True, False])
def test_profile_supports_arbitrary_schemas(spark, exact):
    schema = "`a.b` double, cost decimal(5, 1), day date, tags map<string, int>"
    rows = [
        (0.0, Decimal("1.5"), date(2024, 1, 2), {"k": 1}),
        (-0.0, None, date(2023, 5, 6), {"k": 1}),
        *((value, None, None, None) for value in (NAN, NAN, INF, 3.0, 9.0, None)),
    ]
    null_numeric_stats = (None,) * 7
    expected = [
        (
            "a.b",
            "double",
            7,
            12.5,
            5,
            None,
            None,
            0.0,
            9.0,
            3.0,
            18**0.5,
            0.0,
            0.0,
            3.0,
        ),
        (
            "cost",
            "decimal(5,1)",
            1,
            87.5,
            1,
            None,
            None,
            1.5,
            1.5,
            1.5,
            None,
            1.5,
            1.5,
            1.5,
        ),
        ("day", "date", 2, 75.0, 2, "2023-05-06", "2024-01-02", *null_numeric_stats),
        (
            "tags",
            "map<string,int>",
            2,
            75.0,
            1,
            '{"k":1}',
            '{"k":1}',
            *null_numeric_stats,
        ),
    ]
    assert_rows_equal(profile(frame(spark, schema, rows), exact=exact), expected)


@pytest.mark.parametrize("exact", [True, False])
def test_profile_lists_columns_when_no_rows_match(spark, exact):
    actual = profile(
        frame(spark, CLOSES_SCHEMA, [("A", at(), 1.0)]), exact=exact, symbols=["B"]
    )
    expected = [(name, 0, None, 0, None) for name in ("symbol", "ts", "close")]
    assert_rows_equal(
        actual.select("column_name", "n_values", "null_pct", "n_distinct", "q50"),
        expected,
    )
