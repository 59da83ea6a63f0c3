from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from barloom.functions import parsing
from barloom.functions.time import Timeframe, elapsed_millis, utc
from tests.builders import INF, NAN, at, frame
from tests.compare import assert_rows_equal, collect_tuples


def assert_parses(spark, parser, cases):
    input_df = frame(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(input_df.select("text", parser(F.col("text"))), cases.items())


def test_parses_numbers(spark):
    valid_cases = {
        "1.5": 1.5,
        " -2e3 ": -2000.0,
        ".5": 0.5,
        "NaN": NAN,
        "-Infinity": -INF,
    }
    invalid_cases = dict.fromkeys(
        ["", ".", "5d", "5f", "0x1p3", "1,000", "(D)", "true", None]
    )
    assert_parses(spark, parsing.number, valid_cases | invalid_cases)


def test_parses_numbers_with_thousands_separators(spark):
    assert_parses(
        spark, parsing.grouped_number, {"\t1,250,000 ": 1_250_000.0, "  (D)": None}
    )


def test_parses_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2024", "2024-02", "2023-02-29", "2024-01-01 x", "", None]
    )
    assert_parses(
        spark, parsing.iso_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_parses_iso_timestamps(spark):
    valid_cases = {
        "2024-01-01T02:30:00+02:30": at(),
        "2024-01-01T00:00:00.250Z": at() + timedelta(milliseconds=250),
        "2024-01-01 00:05:00.000 UTC": at(5),
        "2024-01-01T00:05Z": at(5),
        "2024-01-01T00:05:00": at(5),
    }
    invalid_cases = dict.fromkeys(
        ["10:30:00", "2024", "2024-01-01T25:00:00Z", "now", "", None]
    )
    assert_parses(spark, parsing.iso_instant, valid_cases | invalid_cases)


def test_out_of_range_epoch_values_parse_to_null(spark):
    cases = {"1704067260000": at(1), "9" * 18: None, "9" * 25: None, "1.5": None}
    assert_parses(
        spark,
        lambda text: parsing.epoch_to_timestamp(parsing.integer(text), 1000),
        cases,
    )


def test_unsupported_timeframe_is_rejected():
    with pytest.raises(ValueError, match="unsupported timeframe '1w'"):
        Timeframe("1w")


@pytest.mark.parametrize(
    "moment", ["1969-12-31 21:59:59", "2024-03-10 07:00", "2024-03-10 08:00"]
)
def test_bar_starts_are_epoch_aligned(spark, moment):
    starts_df = frame(spark, "ts timestamp", [(utc(moment),)]).select(
        Timeframe.H4.start("ts")
    )
    expected_start = utc(moment).replace(
        hour=utc(moment).hour // 4 * 4, minute=0, second=0
    )
    assert collect_tuples(starts_df) == [(expected_start,)]
    assert Timeframe.H4.floor(utc(moment)) == expected_start


def test_elapsed_millis_truncates_toward_zero(spark):
    df = frame(
        spark, "a timestamp, b timestamp", [(at(), at() + timedelta(microseconds=1999))]
    )
    assert collect_tuples(
        df.select(elapsed_millis("a", "b"), elapsed_millis("b", "a"))
    ) == [(1, -1)]
