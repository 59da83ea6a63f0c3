"""Tests for source decoders using synthetic payloads, many of them deliberately malformed."""

import json
from datetime import date, timedelta

import pytest

from barloom.functions.time import utc
from barloom.plans.feeds import decode_gas_history
from barloom.plans.crops import load_land_cover
from barloom.sources import broker, crops, datafeed, exchange, gas, macro, weather
from barloom.sources.landing import read_downloads
from barloom.sources.payloads import deduplicate_records, filter_unreadable
from barloom.sources.rasters import read_land_cover
from barloom.storage import catalog
from tests.builders import (
    NAN,
    MALFORMED_BODIES,
    at,
    make_broker_entry,
    make_day_file,
    frame,
    to_epoch_millis,
    push_body,
    make_responses,
    make_zip,
)
from tests.compare import assert_rows_equal

MINUTE = ("A", at(), 1.0, 3.0, 0.5, 2.0, 7.0)
CLOSE_TIME = at() + timedelta(milliseconds=59_999)


def records(decoded_df, *keys):
    return (
        deduplicate_records(decoded_df, keys)
        if keys
        else deduplicate_records(decoded_df)
    ).drop("ingested_at")


def get_failed_payload_ids(decoded_df):
    return sorted(row.payload_id for row in filter_unreadable(decoded_df).collect())


def files(spark, *path_content_pairs):
    rows = [
        (i, path, at(i), content)
        for i, (path, content) in enumerate(path_content_pairs)
    ]
    return frame(spark, "price_files", rows)


@pytest.fixture(scope="module")
def instruments(spark):
    rows = [
        ("A", "broker", "A_CFD", 1.0),
        ("ALIAS", "broker", "A_CFD", 1.0),
        ("NONE", "broker", "", 1.0),
        ("A", "datafeed", "AX", 100.0),
        ("UNSCALED", "datafeed", "AX", 0.0),
    ]
    return frame(spark, "instruments", rows)


def test_archive_epoch_unit_is_inferred_per_file(spark):
    ms = to_epoch_millis(at())
    millis_csv = f"time,o,h,l,c,v,end,a,b,c,d,e\r\n{ms},1,3,,2,7,{ms + 59_999},0,0,0,0,0\r\n{ms},9,9"
    micros_csv = f"{ms}000,1,3,0.5,2,x,,0,0,0,0,0\n"
    decoded_df = exchange.decode_archives(
        files(
            spark,
            (
                "klines/A/1m/A-1m-2024-01.zip",
                make_zip(millis_csv, f"{ms + 60_000},5,5,5,5,5"),
            ),
            ("klines/B/1m/B-1m-2024-01.zip", make_zip(micros_csv)),
            ("klines/C/1m/C-1m-2024-01.zip", make_zip(micros_csv)[:-30]),
            ("klines/D/1m/D-1m-2024-01.zip", None),
            ("klines/E/1m/E-1m-2024-01.zip", make_zip()),
            ("notes/readme.zip", b"other"),
        )
    )
    expected = [
        ("A", at(), CLOSE_TIME, 1.0, 3.0, None, 2.0, 7.0),
        ("B", at(), None, 1.0, 3.0, 0.5, 2.0, None),
    ]
    assert_rows_equal(records(decoded_df), expected)
    assert get_failed_payload_ids(decoded_df) == [2, 3, 4]


def test_reads_archives_from_download_directory(spark, tmp_path):
    path = tmp_path / "klines/A/1m/A-1m-2024-01.zip"
    path.parent.mkdir(parents=True)
    path.write_bytes(make_zip(f"{to_epoch_millis(at())},1,3,0.5,2,7,,0,0,0,0,0"))
    decoded_df = exchange.decode_archives(read_downloads(spark, tmp_path))
    assert_rows_equal(records(decoded_df).drop("ts_close"), [MINUTE])


def test_decodes_pages_with_mixed_numeric_and_string_values(spark):
    page = [
        [to_epoch_millis(at()), "1", 3, "0.5", 2.0, ""],
        5,
        None,
        ["soon", 1],
        [str(to_epoch_millis(at(1)))],
    ]
    bodies = [json.dumps(page), "[]", json.dumps(page)[:-1], *MALFORMED_BODIES]
    rows = [(i, "exchange", "A", at(i), body) for i, body in enumerate(bodies)]
    decoded_df = exchange.decode_pages(frame(spark, "price_pages", rows))
    expected = [("A", at(), None, 1.0, 3.0, 0.5, 2.0, None), ("A", at(1), *[None] * 6)]
    assert_rows_equal(records(decoded_df), expected)
    assert get_failed_payload_ids(decoded_df) == list(range(2, len(bodies)))


def test_messages_yield_only_well_formed_closed_candles(spark):
    valid_body = push_body(("B", *MINUTE[1:]))[:-1] + ', "more": [{"x": 1}, {"y": {}}]}'
    rejected_overrides = [
        {"x": False},
        {"x": "true"},
        {"x": None},
        {"s": ""},
        {"t": 1.5},
        {"t": None},
    ]
    bodies = [
        valid_body[:length] for length in range(len(valid_body))
    ] + MALFORMED_BODIES
    bodies += [valid_body + " tail", valid_body.replace('"', "'"), f"[{valid_body}]"]
    bodies += [
        push_body(("B", *MINUTE[1:]), **override) for override in rejected_overrides
    ]
    bodies.append(push_body(MINUTE, o="n/a"))
    messages_df = frame(
        spark, "kline_messages", [(i, at(), body) for i, body in enumerate(bodies)]
    )
    expected = [("A", at(), CLOSE_TIME, None, 3.0, 0.5, 2.0, 7.0)]
    assert_rows_equal(records(exchange.decode_messages(messages_df)), expected)


def test_truncated_body_is_unreadable(spark):
    body = json.dumps(
        {"observations": [{"date": "2024-01-02", "value": {}}] * 2, "n": [{"a": 1}]}
    )
    truncated_df = make_responses(
        spark, "macro", "R", [body[:length] for length in range(len(body))]
    )
    assert get_failed_payload_ids(macro.decode_releases(truncated_df)) == list(
        range(len(body))
    )


def test_body_with_trailing_data_is_unreadable(spark):
    body = json.dumps({"observations": [{"date": "2024-01-02", "value": "1"}, 5]})
    bodies = [
        f" {body}\n",
        body + body,
        body + "}",
        f"{body} x",
        f"[{body}]",
        body[:-1],
    ]
    decoded_df = macro.decode_releases(make_responses(spark, "macro", "R", bodies))
    assert get_failed_payload_ids(decoded_df) == [1, 2, 3, 4, 5]

    body = push_body(MINUTE)
    messages = [
        (i, at(), body + suffix) for i, suffix in enumerate(["\n", body, "}", " x"])
    ]
    decoded_df = exchange.decode_messages(frame(spark, "kline_messages", messages))
    assert get_failed_payload_ids(decoded_df) == [1, 2, 3]


def test_broker_mid_price_falls_back_to_available_quote_side(spark, instruments):
    incomplete_fields = {
        "openPrice": {"bid": 4},
        "highPrice": {},
        "lowPrice": 5,
        "lastTradedVolume": None,
    }
    entries = [
        make_broker_entry(at(), 10.0),
        make_broker_entry(at(1), 20.0, **incomplete_fields),
        "junk",
        {},
    ]
    body = json.dumps({"prices": entries})
    pages = [
        (i, "broker", code, at(), body)
        for i, code in enumerate(["A_CFD", "", "UNLISTED"])
    ]
    decoded_df = broker.decode_pages(frame(spark, "price_pages", pages), instruments)
    expected_bars = [
        (at(0), 10.0, 11.0, 9.0, 10.0, 3.0, 0.5, 0.5),
        (at(1), 4.0, None, None, 20.0, 0.0, None, 0.5),
    ]
    assert_rows_equal(
        records(decoded_df),
        [(symbol, *bar) for symbol in ("A", "ALIAS") for bar in expected_bars],
    )


def test_joins_bid_and_ask_day_files_into_mid_bars(spark, instruments):
    bids = [(60, 100, 200, 50, 300, 1.5), (120, 1, 1, 1, 1, 0), (60, 9, 9, 9, 9, 9)]
    asks = [(60, 110, 220, 70, 320, 0.0)]
    files_df = files(
        spark,
        ("datafeed/AX/2024/00/01/BID_candles_min_1.bi5", make_day_file(bids, b"odd")),
        ("datafeed/AX/2024/00/01/ASK_candles_min_1.bi5", make_day_file(bids)[:-9]),
        ("datafeed/AX/2024/00/01/ASK_candles_min_1.bi5", make_day_file(asks)),
        ("datafeed/AX/2024/00/02/ASK_candles_min_1.bi5", b""),
        ("datafeed/AX/2024/00/06/BID_candles_min_1.bi5", make_day_file(bids)),
        ("datafeed/AX/2024/00/06/ASK_candles_min_1.bi5", make_day_file(asks)),
        ("datafeed/AX/2024/12/01/ASK_candles_min_1.bi5", make_day_file(asks)),
    )
    bid_ask_df = datafeed.decode_sides(datafeed.day_files(files_df, instruments))
    assert_rows_equal(
        datafeed.build_mid_bars(bid_ask_df),
        [("A", at(1), 1.05, 3.1, 0.6, 2.1, 1.5, 0.1, 0.2, at(2))],
    )
    assert get_failed_payload_ids(bid_ask_df) == [1, 3]


def test_release_timestamps_follow_daylight_saving(spark):
    values = {"2024-03-08": "1.5", "2024-03-11": ".", "2009-12-31": "1", "soon": "1"}
    initial_release = {
        "observations": [{"date": day, "value": value} for day, value in values.items()]
    }
    revision = {"observations": [{"date": "2024-03-11", "value": "2"}]}
    decoded_df = macro.decode_releases(
        make_responses(spark, "macro", "R", [initial_release, revision])
    )
    expected = [
        ("R", utc("2024-03-08 21:30"), 1.5),
        ("R", utc("2024-03-11 20:30"), NAN),
    ]
    assert_rows_equal(records(decoded_df), expected)


@pytest.mark.parametrize("time_of_day", ["24:00", "16:60", "1630", "4pm"])
def test_rejects_invalid_release_time(time_of_day):
    with pytest.raises(ValueError, match="HH:MM"):
        macro.ReleaseTime(time_of_day)


def test_weather_arrays_may_be_short_or_missing(spark):
    daily = {
        "temperature_2m_min": 5,
        "time": ["2024-01-01", "never", "2024-01-03"],
        "temperature_2m_max": ["4.5", 1, "n/a", 8],
        "precipitation_sum": [0],
    }
    bodies = [{"daily": daily}, *MALFORMED_BODIES]
    decoded_df = weather.decode_days(make_responses(spark, "weather", "KS", bodies))
    expected = [
        ("KS", at(), 4.5, NAN, 0.0, NAN),
        ("KS", at(days=2), NAN, NAN, NAN, NAN),
    ]
    assert_rows_equal(records(decoded_df), expected)
    assert get_failed_payload_ids(decoded_df) == list(range(1, len(bodies)))


def test_canonical_field_takes_precedence_over_gwei_alias(spark):
    rows = [
        {
            "timestamp_1h": "2024-01-01 00:00:00.0 UTC",
            "open_gwei": 1,
            "close_gwei": 2,
            "close": 3,
        },
        {"timestamp_1h": "2024-01-01 01:00:00", "close": None, "close_gwei": "4"},
        {"timestamp_1h": "2024-01-01 02:00:00", "close_gwei": 5},
    ]
    responses_df = make_responses(
        spark, "gas_query", "NET", [{"result": {"rows": rows}}]
    )
    actual_df = records(decode_gas_history(responses_df, at(60))).select(
        "ts", "open", "close"
    )
    assert_rows_equal(actual_df, [(at(), 1.0, 3.0), (at(60), None, 4.0)])


def test_snapshot_defaults(spark):
    speeds = [{"maxFeePerGas": 4.5}, {"maxFeePerGas": 9}]
    snapshot = {
        "timestamp": "2023-12-31T19:30:00-05:00",
        "speeds": speeds,
        "avgTx": 2,
        "avgGas": None,
    }
    bodies = [
        json.dumps(snapshot),
        '{"timestamp": "", "speeds": []}',
        *MALFORMED_BODIES,
    ]
    rows = [(i, "NET", at(i), body) for i, body in enumerate(bodies)]
    decoded_df = gas.decode_snapshots(frame(spark, "gas_snapshots", rows))
    expected = [("NET", at(30), 4.5, 0.0, 0.0, 2.0), ("NET", at(1), NAN, 0.0, 0.0, 0.0)]
    assert_rows_equal(records(decoded_df), expected)
    assert get_failed_payload_ids(decoded_df) == list(range(2, len(bodies)))


def test_parses_fee_candle_timestamps(spark):
    epoch_seconds = to_epoch_millis(at(10)) // 1000
    timestamps = [None, epoch_seconds, str(epoch_seconds + 60), "2024-01-01T00:20:00Z"]
    timestamps += ["2024-01-01T00:30:00", "1.7e9", "", True, {}]
    candles = [
        {"timestamp": ts, "gasPrice": {"low": i}} for i, ts in enumerate(timestamps)
    ]
    candles.insert(0, {"timestamp": epoch_seconds, "gasPrice": 7, "samples": 3})
    decoded_df = gas.decode_candles(
        make_responses(spark, "gas_candles", "NET", [{"candles": candles}])
    )
    expected = [(at(0), 0.0, 0), (at(10), 1.0, 0), (at(11), 2.0, 0), (at(20), 3.0, 0)]
    assert_rows_equal(records(decoded_df).select("ts", "low", "samples"), expected)


def test_acreage_uses_publication_timestamp(spark):
    base_record = {
        "state_alpha": "KS",
        "year": 2020,
        "reference_period_desc": "YEAR",
        "Value": "1,500",
    }
    overrides = [
        {"class_desc": " Winter ", "Value": None},
        {"class_desc": " Winter ", "year": "2020"},
        {"class_desc": "DURUM", "Value": " (D)"},
        {"class_desc": ""},
        {"year": 2021, "reference_period_desc": "YEAR - FORECAST"},
        {"year": 2009},
        {"year": 2022, "state_alpha": ""},
    ]
    body = {"data": [base_record | override for override in overrides]}
    decoded_df = crops.decode_acreage(
        make_responses(spark, "acreage", "wheat", [body]), last_year=2024
    )
    actual_df = records(decoded_df, "state_code", "commodity", "class_desc", "year")
    expected = [
        ("KS", "WHEAT", "Winter", 2020, 1500.0, utc("2020-01-12 16:00")),
        ("KS", "WHEAT", "DURUM", 2020, NAN, utc("2020-06-30 16:00")),
        ("KS", "WHEAT", "ALL", 2020, 1500.0, utc("2020-07-01 16:00")),
    ]
    assert_rows_equal(actual_df, expected)


def test_withheld_progress_is_kept_as_null_and_withheld_yield_is_dropped(spark):
    base_record = {
        "state_alpha": "KS",
        "year": 2020,
        "county_name": "É",
        "week_ending": "2020-05-03",
    }
    reports = [
        ("Winter WHEAT", "1"),
        ("WINTER WHEAT", "(D)"),
        ("WINTER WHEAT", " 42.5 "),
    ]
    body = {
        "data": [
            base_record | {"short_desc": description, "Value": value}
            for description, value in reports
        ]
    }
    progress_df = crops.weekly_progress(
        make_responses(spark, "crop_progress", "KS", [body])
    )
    assert_rows_equal(
        progress_df, [("KS", 2020, "WINTER WHEAT", date(2020, 5, 3), None)]
    )
    yields_df = crops.county_yields(make_responses(spark, "crop_yield", "KS", [body]))
    assert_rows_equal(yields_df, [("KS", "É", 2020, 42.5)])


def test_raster_tiles_are_clipped_and_regridded(spark, lake):
    grid = [[1, 2, 3], [4, -1, 6]]
    header = ["NCOLS 3", "NROWS 2", "XLLCORNER -35", "YLLCORNER 5", "CELLSIZE 20"]
    lines = [*header, "NODATA_value -1", *(" ".join(map(str, row)) for row in grid)]
    tile = "\r\n".join(lines).encode()
    files_df = files(
        spark,
        ("land_cover/2024/a.asc", tile),
        ("land_cover/2024/again.asc", tile.replace(b"1 2 3", b"7 7 7")),
        ("land_cover/2024/broken.asc", b"ncols many\n"),
        ("land_cover/2024/empty.asc", None),
    )
    areas_df = frame(spark, "crop_areas", [(1, "KS", "X", -25.0, -100.0, 100.0, 25.0)])
    expected = [
        (1, 2024, y, x, value)
        for y in range(3)
        for x in range(-3, 2)
        if (value := grid[1 - 10 * y // 20][(10 * x + 40) // 20]) != -1
    ]
    assert_rows_equal(read_land_cover(files_df, areas_df), expected)

    center_origin_tile = tile.replace(b"XLLCORNER -35", b"xllcenter -25")
    center_origin_df = files(spark, ("land_cover/2024/a.asc", center_origin_tile))
    assert_rows_equal(read_land_cover(center_origin_df, areas_df), expected)
    load_land_cover(lake, files_df, areas_df)
    assert lake.read(catalog.SILVER_LAND_COVER).count() == len(expected)
    unreadable_df = lake.read(catalog.unreadable_payloads_spec("land_cover")).select(
        "subject"
    )
    assert_rows_equal(
        unreadable_df,
        [(f"land_cover/2024/{name}.asc",) for name in ("broken", "empty")],
    )
