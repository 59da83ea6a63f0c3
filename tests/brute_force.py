"""Brute-force reference implementations for logic that has no reference SQL query."""

from __future__ import annotations

import io
import json
import lzma
import math
import struct
import zipfile
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from fractions import Fraction

import numpy as np

from barloom.functions.time import EPOCH, MINUTE, utc
from tests.compare import run_sql, collect_tuples

NAN = math.nan


def windows(values: Sequence[float], n: int) -> Iterator[Sequence[float] | None]:
    for end in range(1, len(values) + 1):
        window = values[max(0, end - n) : end]
        yield window if len(window) == n and not any(map(math.isnan, window)) else None


def sma(values: Sequence[float], n: int) -> list[float]:
    return [math.fsum(window) / n if window else NAN for window in windows(values, n)]


def ema(values: Sequence[float], n: int) -> list[float]:
    result, average = [], NAN
    for value, mean in zip(values, sma(values, n), strict=True):
        should_reset = math.isnan(mean) or math.isnan(average)
        average = mean if should_reset else average + 2 / (n + 1) * (value - average)
        result.append(average)
    return result


def entropy(values: Sequence[float], n: int) -> list[float]:
    def compute_entropy(window: Sequence[float]) -> float:
        low = min(window)
        high = max(window)
        bins = math.ceil(math.log2(n)) + 1
        if low == high:
            return 0.0
        counts = Counter(
            min(int((x - low) / (high - low) * bins), bins - 1) for x in window
        )
        return -sum(count / n * math.log(count / n) for count in counts.values())

    return [compute_entropy(window) if window else NAN for window in windows(values, n)]


def skewness(values: Sequence[float], n: int) -> list[float]:
    def compute_skewness(window: Sequence[float]) -> float:
        mean = sum(map(Fraction, window)) / n
        m2, m3 = (
            sum((Fraction(x) - mean) ** power for x in window) / n for power in (2, 3)
        )
        if m2 == 0:
            return NAN
        result = float(m3) / float(m2) ** 1.5 * math.sqrt(n * (n - 1)) / (n - 2)
        return 0.0 if abs(result) < 1e-6 else result

    return [
        compute_skewness(window) if window else NAN for window in windows(values, n)
    ]


def running_peak(values: Sequence[float]) -> tuple[list[float], list[float]]:
    peaks, ages, peak, age = [], [], NAN, NAN
    for value in values:
        age += 1
        if not math.isnan(value) and not value <= peak:
            peak, age = value, 0.0
        peaks.append(peak)
        ages.append(age)
    return peaks, ages


def clean_candle(values: Sequence[float | None]) -> list[float]:
    *prices, volume = [x if x is not None and math.isfinite(x) else NAN for x in values]
    _, high, low, _ = prices
    if high < low or low < 0 or (math.isnan(low) and not math.isnan(high)):
        prices = [NAN] * 4
    return [*prices, NAN if volume < 0 else volume]


def fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and weights that minimise log loss plus half the squared weight norm."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    penalty = np.diag([0.0] + [1.0] * inputs.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(300):
        probabilities = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        gradient = design.T @ (probabilities - labels) + penalty @ coefficients
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-6
    return coefficients


def _parse(target_type: type, text: object) -> float | int | None:
    try:
        return target_type(str(text))
    except ValueError:
        return None


def exchange_backfill(data_dir: str) -> list[tuple]:
    rows_by_key: dict[tuple, tuple] = {}

    def add_candles(symbol, candles, unit, received_at, first_ts, last_ts):
        for fields in candles:
            open_time = _parse(int, fields[0])
            close_time = _parse(int, fields[6])
            if open_time is None or not utc(first_ts) <= (
                ts := EPOCH + open_time * unit
            ) <= utc(last_ts):
                continue
            values = clean_candle([_parse(float, field) for field in fields[1:6]])
            ts_close = None if close_time is None else EPOCH + close_time * unit
            rows_by_key.setdefault(
                (symbol, ts), (ts_close, *values, ts.year, ts.month, received_at)
            )

    files_sql = """
        SELECT file_path, received_at, content FROM price_files
        WHERE file_path LIKE 'klines/%' ORDER BY received_at, file_id
    """
    for path, received_at, content in collect_tuples(run_sql(data_dir, files_sql)):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
        except zipfile.BadZipFile:
            continue
        lines = [
            line.split(",")
            for line in archive.read(archive.namelist()[0]).decode().split()
        ]
        max_open_time = max((_parse(int, line[0]) or 0 for line in lines), default=0)
        unit = timedelta(microseconds=1 if max_open_time > 10**15 else 1000)
        add_candles(
            path.split("/")[1],
            lines,
            unit,
            received_at,
            "2026-02-01",
            "2026-05-31 23:59",
        )

    pages_sql = """
        SELECT code, received_at, body FROM price_pages
        WHERE vendor = 'exchange' AND json_valid(body) AND body LIKE '[%'
        ORDER BY received_at, page_id
    """
    for code, received_at, body in collect_tuples(run_sql(data_dir, pages_sql)):
        unit = timedelta(milliseconds=1)
        add_candles(
            code, json.loads(body), unit, received_at, "2026-06-01", "2026-06-03 10:56"
        )
    return [(*key, *row) for key, row in rows_by_key.items()]


def datafeed_backfill(data_dir: str) -> list[tuple]:
    files_sql = """
        SELECT symbol, price_scale, file_path, content,
               (SELECT max(ts) FROM quote_bars WHERE symbol = i.symbol AND vendor = i.vendor)
        FROM price_files JOIN instruments AS i ON code = split_part(file_path, '/', 2)
        WHERE vendor = 'datafeed' AND file_path LIKE 'datafeed/%' AND price_scale > 0
        ORDER BY received_at, file_id
    """
    quotes_by_side: dict[str, dict] = {"BID": {}, "ASK": {}}
    for symbol, scale, path, content, last_stored_ts in collect_tuples(
        run_sql(data_dir, files_sql)
    ):
        _, _, year, month, day, name = path.split("/")
        midnight = datetime(int(year), int(month) + 1, int(day), tzinfo=UTC)
        first_ts = last_stored_ts + MINUTE if last_stored_ts else utc("2026-01-01")
        try:
            packed = lzma.decompress(content or b"")
        except lzma.LZMAError:
            continue
        for offset in range(0, len(packed) - 23, 24):
            second, open_, close, low, high, volume = struct.unpack_from(
                ">5If", packed, offset
            )
            ts = midnight + timedelta(seconds=second)
            if midnight.weekday() != 5 and first_ts <= ts <= utc("2026-06-02 23:59"):
                prices = [price / scale for price in (open_, high, low, close)]
                quotes_by_side[name[:3]].setdefault((symbol, ts), (*prices, volume))

    bars = []
    for key in quotes_by_side["BID"].keys() & quotes_by_side["ASK"].keys():
        bid, ask = quotes_by_side["BID"][key], quotes_by_side["ASK"][key]
        mids = [(bid[i] + ask[i]) / 2 for i in range(4)]
        bars.append((*key, *mids, bid[4] + ask[4], ask[0] - bid[0], ask[3] - bid[3]))
    return bars
