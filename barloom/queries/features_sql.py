"""SQL equivalents of the queries in ``features``."""

from barloom.queries.prices_sql import SILVER_EXCHANGE_BARS
from barloom.queries.sql_parts import (
    NAN,
    SERIES_WINDOW,
    YEAR_MONTH,
    bars,
    sma,
    with_ema,
    with_entropy,
    with_skewness,
)

_CLOSES = f"SELECT symbol, ts, close FROM ({SILVER_EXCHANGE_BARS})"
_MINUTES_PER_BAR = {
    "3m": 3,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "1h": 60,
    "4h": 240,
    "1d": 1440,
}

RESAMPLE_TIMEFRAMES = f"WITH minutes AS ({SILVER_EXCHANGE_BARS})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS timeframe, * EXCLUDE (ts_close), {YEAR_MONTH}
    FROM ({bars("FROM minutes", bar_minutes)})
    """ for name, bar_minutes in _MINUTES_PER_BAR.items()
)

ROLLING_SMA = f"""
    SELECT *, {sma("close", 5)} AS close_sma_5, {sma("close", 20)} AS close_sma_20,
           {sma("close", 30)} AS close_sma_30
    FROM ({_CLOSES})
"""

ROLLING_EMA = with_ema(with_ema(_CLOSES, 5), 20)

ROLLING_ENTROPY = with_entropy(_CLOSES, "close")

ROLLING_SKEWNESS = with_skewness(_CLOSES, "close")

CUSTOM_FEATURES = f"""
    SELECT symbol, ts, close, close_ema_5, {sma("volume", 20)} AS volume_sma_20,
           coalesce(peak, {NAN}) AS peak_close,
           CASE WHEN peak IS NULL THEN {NAN}
                ELSE row_number() OVER (PARTITION BY symbol, peak ORDER BY ts) - 1
           END AS bars_since_peak
    FROM (
        SELECT *, max(close) FILTER (NOT isnan(close)) OVER ({SERIES_WINDOW}) AS peak
        FROM ({with_ema(SILVER_EXCHANGE_BARS, 5)})
    )
"""
