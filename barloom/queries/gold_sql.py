"""SQL equivalents of the queries in ``gold``."""

from barloom.queries.feeds_sql import (
    COMPOSITE_GAS,
    INGEST_DAILY_WEATHER,
    INGEST_MACRO_RELEASES,
    INGEST_PLANTED_ACREAGE,
    WEIGHTED_STRESS_INDEX,
)
from barloom.queries.prices_sql import SILVER_EXCHANGE_BARS, SPLICE_VENDOR_HISTORY
from barloom.queries.sql_parts import (
    BAR_PRICES,
    AS_OF_TIME,
    bars,
    closed_bars,
    expand_template,
    first_row_per_key,
    sma,
    table_report,
    with_moving_averages,
    with_entropy,
    with_skewness,
)

_BATCH_AUDIT = "false AS live, NULL::BIGINT AS latency_ms"


def with_rate(bars_sql: str) -> str:
    joined = f"""
        SELECT b.*, r.value AS rate, (epoch(b.ts) - epoch(r.ts)) / 3600 AS rate_age_hours
        FROM ({bars_sql}) AS b
        ASOF LEFT JOIN (FROM ({INGEST_MACRO_RELEASES}) WHERE symbol = 'TERMSPREAD') AS r
            ON r.ts <= b.ts
    """
    return with_skewness(with_entropy(joined, "rate"), "rate")


def with_gas(bars_sql: str) -> str:
    return f"""
        SELECT b.*, {expand_template("g.@ AS gas_@")}
        FROM ({bars_sql}) AS b
        ASOF LEFT JOIN (FROM ({COMPOSITE_GAS}) WHERE symbol = 'MAIN') AS g ON g.ts <= b.ts
    """


def with_stress_and_averages(bars_sql: str) -> str:
    joined = (
        f"SELECT * FROM ({bars_sql}) LEFT JOIN ({WEIGHTED_STRESS_INDEX}) USING (ts)"
    )
    return f"SELECT *, {sma('stress_index', 30)} AS stress_sma_30 FROM ({with_moving_averages(joined)})"


GOLD_MOMENTUM = f"""
    SELECT *, {_BATCH_AUDIT} FROM ({with_moving_averages(closed_bars(SILVER_EXCHANGE_BARS, 5))})
"""

# A repair must produce the same result as a full rebuild.
GOLD_LATE_MINUTE_REPAIR = GOLD_MOMENTUM

_QUOTE_HOURS = with_moving_averages(closed_bars(SPLICE_VENDOR_HISTORY, 60, BAR_PRICES))

GOLD_FX = f"SELECT *, {_BATCH_AUDIT} FROM ({_QUOTE_HOURS})"

GOLD_MACRO_OVERLAY = f"SELECT * EXCLUDE (ts_close) FROM ({with_rate(_QUOTE_HOURS)})"

GOLD_GAS_OVERLAY = f"""
    SELECT * EXCLUDE (ts_close)
    FROM ({with_moving_averages(with_gas(closed_bars(SILVER_EXCHANGE_BARS, 60)))})
"""

GOLD_CROP_STRESS = f"""
    SELECT * EXCLUDE (ts_close)
    FROM ({with_stress_and_averages(closed_bars(SPLICE_VENDOR_HISTORY, 1440, BAR_PRICES))})
"""

GOLD_BUILD_WITH_HOOK = f"""
    SELECT *, {sma("bar_range", 5)} AS range_sma_5, {_BATCH_AUDIT}
    FROM (SELECT *, high - low AS bar_range FROM ({closed_bars(SILVER_EXCHANGE_BARS, 15)}))
"""

_FIRST_RUN_TS = "TIMESTAMPTZ '2026-06-03 10:05:00+00'"
_CLOSED_HOUR_TS = "TIMESTAMPTZ '2026-06-03 09:00:00+00'"
_INCREMENTAL_BARS = f"""
    SELECT *, {_FIRST_RUN_TS} AS built_at
    FROM ({bars(f"FROM ({SILVER_EXCHANGE_BARS}) WHERE ingested_at <= {_FIRST_RUN_TS}", 60)})
    WHERE ts <= {_CLOSED_HOUR_TS}
    UNION ALL
    SELECT *, {AS_OF_TIME}
    FROM ({bars(f"FROM ({SILVER_EXCHANGE_BARS}) WHERE ingested_at <= {AS_OF_TIME}", 60)})
    WHERE ts = {_CLOSED_HOUR_TS}
"""

INCREMENTAL_CLOSED_BAR = f"""
    SELECT * EXCLUDE (ts_close, built_at), true AS live,
           epoch_ms(built_at) - epoch_ms(ts_close) AS latency_ms
    FROM ({with_moving_averages(first_row_per_key(_INCREMENTAL_BARS, "symbol, ts", "built_at"))})
    WHERE ts = {_CLOSED_HOUR_TS}
"""

_LAKE_TABLES = {
    ("silver_exchange_bars", "silver"): SILVER_EXCHANGE_BARS,
    ("splice_vendor_history", "silver"): SPLICE_VENDOR_HISTORY,
    ("ingest_macro_releases", "silver"): INGEST_MACRO_RELEASES,
    ("ingest_daily_weather", "silver"): INGEST_DAILY_WEATHER,
    ("ingest_planted_acreage", "silver"): INGEST_PLANTED_ACREAGE,
    ("composite_gas", "silver"): COMPOSITE_GAS,
    ("gold_momentum", "gold"): GOLD_MOMENTUM,
    ("gold_fx", "gold"): GOLD_FX,
    ("gold_macro_overlay", "gold"): GOLD_MACRO_OVERLAY,
    ("gold_gas_overlay", "gold"): GOLD_GAS_OVERLAY,
    ("gold_crop_stress", "gold"): GOLD_CROP_STRESS,
}

REFRESH_WHOLE_LAKE = table_report(_LAKE_TABLES)
