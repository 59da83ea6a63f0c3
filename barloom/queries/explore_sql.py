"""SQL equivalents of the exact (non-approximate) queries in ``explore``."""

from barloom.queries.gold_sql import GOLD_MOMENTUM
from barloom.queries.prices_sql import (
    FIRST_QUOTES,
    SILVER_EXCHANGE_BARS,
    SPLICE_VENDOR_HISTORY,
)
from barloom.queries.sql_parts import MEASURES, SERIES_WINDOW
from barloom.queries.vegetation_sql import MOSAIC_DAILY_NDVI, VEGETATION_CURVE

SCAN_SERIES = f"""
    SELECT symbol, ts, close, volume FROM ({SILVER_EXCHANGE_BARS})
    WHERE symbol IN ('ORBXUQD', 'LUMQUQD', 'NOSUCHUQD')
      AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-03 10:30:00+00'
"""

PAGE_ROWS = f"""
    SELECT row_number() OVER (ORDER BY ts DESC, symbol) AS row_no,
           symbol, ts, open, high, low, close, volume, count(*) OVER () AS total_rows
    FROM ({SILVER_EXCHANGE_BARS})
    QUALIFY row_no BETWEEN 101 AND 150
"""

LAST_N_BARS = f"""
    SELECT symbol, row_number() OVER ({SERIES_WINDOW})::INT AS bar_no,
           ts, close, close_sma_20, close_ema_20
    FROM (SELECT * FROM ({GOLD_MOMENTUM}) QUALIFY row_number() OVER ({SERIES_WINDOW} DESC) <= 20)
"""

SERIES_EXTENT = f"""
    SELECT symbol, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (ts BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00'
                                   AND TIMESTAMPTZ '2026-06-03 09:00:00+00') AS n_in_range
    FROM ({SILVER_EXCHANGE_BARS})
    GROUP BY symbol
"""


def exact_profile_sql(table: str, dtypes: dict[str, str]) -> str:
    text_exprs = {
        "string": "value",
        "timestamp": "strftime(value, '%Y-%m-%d %H:%M:%S.%f')",
        "double": "NULL::VARCHAR",
    }
    numeric_exprs = {"double": "CASE WHEN isfinite(value) THEN value END"}
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, '{dtype}' AS dtype, count(value) AS n_values,
               100 * (count(*) - count(value)) / nullif(count(*), 0) AS null_pct,
               count(DISTINCT value) AS n_distinct, min(txt) AS min_text, max(txt) AS max_text,
               min(num) AS min_value, max(num) AS max_value, avg(num) AS mean,
               stddev_samp(num) AS std, quantile_disc(num, 0.25) AS q25,
               quantile_disc(num, 0.5) AS q50, quantile_disc(num, 0.75) AS q75
        FROM (
            SELECT value, {text_exprs[dtype]} AS txt, {numeric_exprs.get(dtype, "NULL::DOUBLE")} AS num
            FROM (SELECT {name} AS value FROM {table})
        )
        """ for name, dtype in dtypes.items())


PROFILE_COLUMNS = exact_profile_sql(
    "quote_bars",
    dict.fromkeys(["symbol", "vendor"], "string")
    | dict.fromkeys(["ts", "ingested_at"], "timestamp")
    | dict.fromkeys([*MEASURES, "spread_open", "spread_close"], "double"),
)

LAKE_SUMMARY = f"""
    SELECT layer, table_name, count(*) AS n_rows, list_sort(list(DISTINCT symbol)) AS symbols,
           max(ingested_at) AS last_update
    FROM (
        SELECT unnest(['bronze', 'silver']) AS layer, 'exchange' AS table_name, symbol, ingested_at
        FROM ({SILVER_EXCHANGE_BARS})
        UNION ALL
        SELECT 'bronze', vendor, symbol, ingested_at FROM ({FIRST_QUOTES})
        WHERE vendor IN ('broker', 'datafeed')
        UNION ALL
        SELECT 'silver', 'spliced', symbol, ingested_at FROM ({SPLICE_VENDOR_HISTORY})
    )
    GROUP BY layer, table_name
"""

DOWNSAMPLE_SERIES = f"""
    WITH minutes AS (SELECT *, row_number() OVER ({SERIES_WINDOW}) AS row_no FROM ({SILVER_EXCHANGE_BARS}))
    SELECT max_points, symbol, ts, close, stride FROM (
        SELECT *, greatest(
            (SELECT count(*) // nullif(count(DISTINCT symbol), 0) FROM minutes) // max_points, 1
        ) AS stride
        FROM (SELECT *, unnest([2000, 100]) AS max_points FROM minutes)
    )
    WHERE row_no % stride = 0
"""

REBASE_TO_100 = f"""
    SELECT symbol, ts, CASE WHEN NOT isnan(close) THEN close / base * 100 END AS close_rebased
    FROM (
        SELECT *, arg_min(close, ts) FILTER (NOT isnan(close) AND close <> 0)
                  OVER (PARTITION BY symbol) AS base
        FROM ({SILVER_EXCHANGE_BARS})
    )
"""

_PIVOT_SUBQUERIES = [f"""(
        SELECT ts, close AS close_{symbol.lower()}, volume AS volume_{symbol.lower()}
        FROM minutes WHERE symbol = '{symbol}'
    )""" for symbol in ("ORBXUQD", "LUMQUQD", "KESVUQD")]

PIVOT_SYMBOLS = f"""
    WITH minutes AS ({SILVER_EXCHANGE_BARS})
    SELECT * FROM {_PIVOT_SUBQUERIES[0]}
    FULL JOIN {_PIVOT_SUBQUERIES[1]} USING (ts) FULL JOIN {_PIVOT_SUBQUERIES[2]} USING (ts)
"""

CHART_ANY_TABLE = f"""
    WITH points AS (
        SELECT 'vegetation_curve' AS table_name, area_id::VARCHAR AS series,
               scene_date::TIMESTAMPTZ AS point_ts, ndvi AS value
        FROM ({VEGETATION_CURVE})
        UNION ALL
        SELECT 'mosaic_daily_ndvi', area_id::VARCHAR, scene_date::TIMESTAMPTZ, ndvi
        FROM ({MOSAIC_DAILY_NDVI})
        UNION ALL
        SELECT 'scenes', 'all', acquired_at, cloud_cover FROM scenes
    ),
    strides AS (
        SELECT table_name, greatest(count(*) // count(DISTINCT series) // 100, 1) AS stride
        FROM points GROUP BY table_name
    )
    SELECT table_name, series,
           row_number() OVER (own ORDER BY point_ts, value NULLS LAST) AS point_no,
           point_ts, value, stride, count(*) OVER own AS n_rows,
           min(point_ts) OVER own AS first_ts, max(point_ts) OVER own AS last_ts
    FROM points JOIN strides USING (table_name)
    WINDOW own AS (PARTITION BY table_name, series)
    QUALIFY point_no % stride = 0
"""
