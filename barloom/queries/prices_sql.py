"""DuckDB SQL equivalents of the queries in ``prices``."""

from barloom.queries.sql_parts import (
    BAR_VALUES,
    MEASURES,
    NAN,
    PRICES,
    SERIES_WINDOW,
    YEAR_MONTH,
    bars,
    clean_measures,
    expand_template,
    finite_or_nan,
    deduplicate_by_arrival,
    first_row_per_key,
    json_at,
    json_number,
    text,
)

_FIRST_CANDLES = first_row_per_key("FROM exchange_bars", "symbol, ts", "ingested_at")
FIRST_QUOTES = first_row_per_key("FROM quote_bars", "symbol, vendor, ts", "ingested_at")

SILVER_EXCHANGE_BARS = f"""
    SELECT symbol, ts, ts_close, open, high, low, close, volume, {YEAR_MONTH}, ingested_at
    FROM ({clean_measures(_FIRST_CANDLES)})
"""

BROKER_ENTRIES = f"""
    SELECT symbol, ts, {expand_template("coalesce((bid_@ + ask_@) / 2, bid_@, ask_@) AS @")}, volume,
           ask_open - bid_open AS spread_open, ask_close - bid_close AS spread_close,
           ingested_at, payload_id, place
    FROM (
        SELECT *, TRY_CAST({text("snapshotTimeUTC")} AS TIMESTAMPTZ) AS ts,
               {expand_template(f"{json_number('@Price.bid')} AS bid_@, {json_number('@Price.ask')} AS ask_@")},
               coalesce({json_number("lastTradedVolume")}, 0) AS volume
        FROM (
            SELECT symbol, received_at AS ingested_at, page_id AS payload_id,
                   unnest(items) AS item, generate_subscripts(items, 1) AS place
            FROM (SELECT *, {json_at("$.prices[*]")} AS items FROM price_pages)
            JOIN instruments USING (vendor, code)
            WHERE vendor = 'broker' AND code <> ''
        )
    )
    WHERE ts IS NOT NULL
"""

_BROKER_HIGH_WATER_MARKS = """
    SELECT symbol, max(ts) AS last_ts FROM quote_bars WHERE vendor = 'broker' GROUP BY symbol
"""

BACKFILL_BROKER_QUOTES = f"""
    SELECT * EXCLUDE (last_ts)
    FROM ({deduplicate_by_arrival(BROKER_ENTRIES)}) LEFT JOIN ({_BROKER_HIGH_WATER_MARKS}) USING (symbol)
    WHERE ts BETWEEN coalesce(last_ts + INTERVAL 1 MINUTE, TIMESTAMPTZ '2026-05-03 00:00:00+00')
                 AND TIMESTAMPTZ '2026-06-03 10:56:00+00'
"""

SYNC_RECENT_QUOTES = f"""
    SELECT symbol, ts, open, high, low, close, coalesce(last_ts > ts, false) AS fills_hole
    FROM ({clean_measures(deduplicate_by_arrival(BROKER_ENTRIES))}) AS polled
    LEFT JOIN ({_BROKER_HIGH_WATER_MARKS}) USING (symbol)
    WHERE ts BETWEEN TIMESTAMPTZ '2026-05-27 10:58:00+00' AND TIMESTAMPTZ '2026-06-03 10:56:00+00'
      AND NOT EXISTS (
          FROM quote_bars AS kept
          WHERE kept.vendor = 'broker' AND kept.symbol = polled.symbol AND kept.ts = polled.ts
      )
"""

VENDOR_OVERLAP = f"""
    WITH closes AS (SELECT * FROM ({FIRST_QUOTES}) WHERE isfinite(close))
    SELECT symbol, ts, b.close AS broker_close, d.close AS datafeed_close, b.close - d.close AS diff
    FROM closes AS b JOIN closes AS d USING (symbol, ts)
    WHERE b.vendor = 'broker' AND d.vendor = 'datafeed'
"""

VENDOR_OFFSETS = f"""
    SELECT symbol, count(diff) AS n_overlap, coalesce(median(diff), 0) AS median_offset,
           avg(diff) AS mean_offset
    FROM (SELECT DISTINCT symbol FROM quote_bars WHERE vendor = 'datafeed')
    LEFT JOIN ({VENDOR_OVERLAP}) USING (symbol)
    GROUP BY symbol
"""

TOP_DIVERGENCES = f"""
    SELECT symbol,
           row_number() OVER (PARTITION BY symbol ORDER BY abs(diff) DESC, ts)::INT AS place,
           ts, broker_close, datafeed_close, diff
    FROM ({VENDOR_OVERLAP})
    QUALIFY place <= 5
"""

_OFFSET_ADJUSTED_QUOTES = f"""
    SELECT * REPLACE ({expand_template("@ + CASE vendor WHEN 'datafeed' THEN median_offset ELSE 0 END AS @")})
    FROM ({FIRST_QUOTES}) LEFT JOIN ({VENDOR_OFFSETS}) USING (symbol)
    WHERE vendor IN ('broker', 'datafeed')
"""

SPLICE_VENDOR_HISTORY = f"""
    SELECT symbol, ts, open, high, low, close, {YEAR_MONTH}, ingested_at
    FROM ({clean_measures(first_row_per_key(_OFFSET_ADJUSTED_QUOTES, "symbol, ts", "vendor"), PRICES)})
"""

UPSERT_INSERT_ONLY = f"""
    SELECT symbol, ts, open, high, low, close, volume, ingested_at,
           CASE WHEN ingested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN 1
                WHEN ingested_at < TIMESTAMPTZ '2026-06-03 06:00:00+00' THEN 2
                ELSE 3 END AS load_no
    FROM ({_FIRST_CANDLES})
"""

_UPSERT_OUTCOME = """
    CASE WHEN max(ingested_at) < TIMESTAMPTZ '2026-06-03 06:20:00+00' THEN 'kept'
         WHEN min(ingested_at) < TIMESTAMPTZ '2026-06-03 06:20:00+00' THEN 'updated'
         ELSE 'inserted' END AS outcome
"""

UPSERT_OVERWRITE = f"""
    SELECT * EXCLUDE (ts_close) FROM ({bars(SILVER_EXCHANGE_BARS, 60, f"{BAR_VALUES}, {_UPSERT_OUTCOME}")})
"""

INGEST_CUSTOM_SOURCE = f"""
    SELECT event_type AS symbol, ts::TIMESTAMPTZ AS ts, {finite_or_nan("value")} AS value,
           {YEAR_MONTH}
    FROM ({first_row_per_key("FROM events", "event_type, ts", "event_id, value NULLS LAST")})
    WHERE ts IS NOT NULL AND event_type <> ''
"""

BAR_QUALITY_REPORT = f"""
    SELECT symbol, any_value(n_deliveries) AS n_deliveries, count(*) AS n_minutes,
           count(*) FILTER (list_bool_or([{expand_template("isinf(r.@)", MEASURES)}])) AS n_infinite,
           count(*) FILTER (list_bool_or([{expand_template(f"isnan(coalesce(r.@, {NAN}))", MEASURES)}]))
               AS n_missing,
           count(*) FILTER (
               (isfinite(r.high) AND isnan(c.high)) OR (isfinite(r.low) AND isnan(c.low))
           ) AS n_invalid_prices,
           count(*) FILTER (isfinite(r.volume) AND isnan(c.volume)) AS n_negative_volume,
           count(*) FILTER (NOT list_bool_or([{expand_template("isnan(c.@)", MEASURES)}])) AS n_clean
    FROM ({_FIRST_CANDLES}) AS r
    JOIN ({SILVER_EXCHANGE_BARS}) AS c USING (symbol, ts)
    JOIN (SELECT symbol, count(*) AS n_deliveries FROM exchange_bars GROUP BY 1) USING (symbol)
    GROUP BY symbol
"""

_LATEST_CANDLES = first_row_per_key(
    "FROM exchange_bars", "symbol, ts", "ingested_at DESC"
)

REVISED_MINUTES = f"""
    SELECT symbol, ts, z.ingested_at AS last_delivered_at, a.close AS stored_close,
           z.close AS latest_close,
           list_bool_or([{expand_template("isnan(was.@)", MEASURES)}])
               AND NOT list_bool_or([{expand_template("isnan(now.@)", MEASURES)}]) AS repairs
    FROM ({_FIRST_CANDLES}) AS a
    JOIN ({_LATEST_CANDLES}) AS z USING (symbol, ts)
    JOIN ({clean_measures(_FIRST_CANDLES)}) AS was USING (symbol, ts)
    JOIN ({clean_measures(_LATEST_CANDLES)}) AS now USING (symbol, ts)
    WHERE list_bool_or([{expand_template("a.@ IS DISTINCT FROM z.@", MEASURES)}])
"""

MINUTE_GAPS = f"""
    SELECT symbol, earlier + INTERVAL 1 MINUTE AS gap_start, ts - INTERVAL 1 MINUTE AS gap_end,
           ((epoch(ts) - epoch(earlier)) / 60 - 1)::BIGINT AS n_missing
    FROM (SELECT symbol, ts, lag(ts) OVER ({SERIES_WINDOW}) AS earlier FROM exchange_bars)
    WHERE ts > earlier + INTERVAL 1 MINUTE
"""

HIGH_WATER_MARKS = """
    SELECT source, symbol, max(ts) AS last_ts, max(ts) + INTERVAL 1 MINUTE AS resume_from
    FROM (
        SELECT 'exchange' AS source, symbol, ts FROM exchange_bars
        UNION ALL SELECT vendor, symbol, ts FROM quote_bars
    )
    GROUP BY source, symbol
"""
