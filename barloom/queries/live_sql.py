"""Batch SQL equivalents of the ``live`` queries' final results, computed over all landed data."""

from barloom.queries.feeds_sql import (
    GAS_SNAPSHOTS,
    INGEST_DAILY_WEATHER,
    MACRO_OBSERVATIONS,
)
from barloom.queries.gold_sql import with_gas, with_rate, with_stress_and_averages
from barloom.queries.models_sql import SUPPLIED_SIGNAL, with_returns
from barloom.queries.prices_sql import (
    BROKER_ENTRIES,
    FIRST_QUOTES,
    SILVER_EXCHANGE_BARS,
    SPLICE_VENDOR_HISTORY,
)
from barloom.queries.sql_parts import (
    BAR_PRICES,
    BAR_VALUES,
    MEASURES,
    PRICES,
    SERIES_WINDOW,
    bars,
    bucket,
    clean_measures,
    expand_template,
    deduplicate_by_arrival,
    first_row_per_key,
    json_at,
    json_number,
    sma,
    text,
    with_moving_averages,
    with_entropy,
    with_skewness,
)
from barloom.queries.vegetation_sql import VEGETATION_CURVE

_ARRIVAL_RANK = "dense_rank() OVER (ORDER BY ingested_at, payload_id)"

_CLOSED_CANDLES = f"""
    SELECT {text("s")} AS symbol,
           epoch_ms(TRY_CAST({text("t")} AS BIGINT))::TIMESTAMPTZ AS ts,
           epoch_ms(TRY_CAST({text("T")} AS BIGINT))::TIMESTAMPTZ AS ts_close,
           {json_number("o")} AS open, {json_number("h")} AS high, {json_number("l")} AS low,
           {json_number("c")} AS close, {json_number("v")} AS volume,
           received_at AS ingested_at, message_id AS payload_id, 1 AS place
    FROM (SELECT *, {json_at("$.data.k")} AS item FROM kline_messages)
    WHERE json_extract(item, '$.x')::VARCHAR = 'true' AND symbol <> '' AND ts IS NOT NULL
"""


def _drop_late_records(source_sql: str) -> str:
    """Keep the first arrival of each timestamp above the symbol's prior high-water mark."""
    new_records_sql = f"""
        SELECT * EXCLUDE (turn) FROM (SELECT *, {_ARRIVAL_RANK} AS turn FROM ({source_sql}))
        QUALIFY ts > coalesce(
            max(ts) OVER (
                PARTITION BY symbol ORDER BY turn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ),
            '-infinity'
        )
    """
    return deduplicate_by_arrival(new_records_sql)


ACCEPTED_CANDLES = clean_measures(_drop_late_records(_CLOSED_CANDLES))

STREAM_INGEST_CANDLES = clean_measures(deduplicate_by_arrival(_CLOSED_CANDLES))

STREAM_OVERLAP_DEDUPE = FIRST_QUOTES

POLL_GAS_SNAPSHOTS = deduplicate_by_arrival(GAS_SNAPSHOTS)

POLL_MACRO_RELEASES = _drop_late_records(MACRO_OBSERVATIONS)

POLL_WEATHER_REFRESH = INGEST_DAILY_WEATHER

STREAM_VEGETATION_CURVE = f"SELECT * EXCLUDE (is_peak) FROM ({VEGETATION_CURVE})"

STREAM_GAP_FILL = f"""
    WITH accepted AS (SELECT *, lag(ts) OVER ({SERIES_WINDOW}) AS earlier FROM ({ACCEPTED_CANDLES}))
    SELECT symbol, ts, open, high, low, close, volume, false AS filled FROM accepted
    UNION ALL
    SELECT h.symbol, h.ts, h.open, h.high, h.low, h.close, h.volume, true
    FROM accepted AS a
    JOIN ({SILVER_EXCHANGE_BARS}) AS h ON h.symbol = a.symbol AND h.ts > a.earlier AND h.ts < a.ts
    WHERE a.ts > a.earlier + INTERVAL 1 MINUTE
"""

_EMITTED_BARS = f"""
    WITH accepted AS ({ACCEPTED_CANDLES})
    SELECT b.*, c.ingested_at AS emitted_at
    FROM ({bars("FROM accepted", 5, f"{BAR_VALUES}, count(*) AS n_minutes")}) AS b
    ASOF JOIN accepted AS c ON c.symbol = b.symbol AND c.ts >= b.ts + INTERVAL 4 MINUTE
"""

STREAM_BARS = f"""
    SELECT * EXCLUDE (emitted_at), (epoch_us(emitted_at) - epoch_us(ts_close)) // 1000 AS latency_ms
    FROM ({_EMITTED_BARS})
"""

STREAM_GAS_HOURLY = clean_measures(
    f"""
    WITH snapshots AS (SELECT *, {_ARRIVAL_RANK} AS turn FROM ({GAS_SNAPSHOTS})),
    samples AS (
        SELECT symbol, ts, turn, {bucket("ts", 60)} AS hour, {expand_template("price AS @")}
        FROM ({first_row_per_key("FROM snapshots", "symbol, ts", "turn")})
    ),
    builds AS (
        SELECT symbol, hour, min(r.turn) AS built, min(ingested_at) AS built_at
        FROM (SELECT *, {bucket("ingested_at", 60)} - INTERVAL 1 HOUR AS hour FROM snapshots) AS r
        JOIN samples AS s USING (symbol, hour)
        WHERE s.turn <= r.turn
        GROUP BY symbol, hour
    )
    SELECT * RENAME (hour AS ts) FROM (
        SELECT symbol, hour, {BAR_PRICES}, built_at
        FROM builds JOIN samples USING (symbol, hour)
        WHERE turn <= built
        GROUP BY symbol, hour, built_at
    )
    """,
    PRICES,
)

STREAM_ASOF_OVERLAY = f"""
    SELECT b.symbol, b.ts, b.close, b.emitted_at, g.ts AS gas_ts, {expand_template("g.@ AS gas_@")}
    FROM ({_EMITTED_BARS}) AS b
    LEFT JOIN (FROM ({STREAM_GAS_HOURLY}) WHERE symbol = 'MAIN') AS g
        ON g.built_at <= b.emitted_at AND g.ts <= b.ts
    QUALIFY row_number() OVER (PARTITION BY b.symbol, b.ts ORDER BY g.ts DESC) = 1
"""


def _streamed_bars(bar_minutes: int) -> str:
    """Build bars from history and the stream, with ``live`` and ``is_news`` (not rebuilt at startup)."""
    return f"""
        WITH accepted AS ({ACCEPTED_CANDLES}),
        reach AS (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM accepted GROUP BY 1),
        minutes AS (
            SELECT * EXCLUDE (filled) FROM ({STREAM_GAP_FILL})
            UNION ALL
            SELECT symbol, ts, open, high, low, close, volume
            FROM ({SILVER_EXCHANGE_BARS}) JOIN reach USING (symbol) WHERE ts < first_ts
        )
        SELECT b.*, b.ts_close > first_ts AS is_news, a.ts IS NOT NULL AS live
        FROM ({bars("FROM minutes", bar_minutes)}) AS b
        JOIN reach AS r ON r.symbol = b.symbol
        LEFT JOIN accepted AS a ON a.symbol = b.symbol AND a.ts = b.ts_close - INTERVAL 1 MINUTE
        WHERE b.ts_close - INTERVAL 1 MINUTE <= last_ts
    """


def _polled_bars(bar_minutes: int) -> str:
    """Build bars from polls, with ``live`` and ``built_at``. Stored minutes have arrival rank 0."""
    aggregations = f"{BAR_PRICES}, bool_and(live) AS live, min(built_at) AS built_at"
    return f"""
        WITH entries AS (
            SELECT *, {_ARRIVAL_RANK} AS turn FROM ({clean_measures(BROKER_ENTRIES)})
            WHERE ts + INTERVAL 1 MINUTE <= ingested_at
        ),
        pages AS (
            SELECT DISTINCT symbol, turn, ingested_at,
                   {bucket("ingested_at", bar_minutes)} - INTERVAL {bar_minutes} MINUTE AS ended,
                   {bucket("ingested_at", 1)} <= min(ingested_at) OVER (PARTITION BY symbol)
                       AS at_start
            FROM entries
        ),
        delivered AS (
            SELECT symbol, ts, open, high, low, close, turn, place FROM entries
            UNION ALL
            SELECT symbol, ts, open, high, low, close, 0, 0 FROM ({SPLICE_VENDOR_HISTORY})
        ),
        minutes AS (
            SELECT *, {bucket("ts", bar_minutes)} AS bar_start
            FROM ({first_row_per_key("FROM delivered", "symbol, ts", "turn, place")})
        ),
        attempts AS (
            SELECT symbol, max(turn) AS attempt, max(ended) AS ended, false AS live,
                   max(ingested_at) AS asked_at
            FROM pages WHERE at_start GROUP BY symbol
            UNION ALL
            SELECT symbol, turn, ended, true, ingested_at FROM pages WHERE NOT at_start
        ),
        builds AS (
            SELECT symbol, bar_start, min(attempt) AS built, arg_min(live, attempt) AS live,
                   min(asked_at) AS built_at
            FROM (SELECT symbol, bar_start, min(turn) AS turn FROM minutes GROUP BY ALL)
            JOIN attempts USING (symbol)
            WHERE turn <= attempt AND (bar_start = ended OR (bar_start < ended AND NOT live))
            GROUP BY symbol, bar_start
        ),
        used AS (FROM minutes JOIN builds USING (symbol, bar_start) WHERE turn <= built)
        {bars("FROM used", bar_minutes, aggregations)}
    """


LIVE_MOMENTUM = f"SELECT * EXCLUDE (is_news, live), live FROM ({with_moving_averages(_streamed_bars(5))})"

_RESTART_TS = "TIMESTAMPTZ '2026-06-03 10:02:00+00'"
_CANDLES_SINCE_RESTART = f"FROM ({_CLOSED_CANDLES}) WHERE ingested_at >= {_RESTART_TS}"
_BARS_AFTER_OUTAGE = f"""
    WITH source AS ({SILVER_EXCHANGE_BARS}),
    kept AS (FROM source WHERE ingested_at < TIMESTAMPTZ '2026-06-03 09:00:00+00'),
    caught_up AS (
        FROM kept
        UNION ALL
        FROM source AS s
        WHERE ts < {_RESTART_TS} AND ts > (SELECT max(ts) FROM kept WHERE symbol = s.symbol)
    ),
    accepted AS (
        SELECT *, coalesce(lag(ts) OVER ({SERIES_WINDOW}), reached) AS earlier
        FROM ({clean_measures(_drop_late_records(_CANDLES_SINCE_RESTART))})
        LEFT JOIN (SELECT symbol, max(ts) AS reached FROM caught_up GROUP BY 1) USING (symbol)
        WHERE ts > coalesce(reached, '-infinity')
    ),
    minutes AS (
        FROM caught_up
        UNION ALL BY NAME
        SELECT *, minute(ts) % 5 = 4 AS closes FROM accepted
        UNION ALL BY NAME
        SELECT h.* FROM accepted AS a
        JOIN source AS h ON h.symbol = a.symbol AND h.ts > a.earlier AND h.ts < a.ts
        WHERE a.ts > a.earlier + INTERVAL 1 MINUTE
    )
    SELECT b.*
    FROM ({bars("FROM minutes", 5, f"{BAR_VALUES}, coalesce(bool_or(closes), false) AS live")}) AS b
    WHERE ts + INTERVAL 4 MINUTE <= (SELECT max(ts) FROM minutes WHERE symbol = b.symbol)
"""

LIVE_START_CATCH_UP = f"""
    SELECT * EXCLUDE (ts_close, live), live FROM ({with_moving_averages(_BARS_AFTER_OUTAGE)})
"""

LIVE_GAS_OVERLAY = f"""
    SELECT * EXCLUDE (ts_close, is_news, live), live
    FROM ({with_moving_averages(with_gas(_streamed_bars(60)))})
"""

# The signal feed's records, without the serialized text lines.
PUBLISHED_SIGNALS = f"""
    SELECT symbol, ts, CASE WHEN NOT isnan(close) THEN close END AS close,
           {SUPPLIED_SIGNAL} AS ml_signal
    FROM ({with_returns(_streamed_bars(5))})
    WHERE is_news
"""

_POLLED_HOURS = with_moving_averages(_polled_bars(60))

LIVE_FX_POLLED = f"SELECT * EXCLUDE (live, built_at), live FROM ({_POLLED_HOURS})"

LIVE_MACRO_OVERLAY = f"""
    SELECT * EXCLUDE (ts_close, live, built_at), live FROM ({with_rate(_POLLED_HOURS)})
"""

_HOURS_WITH_ASOF_RATE = f"""
    SELECT b.*, r.value AS rate, (epoch(b.ts) - epoch(r.ts)) / 3600 AS rate_age_hours
    FROM ({_POLLED_HOURS}) AS b
    LEFT JOIN (FROM ({POLL_MACRO_RELEASES}) WHERE symbol = 'TERMSPREAD') AS r
        ON r.ingested_at <= b.built_at AND r.ts <= b.ts
    QUALIFY row_number() OVER (PARTITION BY b.symbol, b.ts ORDER BY r.ts DESC) = 1
"""

LIVE_STRATEGY_WITH_SLOW_FEED = f"""
    SELECT * EXCLUDE (ts_close, live, built_at), live, built_at
    FROM ({with_skewness(with_entropy(_HOURS_WITH_ASOF_RATE, "rate"), "rate")})
"""

LIVE_CROP_STRESS = f"""
    SELECT * EXCLUDE (ts_close, live, built_at), live
    FROM ({with_stress_and_averages(_polled_bars(1440))})
"""

_ARRIVALS = f"""
    SELECT symbol, ts, {expand_template("@", MEASURES)}, ingested_at, false AS filled FROM accepted
    UNION ALL
    SELECT symbol, ts, {expand_template("@", MEASURES)}, ingested_at, true FROM ({SILVER_EXCHANGE_BARS})
"""


def _published_revisions(
    ctes: str, aggregations: str, lookback: int, scored: str, published: str
) -> str:
    """Recompute each bar and its preceding bars whenever a new minute arrives for any of them.

    ``ctes`` must define ``minutes`` and ``firsts`` (each bar's first publication time).
    ``scored`` adds the features to ``seen``, the point-in-time snapshots of the bars.
    """
    return f"""
        WITH {ctes},
        looks AS MATERIALIZED (
            SELECT row_number() OVER () AS look, * FROM (
                FROM firsts
                UNION
                SELECT f.symbol, f.bar, ingested_at FROM firsts AS f JOIN minutes AS m
                    ON m.symbol = f.symbol AND m.bar <= f.bar AND ingested_at > published_at
            )
        ),
        seen AS (
            SELECT look AS symbol, m.bar AS ts, count(*) AS n_minutes,
                   {aggregations.replace("BY ts", "BY m.ts")}
            FROM looks AS l JOIN minutes AS m
                ON m.symbol = l.symbol AND m.bar <= l.bar AND ingested_at <= published_at
            GROUP BY look, m.bar
            QUALIFY row_number() OVER (PARTITION BY look ORDER BY m.bar DESC) <= {lookback + 1}
        ),
        scored AS (
            SELECT *, (
                n_minutes, list(close) OVER ({SERIES_WINDOW} ROWS {lookback} PRECEDING EXCLUDE CURRENT ROW)
            ) AS state
            FROM ({scored})
        )
        SELECT symbol, ts,
               (row_number() OVER (PARTITION BY symbol, ts ORDER BY published_at) - 1)::INT
                   AS revision,
               * EXCLUDE (symbol, ts)
        FROM (
            SELECT l.symbol, ts, published_at, {published}
            FROM looks AS l JOIN scored AS s ON s.symbol = look AND ts = bar
            QUALIFY state IS DISTINCT FROM
                lag(state) OVER (PARTITION BY l.symbol, ts ORDER BY published_at)
        )
    """


_BAR_FIRST_ARRIVALS = (
    "SELECT symbol, bar, min(ingested_at) AS born FROM minutes GROUP BY ALL"
)

LIVE_LATE_MINUTE_REPAIR = _published_revisions(
    f"""
    accepted AS MATERIALIZED ({ACCEPTED_CANDLES}),
    minutes AS MATERIALIZED (
        SELECT *, {bucket("ts", 5)} AS bar
        FROM ({first_row_per_key(_ARRIVALS, "symbol, ts", "ingested_at, filled")})
    ),
    firsts AS (
        SELECT b.symbol, bar, greatest(born, a.ingested_at) AS published_at
        FROM ({_BAR_FIRST_ARRIVALS}) AS b
        ASOF JOIN accepted AS a ON a.symbol = b.symbol AND a.ts >= bar + INTERVAL 4 MINUTE
        WHERE bar + INTERVAL 4 MINUTE >= (SELECT min(ts) FROM accepted WHERE symbol = b.symbol)
    )
    """,
    BAR_VALUES,
    lookback=5,
    scored=f"SELECT *, {SUPPLIED_SIGNAL} AS ml_signal FROM ({with_returns('FROM seen')})",
    published=f"{expand_template('@', MEASURES)}, ml_signal",
)

_STORED_AND_POLLED = f"""
    SELECT symbol, ts, {expand_template("@")}, ingested_at, payload_id, place FROM entries
    UNION ALL
    SELECT symbol, ts, {expand_template("@")}, TIMESTAMPTZ '-infinity', 0, 0 FROM ({SPLICE_VENDOR_HISTORY})
"""

LIVE_POLLED_REPAIR = _published_revisions(
    f"""
    entries AS MATERIALIZED (
        FROM ({clean_measures(BROKER_ENTRIES)}) WHERE ts + INTERVAL 1 MINUTE <= ingested_at
    ),
    minutes AS MATERIALIZED (
        SELECT *, {bucket("ts", 60)} AS bar FROM ({deduplicate_by_arrival(_STORED_AND_POLLED)})
    ),
    firsts AS (
        SELECT b.symbol, bar, greatest(born, e.ingested_at) AS published_at
        FROM ({_BAR_FIRST_ARRIVALS}) AS b
        ASOF JOIN entries AS e ON e.symbol = b.symbol AND e.ingested_at >= bar + INTERVAL 1 HOUR
        WHERE bar + INTERVAL 1 HOUR
            >= (SELECT {bucket("min(ingested_at)", 1)} FROM entries WHERE symbol = b.symbol)
    )
    """,
    BAR_PRICES,
    lookback=19,
    scored=f"SELECT *, {sma('close', 20)} AS close_sma_20 FROM seen",
    published=f"{expand_template('@')}, n_minutes, close_sma_20",
)


def _summarize_output(
    job_name: str,
    source_sql: str,
    measure_col: str,
    live_count_expr: str = "NULL::BIGINT",
) -> str:
    return f"""
        SELECT '{job_name}' AS job, symbol, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
               {live_count_expr} AS n_live, avg({measure_col}) FILTER (NOT isnan({measure_col})) AS mean_value
        FROM ({source_sql}) GROUP BY symbol
    """


_MOVING_AVERAGE_QUERIES = {
    "live_momentum": LIVE_MOMENTUM,
    "live_gas_overlay": with_moving_averages(_streamed_bars(60)),
    "live_fx_polled": _POLLED_HOURS,
    "live_macro_overlay": _POLLED_HOURS,
    "live_crop_stress": with_moving_averages(_polled_bars(1440)),
}

LIVE_WHOLE_LAKE = " UNION ALL ".join(
    [
        *(
            _summarize_output(job_name, query, "close_ema_20", "count(*) FILTER (live)")
            for job_name, query in _MOVING_AVERAGE_QUERIES.items()
        ),
        _summarize_output("live_ml_signal_feed", PUBLISHED_SIGNALS, "ml_signal"),
        _summarize_output("poll_macro_releases", POLL_MACRO_RELEASES, "value"),
        _summarize_output("poll_weather_refresh", POLL_WEATHER_REFRESH, "precip"),
        _summarize_output("stream_gas_hourly", STREAM_GAS_HOURLY, "close"),
    ]
)
