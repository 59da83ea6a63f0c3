"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They favour readability over scalability and use a single window partition per symbol.
"""

from __future__ import annotations

NAN = "'NaN'::DOUBLE"
AS_OF_TIME = "TIMESTAMPTZ '2026-06-03 10:57:30+00'"
PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume")
SERIES_WINDOW = "PARTITION BY symbol ORDER BY ts"
YEAR_MONTH = "year(ts)::INT AS year, month(ts)::INT AS month"


def expand_template(template: str, columns: tuple[str, ...] = PRICES) -> str:
    """Substitute each column name for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", column) for column in columns)


def finite_or_nan(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} ELSE {NAN} END"


def bucket(time: str, minutes: int) -> str:
    return f"to_timestamp(floor(epoch({time}) / {minutes * 60}) * {minutes * 60})"


def trailing_window(n: int) -> str:
    return f"({SERIES_WINDOW} ROWS {n - 1} PRECEDING)"


def first_row_per_key(query: str, keys: str, order_by: str) -> str:
    return f"""
        SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1
    """


def deduplicate_by_arrival(query: str, keys: str = "symbol, ts") -> str:
    deduplicated = first_row_per_key(query, keys, "ingested_at, payload_id, place")
    return f"SELECT * EXCLUDE (payload_id, place) FROM ({deduplicated})"


def json_at(path: str) -> str:
    return f"json_extract(CASE WHEN json_valid(body) THEN body END, '{path}')"


def text(path: str, document: str = "item") -> str:
    return f"json_extract_string({document}, '$.{path}')"


def json_number(path: str, document: str = "item") -> str:
    return f"TRY_CAST({text(path, document)} AS DOUBLE)"


def feed_items(feed: str, path: str) -> str:
    """Unnest the JSON array at ``path`` in each feed response into one ``item`` per row."""
    return f"""
        SELECT symbol, received_at AS ingested_at, response_id AS payload_id,
               unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (
            SELECT *, {json_at(f"$.{path}[*]")} AS items FROM feed_responses WHERE feed = '{feed}'
        )
    """


def clean_measures(query: str, measures: tuple[str, ...] = MEASURES) -> str:
    invalid_prices = "(NOT isnan(high) AND (isnan(low) OR high < low)) OR low < 0"
    replacements = expand_template(
        f"CASE WHEN {invalid_prices} THEN {NAN} ELSE @ END AS @"
    )
    if "volume" in measures:
        replacements += f", CASE WHEN volume < 0 THEN {NAN} ELSE volume END AS volume"
    return f"""
        SELECT * REPLACE ({replacements})
        FROM (SELECT * REPLACE ({expand_template(finite_or_nan("@") + " AS @", measures)}) FROM ({query}))
    """


BAR_PRICES = f"""
    first(open ORDER BY ts) AS open,
    coalesce(max(high) FILTER (NOT isnan(high)), {NAN}) AS high,
    coalesce(min(low) FILTER (NOT isnan(low)), {NAN}) AS low,
    last(close ORDER BY ts) AS close
"""
BAR_VALUES = f"{BAR_PRICES}, sum(volume) AS volume"


def bars(query: str, minutes: int, aggregates: str = BAR_VALUES) -> str:
    return f"""
        SELECT * RENAME (bar AS ts) FROM (
            SELECT symbol, bar, bar + INTERVAL {minutes} MINUTE AS ts_close, {aggregates}
            FROM (SELECT *, {bucket("ts", minutes)} AS bar FROM ({query}))
            GROUP BY symbol, bar
        )
    """


def closed_bars(query: str, minutes: int, aggregates: str = BAR_VALUES) -> str:
    return f"SELECT * FROM ({bars(query, minutes, aggregates)}) WHERE ts_close <= {AS_OF_TIME}"


def frame(column: str, n: int) -> str:
    """Collect the last ``n`` values into a list, or null unless all ``n`` exist and are finite."""
    return f"""
        CASE WHEN count(*) FILTER (isfinite({column})) OVER {trailing_window(n)} = {n}
             THEN list({column}) OVER {trailing_window(n)} END
    """


def sma(column: str, n: int) -> str:
    return f"coalesce(list_avg({frame(column, n)}), {NAN})"


def with_ema(query: str, n: int) -> str:
    """Add ``close_ema_<n>``, seeding each contiguous run of valid closes with its first SMA."""
    return f"""
        SELECT * EXCLUDE (mean, run, term),
               CASE WHEN isnan(mean) THEN {NAN} ELSE list_reduce(
                   list(term) OVER (PARTITION BY symbol, run, isnan(mean) ORDER BY ts),
                   lambda average, value: average + 2 / ({n} + 1) * (value - average)
               ) END AS close_ema_{n}
        FROM (
            SELECT *, count(*) FILTER (isnan(mean)) OVER ({SERIES_WINDOW}) AS run,
                   CASE WHEN NOT isnan(lag(mean) OVER ({SERIES_WINDOW})) THEN close ELSE mean END AS term
            FROM (SELECT *, {sma("close", n)} AS mean FROM ({query}))
        )
    """


def with_moving_averages(query: str) -> str:
    return with_ema(f"SELECT *, {sma('close', 20)} AS close_sma_20 FROM ({query})", 20)


def with_entropy(query: str, column: str) -> str:
    return f"""
        SELECT * EXCLUDE (recent, lowest, highest),
               CASE WHEN recent IS NULL THEN {NAN} WHEN lowest = highest THEN 0 ELSE
                   ln(2) * list_entropy(list_transform(
                       recent, lambda x: least(floor((x - lowest) / (highest - lowest) * 7), 6)
                   ))
               END AS {column}_entropy_50
        FROM (
            SELECT *, list_min(recent) AS lowest, list_max(recent) AS highest
            FROM (SELECT *, {frame(column, 50)} AS recent FROM ({query}))
        )
    """


def with_skewness(query: str, column: str) -> str:
    return f"""
        SELECT * EXCLUDE (recent, moves, centre, skew),
               CASE WHEN recent IS NULL OR list_min(recent) = list_max(recent) THEN {NAN}
                    WHEN abs(skew) < 1e-6 THEN 0 ELSE skew END AS {column}_skewness_50
        FROM (
            SELECT *, list_avg(list_transform(moves, lambda x: pow(x - centre, 3)))
                      / pow(list_avg(list_transform(moves, lambda x: pow(x - centre, 2))), 1.5)
                      * sqrt(50 * 49) / 48 AS skew
            FROM (
                SELECT *, list_avg(moves) AS centre FROM (
                    SELECT *, list_transform(recent, lambda x: x - {column}) AS moves
                    FROM (SELECT *, {frame(column, 50)} AS recent FROM ({query}))
                )
            )
        )
    """


def table_report(tables: dict[tuple[str, str], str], time: str = "ts") -> str:
    """Build a query that reports the row count and time range for each job and layer."""
    return " UNION ALL ".join(f"""
        SELECT '{job}' AS job, '{layer}' AS layer, count(*) AS n_rows,
               min({time}) AS first_ts, max({time}) AS last_ts
        FROM ({query})
        """ for (job, layer), query in tables.items())
