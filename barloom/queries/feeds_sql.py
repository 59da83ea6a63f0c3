"""SQL equivalents of the queries in ``feeds``."""

from barloom.queries.prices_sql import SILVER_EXCHANGE_BARS
from barloom.queries.sql_parts import (
    BAR_PRICES,
    AS_OF_TIME,
    NAN,
    PRICES,
    YEAR_MONTH,
    clean_measures,
    closed_bars,
    expand_template,
    feed_items,
    finite_or_nan,
    deduplicate_by_arrival,
    first_row_per_key,
    frame,
    json_at,
    json_number,
    text,
)

_ARRIVAL_ORDER = "ingested_at, payload_id, place"
_NUMERIC_VALUE = f"TRY_CAST(replace(trim({text('Value')}), ',', '') AS DOUBLE)"
_REPORT_KEYS = f"""
    {text("state_alpha")} AS state_code,
    TRY_CAST(regexp_extract({text("year")}, '^-?[0-9]+$') AS INT) AS year
"""
_NAN_AVERAGES = expand_template(f"{NAN} AS @", ("avg_gas", "avg_time", "avg_tx"))

MACRO_OBSERVATIONS = f"""
    SELECT symbol, timezone('America/New_York', day + TIME '16:30:00') AS ts,
           {finite_or_nan(json_number("value"))} AS value, {_ARRIVAL_ORDER}
    FROM (
        SELECT *, TRY_CAST({text("date")} AS DATE) AS day
        FROM ({feed_items("macro", "observations")})
    )
    WHERE day BETWEEN DATE '2010-01-01' AND DATE '2026-06-03'
"""

INGEST_MACRO_RELEASES = f"""
    SELECT symbol, ts, value, {YEAR_MONTH}, ingested_at FROM ({deduplicate_by_arrival(MACRO_OBSERVATIONS)})
"""

_WEATHER_MEASURES = ("temp_max", "temp_min", "precip", "wind_speed_max")
_WEATHER_DAYS = f"""
    SELECT symbol, TRY_CAST(day ->> '$' AS DATE)::TIMESTAMPTZ AS ts,
           {expand_template(finite_or_nan("TRY_CAST(@ ->> '$' AS DOUBLE)") + " AS @", _WEATHER_MEASURES)},
           {_ARRIVAL_ORDER}
    FROM (
        SELECT symbol, received_at AS ingested_at, response_id AS payload_id,
               generate_subscripts({json_at("$.daily.time[*]")}, 1) AS place,
               unnest({json_at("$.daily.time[*]")}) AS day,
               unnest({json_at("$.daily.temperature_2m_max[*]")}) AS temp_max,
               unnest({json_at("$.daily.temperature_2m_min[*]")}) AS temp_min,
               unnest({json_at("$.daily.precipitation_sum[*]")}) AS precip,
               unnest({json_at("$.daily.wind_speed_10m_max[*]")}) AS wind_speed_max
        FROM feed_responses WHERE feed = 'weather'
    )
"""

INGEST_DAILY_WEATHER = (
    f"SELECT * FROM ({deduplicate_by_arrival(_WEATHER_DAYS)}) WHERE ts IS NOT NULL"
)

_ACREAGE_RECORDS = f"""
    SELECT {_REPORT_KEYS}, upper(symbol) AS commodity,
           coalesce(trim(nullif({text("class_desc")}, '')), 'ALL') AS class_desc,
           {finite_or_nan(_NUMERIC_VALUE)} AS planted_acres, {_ARRIVAL_ORDER}
    FROM ({feed_items("acreage", "data")})
    WHERE {text("reference_period_desc")} = 'YEAR' AND {text("Value")} IS NOT NULL
      AND state_code <> '' AND year BETWEEN 2010 AND 2026
"""

INGEST_PLANTED_ACREAGE = f"""
    SELECT state_code, commodity, class_desc, year,
           (year || CASE commodity || '/' || upper(class_desc)
               WHEN 'WHEAT/WINTER' THEN '-01-12'
               WHEN 'WHEAT/SPRING, (EXCL DURUM)' THEN '-06-30'
               WHEN 'WHEAT/DURUM' THEN '-06-30'
               WHEN 'CORN/ALL' THEN '-06-30'
               WHEN 'SOYBEANS/ALL' THEN '-06-30'
               ELSE '-07-01' END || ' 16:00:00+00')::TIMESTAMPTZ AS ts,
           planted_acres
    FROM ({deduplicate_by_arrival(_ACREAGE_RECORDS, "state_code, commodity, class_desc, year")})
"""

_GAS_ROWS = f"""
    SELECT symbol, TRY_CAST({text("timestamp_1h")} AS TIMESTAMPTZ) AS ts,
           {expand_template(f"TRY_CAST(coalesce({text('@')}, {text('@_gwei')}) AS DOUBLE) AS @")}, {_ARRIVAL_ORDER}
    FROM ({feed_items("gas_query", "result.rows")})
    WHERE ts BETWEEN TIMESTAMPTZ '2020-01-01 00:00:00+00' AND {AS_OF_TIME}
"""

INGEST_GAS_HISTORY = f"""
    SELECT symbol, ts, open, high, low, close, {_NAN_AVERAGES}
    FROM ({clean_measures(deduplicate_by_arrival(_GAS_ROWS), PRICES)})
"""

GAS_SNAPSHOTS = f"""
    SELECT symbol, coalesce(TRY_CAST({text("timestamp")} AS TIMESTAMPTZ), received_at) AS ts,
           coalesce({json_number("speeds[0].maxFeePerGas")}, {NAN}) AS price,
           coalesce({json_number("avgGas")}, 0) AS avg_gas,
           coalesce({json_number("avgTime")}, 0) AS avg_time,
           coalesce({json_number("avgTx")}, 0) AS avg_tx,
           received_at AS ingested_at, snapshot_id AS payload_id, 1 AS place
    FROM (SELECT *, {json_at("$")} AS item FROM gas_snapshots)
    WHERE coalesce({expand_template(text("@"), ("timestamp", "speeds", "avgGas", "avgTime", "avgTx"))})
          IS NOT NULL
"""

_SAMPLE_POINTS = f"SELECT symbol, ts, {expand_template('price AS @')} FROM ({deduplicate_by_arrival(GAS_SNAPSHOTS)})"

GAS_HOURLY_BARS = f"""
    SELECT * EXCLUDE (ts_close)
    FROM ({clean_measures(closed_bars(_SAMPLE_POINTS, 60, BAR_PRICES), PRICES)})
"""

_GAS_SOURCES = f"""
    SELECT *, 1 AS priority FROM ({INGEST_GAS_HISTORY})
    UNION ALL BY NAME
    SELECT *, 2 AS priority FROM ({GAS_HOURLY_BARS})
"""

COMPOSITE_GAS = f"""
    SELECT symbol, ts, open, high, low, close, {_NAN_AVERAGES}
    FROM ({first_row_per_key(_GAS_SOURCES, "symbol, ts", "priority")})
"""

_GAS_CANDLES = f"""
    SELECT symbol,
           CASE WHEN stamp IS NULL THEN ingested_at
                WHEN regexp_full_match(stamp, '[0-9]+') THEN to_timestamp(stamp::BIGINT)
                WHEN regexp_full_match(stamp, '.*T.*(Z|[+-][0-9:]+)')
                THEN TRY_CAST(stamp AS TIMESTAMPTZ) END AS ts,
           {expand_template(json_number("gasPrice.@") + " AS @")},
           coalesce({json_number("samples")}, 0)::BIGINT AS samples, {_ARRIVAL_ORDER}
    FROM (SELECT *, {text("timestamp")} AS stamp FROM ({feed_items("gas_candles", "candles")}))
    WHERE json_type(item, '$.gasPrice') = 'OBJECT' AND ts IS NOT NULL
"""

PARSE_GAS_CANDLES = (
    f"SELECT * EXCLUDE (ingested_at) FROM ({deduplicate_by_arrival(_GAS_CANDLES)})"
)

_PROGRESS_RECORDS = f"""
    SELECT {_REPORT_KEYS}, {text("short_desc")} AS short_desc,
           TRY_CAST({text("week_ending")} AS DATE) AS week_ending,
           CASE WHEN isfinite({json_number("Value")}) THEN {json_number("Value")} END AS pct, {_ARRIVAL_ORDER}
    FROM ({feed_items("crop_progress", "data")})
    WHERE contains(short_desc, 'WINTER') AND state_code <> ''
      AND year IS NOT NULL AND week_ending IS NOT NULL
"""

PARSE_CROP_PROGRESS = f"""
    SELECT * EXCLUDE (ingested_at)
    FROM ({deduplicate_by_arrival(_PROGRESS_RECORDS, "state_code, year, short_desc, week_ending")})
"""

_YIELD_RECORDS = f"""
    SELECT {_REPORT_KEYS}, {text("county_name")} AS county, {_NUMERIC_VALUE} AS yield_bu_acre,
           {_ARRIVAL_ORDER}
    FROM ({feed_items("crop_yield", "data")})
    WHERE contains({text("short_desc")}, 'WINTER') AND state_code <> '' AND county <> ''
      AND year IS NOT NULL AND isfinite(yield_bu_acre)
"""

PARSE_COUNTY_YIELDS = f"""
    SELECT state_code, county, year, yield_bu_acre
    FROM ({deduplicate_by_arrival(_YIELD_RECORDS, "state_code, county, year")})
"""

CROP_STAGE_DATES = f"""
    SELECT state_code, year,
           min(week_ending) FILTER (short_desc ILIKE '%headed%' AND pct >= 50) AS headed_date,
           min(week_ending) FILTER (short_desc ILIKE '%harvested%' AND pct >= 50) AS harvested_date
    FROM ({PARSE_CROP_PROGRESS})
    GROUP BY state_code, year
"""

ASOF_GAS_MINUTES = f"""
    SELECT m.symbol, m.ts, m.close, g.ts AS gas_ts, g.price AS gas_price, g.avg_gas,
           (epoch_us(m.ts) - epoch_us(g.ts)) / 3600e6 AS gas_age_hours
    FROM ({SILVER_EXCHANGE_BARS}) AS m
    ASOF LEFT JOIN (FROM ({deduplicate_by_arrival(GAS_SNAPSHOTS)}) WHERE symbol = 'MAIN') AS g
        ON g.ts <= m.ts
"""

ROLLING_STRESS = f"""
    SELECT symbol AS state_code, ts, precip_30d,
           avg(precip_30d) OVER (PARTITION BY symbol) AS baseline,
           (baseline - precip_30d) / baseline AS stress
    FROM (SELECT *, list_sum({frame("precip", 30)}) AS precip_30d FROM ({INGEST_DAILY_WEATHER}))
    WHERE precip_30d IS NOT NULL
    QUALIFY baseline <> 0
"""

CLIMATOLOGY_STRESS = f"""
    SELECT * REPLACE (CASE WHEN abs(stress) < 1e-9 THEN 0 ELSE stress END AS stress)
    FROM (
        SELECT *, avg(precip_90d) OVER (PARTITION BY state_code, dayofyear(ts)) AS climatology,
               (climatology - precip_90d) / nullif(climatology, 0) AS stress
        FROM (
            SELECT symbol AS state_code, ts, list_sum({frame("precip", 30)}) AS precip_30d,
                   list_sum({frame("precip", 90)}) AS precip_90d
            FROM ({INGEST_DAILY_WEATHER})
        )
    )
"""

ASOF_ACREAGE_BY_STATE = f"""
    SELECT * FROM (
        SELECT d.state_code, d.ts, d.stress, max(r.ts) AS released_at,
               arg_max(r.planted_acres, r.ts) AS planted_acres
        FROM ({ROLLING_STRESS}) AS d
        JOIN ({INGEST_PLANTED_ACREAGE}) AS r ON r.state_code = d.state_code AND r.ts <= d.ts
        WHERE r.commodity = 'WHEAT' AND r.class_desc = 'WINTER'
        GROUP BY ALL
    )
    WHERE NOT isnan(planted_acres)
"""

WEIGHTED_STRESS_INDEX = f"""
    SELECT ts, sum(stress * planted_acres) / nullif(sum(planted_acres), 0) AS stress_index,
           sum(planted_acres) AS total_acres, count(DISTINCT state_code) AS n_states
    FROM ({ASOF_ACREAGE_BY_STATE})
    GROUP BY ts
"""
