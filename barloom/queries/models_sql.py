"""SQL equivalents of the ``models`` queries that do not require training."""

from barloom.queries.prices_sql import SILVER_EXCHANGE_BARS
from barloom.queries.sql_parts import SERIES_WINDOW, closed_bars

_FIVE_MINUTE_BARS = closed_bars(SILVER_EXCHANGE_BARS, 5)


def with_returns(source_sql: str) -> str:
    lag_exprs = ", ".join(
        f"lag(change, {lag}) OVER ({SERIES_WINDOW}) AS f{lag}" for lag in range(5)
    )
    return f"""
        SELECT *, {lag_exprs} FROM (
            SELECT *, CASE WHEN NOT isnan(close) AND NOT isnan(earlier) AND earlier <> 0
                           THEN (close - earlier) / earlier END AS change
            FROM (SELECT *, lag(close) OVER ({SERIES_WINDOW}) AS earlier FROM ({source_sql}))
        )
    """


SUPPLIED_SIGNAL = (
    "1 / (1 + exp(-(0.05 + 40 * f0 + 15 * f1 - 10 * f2 + 5 * f3 - 2 * f4)))"
)

BAR_RETURNS = with_returns(_FIVE_MINUTE_BARS)

DIRECTION_TRAINING_TABLE = f"""
    SELECT symbol, ts, f0, f1, f2, f3, f4, (next_close > close)::INT AS label,
           row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)
               <= ceil(count(*) OVER (PARTITION BY symbol) / 5) AS is_test
    FROM (SELECT *, lead(close) OVER ({SERIES_WINDOW}) AS next_close FROM ({BAR_RETURNS}))
    WHERE f0 + f1 + f2 + f3 + f4 IS NOT NULL AND NOT isnan(next_close)
"""

SCORE_DIRECTION = (
    f"SELECT symbol, ts, close, {SUPPLIED_SIGNAL} AS ml_signal FROM ({BAR_RETURNS})"
)
