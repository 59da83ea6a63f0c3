"""As-of joins: match each row to the latest row of another series at or before its timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed,
    floor_time,
    shift_time,
)
from barloom.functions.values import quoted
from barloom.operators.dedupe import first_per_key, union_all
from barloom.operators.slices import (
    with_previous_max,
    with_range_slice,
    with_time_slice,
)
from barloom.session import broadcast_if_small


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    right_time: str,
    left_time: str = "ts",
    span: timedelta | None = DAY,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Matches have no age limit. All appended values come from the matched row, or are null if there
    is none. Apart from the join keys in ``by``, the two sides must not share column names.

    Both sides are unioned and processed in time slices of length ``span``, so no key ends up in a
    single task. If the time range is unbounded, pass None to slice into equal ranges instead.
    """
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (*by, right_time)),
    ]
    if duplicate_cols := set(right_cols) & set(left.columns):
        raise ValueError(
            f"both sides of the as-of join have the columns {sorted(duplicate_cols)}"
        )

    # Structs sort by their first field, so the running max is the latest right row.
    candidates = right.dropna(subset=[*by, right_time]).select(
        *by, F.col(right_time).alias(left_time), F.struct(*right_cols).alias("_answer")
    )
    timeline = union_all([left, candidates])
    if span is None:
        timeline = with_range_slice(timeline, [*by, left_time])
    else:
        timeline = with_time_slice(timeline, span, left_time)
    is_left = F.col("_answer").isNull()
    matches = with_previous_max(timeline, by, [left_time, is_left], "_answer", "_match")
    return matches.filter(is_left).selectExpr(*map(quoted, left.columns), "_match.*")


def overlay(
    bars: DataFrame,
    series: DataFrame,
    symbol: str,
    columns: Mapping[str, str],
    *,
    time_as: str,
    age_as: str | None = None,
    at: str = "ts",
    span: timedelta | None = DAY,
) -> DataFrame:
    """As-of join one low-frequency series to the bars of every symbol.

    ``columns`` maps the series' column names to output names. The matched row's timestamp is
    added as ``time_as`` and, optionally, its age in hours as ``age_as``.

    Matches are computed once per distinct timestamp and joined back, so thousands of symbols need
    only one sorted pass. The bars are not shuffled if the matches are small enough to broadcast.
    """
    renamed_cols = (
        F.col(old).alias(new) for old, new in {"ts": time_as, **columns}.items()
    )
    lookup = series.filter(F.col("symbol") == symbol).select("symbol", *renamed_cols)
    times = bars.select(at).distinct().withColumn("symbol", F.lit(symbol))
    matches = asof_join(
        times, lookup, by=["symbol"], left_time=at, right_time=time_as, span=span
    )
    non_null_matches = broadcast_if_small(
        matches.dropna(subset=[time_as]).drop("symbol")
    )
    joined = bars.join(non_null_matches, at, "left").selectExpr(
        *map(quoted, [*bars.columns, time_as, *columns.values()])
    )
    return joined.withColumn(age_as, elapsed(time_as, at, HOUR)) if age_as else joined


def overlay_point_in_time(
    bars: DataFrame,
    series: DataFrame,
    symbol: str,
    columns: Mapping[str, str],
    *,
    time_as: str,
    age_as: str | None = None,
) -> DataFrame:
    """Like ``overlay``, but match only up to the series' high-water mark when the bar was ingested.

    Both sides need an ``ingested_at`` column. For an append-only series, a bar that is processed
    late or reprocessed after a restart gets the same match as if it had been processed on time.
    """
    arrivals = series.select(
        "symbol", F.col("ingested_at").alias("ts"), F.col("ts").alias("end")
    )
    # Bars share start times, but each has its own ingestion time.
    with_series_end = overlay(
        bars,
        arrivals,
        symbol,
        {"end": "_end"},
        time_as="_grown_at",
        at="ingested_at",
        span=None,
    )
    cutoff = F.when(F.col("_end").isNotNull(), F.least("ts", "_end"))
    with_cutoff = with_series_end.withColumn("_horizon", cutoff).drop(
        "_end", "_grown_at"
    )
    joined = overlay(
        with_cutoff, series, symbol, columns, time_as=time_as, at="_horizon"
    )
    if age_as:
        joined = joined.withColumn(age_as, elapsed(time_as, "ts", HOUR))
    return joined.drop("_horizon")


def latest_at_each_step(series: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Downsample a series to the rows that bars starting at multiples of ``step`` can match."""
    ceil_ts = floor_time(shift_time("ts", step - MICROSECOND), step)
    newest_first = -F.unix_micros("ts")
    bucketed = series.withColumn("_step", ceil_ts)
    return first_per_key(bucketed, ["symbol", "_step"], [newest_first]).drop("_step")
