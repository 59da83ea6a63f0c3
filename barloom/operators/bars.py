"""Resample minute candles and single-price samples into OHLC bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe, timestamp_literal
from barloom.operators.cleaning import PRICES
from barloom.session import get_input_bytes

# About 150,000 minute rows in Parquet. Each task holds the resulting bars for all timeframes.
MINUTE_BYTES_PER_TASK = 4 << 20


def bar_aggregates(
    columns: Sequence[str], first: str = "ts", last: str = "ts", over: str = ""
) -> list[Column]:
    """Return aggregates that roll up rows, each spanning ``first`` to ``last``, into one bar.

    Open and close come from the first and last row even if NaN, since a substitute would be a
    price from a different time. High and low ignore NaN. Volume is NaN if any input volume is.

    Pass an SQL window clause as ``over`` to compute the running bar on every row.
    """
    agg_exprs = {
        "open": f"min_by(open, {first}) {over}",
        "high": f"coalesce(max(nanvl(high, NULL)) {over}, double('NaN'))",
        "low": f"coalesce(min(nanvl(low, NULL)) {over}, double('NaN'))",
        "close": f"max_by(close, {last}) {over}",
    }
    if "volume" in columns:
        agg_exprs["volume"] = f"sum(volume) {over}"
    agg_exprs["n_minutes"] = (
        f"{'sum(n_minutes)' if 'n_minutes' in columns else 'count(*)'} {over}"
    )
    return [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]


def resample(
    minutes: DataFrame, timeframe: Timeframe | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate minutes or finer-grained bars into one bar per symbol and non-empty interval.

    Extra columns are dropped except for those in ``keep``, which must be constant within a bar.
    """
    bar_start = Timeframe(timeframe).start("ts").alias("ts")
    return minutes.groupBy("symbol", bar_start, *keep).agg(
        *bar_aggregates(minutes.columns)
    )


def late_bars(
    minutes: DataFrame, timeframe: Timeframe | str, since: datetime
) -> DataFrame:
    """Fully recompute the bars that contain a minute ingested at or after ``since``.

    ``is_new`` is true if all of a bar's minutes are late, and false if late minutes revise it.
    """
    is_late = F.col("ingested_at") >= timestamp_literal(since)
    late_flags = F.bool_and(is_late).alias("is_new"), F.bool_or(is_late).alias(
        "_is_late"
    )
    return (
        minutes.groupBy("symbol", Timeframe(timeframe).start("ts").alias("ts"))
        .agg(*bar_aggregates(minutes.columns), *late_flags)
        .filter("_is_late")
        .drop("_is_late")
    )


def _repartition_by_symbol_and_day(minutes: DataFrame) -> DataFrame:
    with_day = minutes.withColumn("_day", Timeframe.D1.start("ts"))
    if not (n_tasks := get_input_bytes(minutes) // MINUTE_BYTES_PER_TASK):
        return with_day.repartition("symbol", "_day")
    parallelism = minutes.sparkSession.sparkContext.defaultParallelism
    return with_day.repartition(max(n_tasks + 1, parallelism), "symbol", "_day")


def resample_many(
    minutes: DataFrame, timeframes: Sequence[Timeframe | str]
) -> DataFrame:
    """Resample to several timeframes in one scan, identified by a ``timeframe`` column.

    No bar crosses midnight, so one shuffle by symbol and day covers all timeframes. Minutes are
    aggregated only to the finest timeframes, and the rest are rolled up from those bars. The
    partition count scales with the input file size, which keeps memory per task bounded.
    """
    targets = sorted(
        {Timeframe(value) for value in timeframes}, key=lambda tf: tf.length
    )
    base_by_target = {
        target: next(
            base for base in targets if target.length % base.length == timedelta(0)
        )
        for target in targets
    }

    def build_interval(timeframe: Timeframe) -> Column:
        return F.struct(
            F.lit(timeframe.value).alias("timeframe"), timeframe.start("ts").alias("ts")
        )

    def aggregate(df: DataFrame, intervals: Column) -> DataFrame:
        return (
            df.withColumn("_interval", F.explode(intervals))
            .groupBy("_interval.timeframe", "symbol", "_day", "_interval.ts")
            .agg(*bar_aggregates(df.columns))
        )

    def build_rollup_intervals(base: Timeframe) -> Column:
        intervals = [
            build_interval(target)
            for target in targets
            if base_by_target[target] is base
        ]
        return F.when(F.col("timeframe") == base.value, F.array(*intervals))

    bases = [base for base in targets if base_by_target[base] is base]
    partitioned = _repartition_by_symbol_and_day(minutes)
    base_bars = aggregate(partitioned, F.array(*map(build_interval, bases)))
    return aggregate(base_bars, F.coalesce(*map(build_rollup_intervals, bases))).drop(
        "_day"
    )


def samples_to_ohlc(samples: DataFrame) -> DataFrame:
    """Replace ``price`` with open, high, low and close columns that all hold its value."""
    return samples.withColumns(dict.fromkeys(PRICES, F.col("price"))).drop("price")


def samples_to_bars(samples: DataFrame, timeframe: Timeframe | str) -> DataFrame:
    """Resample a series with one ``price`` per timestamp into bars, omitting empty intervals."""
    return resample(samples_to_ohlc(samples), timeframe).drop("n_minutes")


def filter_to_closed_bars(
    df: DataFrame, timeframe: Timeframe | str, clock: datetime
) -> DataFrame:
    """Keep the rows whose bar has closed as of ``clock``, even if that bar is missing minutes.

    The filter is a simple bound on ``ts``, so it works for both minutes and bars and allows
    predicate pushdown.
    """
    return df.filter(F.col("ts") < timestamp_literal(Timeframe(timeframe).floor(clock)))


def closed_bars(
    minutes: DataFrame, timeframe: Timeframe | str, clock: datetime
) -> DataFrame:
    """Build the bars that have closed as of ``clock``."""
    return resample(filter_to_closed_bars(minutes, timeframe, clock), timeframe)
