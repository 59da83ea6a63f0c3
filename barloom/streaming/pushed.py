"""Streaming jobs that build a gap-filled minute series and gold bars from the exchange's push feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import MINUTE, from_micros, timestamp_literal, shift_time
from barloom.operators.arrivals import filter_advancing_from_previous
from barloom.operators.dedupe import (
    SERIES_KEY,
    arrival_order,
    first_arrival,
    sort_order,
    union_all,
)
from barloom.operators.spans import Span, Spans
from barloom.plans.gold import Strategy
from barloom.plans.ingest import (
    report_unreadable,
    store,
    store_in_bulk,
    store_initial_load,
)
from barloom.plans.prices import catch_up_exchange
from barloom.plans.shared import SharedBars
from barloom.session import (
    broadcast_if_small,
    materialise_and_count,
    materialise_with_stats,
    run_in_parallel,
)
from barloom.sources.payloads import filter_valid_records
from barloom.storage import Lake, Table, catalog
from barloom.streaming.deploy import deploy, get_job_name
from barloom.streaming.live_bars import BarStep, get_bar_state, preceding_candle_ts
from barloom.streaming.marks import split_marks, with_marks
from barloom.streaming.runner import LiveJob

# Returns all candles received from the history service so far, including duplicates.
HistoryLoader = Callable[[], DataFrame]


def gap_filler(lake: Lake, candles: DataFrame, history: HistoryLoader) -> LiveJob:
    """Create a job that stores in-order decoded ``candles`` and backfills gaps from ``history``.

    Duplicate and out-of-order candles are ignored. Minutes also absent from history stay missing.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _store_minutes(
            lake, _accept_candles(batch_df, from_the_beginning=False), history
        )

    return LiveJob(lake, "gap_filler", with_marks(candles, F.col("ts")), process_batch)


def create_push_strategy_job(
    lake: Lake,
    candles: DataFrame,
    *strategies: Strategy,
    history: HistoryLoader | None = None,
    warm_start: bool = False,
    catch_up_to: datetime | None = None,
    rebuild: bool = False,
) -> LiveJob:
    """Create a job that stores decoded ``candles`` and writes each strategy's bars as they close.

    A bar closes on its symbol's first candle at or after the bar's last minute. The open bar and
    features are kept in keyed state (``live_bars``), which can be restored from silver and gold, so
    a mid-bar restart loses no data. On restart, the job first rebuilds strategies that changed since
    the last start, or all strategies if ``rebuild`` is set.

    A symbol is initialised on its first candle: earlier minutes are backfilled from ``history``,
    which also fills gaps, and its gold bars are rebuilt from silver. With ``warm_start``, existing
    gold bars are kept and extended instead. Bars that ended before that candle are never published.

    After an outage, pass the current time as ``catch_up_to``. Every stored symbol is backfilled to
    that time from history, and gold is rebuilt, before any candle is read. Candles received earlier
    are ignored, and a symbol with no stored data starts from its first candle.
    """
    job_name = get_job_name(strategies, catalog.SILVER_EXCHANGE)
    if catch_up_to:
        if history is None:
            raise ValueError("catching up needs a history")
        candles = candles.filter(F.col("ingested_at") >= timestamp_literal(catch_up_to))
    catch_up_marks: DataFrame | None = None
    strategy_states = [
        (strategy, get_bar_state(lake, strategy)) for strategy in strategies
    ]

    def initialise_job() -> None:
        nonlocal catch_up_marks
        if catch_up_to:
            catch_up_marks = broadcast_if_small(
                catch_up_exchange(lake, history(), catch_up_to)
            )
        deploy(lake, job_name, strategies, rebuild=rebuild or catch_up_to is not None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = _accept_candles(batch_df, catch_up_marks is None, catch_up_marks)
        shared = SharedBars(lake, strategies)
        create_step = partial(
            BarStep, lake, accepted=accepted.candles, batch_id=batch_id, shared=shared
        )
        steps = run_in_parallel(
            lake.spark,
            *(partial(create_step, *step_args) for step_args in strategy_states),
        )
        are_new = any(step.vouches_for_minutes for step in steps)
        minutes = _store_minutes(lake, accepted, history, are_new=are_new)
        finish_step = partial(BarStep.finish, minutes=minutes, warm_start=warm_start)
        run_in_parallel(lake.spark, *(partial(finish_step, step) for step in steps))

    return LiveJob(
        lake, job_name, with_marks(candles, F.col("ts")), process_batch, initialise_job
    )


class _AcceptedBatch(NamedTuple):
    """A micro-batch's accepted candles, their time range, and its payloads if any failed to decode."""

    candles: DataFrame
    period: Span | None
    has_jumps: bool
    with_failures: DataFrame | None


def _accept_candles(
    batch_df: DataFrame,
    from_the_beginning: bool,
    catch_up_marks: DataFrame | None = None,
) -> _AcceptedBatch:
    """Select candles that advance their symbol's high-water mark, setting ``jumps`` after a gap.

    A symbol's ``last_ts`` in ``catch_up_marks`` is treated as a previously accepted candle.
    """
    decoded, marks, has_failures = split_marks(batch_df)
    candles = filter_valid_records(decoded).join(
        marks.select("symbol", "previous"), "symbol"
    )
    if catch_up_marks is not None:
        candles = candles.join(
            catch_up_marks.select("symbol", "last_ts"), "symbol", "left"
        )
        candles = candles.withColumn(
            "previous", F.greatest("previous", "last_ts")
        ).drop("last_ts")
    follows_gap = F.coalesce(
        F.col("ts") > shift_time("previous_ts", MINUTE), F.lit(from_the_beginning)
    )
    accepted, stats = materialise_with_stats(
        filter_advancing_from_previous(candles).withColumns(
            {"jumps": follows_gap, "filled": F.lit(False)}
        ),
        jumps="count_if(jumps)",
        first="unix_micros(min(ts))",
        last="unix_micros(max(ts))",
    )
    period = Span(None, from_micros(stats["first"]), from_micros(stats["last"]))
    return _AcceptedBatch(
        accepted,
        period if stats["count"] else None,
        stats["jumps"] > 0,
        decoded if has_failures else None,
    )


def _store_minutes(
    lake: Lake,
    accepted: _AcceptedBatch,
    history: HistoryLoader | None,
    *,
    are_new: bool = False,
) -> DataFrame:
    """Store and return the accepted candles together with any backfilled minutes."""
    tables = (catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE)

    def write_minutes() -> DataFrame:
        minutes = accepted.candles
        period = accepted.period
        if period is None:
            return minutes
        if history and accepted.has_jumps:
            bronze = lake.table(catalog.BRONZE_EXCHANGE)
            backfill_candidates = _filter_deliveries_in_gaps(minutes, history())
            if not bronze.exists():
                minutes = _build_initial_load(bronze, minutes, backfill_candidates)
                store_in_bulk(lake, minutes, *tables, laid_out=True)
                return minutes
            (minutes, _), period = (
                materialise_and_count(_backfill_gaps(minutes, backfill_candidates)),
                None,
            )
        if are_new:
            store_initial_load(lake, minutes, *tables)
        else:
            store(lake, minutes, *tables, period=period)
        return minutes

    def report_decode_failures() -> None:
        if accepted.with_failures is not None:
            report_unreadable(
                lake, catalog.BRONZE_EXCHANGE.name, accepted.with_failures
            )

    return run_in_parallel(lake.spark, write_minutes, report_decode_failures)[0]


def _filter_deliveries_in_gaps(accepted: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the historical candles that may fill a gap flagged by ``jumps``.

    Each symbol gets one span covering all its gaps, with no lower bound if its first candle is
    flagged. Filtering to that span and excluding accepted candles takes two equi-joins, whereas
    matching each gap separately would require a range join.
    """
    bounds = (
        shift_time(preceding_candle_ts(), MINUTE).alias("start"),
        F.max("ts").alias("end"),
    )
    spans = Spans(accepted.filter("jumps").groupBy("symbol").agg(*bounds))
    return spans.clip(history_df).withColumn("filled", F.lit(True))


def _backfill_gaps(accepted: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add the first-arriving historical candle for each minute missing from ``accepted``."""
    missing_minutes = first_arrival(history_df).join(
        accepted, list(SERIES_KEY), "left_anti"
    )
    return union_all([accepted, missing_minutes])


def _build_initial_load(
    table: Table, accepted: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Backfill all history like ``_backfill_gaps``, in the same shuffle that partitions a new table."""
    sort_columns = [F.col("filled"), *sort_order(arrival_order(history_df))]
    return table.first_per_key(
        union_all([accepted, history_df]), SERIES_KEY, sort_columns
    )
