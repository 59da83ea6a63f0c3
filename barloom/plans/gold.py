"""Build a strategy's gold table, either in full or incrementally one bar at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.features import Feature, add_features, lookback_of
from barloom.features.first_bar import IS_FIRST, FirstBar
from barloom.functions.time import (
    DAY,
    MINUTE,
    Timeframe,
    elapsed_millis,
    timestamp_literal,
    shift_time,
)
from barloom.operators.bars import closed_bars, resample
from barloom.operators.dedupe import SERIES_KEY, union_all
from barloom.operators.explore import select_series
from barloom.operators.spans import Spans
from barloom.plans.shared import BarBuilder, get_bar_builder
from barloom.session import (
    broadcast_if_small,
    materialise_and_count,
    is_single_partition,
    materialise,
)
from barloom.storage import Lake, Table, TableSpec, catalog

# Adds columns to the bars of all symbols. It runs on every build, including every live
# micro-batch, and must preserve the input rows and columns. Added columns with a leading
# underscore are temporary feature inputs and are not stored.
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Strategy:
    """The definition of a gold table, shared by batch rebuilds and live jobs.

    It covers the given ``symbols`` of its source, or all symbols by default. Live jobs also write
    the ``published`` measures of each new bar to the strategy's JSON feed. ``overlays`` lists the
    tables that the transform reads, so that jobs can keep them up to date.

    A new overlay row invalidates every bar, unless the transform reads only the ``overlay_series``
    and only up to each bar's start. If it reads them as of each bar's build time (``as_known``),
    live bars wait until all landed overlay rows are stored.
    """

    name: str
    source: TableSpec
    timeframe: Timeframe
    features: Sequence[Feature] = ()
    transform: Transform | None = None
    published: Sequence[str] = ()
    symbols: Sequence[str] = ()
    overlays: Sequence[TableSpec] = ()
    overlay_series: Sequence[str] = ()
    as_known: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "timeframe", Timeframe(self.timeframe))

    @property
    def gold(self) -> TableSpec:
        """The spec of this strategy's gold table."""
        return catalog.gold(self.name, self.timeframe)

    @property
    def tail_length(self) -> int:
        """The number of lookback bars per symbol; at least one, to detect existing history."""
        return max(lookback_of(self.features), 1)

    def as_tail(self, lookbacks: Sequence[DataFrame]) -> DataFrame:
        """Union lookback bars, keeping only the series key and the feature inputs and outputs."""
        feature_columns = {
            name
            for feature in self.features
            for name in (*feature.inputs, *feature.outputs)
        }
        return union_all(
            [
                bars.drop(*set(bars.columns) - {*SERIES_KEY, *feature_columns})
                for bars in lookbacks
            ]
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the symbols that this strategy covers."""
        return select_series(rows, self.symbols)

    def enrich(
        self, bars: DataFrame, lookback_bars: DataFrame | None = None
    ) -> DataFrame:
        """Apply the transform, then compute features, resuming from ``lookback_bars`` if given."""
        input_columns = bars.columns
        single_partition = is_single_partition(bars)
        if self.transform:
            bars = self.transform(materialise(bars))
        temp_columns = [
            name
            for name in bars.columns
            if name.startswith("_") and name not in input_columns
        ]
        if self.features:
            features = [*self.features, FirstBar()]
            step = self.timeframe.length
            bars = add_features(
                bars, features, step=step, stored=lookback_bars, short=single_partition
            )
            bars = bars.withColumn(IS_FIRST, F.col(IS_FIRST) == 1)
        return bars.drop(*temp_columns)


def with_audit_columns(
    bars: DataFrame, timeframe: Timeframe, built_at: Column, live: Column
) -> DataFrame:
    """Add the audit columns. Latency, from bar close to build time, is set only for live bars."""
    return bars.withColumns(
        {
            "ts_close": timeframe.end("ts"),
            "ingested_at": built_at,
            "live": live,
            "latency_ms": F.when(live, elapsed_millis(timeframe.end("ts"), built_at)),
        }
    )


def build_gold_bars(
    minutes: DataFrame,
    strategy: Strategy,
    clock: datetime,
    bar_builder: BarBuilder = closed_bars,
) -> DataFrame:
    """Build closed bars over the full history, with the transform, features and audit columns."""
    timeframe = strategy.timeframe
    bars = bar_builder(strategy.select(minutes), timeframe, clock)
    return with_audit_columns(
        strategy.enrich(bars), timeframe, timestamp_literal(clock), live=F.lit(False)
    )


def rebuild_gold(lake: Lake, strategy: Strategy, clock: datetime) -> Table:
    """Rebuild a gold table from its full silver source, upserting new and changed bars."""
    source = lake.table(strategy.source)
    target = lake.table(strategy.gold)
    if source.exists():
        bar_builder = get_bar_builder(lake, strategy)
        bars = build_gold_bars(
            source.scan(strategy.symbols), strategy, clock, bar_builder
        )
        target.upsert(bars, ignoring=["ingested_at"])
    return target


def rebuild_to_last_minute(lake: Lake, strategy: Strategy) -> None:
    """Rebuild a gold table up to the event time a live job would have reached, ignoring the clock.

    For each symbol, this covers bars whose final minute silver has reached, plus any later bars
    already in gold. Their ``ingested_at`` is the symbol's latest ingestion time in silver.
    """
    source = lake.table(strategy.source)
    target = lake.table(strategy.gold)
    if not source.exists():
        return
    timeframe = strategy.timeframe
    minutes = source.scan(strategy.symbols)
    silver_ends = minutes.withColumn("end", timeframe.start(shift_time("ts", MINUTE)))
    gold_ends = target.scan(strategy.symbols).select(
        "symbol", timeframe.end("ts").alias("end")
    )
    cutoffs = union_all([silver_ends, gold_ends]).groupBy("symbol")
    cutoffs = cutoffs.agg(
        F.max("end").alias("_end"), F.max("ingested_at").alias("_built_at")
    )
    bars = (
        resample(minutes, timeframe)
        .join(broadcast_if_small(cutoffs), "symbol")
        .filter("ts < _end")
    )
    bars_with_audit = with_audit_columns(
        bars, timeframe, F.col("_built_at"), live=F.lit(False)
    )
    target.upsert(
        strategy.enrich(bars_with_audit.drop("_end", "_built_at")),
        ignoring=["ingested_at"],
    )


def read_lookback_bars(
    lake: Lake, strategy: Strategy, cutoffs: DataFrame, *, or_later: bool = False
) -> DataFrame | None:
    """Read the gold bars needed to resume features for each ``symbol``, before its ``end``.

    With ``or_later``, read the symbol's latest bars overall and use ``end`` only as a scan hint.
    """
    table = lake.table(strategy.gold)
    n_bars = strategy.tail_length
    if not table.exists():
        return None
    # Allow for a long weekend and thin trading; symbols with larger gaps are scanned further back.
    initial_lookback = 2 * n_bars * strategy.timeframe.length + 4 * DAY
    end = timestamp_literal(None) if or_later else F.col("end")
    spans = Spans(
        cutoffs.withColumns({"start": shift_time("end", -initial_lookback), "end": end})
    )
    return table.latest(n_bars, spans, is_first=IS_FIRST)


def enrich_new_bars(
    lake: Lake, strategy: Strategy, bars: DataFrame
) -> DataFrame | None:
    """Enrich new bars, resuming each symbol's features from gold. Return None for empty input."""
    bars, n_bars = materialise_and_count(bars)
    if n_bars == 0:
        return None
    cutoffs = bars.groupBy("symbol").agg(F.min("ts").alias("end"))
    lookback_bars = (
        read_lookback_bars(lake, strategy, cutoffs) if strategy.features else None
    )
    return strategy.enrich(bars, lookback_bars)


def build_closed_bar(lake: Lake, strategy: Strategy, clock: datetime) -> None:
    """Build the latest closed bar for each symbol that has minute data for it but no gold bar yet.

    Schedule this job just after each bar close. It reads one bar's minutes and a short lookback
    from gold, and never updates a bar: ``updates.update_gold`` handles late-arriving minutes.
    """
    timeframe = strategy.timeframe
    end = timeframe.floor(clock)
    start = end - timeframe.length
    minutes = lake.table(strategy.source).scan(strategy.symbols, start, end)
    existing_bars = lake.table(strategy.gold).scan(strategy.symbols, start, start)
    missing_bars = closed_bars(minutes, timeframe, clock).join(
        existing_bars, "symbol", "left_anti"
    )
    bars_with_audit = with_audit_columns(
        missing_bars, timeframe, timestamp_literal(clock), live=F.lit(True)
    )
    if (enriched := enrich_new_bars(lake, strategy, bars_with_audit)) is not None:
        lake.table(strategy.gold).upsert(enriched)
