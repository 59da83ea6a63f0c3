"""Build a strategy's bars from pushed minutes, keeping the open bar and features in keyed state.

For each symbol, the state holds the open bar and the latest closed bars with their feature inputs
and outputs. A partial bar is merged with later minutes using the regular bar aggregation, so a
skewed symbol's minutes are pre-aggregated across many tasks instead of being shuffled to one.

A symbol present in the state is *warm*: its bars close without reading silver or gold. No table has
rows after its latest candle, so new rows are appended without checking for existing ones.
Any other symbol is *cold*. Its state is initialised once from the tables, after which it is warm.
Compatible strategies with no state (e.g. on the first run) share the history read and resampling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import MINUTE, timestamp_literal, shift_time
from barloom.operators.arrivals import bar_closings
from barloom.operators.bars import resample
from barloom.operators.cleaning import MEASURES, clean
from barloom.operators.dedupe import SERIES_KEY, union_all
from barloom.operators.slices import latest_per_key
from barloom.operators.spans import Spans
from barloom.plans.gold import Strategy, read_lookback_bars
from barloom.plans.settings import signature
from barloom.plans.shared import Result, SharedBars
from barloom.session import (
    MAX_BROADCAST_BYTES,
    materialise_and_count,
    materialise_with_stats,
    is_single_partition,
    part_of,
    size_in_bytes,
)
from barloom.storage import Lake, TableSpec, catalog
from barloom.streaming.emit import IS_NEW_BAR, publish_new_bars
from barloom.streaming.state import VersionedStateStore

_IS_OPEN = "_is_open"
_BAR_COLUMNS = (*SERIES_KEY, *MEASURES, "n_minutes")
_MINUTE_TABLES = (catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE)


def get_bar_state(lake: Lake, strategy: Strategy) -> VersionedStateStore:
    """Return the strategy's state store, which mirrors the minute tables and its gold table."""
    mirrored_tables = (*_MINUTE_TABLES, strategy.gold)
    return VersionedStateStore(
        lake, strategy.gold.name, signature(strategy), mirrored_tables
    )


def preceding_candle_ts() -> Column:
    """Return the timestamp of the candle preceding a group of accepted candles.

    The result is null if the group contains the symbol's first candle.
    """
    return F.min_by("previous_ts", "ts")


class BarStep:
    """Processes one micro-batch for one strategy. Must be created before the minutes are stored."""

    def __init__(
        self,
        lake: Lake,
        strategy: Strategy,
        state_store: VersionedStateStore,
        accepted: DataFrame,
        batch_id: int,
        shared: SharedBars,
    ):
        self._lake = lake
        self._strategy = strategy
        self._shared = shared
        self._state = state_store
        self._batch_id = batch_id
        self._accepted = strategy.select(accepted)
        self._kept = state_store.load(batch_id)
        self._filled = [
            spec
            for spec in (*_MINUTE_TABLES, strategy.gold)
            if lake.table(spec).exists()
        ]

        progress = self._measure_progress()
        stat_exprs = {"cold": "count_if(NOT is_warm)", "size": size_in_bytes(progress)}
        self._progress, stats = self._once(
            "progress", lambda: materialise_with_stats(progress, **stat_exprs)
        )
        self._has_cold = stats["cold"] > 0
        self._fits_broadcast = stats["size"] <= MAX_BROADCAST_BYTES
        self._is_small = (
            not self._has_cold
            and self._kept is not None
            and is_single_partition(self._kept)
        )

    @property
    def vouches_for_minutes(self) -> bool:
        """Whether the state guarantees that none of this micro-batch's minutes are stored yet."""
        return not self._has_cold and not self._strategy.symbols

    def finish(self, minutes: DataFrame, *, warm_start: bool = False) -> None:
        """Publish and write closed bars, then save the state. Call after ``minutes`` are stored."""
        if self._kept is None and not self._has_cold:
            return
        self._is_small &= is_single_partition(minutes)
        bars, stats = self._once(
            "bars",
            lambda: materialise_with_stats(
                self._bars(minutes, warm_start), closed=f"count_if(NOT {_IS_OPEN})"
            ),
            reads_gold=warm_start,
        )
        lookback_dfs = self._tails(bars)
        if stats["closed"]:
            lookback_dfs.append(self._close(bars, lookback_dfs))
        self._state.save(self._next_state(bars, lookback_dfs), self._batch_id)

    def _once(
        self, step_name: str, compute: Callable[[], Result], *, reads_gold: bool = False
    ) -> Result:
        """Share a result across compatible strategies, unless it uses this one's state or gold."""
        if self._kept is not None or reads_gold:
            return compute()
        return self._shared.once(self._strategy, step_name, compute)

    def _measure_progress(self) -> DataFrame:
        """Compute per-symbol progress from the previous open bar (``start``) to the current (``end``)."""
        timeframe = self._strategy.timeframe
        progress = self._accepted.groupBy("symbol").agg(
            timeframe.start(shift_time(preceding_candle_ts(), MINUTE)).alias("start"),
            timeframe.start(shift_time(F.max("ts"), MINUTE)).alias("end"),
            F.max("ts").alias("latest"),
            timeframe.start(F.coalesce(preceding_candle_ts(), F.min("ts"))).alias(
                "streamed_since"
            ),
            F.max("ingested_at").alias("received_at"),
        )
        if self._kept is None:
            return progress.withColumn("is_warm", F.lit(False))
        warm_symbols = self._kept.groupBy("symbol").agg(F.lit(True).alias("is_warm"))
        return progress.join(warm_symbols.hint("merge"), "symbol", "left").fillna(
            {"is_warm": False}
        )

    def _lookup(self, progress: DataFrame) -> DataFrame:
        """Choose a hint for joining ``progress`` on symbol. A single-partition join needs no extra job."""
        if self._is_small:
            return progress.hint("shuffle_hash")
        return F.broadcast(progress) if self._fits_broadcast else progress

    def _of_symbols(self, df: DataFrame, progress: DataFrame) -> DataFrame:
        # Use an inner join: Spark would push a semi-join below the coalesce to one partition.
        joined = df.join(self._lookup(progress.select("symbol")), "symbol")
        return joined.coalesce(1) if self._is_small else joined

    def _bars(self, minutes: DataFrame, warm_start: bool) -> DataFrame:
        """Build open and newly closed bars with audit columns. Backfilled bars have null latency."""
        timeframe, bar_dfs = self._strategy.timeframe, []
        if self._kept is not None:
            new_minutes = clean(
                self._of_symbols(minutes, self._progress.filter("is_warm"))
            )
            new_minutes = new_minutes.withColumn("n_minutes", F.lit(1))
            partial_bars = (
                self._kept.filter(_IS_OPEN)
                .select(*_BAR_COLUMNS)
                .union(new_minutes.select(*_BAR_COLUMNS))
            )
            bar_dfs.append(resample(partial_bars, timeframe))
        if self._has_cold:
            silver = self._lake.table(self._strategy.source)
            bar_dfs.append(
                resample(silver.between(self._cold_spans(warm_start)), timeframe)
            )
        closings = bar_closings(self._accepted, timeframe)
        return (
            union_all(bar_dfs)
            .join(self._lookup(self._progress), "symbol", "left")
            .join(closings.hint("shuffle_hash"), list(SERIES_KEY), "left")
            .select(
                *_BAR_COLUMNS,
                timeframe.end("ts").alias("ts_close"),
                F.coalesce("ingested_at", "received_at").alias("ingested_at"),
                F.coalesce("live", F.lit(False)).alias("live"),
                "latency_ms",
                (F.col("ts") >= F.col("streamed_since")).alias(IS_NEW_BAR),
                F.coalesce(F.col("ts") >= F.col("end"), F.lit(True)).alias(_IS_OPEN),
            )
        )

    def _cold_spans(self, warm_start: bool) -> Spans:
        """Return each cold symbol's span, from its first unbuilt bar through its latest candle."""
        cold_symbols = self._progress.filter("NOT is_warm")
        start = F.col("start")
        if warm_start:
            new_symbols = cold_symbols.filter(start.isNull()).selectExpr(
                "symbol", "streamed_since AS end"
            )
            if (
                lookback_bars := read_lookback_bars(
                    self._lake, self._strategy, new_symbols
                )
            ) is not None:
                last_bar_end = self._strategy.timeframe.end(F.max("ts")).alias(
                    "reached"
                )
                cold_symbols = cold_symbols.join(
                    lookback_bars.groupBy("symbol").agg(last_bar_end), "symbol", "left"
                )
                start = F.coalesce(start, "reached")
        end = shift_time("latest", MINUTE)
        return Spans(
            cold_symbols.select("symbol", start.alias("start"), end.alias("end"))
        )

    def _tails(self, bars: DataFrame) -> list[DataFrame]:
        """Load the lookback bars preceding ``bars`` from the state, or from gold for cold symbols."""
        lookback_dfs = (
            [] if self._kept is None else [self._kept.filter(f"NOT {_IS_OPEN}")]
        )
        if self._has_cold and self._strategy.features:
            lookback_ends = bars.groupBy("symbol").agg(F.min("ts").alias("end"))
            lookback_ends = lookback_ends.join(
                self._progress.filter("NOT is_warm"), "symbol", "left_semi"
            )
            if (
                gold_lookback := read_lookback_bars(
                    self._lake, self._strategy, lookback_ends
                )
            ) is not None:
                # Materialise now: these rows are reused after the gold files may have been rewritten.
                lookback_dfs.append(materialise_and_count(gold_lookback)[0])
        return lookback_dfs

    def _close(self, bars: DataFrame, lookback_dfs: list[DataFrame]) -> DataFrame:
        """Enrich, publish and store the closed bars, and return them."""
        strategy, lookback_bars = self._strategy, None
        if lookback_dfs:
            lookback_bars = self._of_symbols(
                strategy.as_tail(lookback_dfs), self._progress
            )
        closed_bars = part_of(bars, bars.filter(f"NOT {_IS_OPEN}").drop(_IS_OPEN))
        enriched, _ = materialise_and_count(strategy.enrich(closed_bars, lookback_bars))
        publish_new_bars(self._lake, strategy, enriched, self._batch_id)
        gold = self._lake.table(strategy.gold)
        if self._has_cold and strategy.gold in self._filled:
            gold.upsert(
                part_of(enriched, enriched.drop(IS_NEW_BAR)), ignoring=["ingested_at"]
            )
        else:
            gold.append(part_of(enriched, enriched.drop(IS_NEW_BAR)))
        return enriched

    def _next_state(self, bars: DataFrame, lookback_dfs: list[DataFrame]) -> DataFrame:
        state_df = bars.filter(_IS_OPEN).select(*_BAR_COLUMNS, _IS_OPEN)
        if lookback_dfs:
            # At least one closed bar is retained so that a symbol with no open bar stays warm.
            lookback_length = self._strategy.tail_length
            closed_bars = latest_per_key(
                self._strategy.as_tail(lookback_dfs), ["symbol"], lookback_length
            )
            state_df = union_all(
                [state_df, closed_bars.withColumn(_IS_OPEN, F.lit(False))]
            )
        if self._has_cold and self._filled:
            state_df = state_df.join(self._stored_ahead(), "symbol", "left_anti")
        return state_df

    def _stored_ahead(self) -> DataFrame:
        """Return symbols with stored rows ahead of the stream. They stay cold until it catches up."""
        cold_symbols = self._progress.filter("NOT is_warm").selectExpr(
            "symbol", "end AS start", "latest"
        )
        spans_from_open_bar = Spans(
            cold_symbols.withColumn("end", timestamp_literal(None))
        )

        def find_symbols_ahead(spec: TableSpec) -> DataFrame:
            stored_keys = (
                self._lake.table(spec).between(spans_from_open_bar).select(*SERIES_KEY)
            )
            if spec in _MINUTE_TABLES:
                stored_keys = spans_from_open_bar.attach(stored_keys).filter(
                    "ts > latest"
                )
            return stored_keys.select("symbol")

        return union_all(list(map(find_symbols_ahead, self._filled))).distinct()
