"""Build a strategy's bars from polls, keeping pending bars and features in keyed state.

For each symbol, the state holds the latest page's timestamp, partial aggregates for the two bars a
later page may still request, and the latest built bars with their feature inputs and outputs.

A symbol is *warm* if it is in the state and its pages are no older than that timestamp. Its bars are
built from the partial aggregates and the micro-batch's newly inserted minutes, and appended without
reading gold. Any other symbol is *cold*: it is read from the tables, which also initialise its state.
Strategies with no state (e.g. on the first run) share the history read and resampling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe, timestamp_literal
from barloom.operators.dedupe import SERIES_KEY, union_all
from barloom.operators.requests import (
    bar_parts,
    build_requested_bars,
    last_bar_requests,
    compact_parts,
    moment,
    resample_parts,
)
from barloom.operators.slices import latest_per_key
from barloom.operators.spans import Spans
from barloom.plans.gold import Strategy, with_audit_columns, read_lookback_bars
from barloom.plans.settings import signature
from barloom.plans.shared import Result, SharedBars
from barloom.session import materialise_and_count, materialise_with_stats, part_of
from barloom.storage import Lake
from barloom.streaming.emit import IS_NEW_BAR, publish_new_bars
from barloom.streaming.state import VersionedStateStore

# Discriminator column for the three kinds of state row.
_KIND = "_kind"
_POLL, _PART, _BAR = "poll", "part", "bar"
_POLLED_AT = "_polled_at"


def get_poll_state(lake: Lake, strategy: Strategy) -> VersionedStateStore:
    """Return the strategy's state store, which mirrors its silver source and gold table."""
    mirrored_tables = (strategy.source, strategy.gold)
    return VersionedStateStore(
        lake, strategy.gold.name, signature(strategy), mirrored_tables
    )


class PollStep:
    """Processes one micro-batch for one strategy. Must be created before the minutes are stored."""

    def __init__(
        self,
        lake: Lake,
        strategy: Strategy,
        state_store: VersionedStateStore,
        batch_id: int,
        shared: SharedBars,
    ):
        self._lake = lake
        self._strategy = strategy
        self._shared = shared
        self._state = state_store
        self._batch_id = batch_id
        self._gold = lake.table(strategy.gold)
        self._kept = state_store.load(batch_id)
        # An open-ended span per cold symbol, starting at the first bar its pages may build.
        self._cold: Spans | None = None

    def finish(self, pages: DataFrame, inserted_minutes: DataFrame) -> None:
        """Build the bars requested by ``pages``. Call after ``inserted_minutes`` are in silver."""
        pages, inserted_minutes = map(self._strategy.select, (pages, inserted_minutes))
        stat_exprs = {"cold": "count_if(NOT is_warm)", "running": "count(start)"}
        progress, stats = self._once(
            "progress",
            lambda: materialise_with_stats(self._progress(pages), **stat_exprs),
        )
        if stats["cold"]:
            cold_symbols = progress.filter("NOT is_warm").withColumn(
                "end", timestamp_literal(None)
            )
            self._cold = self._once("cold", lambda: Spans(cold_symbols))
        elif self._kept is None:
            return
        partial_bars = self._gather_parts(
            inserted_minutes, all_start_up=stats["running"] == 0
        )
        bars, n_bars = self._once(
            "bars",
            lambda: materialise_and_count(
                self._due_bars(pages, Spans(progress), partial_bars)
            ),
            reads_gold=self._gold.exists(),
        )
        lookback_dfs = self._known(_BAR)
        if n_bars:
            lookback_dfs = [
                *lookback_dfs,
                self._without_cold(self._emit(bars, lookback_dfs)),
            ]
        self._state.save(
            self._next_state(progress, partial_bars, lookback_dfs), self._batch_id
        )

    def _once(
        self, step_name: str, compute: Callable[[], Result], *, reads_gold: bool = False
    ) -> Result:
        """Share a result across compatible strategies, unless it uses this one's state or gold."""
        if self._kept is not None or reads_gold:
            return compute()
        return self._shared.once(self._strategy, step_name, compute)

    def _without_cold(self, df: DataFrame) -> DataFrame:
        return df.join(self._cold.rows, "symbol", "left_anti") if self._cold else df

    def _known(self, kind: str) -> list[DataFrame]:
        """Return state rows of the given kind, excluding cold symbols, or ``[]`` if there is no state."""
        if self._kept is None:
            return []
        return [self._without_cold(self._kept.filter(F.col(_KIND) == kind).drop(_KIND))]

    def _progress(self, pages: DataFrame) -> DataFrame:
        """Compute each symbol's ``is_warm`` flag and the span of bars its pages may build."""
        timeframe = self._strategy.timeframe
        received_at = F.col("ingested_at")
        is_after_startup = received_at >= F.col("started_up")
        progress = pages.groupBy("symbol", "started_up").agg(
            F.when(
                F.bool_and(is_after_startup), timeframe.last_ended(F.min(received_at))
            ).alias("start"),
            timeframe.start(F.max(received_at)).alias("end"),
            F.max(F.when(~is_after_startup, received_at)).alias("last_start_up_page"),
            F.min(received_at).alias("first_page"),
            F.max(received_at).alias("last_page"),
        )
        if self._kept is None:
            return progress.withColumn("is_warm", F.lit(False))
        (polls,) = self._known(_POLL)
        follows_last_poll = F.col("start").isNotNull() & (
            F.col("first_page") >= F.col(_POLLED_AT)
        )
        return (
            progress.join(
                polls.select("symbol", _POLLED_AT).hint("merge"), "symbol", "left"
            )
            .withColumn("is_warm", F.coalesce(follows_last_poll, F.lit(False)))
            .drop(_POLLED_AT)
        )

    def _gather_parts(
        self, inserted_minutes: DataFrame, *, all_start_up: bool
    ) -> DataFrame:
        """Materialise the partial bars from ``_parts``.

        If all symbols are starting up, every timeframe needs their full history. In that case only
        the finest timeframe reads the minutes, and the others are resampled from its partial bars.
        """
        timeframe = self._strategy.timeframe
        if self._kept is not None or not all_start_up:
            return self._once(
                "parts",
                lambda: materialise_and_count(self._parts(inserted_minutes, timeframe)),
            )[0]
        finest_strategy = self._shared.finest(self._strategy)
        partial_bars, _ = self._shared.once(
            finest_strategy,
            "parts",
            lambda: materialise_and_count(
                self._parts(inserted_minutes, finest_strategy.timeframe)
            ),
        )
        if finest_strategy.timeframe is timeframe:
            return partial_bars
        return self._once(
            "parts",
            lambda: materialise_and_count(resample_parts(partial_bars, timeframe)),
        )[0]

    def _parts(self, inserted_minutes: DataFrame, timeframe: Timeframe) -> DataFrame:
        """Return partial aggregates for every bar that current or later pages may request."""
        new_partial_bars = bar_parts(self._without_cold(inserted_minutes), timeframe)
        partial_bar_dfs = [
            new_partial_bars,
            *(df.select(*new_partial_bars.columns) for df in self._known(_PART)),
        ]
        if self._cold:
            silver = self._lake.table(self._strategy.source)
            partial_bar_dfs.append(bar_parts(silver.between(self._cold), timeframe))
        return union_all(partial_bar_dfs)

    def _due_bars(
        self, pages: DataFrame, spans: Spans, partial_bars: DataFrame
    ) -> DataFrame:
        """Build the bars requested at symbol startup or by later pages, with audit columns."""
        timeframe = self._strategy.timeframe
        startup_end = F.col("started_up")
        startup_requests = (
            spans.attach(partial_bars)
            .filter(F.col("_start").isNull() & (timeframe.end("ts") < startup_end))
            .select(*SERIES_KEY, moment(startup_end).alias("request"))
        )
        page_requests = last_bar_requests(
            pages.filter(F.col("ingested_at") >= startup_end), timeframe
        )
        existing_bar_dfs = self._known(_BAR)
        if self._cold and self._gold.exists():
            running_cold_spans = Spans(
                spans.rows.filter("start IS NOT NULL AND NOT is_warm")
            )
            existing_bar_dfs.append(self._gold.between(running_cold_spans))
        for existing_bars in existing_bar_dfs:
            page_requests = page_requests.join(
                existing_bars, list(SERIES_KEY), "left_anti"
            )

        bars = build_requested_bars(
            partial_bars, startup_requests.unionByName(page_requests)
        )
        is_live = F.col("built.payload_id").isNotNull()
        built_at = F.when(is_live, F.col("built.received_at")).otherwise(
            F.col("last_start_up_page")
        )
        timestamped_bars = spans.attach(bars).select(
            *bars.columns, built_at.alias("ingested_at")
        )
        bars_with_audit = with_audit_columns(
            timestamped_bars, timeframe, F.col("ingested_at"), is_live
        )
        return bars_with_audit.withColumn(IS_NEW_BAR, is_live).drop("built")

    def _emit(self, bars: DataFrame, lookback_dfs: list[DataFrame]) -> DataFrame:
        """Enrich the bars, publish the new ones, write them all to gold, and return them.

        Publishing comes first because a retried micro-batch skips bars that are already in gold.
        A startup rebuild does not overwrite stored bars whose values are unchanged.
        """
        strategy = self._strategy
        lookback_dfs = [
            df.join(bars.hint("merge"), "symbol", "left_semi") for df in lookback_dfs
        ]
        if self._cold and strategy.features:
            lookback_ends = bars.groupBy("symbol").agg(F.min("ts").alias("end"))
            lookback_ends = lookback_ends.join(self._cold.rows, "symbol", "left_semi")
            if (
                gold_lookback := read_lookback_bars(self._lake, strategy, lookback_ends)
            ) is not None:
                lookback_dfs.append(gold_lookback)
        enriched, _ = materialise_and_count(
            strategy.enrich(
                bars, strategy.as_tail(lookback_dfs) if lookback_dfs else None
            )
        )
        publish_new_bars(self._lake, strategy, enriched, self._batch_id)
        bars_to_write = part_of(enriched, enriched.drop(IS_NEW_BAR))
        if self._cold:
            self._gold.upsert(bars_to_write, ignoring=["ingested_at"])
        else:
            self._gold.append(bars_to_write)
        return enriched

    def _next_state(
        self,
        progress: DataFrame,
        partial_bars: DataFrame,
        lookback_dfs: list[DataFrame],
    ) -> DataFrame:
        """Compute the state after this micro-batch. Its bars must already be written to gold.

        Symbols with stored rows ahead of their latest page are excluded, so they stay cold until
        polling catches up.
        """
        strategy = self._strategy
        timeframe = self._strategy.timeframe
        polls = [
            progress.withColumnRenamed("last_page", _POLLED_AT),
            *self._known(_POLL),
        ]
        polls, _ = materialise_and_count(
            union_all([df.select("symbol", _POLLED_AT) for df in polls])
            .groupBy("symbol")
            .agg(F.max(_POLLED_AT).alias(_POLLED_AT))
        )
        last_completed_bar_ts = timeframe.last_ended(_POLLED_AT)
        retained_partial_bars = partial_bars.join(polls, "symbol").filter(
            F.col("ts") >= last_completed_bar_ts
        )
        dfs_by_kind = {
            _POLL: polls,
            _PART: compact_parts(retained_partial_bars, before=F.col(_POLLED_AT)),
        }
        if self._cold:
            lookback_ends = self._cold.rows.select(
                "symbol", timeframe.start("last_page").alias("end")
            )
            if (
                gold_lookback := read_lookback_bars(
                    self._lake, strategy, lookback_ends, or_later=True
                )
            ) is not None:
                lookback_dfs = [*lookback_dfs, gold_lookback]
        if lookback_dfs:
            dfs_by_kind[_BAR] = latest_per_key(
                strategy.as_tail(lookback_dfs), ["symbol"], strategy.tail_length
            )
        state_df = union_all(
            [df.withColumn(_KIND, F.lit(kind)) for kind, df in dfs_by_kind.items()]
        )
        if not self._cold:
            return state_df
        cutoff_ts = F.when(F.col(_KIND) == _BAR, last_completed_bar_ts).otherwise(
            F.col(_POLLED_AT)
        )
        rows_after_cutoff = (
            state_df.select(*SERIES_KEY, _KIND)
            .join(polls, "symbol")
            .filter(F.col("ts") > cutoff_ts)
        )
        return state_df.join(
            rows_after_cutoff.select("symbol").distinct(), "symbol", "left_anti"
        )
