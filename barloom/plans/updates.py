"""Incrementally update a gold table, processing only the changes since its last update.

Bars become stale for three reasons: new silver minute bars, however late they arrive; bars that
have closed since the last update; and new overlay rows. Through the features, a stale bar affects
all later bars of the same symbol and no others, so the result matches a full rebuild.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import MICROSECOND, Timeframe, timestamp_literal, utc
from barloom.operators.bars import resample
from barloom.operators.explore import select_series
from barloom.operators.schema import conform_to_schema
from barloom.operators.spans import Span, Spans
from barloom.plans.gold import (
    Strategy,
    enrich_new_bars,
    rebuild_gold,
    with_audit_columns,
)
from barloom.plans.settings import signature
from barloom.storage import Lake, Table, TableSpec
from barloom.storage.bookmarks import Bookmark


class BarBookmark(Bookmark):
    """Bookmark for a job that builds closed bars from ``source`` up to a ``horizon``.

    The horizon is the start of the bar that is open at ``clock``. It never moves backwards.
    """

    def __init__(
        self,
        lake: Lake,
        job: str,
        source: TableSpec,
        *other_specs: TableSpec,
        timeframe: Timeframe,
        clock: datetime,
    ):
        super().__init__(lake, job, [source, *other_specs])
        self._source, self._timeframe = source, timeframe
        self._built_to = utc(self.facts.get("horizon", datetime.min))
        self.horizon = max(timeframe.floor(clock), self._built_to)

    def has_stale_bars(self) -> bool:
        """Return whether the source changed or the horizon advanced. Triggers no Spark job."""
        return self.has_changed(self._source) or self.horizon > self._built_to

    def stale_bars(self) -> DataFrame | None:
        """Return each symbol's span from its first stale bar to the horizon.

        Returns None if the changes are unknown, in which case all bars may be stale.
        """
        if (changes_df := self.spans(self._source)) is None:
            return None
        starts_df = changes_df.select("symbol", "start")
        if self.horizon > self._built_to:
            source = self._lake.table(self._source)
            newly_closed_df = source.scan(
                start=self._built_to, end=self.horizon - MICROSECOND
            )
            starts_df = starts_df.union(newly_closed_df.select("symbol", "ts"))
        return (
            starts_df.groupBy("symbol")
            .agg(self._timeframe.start(F.min("start")).alias("start"))
            .withColumn("end", timestamp_literal(self.horizon))
            .filter("start < end")
        )

    def advance(self, **facts: object) -> None:
        super().advance(horizon=self.horizon.isoformat(), **facts)


def _stale_overlay_span(bookmark: Bookmark, strategy: Strategy) -> Span | None:
    """Return the span in which new overlay rows may affect any symbol's bars, if there is one."""
    start_times = []
    for overlay in filter(bookmark.has_changed, strategy.overlays):
        if (
            not strategy.overlay_series
            or (changes_df := bookmark.spans(overlay)) is None
        ):
            return Span()
        if series_spans := Spans(select_series(changes_df, strategy.overlay_series)):
            start_times.append(series_spans.start)
    return Span(start=min(start_times)) if start_times else None


def _recompute_stale_bars(
    lake: Lake,
    strategy: Strategy,
    stale_spans: Spans,
    overlay_span: Span | None,
    clock: datetime,
) -> None:
    gold = lake.table(strategy.gold)
    timeframe = strategy.timeframe
    bars_df = resample(lake.table(strategy.source).between(stale_spans), timeframe)
    bars_df = with_audit_columns(
        bars_df, timeframe, timestamp_literal(clock), live=F.lit(False)
    )
    if overlay_span is not None:
        # Overlays do not change prices, so read these bars from gold instead of resampling them.
        existing_df = gold.scan(strategy.symbols, start=overlay_span.start)
        bounds_df = stale_spans.rows.selectExpr(
            "symbol", "start AS _start", "end AS _end"
        )
        reusable_df = existing_df.join(bounds_df, "symbol", "left").filter(
            "_start IS NULL OR ts < _start OR ts >= _end"
        )
        bars_df = bars_df.union(
            conform_to_schema(
                reusable_df.withColumn("ingested_at", timestamp_literal(clock)),
                bars_df.schema,
            )
        )
    if (enriched_df := enrich_new_bars(lake, strategy, bars_df)) is not None:
        gold.upsert(enriched_df, ignoring=["ingested_at"])


def update_gold(
    lake: Lake, strategy: Strategy, clock: datetime, *, rebuild: bool = False
) -> Table:
    """Update a gold table as of ``clock``, detecting stale bars automatically.

    No rows are read or written if there is no new data and no bar has closed since the last update.
    The table is fully rebuilt on the first run, if the strategy has changed, if its source is not
    ``tracked`` and has been written to, or if ``rebuild`` is set. Unchanged bars are not updated.
    """
    gold = lake.table(strategy.gold)
    fingerprint = signature(strategy)
    job = gold.spec.folder
    input_specs = (strategy.source, *strategy.overlays)
    bookmark = BarBookmark(
        lake, job, *input_specs, timeframe=strategy.timeframe, clock=clock
    )
    is_incremental = (
        not rebuild and gold.exists() and bookmark.facts.get("settings") == fingerprint
    )
    if not is_incremental or (stale_spans_df := bookmark.stale_bars()) is None:
        # Clear the fingerprint so the table matches neither old nor new settings until rebuilt.
        bookmark.advance(settings=None)
        rebuild_gold(lake, strategy, max(utc(clock), bookmark.horizon))
    else:
        overlay_span = _stale_overlay_span(bookmark, strategy)
        if overlay_span is not None or bookmark.has_stale_bars():
            _recompute_stale_bars(
                lake,
                strategy,
                Spans(strategy.select(stale_spans_df)),
                overlay_span,
                clock,
            )
    bookmark.advance(settings=fingerprint)
    return gold
