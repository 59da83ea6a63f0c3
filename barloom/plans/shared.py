"""Cache the bars shared by multiple strategies so they are computed only once."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from threading import Lock
from typing import TYPE_CHECKING, Any, TypeVar

from pyspark.sql import DataFrame

from barloom.functions.time import Timeframe
from barloom.operators.bars import closed_bars
from barloom.session import materialise
from barloom.storage import Lake

if TYPE_CHECKING:
    from barloom.plans.gold import Strategy

Result = TypeVar("Result")
# ``closed_bars``, or an equivalent function backed by the shared cache.
BarBuilder = Callable[[DataFrame, Timeframe, datetime], DataFrame]

# The cache shared by rebuilds in the innermost ``rebuilding_together`` block.
_active_shared_bars: ContextVar[SharedBars | None] = ContextVar(
    "together", default=None
)


def _source_key(strategy: Strategy) -> Hashable:
    return strategy.source, frozenset(strategy.symbols)


class SharedBars:
    """Cache of results shared by strategies running concurrently in one refresh or micro-batch.

    Before its transform and features are applied, a strategy's bars depend only on its source,
    symbols and timeframe. Strategies that match on all three share cache entries.
    """

    def __init__(self, lake: Lake, strategies: Sequence[Strategy]):
        self._lake, self._strategies = lake, strategies
        self._locks: dict[Hashable, Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def once(
        self, strategy: Strategy, step: Hashable, build: Callable[[], Result]
    ) -> Result:
        """Return the materialised result of ``step``, calling ``build`` only on a cache miss."""
        cache_key = (_source_key(strategy), strategy.timeframe, step)
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = build()
            return self._results[cache_key]

    def finest(self, strategy: Strategy) -> Strategy:
        """Return the finest-grained strategy whose bars resample exactly to those of ``strategy``.

        This may be ``strategy`` itself, and always is if the source has a volume column. Summing
        partial sums rounds differently from summing the minute bars, and a later update would
        treat that floating-point difference as a changed bar.
        """
        if "volume" in self._lake.table(strategy.source).schema.names:
            return strategy
        candidates = [
            other
            for other in self._strategies
            if _source_key(other) == _source_key(strategy)
            and not strategy.timeframe.length % other.timeframe.length
        ]
        return min(
            [strategy, *candidates], key=lambda candidate: candidate.timeframe.length
        )

    def has_company(self, strategy: Strategy) -> bool:
        """Return whether another strategy shares this strategy's ``finest`` bars."""
        consumers = [
            other
            for other in self._strategies
            if _source_key(other) == _source_key(strategy)
        ]
        base_timeframes = [self.finest(consumer).timeframe for consumer in consumers]
        return base_timeframes.count(self.finest(strategy).timeframe) > 1


@contextmanager
def rebuilding_together(lake: Lake, strategies: Sequence[Strategy]) -> Iterator[None]:
    """Share a bar cache among any of ``strategies`` that are rebuilt within this context."""
    token = _active_shared_bars.set(SharedBars(lake, strategies))
    try:
        yield
    finally:
        _active_shared_bars.reset(token)


def get_bar_builder(lake: Lake, strategy: Strategy) -> BarBuilder:
    """Return the bar builder for a full rebuild. Call this before scanning the source."""
    cache = _active_shared_bars.get()
    if cache is None or not cache.has_company(strategy):
        return closed_bars
    base_strategy = cache.finest(strategy)
    source = lake.table(strategy.source)
    # Part of the cache key, so bars built before a source write are not reused after it.
    completed_writes = source.changes.finished(source.write_count())

    def build_bars(
        minutes_df: DataFrame, timeframe: Timeframe, clock: datetime
    ) -> DataFrame:
        base_bars_df = closed_bars(minutes_df, base_strategy.timeframe, clock)
        cached_df = cache.once(
            base_strategy, (clock, completed_writes), lambda: materialise(base_bars_df)
        )
        return (
            cached_df
            if timeframe is base_strategy.timeframe
            else closed_bars(cached_df, timeframe, clock)
        )

    return build_bars
