"""Per-symbol time ranges that limit how much of a table an incremental job scans."""

from __future__ import annotations

import math
from datetime import datetime
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import HOUR, from_micros, timestamp_literal
from barloom.functions.values import quoted
from barloom.session import broadcast_if_small

# Maximum number of spans pushed down with a symbol filter, earliest start first. The remaining
# spans start later and are covered by a single lower time bound.
NAMED_SPANS = 5_000
# Spans share scan bounds when their lookback durations are similar, within this factor.
_REACH_FACTOR = 16


class Span(NamedTuple):
    """A time range for one symbol. None means all symbols, or an unbounded start or end."""

    symbol: str | None = None
    start: datetime | None = None
    end: datetime | None = None


def _bounding_span(spans: list[Span]) -> Span:
    starts = [span.start for span in spans]
    ends = [span.end for span in spans]
    start = None if None in starts else min(starts, default=None)
    return Span(None, start, None if None in ends else max(ends, default=None))


def _pushdown_predicate(spans: list[Span]) -> Column:
    """Build a predicate covering all these spans that Parquet can check against its statistics."""
    predicate, (_, start, end) = F.lit(True), _bounding_span(spans)
    if all(span.symbol is not None for span in spans):
        symbols = ", ".join(
            f"string(X'{span.symbol.encode().hex()}')" for span in spans
        )
        predicate &= F.expr(f"symbol IN ({symbols})")
    if start is not None:
        predicate &= F.col("ts") >= timestamp_literal(start)
    if end is not None:
        predicate &= F.col("ts") < timestamp_literal(end)
    return predicate


class Spans:
    """One half-open time range per symbol, as rows of ``symbol``, ``start`` and ``end``.

    A null start or end is unbounded. Spans are grouped by lookback duration, and each group is
    pushed down with its own symbols and bounds. A new or inactive symbol therefore does not force
    a scan of the other symbols' history.
    """

    def __init__(self, rows: DataFrame):
        rows = rows.filter("symbol IS NOT NULL")
        earliest_spans = (
            rows.orderBy(F.asc_nulls_first("start")).limit(NAMED_SPANS + 1).toArrow()
        )
        bounds = (
            map(from_micros, earliest_spans[bound].cast(pa.int64()).to_pylist())
            for bound in ("start", "end")
        )
        # Sorted by start. Above the NAMED_SPANS limit, the last entry covers all remaining spans.
        self.listed = list(map(Span, earliest_spans["symbol"].to_pylist(), *bounds))
        self.all_named = len(earliest_spans) <= NAMED_SPANS
        if self.all_named:
            self.rows = rows.sparkSession.createDataFrame(
                earliest_spans, rows.schema.toNullable()
            )
            self._lookup = F.broadcast(self.rows)
        else:
            self.listed[-1] = Span(start=self.listed[-1].start)
            self.rows = self._lookup = broadcast_if_small(rows)
        _, self.start, self.end = _bounding_span(self.listed)

    def __bool__(self) -> bool:
        return bool(self.listed)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Inner join on symbol, adding ``_start``, ``_end`` and any other span columns."""
        bounds = self._lookup.withColumnsRenamed({"start": "_start", "end": "_end"})
        return rows.join(bounds if self else bounds.limit(0), "symbol")

    def clip(self, rows: DataFrame) -> DataFrame:
        """Filter to rows whose ``ts`` falls within their symbol's span."""
        groups = [list(group) for _, group in groupby(self.listed, self._reach)]
        prefiltered = rows.filter(
            reduce(or_, map(_pushdown_predicate, groups), F.lit(False))
        )
        if self.all_named and len({span[1:] for span in self.listed}) == len(groups):
            return prefiltered
        in_range = "(_start IS NULL OR ts >= _start) AND (_end IS NULL OR ts < _end)"
        return (
            self.attach(prefiltered)
            .filter(in_range)
            .selectExpr(*map(quoted, rows.columns))
        )

    def _reach(self, span: Span) -> int | None:
        if span.start is None:
            return None
        return math.floor(
            math.log(1 + (self.listed[-1].start - span.start) / HOUR, _REACH_FACTOR)
        )
