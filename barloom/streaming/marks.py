"""Track each symbol's earliest timestamp and high-water mark ("marks") across micro-batches.

Marks are kept in Spark's state store, so a retried micro-batch sees the same values regardless of
what its first attempt wrote. Only per-partition min/max timestamps reach the stateful operator.
Data rows bypass it, so a skewed symbol's rows are never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barloom.session import (
    MAX_BROADCAST_BYTES,
    materialise_with_stats,
    is_single_partition,
    get_parallelism,
)
from barloom.sources.payloads import N_UNREADABLE

_MARK_COLUMNS = ("earliest", "previous")
# Size of a marks row, excluding the symbol.
_MARK_BYTES = 32


def _compute_time_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        timestamps = pa.table(batch).select(["symbol", "_at"]).drop_null()
        bounds = timestamps.group_by("symbol").aggregate(
            [("_at", "min"), ("_at", "max")]
        )
        yield from bounds.select(["symbol", "_at_min", "_at_max"]).to_batches()


def _update_mark_state(
    key: tuple[str], extremes: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    timestamps = list(state.getOption or ())
    previous_max = max(timestamps, default=None)
    for chunk in extremes:
        timestamps += [int(chunk["_at_min"].min()), int(chunk["_at_max"].max())]
    state.update((min(timestamps), max(timestamps)))
    yield pd.DataFrame(
        [(*key, min(timestamps), previous_max)],
        columns=["symbol", *_MARK_COLUMNS],
        dtype=object,
    )


def with_marks(stream: DataFrame, time: Column) -> DataFrame:
    """Add a marks row for each symbol with a non-null ``time`` in the micro-batch.

    Use ``split_marks`` to separate the marks from the data rows.
    """
    # Both branches reuse this shuffle, which is cheaper than decoding every payload twice.
    stream = stream.withColumn("_at", F.unix_micros(time))
    stream = stream.repartition(get_parallelism(stream.sparkSession))
    marks = (
        stream.mapInArrow(
            _compute_time_bounds, "symbol string, _at_min long, _at_max long"
        )
        .groupBy("symbol")
        .applyInPandasWithState(
            _update_mark_state,
            outputStructType="symbol string, earliest long, previous long",
            stateStructType="earliest long, latest long",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    marks_struct = F.struct(
        *(F.timestamp_micros(name).alias(name) for name in _MARK_COLUMNS)
    )
    return stream.unionByName(
        marks.select("symbol", marks_struct.alias("_marks")), allowMissingColumns=True
    )


class MarkedBatch(NamedTuple):
    """A micro-batch's data rows, its per-symbol marks, and whether any payload failed to decode.

    ``earliest`` is the minimum timestamp seen so far. ``previous`` is the maximum before this
    micro-batch, or null for a symbol seen for the first time.
    """

    decoded: DataFrame
    marks: DataFrame
    has_failures: bool


def split_marks(batch_df: DataFrame) -> MarkedBatch:
    """Split a ``with_marks`` micro-batch into data and marks, computing stats once for later steps."""
    is_mark = F.col("_marks").isNotNull()
    batch_df, stats = materialise_with_stats(
        batch_df,
        failures=N_UNREADABLE,
        mark_bytes=f"sum(if(_marks IS NULL, 0, {_MARK_BYTES} + octet_length(symbol)))",
    )
    marks = batch_df.where(is_mark).select("symbol", "_marks.*")
    if is_single_partition(batch_df):
        # Both sides of the join are already in the same single partition.
        marks = marks.hint("shuffle_hash")
    elif stats["mark_bytes"] <= MAX_BROADCAST_BYTES:
        marks = F.broadcast(marks)
    return MarkedBatch(
        batch_df.where(~is_mark).drop("_marks", "_at"), marks, stats["failures"] > 0
    )
