"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from barloom.functions.values import ColumnOrName, column, quoted

SERIES_KEY = ("symbol", "ts")

# Arrival order: ingestion time, then payload id, then position within the payload.
ARRIVAL_COLUMNS = ("ingested_at", "payload_id", "position")

# Either ``first_per_key`` or the table method of the same name, which also lays out the rows
# for writing.
Deduplicator = Callable[[DataFrame, Sequence[str], Sequence[ColumnOrName]], DataFrame]

_MAX_LONG = (1 << 63) - 1


def _nulls_last(rows: DataFrame, sort_key: Column) -> Column:
    """Return a non-null sort key that orders nulls last, since ``min_by`` skips null keys."""
    dtype = rows.select(sort_key).schema[0].dataType
    if isinstance(dtype, TimestampType):
        return F.coalesce(F.unix_micros(sort_key), F.lit(_MAX_LONG))
    if isinstance(dtype, IntegralType):
        return F.coalesce(sort_key, F.lit(_MAX_LONG))
    return F.struct(sort_key.isNull(), sort_key)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row that sorts first by ``order``.

    Uses an aggregation instead of a window, so duplicates are combined before the shuffle even
    for heavily skewed keys. When ordering by a single column, nulls sort last.
    """
    columns = rows.columns
    value_cols = [name for name in columns if name not in keys]
    if len(order) == 1:
        # Scalar buffers keep this a hash aggregation; a struct buffer would make Spark sort.
        sort_key = _nulls_last(rows, column(order[0]))
        agg_exprs = [
            F.min_by(quoted(name), sort_key).alias(name) for name in value_cols
        ]
        deduped = rows.groupBy(*keys).agg(*agg_exprs)
    else:
        first_row = F.min_by(F.struct(*map(quoted, value_cols)), F.struct(*order))
        deduped = (
            rows.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")
        )
    return deduped.selectExpr(*map(quoted, columns))


def sort_order(order: Sequence[ColumnOrName]) -> list[Column]:
    """Return sort expressions that match the ordering used by ``first_per_key``."""
    sort_keys = list(map(column, order))
    return [sort_keys[0].asc_nulls_last()] if len(sort_keys) == 1 else sort_keys


def arrival_order(rows: DataFrame) -> list[str]:
    """Return the ``ARRIVAL_COLUMNS`` present in ``rows``."""
    order = [name for name in ARRIVAL_COLUMNS if name in rows.columns]
    if not order:
        raise ValueError(
            f"rows need one of the columns {ARRIVAL_COLUMNS} to tell which arrived first"
        )
    return order


def first_arrival(
    rows: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    choose: Deduplicator = first_per_key,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the earliest row by the available arrival columns."""
    return choose(rows, keys, arrival_order(rows))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_by_priority(
    dfs: Sequence[DataFrame],
    keys: Sequence[str] = SERIES_KEY,
    choose: Deduplicator = first_per_key,
) -> DataFrame:
    """Union DataFrames and deduplicate by ``keys``, with earlier DataFrames taking precedence."""
    ranked_dfs = [
        df.withColumn("_priority", F.lit(priority)) for priority, df in enumerate(dfs)
    ]
    return choose(union_all(ranked_dfs), keys, ["_priority"]).drop("_priority")
