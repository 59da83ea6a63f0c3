"""Exact order statistics without collecting a group into a single task.

Spark's ``median`` and ``percentile`` hold all values of a group in the memory of one task. Here
values are range-partitioned, the rows in each partition are counted, and only partitions that
contain a requested rank are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.slices import (
    ROWS_BEFORE,
    ROWS_INSIDE,
    ROWS_TOTAL,
    SLICE,
    slice_offsets,
    with_range_slice,
    slice_window,
)
from barloom.session import broadcast_if_small

# Maps a group's size to a 1-based rank within the group.
RankRule = Callable[[Column], Column]


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Mapping[str, RankRule],
    times: str | None = None,
) -> DataFrame:
    """Return the non-null value at each rank per key, with one column per entry in ``ranks``.

    ``times`` optionally names a column of frequency weights.
    """
    frequency = (F.sum(times) if times else F.count("*")).alias("_n")
    value_counts = (
        df.filter(F.col(column).isNotNull()).groupBy(*keys, column).agg(frequency)
    )
    sliced = with_range_slice(value_counts, [*keys, column])
    local_ranks = {
        name: fn(F.col(ROWS_TOTAL)) - F.col(ROWS_BEFORE) for name, fn in ranks.items()
    }
    target_slices = slice_offsets(sliced, keys, F.col("_n")).filter(
        F.exists(
            F.array(*local_ranks.values()),
            lambda rank: rank.between(1, F.col(ROWS_INSIDE)),
        )
    )
    last = F.col("_last_rank")
    return (
        sliced.join(broadcast_if_small(target_slices), [*keys, SLICE])
        .withColumn("_last_rank", F.sum("_n").over(slice_window(keys, column)))
        .groupBy(*keys)
        .agg(
            *(
                F.max(
                    F.when(rank.between(last - F.col("_n") + 1, last), F.col(column))
                ).alias(name)
                for name, rank in local_ranks.items()
            )
        )
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    times: str | None = None,
) -> DataFrame:
    """Return the middle value (or mean of the middle two) per key, weighted by ``times`` if set."""
    median_ranks = {
        "_lower": lambda n: F.ceil(n / 2),
        "_upper": lambda n: F.floor(n / 2) + 1,
    }
    return values_at_ranks(df, keys, column, median_ranks, times).select(
        *keys, (F.col("_lower") / 2 + F.col("_upper") / 2).alias(output_col)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return nearest-rank quantiles per key: the lowest value with cumulative fraction >= ``p``."""
    rank_rules = {
        name: lambda n, p=p: F.greatest(F.ceil(n * p), F.lit(1))
        for name, p in probabilities.items()
    }
    return values_at_ranks(df, keys, column, rank_rules)


def rows_between_ranks(
    df: DataFrame, order: Sequence[Column], first_rank: int, last_rank: int
) -> DataFrame:
    """Return the rows ranked ``first_rank`` to ``last_rank`` inclusive, with their ``row_no``."""
    sliced = with_range_slice(df, order)
    offset = F.col(ROWS_BEFORE)
    target_slices = slice_offsets(sliced, []).filter(
        (offset < last_rank) & (offset + F.col(ROWS_INSIDE) >= first_rank)
    )
    return (
        sliced.join(broadcast_if_small(target_slices.select(SLICE, ROWS_BEFORE)), SLICE)
        .withColumn("row_no", offset + F.row_number().over(slice_window([], *order)))
        .filter(F.col("row_no").between(first_rank, last_rank))
        .drop(SLICE, ROWS_BEFORE)
    )
