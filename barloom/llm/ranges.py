"""Deterministic range partitioning by id, balanced by data size.

Spark's built-in range partitioning samples randomly, so its boundaries change between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.columns import uniform

_SAMPLES_PER_RANGE = 32


def sort_key(row_id: Column, *tie_breakers: Column) -> Column:
    """Build a string key that sorts by id (nulls last), then by a hash of the tie-breakers."""
    unsigned_id = row_id.cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    hex_parts = [
        F.lpad(F.hex(value), 16, "0")
        for value in (unsigned_id, F.xxhash64(*tie_breakers))
    ]
    return F.concat(F.coalesce(hex_parts[0], F.lit("N")), hex_parts[1])


def sample_range_boundaries(
    df: DataFrame, key: Column, size_fraction: Column, n_ranges: int
) -> list[str]:
    """Return the lower bounds of up to ``n_ranges`` ranges, omitting that of the first range.

    ``size_fraction`` is a row's fraction of the total data size. Rows are sampled by key hash with
    probability proportional to it, targeting a fixed number of samples per range.
    """
    sampled = df.filter(uniform(key) < size_fraction * (n_ranges * _SAMPLES_PER_RANGE))
    keys = sorted(row[0] for row in sampled.select(key).distinct().collect())
    boundary_indices = {len(keys) * i // n_ranges for i in range(n_ranges)} - {0}
    return [keys[index] for index in sorted(boundary_indices)]


def key_array(keys: Sequence[str]) -> Column:
    """Build a constant array of sort keys using a single plan literal, regardless of its length."""
    return F.array_remove(F.split(F.lit(",".join(keys)), ","), "")


def find_range_index(key: Column, boundaries: Sequence[str]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(key_array(boundaries), index + stride - 1) <= key
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides).cast("array<int>"), F.lit(0), advance)
