"""Column-level profiling statistics for any table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from barloom.functions.values import quoted
from barloom.operators.explore import select_series
from barloom.operators.ranks import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Approximate quartiles have a relative rank error of at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 2_000
# 2^14 buckets give the HyperLogLog distinct-count sketch a standard error of 0.8%.
_SKETCH_BITS = 14

# Maps statistic names to SQL expressions for one column.
Statistics = dict[str, str]


def approximate_quartiles(value_sql: str) -> Statistics:
    """Build SQL for the three quartiles, sharing one sketch that is built map-side and merged."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    sketch = (
        f"percentile_approx({value_sql}, array({probabilities}), {QUARTILE_ACCURACY})"
    )
    return {name: f"double(get({sketch}, {i}))" for i, name in enumerate(QUARTILES)}


def profile(
    df: DataFrame,
    *,
    exact: bool = False,
    symbols: Sequence[str] = (),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return one row per column: type, counts, range and, if numeric, mean, stddev and quartiles.

    NaN counts as a value, but numeric statistics use finite values only. Other types report their
    range as strings. By default distinct counts and quartiles are approximate and the table is
    scanned once; ``exact`` costs a shuffle for each of the two.
    """
    df = select_series(df, symbols, start, end)
    if exact:
        join_keys = ["column_name", "dtype"]
        values_df = _aggregate_per_column(
            df, lambda field: {"value": _finite_value_sql(field)}
        )
        statistics = (
            _aggregate_per_column(df, _basic_stats)
            .join(_aggregate_per_column(df, _distinct_count), join_keys)
            .join(
                exact_quantiles(values_df, join_keys, "value", QUARTILES),
                join_keys,
                "left",
            )
        )
    else:
        statistics = _aggregate_per_column(
            df, lambda field: _basic_stats(field) | _approximate_stats(field)
        )
    counts = ["n_values", "null_pct", "n_distinct"]
    ranges = ["min_text", "max_text", "min_value", "max_value"]
    return statistics.select(
        "column_name", "dtype", *counts, *ranges, "mean", "std", *QUARTILES
    )


def _aggregate_per_column(
    df: DataFrame, stats_fn: Callable[[StructField], Statistics]
) -> DataFrame:
    """Evaluate all columns' expressions in one select, then unpivot to one row per column."""
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("dtype"),
            *(
                F.expr(f"{value_sql} AS {name}")
                for name, value_sql in stats_fn(field).items()
            ),
        )
        for field in df.schema
    ]
    return df.select(F.array(*entries).alias("entries")).select(
        F.inline_outer("entries")
    )


def _finite_value_sql(field: StructField) -> str:
    """Build SQL that casts to double, giving null for non-finite values and non-numeric columns."""
    if not isinstance(field.dataType, NumericType):
        return "double(NULL)"
    value_sql = f"double({quoted(field.name)})"
    return f"if(abs({value_sql}) < double('inf'), {value_sql}, NULL)"


def _comparable_sql(field: StructField) -> str:
    value_sql = quoted(field.name)
    if isinstance(field.dataType, BinaryType):
        return f"hex({value_sql})"
    return (
        value_sql if isinstance(field.dataType, AtomicType) else f"to_json({value_sql})"
    )


def _extreme_as_string_sql(field: StructField, agg_name: str) -> str:
    if isinstance(field.dataType, NumericType):
        return "string(NULL)"
    value_sql = f"{agg_name}({_comparable_sql(field)})"
    if isinstance(field.dataType, TimestampType | TimestampNTZType):
        return f"date_format({value_sql}, 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return f"string({value_sql})"


def _basic_stats(field: StructField) -> Statistics:
    count_sql = f"count({quoted(field.name)})"
    value_sql = _finite_value_sql(field)
    return {
        "n_values": count_sql,
        "null_pct": f"try_divide((count(*) - {count_sql}) * 100D, count(*))",
        "min_text": _extreme_as_string_sql(field, "min"),
        "max_text": _extreme_as_string_sql(field, "max"),
        "min_value": f"min({value_sql})",
        "max_value": f"max({value_sql})",
        "mean": f"avg({value_sql})",
        "std": f"stddev_samp({value_sql})",
    }


def _distinct_count(field: StructField) -> Statistics:
    return {"n_distinct": f"count(DISTINCT {_comparable_sql(field)})"}


def _approximate_stats(field: StructField) -> Statistics:
    value_sql = _comparable_sql(field)
    sketch = f"hll_sketch_agg(if({value_sql} IS NULL, NULL, xxhash64({value_sql})), {_SKETCH_BITS})"
    return {
        "n_distinct": f"hll_sketch_estimate({sketch})",
        **approximate_quartiles(_finite_value_sql(field)),
    }
