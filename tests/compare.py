"""Assertion helpers for comparing query results. Null and NaN are treated as distinct."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow so timestamps are in UTC on any machine."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the result equals the expected rows, ignoring row order."""
    actual_rows = sorted(
        collect_tuples(result) if isinstance(result, DataFrame) else result,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert (
            rows_match
        ), f"found {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB, with a view for each Parquet table in the landing directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("<")[0].split(",")[0])
        for field in table.schema
    ]


def assert_matches_sql(result: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, which must return rows."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert expected.num_rows, "the statement gives no rows, so it would test nothing"
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} and {_get_column_types(expected)} differ"
    assert_rows_equal(collect_tuples(actual), collect_tuples(expected))
