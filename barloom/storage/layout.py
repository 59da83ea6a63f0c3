"""Table partition layouts, bucketing and partition pruning."""

from __future__ import annotations

import re
import secrets
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barloom.functions.time import utc
from barloom.operators.dedupe import SERIES_KEY
from barloom.operators.spans import Span

Layout = tuple[str, ...]

BY_YEAR: Layout = ("year",)
BY_MONTH: Layout = ("year", "month")
BY_SYMBOL_AND_MONTH: Layout = ("symbol", "year", "month")

# Partition globs that match the entire table.
WHOLE_TABLE = ("",)

# Time ranges of up to this many months use one glob per month. Longer ones are listed and pruned.
_MAX_ENUMERATED_MONTHS = 3

# Partition values matching this pattern are used as is. Others (e.g. empty, or containing
# whitespace or accents) are hex-encoded with a tilde prefix to be safe on any file system.
_SAFE_NAME_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9_.-]*[A-Za-z0-9])?"
STRING_PARTITION_COLUMNS = ("vendor", "symbol")
ENCODE_PARTITION_SQL = (
    rf"if({{0}} RLIKE r'\A{_SAFE_NAME_PATTERN}\z', {{0}}, '~' || hex({{0}}))"
)
DECODE_PARTITION_SQL = "if(startswith({0}, '~'), string(unhex(substr({0}, 2))), {0})"

# The partition value Spark writes for nulls.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# A partition column such as ``bucket8`` hashes symbols into that many buckets using CRC-32. Large
# buckets have extra single-file partitions, such as ``bucket8=3_5f0c7`` alongside ``bucket8=3``.
_BUCKET = "bucket"


@dataclass(frozen=True)
class TableSpec:
    """A table's location in the lake, schema, keys and partition layout.

    ``columns`` is a DDL string; if omitted, the schema is inferred from the data written.
    Every table also stores the ``year`` and ``month`` of its ``time`` column. ``layout`` lists the
    partition columns, which must be derivable from the keys. Files are sorted by the keys.

    The number of tasks writing a time partition scales with its size. A symbol partition is
    written by one task, which only suits series with bounded rows per period, such as minute bars.

    A ``bucketed`` table splits each time partition into a few buckets by symbol. The initial load
    and compaction write each file of a bucket to its own partition, so updating a row rewrites one
    file regardless of the time partition's size. A table that is ``part_of`` a parent table is the
    parent's top-level partition with the same name; its rows can be read and written through either.

    A ``tracked`` series logs each symbol's time range on every write, so downstream jobs can
    process changes incrementally. For other tables, they only know that a write occurred.
    """

    layer: str
    name: str
    columns: str | None = None
    keys: tuple[str, ...] = SERIES_KEY
    layout: Layout = BY_MONTH
    time: str = "ts"
    bucketed: bool = False
    part_of: TableSpec | None = None
    tracked: bool = False

    @property
    def folder(self) -> str:
        """The table's path relative to the lake root."""
        if self.part_of:
            return f"{self.part_of.folder}/{self.part_of.layout[0]}={encode_partition_value(self.name)}"
        return f"{self.layer}/{self.name}"


def bucket_column_name(num_buckets: int) -> str:
    """Return the name of the partition column for the given number of buckets."""
    return f"{_BUCKET}{num_buckets}"


def bucket_counts(layout: Layout) -> dict[str, int]:
    """Map each bucket column in a layout to its number of buckets."""
    return {
        name: int(name[len(_BUCKET) :]) for name in layout if name.startswith(_BUCKET)
    }


def bucket_columns(df: DataFrame, layout: Layout) -> dict[str, Column]:
    """Return an expression that hashes ``symbol`` for each bucket column missing from ``df``."""
    return {
        name: (F.crc32("symbol") % num_buckets).cast("int")
        for name, num_buckets in bucket_counts(layout).items()
        if name not in df.columns
    }


def with_buckets(df: DataFrame, layout: Layout) -> DataFrame:
    """Add any missing bucket columns; see ``bucket_columns``."""
    return (
        df.withColumns(bucket_cols)
        if (bucket_cols := bucket_columns(df, layout))
        else df
    )


def with_bucket_fields(schema: StructType, layout: Layout) -> StructType:
    """Add missing bucket columns to the schema so that reads retain each row's bucket partition."""
    missing_cols = (name for name in bucket_counts(layout) if name not in schema.names)
    return StructType(
        [*schema, *(StructField(name, StringType()) for name in missing_cols)]
    )


def assign_file_partitions(df: DataFrame, layout: Layout, file_id: Column) -> DataFrame:
    """Assign each ``file_id`` a new partition in its bucket; ID 0 keeps its current partition."""
    df = with_buckets(df, layout)
    token = secrets.token_hex(4)
    for name in bucket_counts(layout):
        bucket = F.col(name).cast("string")
        suffixed = F.concat_ws(
            f"_{token}", F.substring_index(bucket, "_", 1), file_id.cast("string")
        )
        df = df.withColumn(name, F.when(file_id == 0, bucket).otherwise(suffixed))
    return df


def encode_partition_value(value: str) -> str:
    """Encode a symbol or vendor as a path-safe partition value."""
    return (
        value
        if re.fullmatch(_SAFE_NAME_PATTERN, value)
        else f"~{value.encode().hex().upper()}"
    )


def infer_layout(relative_path: str) -> Layout:
    """Infer the partition columns from a data file's table-relative path."""
    return tuple(segment.partition("=")[0] for segment in relative_path.split("/")[:-1])


def with_partition_values(files_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add the given partition columns as strings, parsed from the table-relative ``folder`` path."""
    values = F.str_to_map(F.col("folder"), F.lit("/"), F.lit("="))
    return files_df.withColumns(
        {name: F.nullif(values[name], F.lit(_NULL_PARTITION_VALUE)) for name in columns}
    )


def partition_glob(layout: Layout, values: Mapping[str, object]) -> str:
    """Build a glob for the partitions with these values. An empty glob matches the entire table."""
    if (symbol := values.get("symbol")) is not None:
        symbol_hash = zlib.crc32(symbol.encode())
        values = {
            **values,
            **{name: symbol_hash % n for name, n in bucket_counts(layout).items()},
        }

    def build_value_glob(name: str) -> str:
        if (value := values.get(name)) is None:
            return "*"
        is_whole_bucket = name in bucket_counts(layout) and isinstance(value, int)
        return (
            f"{{{value},{value}_*}}"
            if is_whole_bucket
            else encode_partition_value(str(value))
        )

    segments = [f"{name}={build_value_glob(name)}" for name in layout]
    while segments and segments[-1].endswith("*"):
        segments.pop()
    return "/".join(segments)


def span_globs(layout: Layout, span: Span) -> Iterator[str]:
    """Yield globs covering every partition that may contain rows in the span."""
    if span.start is not None and span.end is not None:
        months = range(_month_index(span.start), _month_index(span.end) + 1)
        if len(months) <= _MAX_ENUMERATED_MONTHS:
            for index in months:
                values = {
                    "symbol": span.symbol,
                    "year": index // 12,
                    "month": index % 12 + 1,
                }
                yield partition_glob(layout, values)
            return
    yield partition_glob(layout, {"symbol": span.symbol})


def partition_predicate(
    layout: Layout, start: datetime | None, end: datetime | None
) -> str:
    """Build a partition filter for a time range; Spark cannot derive it from a timestamp filter."""
    by_month = "month" in layout
    partition_expr = "year * 12 + month - 1" if by_month else "year"
    predicates = [
        f"{partition_expr} {operator} {_month_index(bound) if by_month else utc(bound).year}"
        for operator, bound in ((">=", start), ("<=", end))
        if bound is not None
    ]
    return " AND ".join(predicates) or "true"


def _month_index(timestamp: datetime) -> int:
    return utc(timestamp).year * 12 + utc(timestamp).month - 1
