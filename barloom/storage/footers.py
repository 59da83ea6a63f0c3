"""Table row counts, time ranges and symbols, read from Parquet metadata on the executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barloom.functions.values import column
from barloom.operators.schema import conform_to_schema, empty_dataframe
from barloom.session import get_parallelism
from barloom.storage.layout import DECODE_PARTITION_SQL, with_partition_values
from barloom.storage.table import Table

_INGESTED_AT_COLUMN = "ingested_at"
_STATS_COLUMNS = ("n_rows", "first", "last", "updated")
_SYMBOL_COLUMN = "symbol"
# A column chunk that uses only these encodings has all its values in its dictionary page.
_DICTIONARY_ENCODINGS = {"PLAIN_DICTIONARY", "RLE_DICTIONARY", "RLE", "BIT_PACKED"}
# Buffer reads so that requesting the first page does not fetch the entire column chunk.
_BUFFER_BYTES = 64 << 10


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _can_open(uri: str) -> bool:
    try:
        _resolve_filesystem(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _column_index(footer: pq.FileMetaData, name: str) -> int:
    return [footer.schema.column(i).path for i in range(footer.num_columns)].index(name)


def _row_group_bounds(footer: pq.FileMetaData, name: str) -> list[int] | None:
    """Return a column's raw min and max per row group, or None if any statistics are unavailable."""
    col_index = _column_index(footer, name)
    if footer.schema.column(col_index).physical_type == "INT96":
        return None
    bounds = []
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        stats = row_group.column(col_index).statistics
        if stats is not None and stats.has_min_max:
            bounds += [stats.min_raw, stats.max_raw]
        elif stats is None or stats.null_count != row_group.num_rows:
            return None
    return bounds


def _time_range(file: pq.ParquetFile, name: str) -> tuple[int | None, int | None]:
    """Return a column's range in epoch microseconds, scanning only if it lacks stats (e.g. INT96)."""
    schema = file.schema_arrow
    if name not in schema.names or not pa.types.is_temporal(
        dtype := schema.field(name).type
    ):
        return None, None
    bounds = _row_group_bounds(file.metadata, name)
    times = (
        file.read([name], use_threads=False)[name]
        if bounds is None
        else pa.array(bounds, dtype)
    )
    min_max = pc.min_max(times.cast(pa.timestamp("us")).cast(pa.int64())).as_py()
    return min_max["min"], min_max["max"]


def _read_row_group_symbols(file: pq.ParquetFile, group_index: int) -> pa.Array:
    """Read a row group's distinct symbols from its statistics or dictionary page, else by scanning."""
    chunk = file.metadata.row_group(group_index).column(
        _column_index(file.metadata, _SYMBOL_COLUMN)
    )
    stats = chunk.statistics
    if stats is not None and stats.has_min_max and stats.min_raw == stats.max_raw:
        return pa.array([stats.min], pa.string())
    read = partial(
        file.iter_batches,
        row_groups=[group_index],
        columns=[_SYMBOL_COLUMN],
        use_threads=False,
    )
    if set(chunk.encodings) <= _DICTIONARY_ENCODINGS:
        symbol_arrays = [
            batch[_SYMBOL_COLUMN].dictionary for batch in islice(read(batch_size=1), 1)
        ]
    else:
        symbol_arrays = [
            batch[_SYMBOL_COLUMN].unique().dictionary_decode() for batch in read()
        ]
    return pa.chunked_array(symbol_arrays, pa.string()).unique()


def _read_file_symbols(file: pq.ParquetFile) -> Iterator[pa.RecordBatch]:
    if _SYMBOL_COLUMN in file.schema_arrow.names:
        for group_index in range(file.num_row_groups):
            yield pa.record_batch(
                {_SYMBOL_COLUMN: _read_row_group_symbols(file, group_index)}
            )


def _can_read_footers(table: Table) -> bool:
    return table.exists() and table.is_settled() and _can_open(table.uri)


def _map_files(
    table: Table,
    map_fn: Callable[[pq.ParquetFile], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each of the table's files on the executors and return the combined rows."""
    uri = table.uri

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for relative_path in (
            path for batch in batches for path in batch["file"].to_pylist()
        ):
            with filesystem.open_input_file(f"{root}/{relative_path}") as source:
                footer = pq.read_metadata(source)
                file = pq.ParquetFile(
                    source,
                    metadata=footer,
                    read_dictionary=[
                        name for name in footer.schema.names if name == _SYMBOL_COLUMN
                    ],
                    buffer_size=_BUFFER_BYTES,
                    pre_buffer=False,
                    coerce_int96_timestamp_unit="us",
                )
                yield from map_fn(file)

    # Coalesce because Spark sizes tasks by file size, but very little of each file is read here.
    files_df = table.files().select("file").coalesce(get_parallelism(table.spark))
    return files_df.mapInArrow(map_partition, schema)


def _stats_from_footers(table: Table) -> DataFrame:
    time_col = table.spec.time

    def read_file_stats(file: pq.ParquetFile) -> Iterator[pa.RecordBatch]:
        _, last_ingested_at = _time_range(file, _INGESTED_AT_COLUMN)
        values = file.metadata.num_rows, *_time_range(file, time_col), last_ingested_at
        yield pa.record_batch(
            [pa.array([value], pa.int64()) for value in values], _STATS_COLUMNS
        )

    return _map_files(
        table, read_file_stats, ", ".join(f"{name} long" for name in _STATS_COLUMNS)
    )


def _stats_from_rows(table: Table) -> DataFrame:
    df = table.read()
    time_col = column(table.spec.time)
    ingested_at = (
        F.col(_INGESTED_AT_COLUMN) if _INGESTED_AT_COLUMN in df.columns else F.lit(None)
    )
    micros = (
        F.unix_micros(col.try_cast("timestamp"))
        for col in (time_col, time_col, ingested_at)
    )
    return df.select(F.lit(1), *micros).toDF(*_STATS_COLUMNS)


def table_statistics(table: Table) -> DataFrame:
    """Return one row: ``n_rows``, ``first_ts``, ``last_ts`` and ``last_update`` (latest ingestion).

    Uses Parquet footers, falling back to a table scan if pyarrow cannot access the file system or
    an interrupted rewrite has left files that readers ignore. The result is the same either way.
    """
    return (
        _stats_from_footers(table)
        if _can_read_footers(table)
        else _stats_from_rows(table)
    ).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.timestamp_micros(F.min("first")).alias("first_ts"),
        F.timestamp_micros(F.max("last")).alias("last_ts"),
        F.timestamp_micros(F.max("updated")).alias("last_update"),
    )


def table_symbols(table: Table) -> DataFrame:
    """Return a table's distinct ``symbol`` values, or no rows if it has no such column.

    Uses partition values if the table is partitioned by symbol. Otherwise uses footer statistics
    for single-symbol row groups and the column chunk's dictionary page for the rest. The column
    is scanned only where the dictionary overflowed, or where ``table_statistics`` would also fall
    back to a table scan.
    """
    schema = f"{_SYMBOL_COLUMN} string"
    if _SYMBOL_COLUMN not in table.schema.names:
        return empty_dataframe(table.spark, schema)
    if _SYMBOL_COLUMN in table.spec.layout and table.is_settled():
        files_df = with_partition_values(table.files(), [_SYMBOL_COLUMN])
        symbols_df = files_df.selectExpr(
            f"{DECODE_PARTITION_SQL.format(_SYMBOL_COLUMN)} AS {_SYMBOL_COLUMN}"
        )
    elif (
        _can_read_footers(table)
        and table.schema[_SYMBOL_COLUMN].dataType == StringType()
    ):
        symbols_df = _map_files(table, _read_file_symbols, schema)
    else:
        symbols_df = conform_to_schema(table.read(), schema)
    return symbols_df.dropna().distinct()
