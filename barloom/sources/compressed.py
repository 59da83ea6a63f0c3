"""Decompress and decode downloaded files on the executors."""

from __future__ import annotations

import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Exceptions the standard library raises for corrupt, encrypted or unsupported compressed files.
_CORRUPT_FILE_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)
_DECODED_BATCH_BYTES = 8 << 20


def decode_files(
    files: DataFrame, decode: Callable[[bytes], Mapping[str, Any]], columns: str
) -> DataFrame:
    """Replace each file's binary ``body`` with the ``columns`` that ``decode`` reads from it.

    The columns are null for a corrupt file. Output is flushed every few megabytes, so memory use
    does not depend on the number of files per task or their compression ratio.
    """
    decoded_schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode_file(content: bytes | None) -> pa.RecordBatch:
        try:
            values = decode(content or b"")
        except _CORRUPT_FILE_ERRORS:
            values = {}
        return pa.RecordBatch.from_pylist([values], arrow_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_bytes = [], 0
            for n_decoded, content in enumerate(batch["body"], start=1):
                buffer.append(decode_file(content.as_py()))
                buffer_bytes += buffer[-1].nbytes
                if buffer_bytes >= _DECODED_BATCH_BYTES or n_decoded == len(batch):
                    metadata = batch.slice(
                        n_decoded - len(buffer), len(buffer)
                    ).drop_columns("body")
                    (decoded,) = (
                        pa.Table.from_batches(buffer).combine_chunks().to_batches()
                    )
                    names = [*metadata.column_names, *decoded.column_names]
                    yield pa.record_batch(
                        [*metadata.columns, *decoded.columns], names=names
                    )
                    buffer, buffer_bytes = [], 0

    return files.mapInArrow(
        decode_batches, StructType([*files.drop("body").schema, *decoded_schema])
    )
