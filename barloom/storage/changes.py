"""Track the time ranges written to a table so downstream jobs can process it incrementally."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.time import MICROSECOND, shift_time
from barloom.operators.schema import empty_dataframe
from barloom.storage.folders import Folder, append_options

_SPAN_SCHEMA = "symbol string, start timestamp, end timestamp"
_FINISHED_MARKER = ".finished"


class ChangeLog:
    """A sidecar table that records the time range of each write, per symbol.

    Writes are numbered from 0. An unbounded write, such as an initial load, is logged as an empty
    file instead of a directory of time ranges. Reading the data table does not depend on this log.

    A write is logged before its rows are stored, so that a crash cannot leave an untracked change.
    It is marked as finished afterwards, so that a job running concurrently will reprocess it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def count(self) -> int:
        """Return the number of writes that have started."""
        return self._folder.count_numbered()

    def finished(self, count: int) -> int:
        """Return how many of the first ``count`` writes have finished.

        Assumes a single writer, so only the last write can still be in progress.
        """
        return (
            count - 1
            if count and not self._folder.has(f"{count - 1}{_FINISHED_MARKER}")
            else count
        )

    @contextmanager
    def recording(self, df: DataFrame | None = None) -> Iterator[None]:
        """Log the enclosed write of the time series ``df``; pass None for an unbounded write."""
        write_id = str(self.count())
        if df is None:
            self._folder.touch(write_id)
        else:
            bounds = F.min("ts").alias("start"), shift_time(
                F.max("ts"), MICROSECOND
            ).alias("end")
            with self._folder.adding(write_id) as path:
                df.groupBy("symbol").agg(*bounds).write.options(
                    **append_options()
                ).parquet(path)
        yield
        self._folder.touch(write_id + _FINISHED_MARKER)

    def spans(self, writes: range) -> DataFrame | None:
        """Return these writes' ``symbol``, ``start`` and ``end``, or None if any is unbounded."""
        if not all(self._folder.has(f"{write_id}/*.parquet") for write_id in writes):
            return None
        if not writes:
            return empty_dataframe(self._spark, _SPAN_SCHEMA)
        paths = (f"{self._folder.path}/{write_id}" for write_id in writes)
        return self._spark.read.schema(_SPAN_SCHEMA).parquet(*paths)
