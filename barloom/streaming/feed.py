"""Publish new bars to consumers as JSON Lines."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.values import finite_or_null, quoted
from barloom.operators.dedupe import SERIES_KEY
from barloom.operators.schema import empty_dataframe
from barloom.storage.folders import Folder, append_options
from barloom.storage.notes import MetadataLog

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"
_BATCH_PREFIX = "batch="
# Feed readers skip directories whose names start with an underscore.
_PUBLISHERS_DIR = "_publishers"


class _Publisher(NamedTuple):
    """A stream's ID, its first batch directory number and the path to its deduplication state."""

    stream_id: str | None
    first_number: int
    marks: str | None


@dataclass(frozen=True)
class JsonFeed:
    """A directory of JSON Lines records, each with a bar's ``symbol``, ``timestamp`` and measures.

    JSON does not support NaN or infinity, so they are published as null. Each micro-batch is written
    to its own ``batch=<number>`` directory so that consumers can read in order.

    A stream with a new checkpoint replays its input and restarts its batch IDs at 0. The feed then
    continues numbering from its last directory and accepts only bars after each symbol's
    high-water mark.
    """

    spark: SparkSession
    path: str
    measures: Sequence[str]

    # Integer columns that distinguish multiple records for the same bar.
    _counters: ClassVar[tuple[str, ...]] = ()

    def publish(
        self, bars_df: DataFrame, batch_id: int, stream_id: str | None = None
    ) -> None:
        """Write the bars not already published by an earlier stream or attempt at this micro-batch."""
        publisher = self._publisher(stream_id)
        if publisher.marks:
            bars_df = self._beyond(
                bars_df, self.spark.read.parquet(f"{self.path}/{publisher.marks}")
            )
        batch_dir = Folder(
            self.spark,
            f"{self.path}/{_BATCH_PREFIX}{publisher.first_number + batch_id}",
        )
        message = F.struct(
            "symbol",
            F.date_format("ts", _TIME_FORMAT).alias("timestamp"),
            *self._counters,
            *(finite_or_null(name).alias(name) for name in self.measures),
        )
        lines_df = bars_df.join(
            self._read(batch_dir), [*SERIES_KEY, *self._counters], "left_anti"
        ).select(F.to_json(message, {"ignoreNullFields": "false"}))
        lines_df.hint("rebalance").write.options(**append_options()).mode(
            "append"
        ).text(batch_dir.path)

    def read(self) -> DataFrame:
        """Return all published bars, each with its raw JSON ``payload``."""
        return self._read(Folder(self.spark, self.path))

    def _publisher(self, stream_id: str | None) -> _Publisher:
        """Get or create this stream's publisher state. Only creating it reads published records."""
        root = Folder(self.spark, self.path)
        metadata_log = MetadataLog(root / _PUBLISHERS_DIR)
        if (latest_entry := metadata_log.latest()) and latest_entry[
            "stream_id"
        ] == stream_id:
            return _Publisher(**latest_entry)
        batch_numbers = [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in root.names()
            if name.startswith(_BATCH_PREFIX)
        ]
        state_path = None
        if root.any_data_file():
            state_path = f"{_PUBLISHERS_DIR}/{uuid.uuid4().hex}"
            self._marks(root / f"{_BATCH_PREFIX}{max(batch_numbers)}").write.parquet(
                f"{self.path}/{state_path}"
            )
        publisher = _Publisher(
            stream_id, max(batch_numbers, default=-1) + 1, state_path
        )
        metadata_log.record(publisher._asdict())
        return publisher

    def _marks(self, last_batch_dir: Folder) -> DataFrame:
        """Return the state a new stream needs to skip records that are already published."""
        return (
            self.read().groupBy("symbol").agg(F.max("ts")).toDF("_symbol", "_last_ts")
        )

    def _beyond(self, bars_df: DataFrame, state_df: DataFrame) -> DataFrame:
        is_published = (F.col("symbol") == F.col("_symbol")) & (
            F.col("ts") <= F.col("_last_ts")
        )
        return bars_df.join(state_df, is_published, "left_anti")

    def _read(self, directory: Folder) -> DataFrame:
        if directory.any_data_file():
            lines_df = self.spark.read.text(directory.path)
        else:
            lines_df = empty_dataframe(self.spark, "value string")
        fields = [f"{name} int" for name in self._counters]
        fields += [f"{quoted(name)} double" for name in self.measures]
        message = F.from_json(
            "value", f"symbol string, timestamp timestamp, {', '.join(fields)}"
        )
        return lines_df.select(
            F.inline(F.array(message)), F.col("value").alias("payload")
        ).toDF(*SERIES_KEY, *self._counters, *self.measures, "payload")


class RevisionFeed(JsonFeed):
    """A feed with one record per bar ``revision``. Consumers keep the highest revision.

    Any past bar can be revised, so the job must track what it has published. A new stream is
    deduplicated only against the last batch, which an interrupted job may not have recorded.
    """

    _counters = ("revision",)

    def _marks(self, last_batch_dir: Folder) -> DataFrame:
        return self._read(last_batch_dir).select(*SERIES_KEY, *self._counters)

    def _beyond(self, bars_df: DataFrame, state_df: DataFrame) -> DataFrame:
        return bars_df.join(state_df, state_df.columns, "left_anti")
