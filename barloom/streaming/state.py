"""Keyed state persisted between micro-batches.

Spark's state store is upstream of ``foreachBatch``, so it cannot hold data that a micro-batch joins
from other tables, such as gap-filled minutes or the overlay columns that features read. This state
is therefore a small table, written at the end of a micro-batch and read by the next.

The state is only a cache. Each version is keyed by everything its validity depends on: the stream
ID, the batch ID, the job's settings, and the write count of each table it mirrors. After a crash, a
lost checkpoint, a redeploy or a write by another job, the lookup simply misses and the job rebuilds
the state from its tables.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.session import mark_materialised
from barloom.storage import Lake, TableSpec
from barloom.storage.folders import Folder, append_options
from barloom.streaming.runner import current_stream_id

_SIGNATURE_FILE = "_shape.json"


class VersionedStateStore:
    """Versioned storage for one state table. Of the versions it writes, only the latest is kept."""

    def __init__(
        self, lake: Lake, name: str, settings: str, mirrored_tables: Sequence[TableSpec]
    ):
        self._lake = lake
        self._folder = Folder(lake.spark, lake.state_path(name))
        self._settings = settings
        self._mirrors = mirrored_tables

    def load(self, batch_id: int) -> DataFrame | None:
        """Return this micro-batch's state, or None if missing or stale. Call before any write."""
        version_dir = self._folder / self._version(batch_id)
        if not version_dir.has():
            return None
        metadata = json.loads(version_dir.read_text(_SIGNATURE_FILE))
        reader = self._lake.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return mark_materialised(reader.parquet(version_dir.path), metadata["count"])

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        """Save the state for the next micro-batch. Call after the last write."""
        name = self._version(batch_id + 1)
        if self._folder.has(name):
            return
        observation = Observation()
        with self._folder.adding(name, superseding=True) as path:
            observed_df = state_df.observe(observation, F.count("*").alias("count"))
            observed_df.write.options(**append_options()).parquet(path)
            metadata = {
                "schema": state_df.schema.jsonValue(),
                "count": observation.get["count"],
            }
            Folder(self._lake.spark, path).write_text(
                _SIGNATURE_FILE, json.dumps(metadata)
            )

    def _version(self, batch_id: int) -> str:
        write_counts = [self._lake.table(spec).write_count() for spec in self._mirrors]
        cache_key = json.dumps(
            [current_stream_id(self._lake.spark), self._settings, write_counts]
        )
        return f"{batch_id}-{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}"
