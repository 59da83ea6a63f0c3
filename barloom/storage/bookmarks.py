"""Job bookmarks, which track the source table changes that each job has processed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.dedupe import union_all
from barloom.storage.lake import Lake
from barloom.storage.layout import TableSpec


class Bookmark:
    """Tracks writes to ``tables`` between a job's last completed run and this object's creation.

    A job calls ``advance`` after processing. If it stops before then, the next run sees the same
    changes again, along with any newer ones. Each job has its own bookmark, so jobs that share a
    table can run independently. Writes are logged against the table they were made through, so a
    job that reads a table with sub-tables must list both the parent and those sub-tables.
    """

    def __init__(self, lake: Lake, job_name: str, tables: Sequence[TableSpec]):
        self._lake = lake
        self._notes = lake.notes(f"bookmarks/{job_name}")
        self._last = self._notes.latest()
        self._writes = {spec.folder: lake.table(spec).write_count() for spec in tables}
        self._finished = {
            spec.folder: lake.table(spec).changes.finished(self._writes[spec.folder])
            for spec in tables
        }

    @property
    def facts(self) -> dict[str, Any]:
        """Metadata saved by the last completed run; empty if no run has completed."""
        return self._last["facts"] if self._last else {}

    def has_changed(self, *specs: TableSpec) -> bool:
        """Return whether these tables may have unprocessed rows, without triggering a Spark job."""
        return any(self._seen(spec) != self._writes[spec.folder] for spec in specs)

    def spans(self, *specs: TableSpec) -> DataFrame | None:
        """Return ``start`` and ``end`` of unprocessed rows per ``symbol``, or None if unknown."""
        unprocessed_ranges = list(map(self._unseen, specs))
        if any(ranges is None for ranges in unprocessed_ranges):
            return None
        bounds = F.min("start").alias("start"), F.max("end").alias("end")
        return union_all(unprocessed_ranges).groupBy("symbol").agg(*bounds)

    def advance(self, **facts: Any) -> None:
        """Mark completed writes as processed and save ``facts`` as metadata for the next run."""
        state = {"writes": self._finished, "facts": facts}
        if state != self._last:
            self._notes.record(state)

    def _seen(self, spec: TableSpec) -> int | None:
        return self._last["writes"].get(spec.folder) if self._last else None

    def _unseen(self, spec: TableSpec) -> DataFrame | None:
        processed_count = self._seen(spec)
        write_count = self._writes[spec.folder]
        if processed_count is None or processed_count > write_count:
            return None
        return self._lake.table(spec).changes.spans(range(processed_count, write_count))
