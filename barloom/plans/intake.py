"""Incrementally ingest landed files in a batch job, processing each file once.

A file stream runs until it has caught up, tracking processed files and replaying those from a
failed run. All new files are processed as a single batch, so they may land in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import MICROSECOND, timestamp_literal, utc
from barloom.operators.dedupe import SERIES_KEY, union_all
from barloom.session import measure
from barloom.sources.landing import Landing
from barloom.sources.payloads import deduplicate_keeping_failures
from barloom.storage import Lake, catalog
from barloom.streaming.runner import LiveJob

# Records dated after this cutoff never become due.
END_OF_TIME = utc("9000-01-01")


@dataclass(frozen=True)
class PendingFiles:
    """The files in the landing table ``source`` that ``job`` has not processed yet."""

    landing: Landing
    lake: Lake
    job: str
    source: str

    def load_files(self, load: Callable[[DataFrame], object]) -> None:
        """Pass the rows of the new files to ``load``, which is not called if there are none."""
        file_stream = self.landing.stream(self.source, in_pieces=False)
        LiveJob(self.lake, self.job, file_stream, lambda rows, _: load(rows)).catch_up()

    def load_records(
        self,
        decode: Callable[[DataFrame], DataFrame],
        load: Callable[[DataFrame], object],
        *,
        due_at: Column,
        clock: datetime,
        keys: Sequence[str] = SERIES_KEY,
    ) -> None:
        """Decode new payloads and pass the records that are due as of ``clock`` to ``load``.

        A payload may contain records that are not due yet, such as a minute bar that is still open.
        Payloads are decoded only once, so these records are staged in a pending table and loaded
        by the first run in which they are due. Their arrival order is preserved.
        """
        pending_table = self.lake.table(catalog.pending_records_spec(self.job, keys))
        job_state = self.lake.notes(self.job)
        now = utc(clock)
        last_clock, due_batches = utc(job_state.latest() or datetime.min), []
        if now > last_clock and pending_table.exists():
            newly_due = pending_table.scan(start=last_clock + MICROSECOND, end=now)
            due_batches = [] if newly_due.isEmpty() else [newly_due]

        def process_batch(payloads: DataFrame) -> None:
            is_early = F.coalesce(due_at > timestamp_literal(now), F.lit(False))
            records = deduplicate_keeping_failures(decode(payloads), keys)
            flagged_records = records.withColumns(
                {"due_at": due_at, "_early": is_early}
            )
            records, stats = measure(flagged_records, early="count_if(_early)")
            if stats["early"]:
                early_records = records.filter(
                    F.col("_early") & (F.col("due_at") < timestamp_literal(END_OF_TIME))
                )
                pending_table.insert_new(early_records.drop("_early"))
            load(union_all([records.filter("NOT _early").drop("_early"), *due_batches]))
            due_batches.clear()

        self.load_files(process_batch)
        for records in due_batches:
            load(records)
        if now != last_clock:
            job_state.record(now.isoformat())
