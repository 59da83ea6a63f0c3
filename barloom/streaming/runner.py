"""Start and stop streaming jobs, individually or as a concurrent group."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.operators.schema import empty_dataframe
from barloom.session import run_in_parallel, temporary_results
from barloom.storage import Lake
from barloom.storage.folders import Folder

FLUSH_INTERVAL = timedelta(seconds=60)

_POLL_INTERVAL_SECONDS = 0.2


def current_stream_id(spark: SparkSession) -> str | None:
    """Return the current micro-batch's query ID, which is stable for the life of the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


@dataclass(frozen=True)
class LiveJob:
    """A streaming DataFrame with its micro-batch handler and trigger interval.

    Progress is checkpointed in the lake under ``name``, so a job with the same name resumes where
    the last one stopped. A micro-batch is committed only after ``process`` returns, so there are no
    buffered rows to lose on shutdown.

    ``start_up`` runs on every start, before anything is read. ``feeds`` are upstream jobs whose
    tables this job reads. They run concurrently on their own triggers and are flushed before each
    of this job's micro-batches. A feed's flush is skipped while the result of its ``landed``, a
    cheap input fingerprint such as a file count, is unchanged.
    """

    lake: Lake
    name: str
    stream: DataFrame
    process: Callable[[DataFrame, int], object]
    start_up: Callable[[], object] | None = None
    feeds: Sequence[LiveJob] = ()
    every: timedelta = FLUSH_INTERVAL
    landed: Callable[[], object] | None = None

    def start(self, every: timedelta | None = None) -> RunningJobs:
        """Start the job. ``every`` overrides its trigger interval."""
        return LiveJobs([self]).start(every)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        LiveJobs([self]).catch_up()


@dataclass(frozen=True)
class LiveJobs:
    """Jobs that start and stop together, each as a streaming query on its own trigger.

    No two jobs may write to the same table. ``feeds`` process their backlog before ``jobs`` start,
    then run concurrently with them; a job waits only for the feeds it declares itself. A feed that
    is listed more than once runs only once.
    """

    jobs: Sequence[LiveJob]
    feeds: Sequence[LiveJob] = ()

    def __post_init__(self) -> None:
        names = [job.name for job in (*self.jobs, *self.all_feeds)]
        if not self.jobs or len(set(names)) < len(names):
            raise ValueError(
                f"jobs that run together need a name each, but have {names}"
            )
        if any(feed.feeds for feed in self.all_feeds):
            raise ValueError("a feed cannot wait for feeds of its own")

    @property
    def all_feeds(self) -> list[LiveJob]:
        """The group's ``feeds`` and each job's feeds, deduplicated by name."""
        declared_feeds = (
            *self.feeds,
            *(feed for job in self.jobs for feed in job.feeds),
        )
        return list({feed.name: feed for feed in declared_feeds}.values())

    def start(self, every: timedelta | None = None) -> RunningJobs:
        """Start all queries. ``every`` overrides the trigger interval of jobs, but not of feeds."""
        running = RunningJobs(self)
        running.keep_running(every)
        return running

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        RunningJobs(self).shut_down()


class _QueryRunner:
    """Manages one job's streaming query across restarts, with at most one active at a time."""

    def __init__(self, job: LiveJob, feeds: Sequence[_QueryRunner] = ()):
        self.job = job
        self.query: StreamingQuery | None = None
        self._feeds = feeds
        self._every: timedelta | None = None
        self._flushed: object = None
        self._switching = threading.RLock()
        self._takes_batches = False
        self._processed: int | None = None
        self._idle = threading.Event()
        self._idle.set()

    def keep_running(self, every: timedelta) -> None:
        with self._switching:
            self._every = every
            self._launch(processingTime=f"{every.total_seconds()} seconds")

    def flush(self) -> None:
        """Process all available data without waiting for the next trigger."""
        with self._switching:
            input_fingerprint = self.job.landed() if self.job.landed else None
            if input_fingerprint is not None and input_fingerprint == self._flushed:
                return
            every = self._every
            self.halt()
            self._launch(availableNow=True)
            try:
                self.query.awaitTermination()
            finally:
                self.halt()
            self._flushed = input_fingerprint
            if every is not None:
                self.keep_running(every)

    def halt(self) -> None:
        """Stop the query between micro-batches, as Spark does not wait for the Python callback."""
        with self._switching:
            self._every, self._takes_batches = None, False
            self._idle.wait()
            if self.query is not None:
                self._await_commit()
                self.query.stop()

    def has_ended(self) -> bool:
        """Return whether the query has terminated, ignoring restarts. Raise its error, if any."""
        with self._switching:
            if not self.query.isActive and (error := self.query.exception()):
                raise error
            return not self.query.isActive

    def _await_commit(self) -> None:
        """Wait for the last micro-batch to commit, so it is not replayed against newer overlays."""
        lake = self.job.lake
        while self._processed is not None and self.query.isActive:
            commits = (
                Folder(lake.spark, lake.stream_checkpoint(self.job.name)) / "commits"
            )
            if commits.has(str(self._processed)):
                return
            time.sleep(_POLL_INTERVAL_SECONDS)

    def _launch(self, **trigger: object) -> None:
        self._takes_batches, self._processed = True, None
        writer = self.job.stream.writeStream.foreachBatch(self._run_batch).trigger(
            **trigger
        )
        self.query = writer.start(
            checkpointLocation=self.job.lake.stream_checkpoint(self.job.name)
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.job.lake.spark
        self._idle.clear()
        try:
            if not self._takes_batches:
                raise InterruptedError(
                    f"{self.job.name} is stopping; this batch will come again"
                )
            for feed in self._feeds:
                feed.flush()
            with temporary_results(spark):
                # A stateful stream runs in a cloned session with adaptive query execution disabled.
                # Unioning the batch onto an empty DataFrame rebinds it to the lake's session.
                self.job.process(
                    empty_dataframe(spark, batch.schema).union(batch), batch_id
                )
            self._processed = batch_id
        finally:
            self._idle.set()


class RunningJobs:
    """A handle to a group of started jobs. If one of them fails, ``wait`` stops them all."""

    def __init__(self, group: LiveJobs):
        self._spark = group.jobs[0].lake.spark
        feeds = {feed.name: _QueryRunner(feed) for feed in group.all_feeds}
        self._feeds = list(feeds.values())
        self._jobs = [
            _QueryRunner(job, [feeds[feed.name] for feed in job.feeds])
            for job in group.jobs
        ]
        self._start_up(self._feeds)
        self._each(_QueryRunner.flush, self._feeds)
        self._start_up(self._jobs)

    @property
    def query(self) -> StreamingQuery:
        """The Spark streaming query of the first job."""
        return self._jobs[0].query

    @property
    def queries(self) -> dict[str, StreamingQuery]:
        """The current Spark streaming query of every job and feed, keyed by name."""
        return {runner.job.name: runner.query for runner in (*self._jobs, *self._feeds)}

    def keep_running(self, every: timedelta | None = None) -> None:
        """Start each feed and job on its own trigger. ``every`` overrides the interval for jobs."""
        try:
            for runner in self._feeds:
                runner.keep_running(runner.job.every)
            for runner in self._jobs:
                runner.keep_running(runner.job.every if every is None else every)
        except BaseException:
            self._halt()
            raise

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until the condition holds. If a query terminates first, stop the rest and raise."""
        try:
            while not until():
                if any(runner.has_ended() for runner in (*self._jobs, *self._feeds)):
                    raise RuntimeError("a streaming query was stopped from outside")
                time.sleep(_POLL_INTERVAL_SECONDS)
        except BaseException:
            self._halt()
            raise

    def shut_down(self) -> None:
        """Finish in-flight micro-batches, process the data available by then, and stop.

        Later data is left for the next run, so shutdown completes however busy the feeds are.
        """
        self._halt()
        self._each(_QueryRunner.flush, self._feeds)
        self._each(_QueryRunner.flush, self._jobs)

    def _halt(self) -> None:
        # Stop the jobs first, because their micro-batches may still restart a feed.
        for runner in (*self._jobs, *self._feeds):
            runner.halt()

    def _start_up(self, runners: Iterable[_QueryRunner]) -> None:
        run_in_parallel(
            self._spark,
            *(runner.job.start_up for runner in runners if runner.job.start_up),
        )

    def _each(
        self, action: Callable[[_QueryRunner], None], runners: Iterable[_QueryRunner]
    ) -> None:
        run_in_parallel(self._spark, *(partial(action, runner) for runner in runners))
