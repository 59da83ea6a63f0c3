"""Collect job, input and shuffle metrics for a block of test code from the Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass
class Cost:
    jobs: int = 0
    records_read: int = 0
    records_shuffled: int = 0


def _count_records_by_stage(
    spark: SparkSession, job_id: int
) -> dict[int, tuple[int, int]]:
    """Return the input and shuffle write record counts for each stage of a job.

    Long-running sessions evict skipped stages from the status store immediately, so failed
    lookups are ignored. Every stage that ran must still be available.
    """
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_counts = {}
    for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds:
        with suppress(Py4JJavaError):
            attempt = store.lastStageAttempt(stage_id)
            if attempt.status().name() != "SKIPPED":
                stage_counts[stage_id] = (
                    attempt.inputRecords(),
                    attempt.shuffleWriteRecords(),
                )
    assert len(stage_counts) >= store.job(job_id).numCompletedStages()
    return stage_counts


@contextmanager
def cost_of(spark: SparkSession) -> Iterator[Cost]:
    context = spark.sparkContext._jsc.sc()
    scheduler, cost = context.dagScheduler(), Cost()
    first_job_id = scheduler.numTotalJobs()
    yield cost
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scheduler.numTotalJobs())
    stage_counts = {
        stage_id: counts
        for job_id in job_ids
        for stage_id, counts in _count_records_by_stage(spark, job_id).items()
    }
    cost.jobs = len(job_ids)
    cost.records_read = sum(read for read, _ in stage_counts.values())
    cost.records_shuffled = sum(shuffled for _, shuffled in stage_counts.values())
