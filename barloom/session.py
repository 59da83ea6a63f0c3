"""Spark session configuration and helpers to checkpoint and broadcast intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from barloom.functions.values import quoted

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch compiles more classes than the default cache holds; later batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Broadcast threshold, compared with the measured data size rather than Spark's estimate.
MAX_BROADCAST_BYTES = 32 << 20
# Up to this row count, processing in a single task is faster than shuffling.
FEW_ROWS = 10_000

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)
_MAX_PARALLEL_JOBS = 8

_materialised_dfs: WeakSet[DataFrame] = WeakSet()
_small_dfs: WeakSet[DataFrame] = WeakSet()
# DataFrames checkpointed inside the innermost ``temporary_results`` block.
_temporary_dfs: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("barloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC, which lake dates use, and apply tuning defaults where unset."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tuning_defaults = {
        # The default, INT96, has no statistics, so time filters could not skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Split skewed join partitions even if the next stage then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Keep counted and coalesced data in one partition regardless of Spark's size estimate.
        "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
        # At the default of 4 MB, the open cost of the many small early-history files outweighs the
        # data size, so the few large files get packed into one task.
        "spark.sql.files.openCostInBytes": str(256 << 10),
        # By default, partition discovery launches one listing task per symbol directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
    }
    for key, value in tuning_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows`` without running a Spark job."""
    java_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (java_leaves.apply(i) for i in range(java_leaves.size()))
    file_relations = (leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    return sum(leaf.relation().sizeInBytes() for leaf in file_relations)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="barloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss.

    An already materialised DataFrame is returned unchanged.
    """
    if rows not in _materialised_dfs:
        get_shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _materialised_dfs.add(rows)
        if (checkpointed_dfs := _temporary_dfs.get()) is not None:
            checkpointed_dfs.append(rows)
    return rows


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that ``materialise`` created inside the block.

    Long-running jobs cannot rely on Spark's checkpoint cleanup, which is disabled by default.
    """
    checkpointed_dfs: list[DataFrame] = []
    token = _temporary_dfs.set(checkpointed_dfs)
    try:
        yield
    finally:
        _temporary_dfs.reset(token)
        for df in checkpointed_dfs:
            checkpoint_dir = (
                df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            )
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def measure(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``rows`` and compute the given SQL aggregates in the same pass."""
    observation = Observation()
    metrics = (
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    )
    return materialise(rows.observe(observation, *metrics)), observation.get


def materialise_with_stats(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``measure`` with an added ``count`` and coalesce small results to one partition.

    Spark can then group, sort and join them without shuffles, each of which would launch a job.
    """
    rows, stats = measure(rows, count="count(*)", **aggregates)
    return mark_materialised(rows, stats["count"]), stats


def mark_materialised(rows: DataFrame, count: int) -> DataFrame:
    """Mark a DataFrame backed by immutable files as materialised, coalescing it if small."""
    if count <= FEW_ROWS:
        rows = rows.coalesce(1)
        _small_dfs.add(rows)
    _materialised_dfs.add(rows)
    return rows


def part_of(parent: DataFrame, part: DataFrame) -> DataFrame:
    """Copy the parent's materialised and single-partition flags to a row or column subset."""
    for registry in (_materialised_dfs, _small_dfs):
        if parent in registry:
            registry.add(part)
    return part


def is_single_partition(rows: DataFrame) -> bool:
    """Return whether this DataFrame instance is marked as coalesced to one partition."""
    return rows in _small_dfs


def materialise_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run ``materialise_with_stats`` and return the DataFrame and its row count."""
    rows, stats = materialise_with_stats(rows)
    return rows, stats["count"]


def size_in_bytes(rows: DataFrame) -> str:
    """Build a SQL aggregate estimating size: 8 bytes per row and field, plus variable-width data."""
    fields = rows.schema.fields
    length_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in fields
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    row_size = " + ".join([f"{8 * (len(fields) + 1)}L", *length_exprs])
    return f"coalesce(sum({row_size}), 0)"


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise a lookup and add a broadcast hint if its measured size is within ``max_bytes``.

    Spark overestimates anything aggregated from a large table and would shuffle the large side
    to join it. A lookup over the limit falls back to a shuffle join, where adaptive query
    execution handles skewed keys.
    """
    lookup, stats = measure(lookup, size=size_in_bytes(lookup))
    return F.broadcast(lookup) if stats["size"] <= max_bytes else lookup


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(max_workers=_MAX_PARALLEL_JOBS) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]
