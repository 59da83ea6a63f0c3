import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barloom.llm.execution import prepare_skew_join, materialize, tune_session
from barloom.llm.ranges import find_range_index, sample_range_boundaries, sort_key


def test_skew_join_splits_hot_key_when_joining_aggregate(spark):
    session = tune_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, -1, id) AS key"
    )
    joined_df = df.join(prepare_skew_join(df.groupBy("key").count()), "key")
    task_assignments = joined_df.select(
        F.spark_partition_id().alias("task"), "id", "count"
    ).toPandas()
    assert task_assignments.task.value_counts().max() < 20_000


def test_materialize_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file.name
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    shuffled_df = spark.range(100).repartition(3, "id")
    assert len(materialize(shuffled_df).collect()) == 100
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def test_range_partitioning_preserves_id_order_and_splits_hot_key(spark):
    row_id = F.when(F.col("id") % 3 > 0, (F.col("id") - 9_000) * 10**14)
    df = spark.range(30_000).select(
        row_id.alias("n"), sort_key(row_id, F.col("id")).alias("key")
    )
    boundaries = sample_range_boundaries(df, F.col("key"), F.lit(1 / 30_000), 10)
    range_assignments = df.withColumn(
        "range", find_range_index(F.col("key"), boundaries)
    ).toPandas()
    assert range_assignments.sort_values(["n", "key"])["range"].is_monotonic_increasing
    assert range_assignments["range"].value_counts().tolist() == pytest.approx(
        [3_000] * 10, rel=0.6
    )
