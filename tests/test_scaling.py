"""Tests for query plan properties that affect scalability but are not visible in results."""

import re

import pytest
from pyspark.sql import functions as F

from barloom.features import Ema, Entropy, Skewness, Sma, add_features
from barloom.features.stress import rain_stress
from barloom.functions.time import MINUTE
from barloom.operators.arrivals import advancing
from barloom.operators.asof import asof_join
from barloom.operators.bars import resample_many
from barloom.operators.cleaning import MEASURES
from barloom.operators.slices import number_rows, slice_span
from barloom.queries import explore, features, feeds, prices, vegetation
from barloom.sources.landing import Landing
from barloom.storage import TableSpec
from barloom.storage.layout import BY_YEAR
from barloom.streaming.jobs import read_candle_stream
from barloom.streaming.marks import with_marks
from tests.costs import cost_of


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def one_long_series(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    minute_ts = F.timestamp_seconds(F.col("id") * 60)
    yield spark.range(300_000).select(
        F.when(F.col("id") >= 0, "HOT").alias("symbol"),
        minute_ts.alias("ts"),
        F.sin("id").alias("close"),
        minute_ts.alias("ingested_at"),
        F.col("id").alias("payload_id"),
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def matched_within_one_second(rows):
    left_df = rows.withColumn("ts", F.timestamp_micros("payload_id"))
    right_df = left_df.selectExpr("symbol", "ts AS known_at", "close AS known")
    return asof_join(left_df, right_df, by=["symbol"], right_time="known_at", span=None)


@pytest.mark.parametrize(
    "operator",
    [
        lambda rows: add_features(rows, [Sma("close", 20)]),
        lambda rows: add_features(rows, [Ema("close", 20)]),
        lambda rows: add_features(rows, [Entropy("close", 20)]),
        matched_within_one_second,
        lambda rows: number_rows(rows, ["symbol"], slice_span(MINUTE)),
        advancing,
        lambda rows: advancing(
            rows.withColumn("ingested_at", F.timestamp_seconds(F.lit(0)))
        ),
    ],
    ids=[
        "window",
        "state",
        "frames",
        "crowded as-of",
        "row numbers",
        "arrival order",
        "replay",
    ],
)
def test_skewed_symbol_is_distributed_across_partitions(one_long_series, operator):
    result_df = operator(one_long_series)
    # Hash every column so the optimiser cannot prune the computation.
    hashed_df = result_df.select(
        F.spark_partition_id(), F.hash(*result_df.columns)
    ).toDF("task", "row")
    partition_sizes = [
        row[1]
        for row in hashed_df.groupBy("task").agg(F.count("*"), F.max("row")).collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 100_000


def test_skewed_table_partition_is_written_by_multiple_tasks(one_long_series, lake):
    table = lake.table(TableSpec("bronze", "hot", layout=BY_YEAR))
    table.insert_new(one_long_series)
    files = table.read().groupBy(F.input_file_name()).count().collect()
    assert max(file["count"] for file in files) < 100_000


@pytest.mark.parametrize(
    "query",
    [
        prices.minute_gaps,
        prices.top_divergences,
        feeds.asof_gas_minutes,
        features.custom_features,
        explore.downsample_series,
        explore.feed_latency_quartiles,
        vegetation.select_scenes,
        vegetation.vegetation_anomaly,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_row_udfs(
    spark, small_data_dir, capsys, query
):
    plan = get_query_plan(query(spark, small_data_dir), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data_dir, capsys):
    assert "In(symbol" in get_query_plan(
        explore.pivot_symbols(spark, small_data_dir), capsys
    )
    extent_plan = get_query_plan(explore.series_extent(spark, small_data_dir), capsys)
    assert "ReadSchema: struct<symbol:string,ts:timestamp>" in extent_plan


def test_top_k_applies_partial_limit_before_shuffle(spark, small_data_dir, capsys):
    assert "5, Partial" in get_query_plan(
        prices.top_divergences(spark, small_data_dir), capsys
    )


def test_all_timeframes_share_one_shuffle(spark, small_data_dir, capsys):
    plan = get_query_plan(features.resample_timeframes(spark, small_data_dir), capsys)
    # One shuffle is for resampling; the other deduplicates redelivered rows.
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


def test_resampling_large_input_keeps_partition_size_bounded(spark, tmp_path):
    random_columns = (F.rand(seed).alias(name) for seed, name in enumerate(MEASURES))
    minute_ts = F.timestamp_seconds(F.col("id") * 60).alias("ts")
    path = str(tmp_path / "minutes")
    spark.range(2_000_000).select(
        F.lit("A").alias("symbol"), minute_ts, *random_columns
    ).write.parquet(path)
    bars_df = resample_many(spark.read.parquet(path), ["1h", "1d"]).filter(
        "timeframe = '1d'"
    )
    partition_sizes = [
        row[1]
        for row in bars_df.groupBy(F.spark_partition_id()).sum("n_minutes").collect()
    ]
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 150_000


def test_filters_do_not_reparse_json(spark, small_data_dir, capsys):
    plan = get_query_plan(explore.feed_latency_quartiles(spark, small_data_dir), capsys)
    assert not re.search(r"Condition :.*from_json", plan)


def test_live_job_decodes_payloads_once(spark, lake, small_data_dir, capsys):
    stream_df = with_marks(
        read_candle_stream(Landing(spark, small_data_dir)), F.col("ts")
    )
    writer = stream_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.option("checkpointLocation", lake.stream_checkpoint("test")).start()
    query.awaitTermination()
    query.explain()
    assert capsys.readouterr().out.count("Generate posexplode") == 1


def test_fixed_window_features_share_one_python_pass(one_long_series, capsys):
    window_features = [Entropy("close", 50), Skewness("close", 50), Sma("close", 20)]
    plan = get_query_plan(add_features(one_long_series, window_features), capsys)
    assert len(re.findall(r"\(\d+\) \w+InArrow", plan)) == 1


def test_rain_stress_is_evaluated_lazily(spark, one_long_series):
    with cost_of(spark) as cost:
        rain_stress(one_long_series.withColumnRenamed("close", "precip"))
    assert cost.jobs == 0


def test_peak_scene_map_reaggregates_only_peak_dates(spark, small_data_dir, capsys):
    plan_tree = get_query_plan(
        vegetation.peak_scene_map(spark, small_data_dir), capsys
    ).partition("\n\n")[0]
    assert plan_tree.index("Aggregate") < plan_tree.index("LeftSemi")


def test_stateful_feature_passes_share_one_shuffle(one_long_series, capsys):
    first_bars_df = one_long_series.filter("payload_id < 9")
    result_df = add_features(first_bars_df, [Ema("close", 2), Sma("close", 2)])
    result_df.collect()
    plan = get_query_plan(result_df, capsys)
    assert "ReusedExchange" in plan and "Window" not in plan
