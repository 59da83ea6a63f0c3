"""Initial loads may contain the full history, so they must shuffle each row once and avoid skew."""

import pytest
from pyspark.sql import functions as F

from barloom.functions.time import timestamp_literal
from barloom.plans import prices, strategies
from barloom.sources.landing import Landing
from barloom.storage import Lake, TableSpec, catalog
from barloom.streaming.jobs import create_live_strategy_job
from tests.builders import at, write_landing_file, push_body, make_rising_minutes
from tests.compare import assert_rows_equal
from tests.costs import cost_of

N = 30_000


def make_trailing_minutes(spark, price, ingested_at, n=N):
    """Generate ``n`` constant-price minute candles for one symbol, ending at ``at(9)``."""
    ts = F.timestamp_seconds(
        F.unix_seconds(timestamp_literal(at(9))) - 60 * F.col("id")
    )
    return spark.range(n).select(
        F.lit("A").alias("symbol"),
        ts.alias("ts"),
        *(
            F.lit(price).alias(name)
            for name in ("open", "high", "low", "close", "volume")
        ),
        timestamp_literal(ingested_at).alias("ingested_at"),
    )


def test_skewed_month_partition_is_split_across_tasks(spark, lake):
    epoch_seconds = F.when(F.col("id") < 60, -F.col("id") * 31 * 86_400).otherwise(
        F.col("id")
    )
    random_columns = (F.rand(seed).alias(f"value_{seed}") for seed in range(4))
    df = spark.range(0, 600_000, 1, 8).select(
        F.lit("A").alias("symbol"),
        F.timestamp_seconds(epoch_seconds).alias("ts"),
        *random_columns,
    )
    table = lake.table(TableSpec("bronze", "deep"))
    table.insert_new(df, laid_out=True)
    spark.conf.set("spark.sql.files.minPartitionNum", "8")
    try:
        partition_counts = (
            table.read().groupBy(F.spark_partition_id()).count().collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(row["count"] for row in partition_counts) == 600_000
    assert max(row["count"] for row in partition_counts) < 200_000


def test_live_job_startup_shuffles_history_once(spark, lake, tmp_path):
    revised = make_trailing_minutes(spark, 2.0, at(2), n=100)
    history = revised.union(make_trailing_minutes(spark, 1.0, at(1)))
    history.write.parquet(str(tmp_path / "exchange_bars.parquet"))
    messages = [(n, at(n + 1), push_body(make_rising_minutes("A")[n])) for n in (4, 9)]
    write_landing_file(tmp_path, "kline_messages", messages)
    with cost_of(spark) as cost:
        create_live_strategy_job(
            Landing(spark, tmp_path), lake, strategies.plain_bars("1d")
        ).catch_up()
    silver_counts = (
        lake.read(catalog.SILVER_EXCHANGE).groupBy("filled", "close").count()
    )
    assert_rows_equal(
        silver_counts, [(True, 1.0, N - 2), (False, 15.0, 1), (False, 20.0, 1)]
    )
    assert cost.records_shuffled < 1.2 * N


@pytest.mark.parametrize("symbol_folders", [False, True])
def test_exchange_load_deduplicates_and_partitions_in_one_shuffle(
    spark, tmp_path, symbol_folders
):
    lake = Lake(spark, str(tmp_path), symbol_folders=symbol_folders)
    without_ingest_time = make_trailing_minutes(spark, 3.0, None, n=50)
    revised = make_trailing_minutes(spark, 2.0, at(2), n=100)
    raw_bars = without_ingest_time.union(revised).union(
        make_trailing_minutes(spark, 1.0, at(1))
    )
    with cost_of(spark) as cost:
        prices.load_exchange_bars(lake, raw_bars)
    for spec in (catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE):
        assert_rows_equal(lake.read(spec).groupBy("close").count(), [(1.0, N)])
    assert cost.records_shuffled == N + 150


def test_initial_splice_shuffles_quotes_once(spark, lake):
    broker_bars = make_trailing_minutes(spark, 3.0, at(10), n=100).withColumn(
        "vendor", F.lit("broker")
    )
    datafeed_bars = make_trailing_minutes(spark, 1.0, at(10)).withColumn(
        "vendor", F.lit("datafeed")
    )
    prices.load_quote_bars(lake, broker_bars.union(datafeed_bars))
    with cost_of(spark) as cost:
        prices.splice_vendors(lake, at(11))
    silver_counts = lake.read(catalog.SILVER_SPLICED).groupBy("close").count()
    assert_rows_equal(silver_counts, [(3.0, N)])
    assert cost.records_shuffled < 1.2 * N
