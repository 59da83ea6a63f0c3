"""Dashboard queries over the lake: scans, pagination, column profiles and chart series."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe, utc
from barloom.operators import explore, imagery
from barloom.operators.arrivals import advancing, bar_closings, latency_summary
from barloom.operators.bars import closed_bars
from barloom.operators.cleaning import MEASURES
from barloom.operators.dedupe import SERIES_KEY, union_all
from barloom.operators.profile import profile
from barloom.plans import strategies
from barloom.plans.health import landing_health
from barloom.plans.prices import load_exchange_bars, load_quote_bars, splice_vendors
from barloom.queries.inputs import (
    AS_OF_TIME,
    exchange_minutes,
    create_seeded_lake,
    create_lake,
)
from barloom.session import run_in_parallel, materialise
from barloom.sources.exchange import decode_messages
from barloom.sources.landing import Landing
from barloom.sources.payloads import filter_valid_records
from barloom.storage import catalog


def _read_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange_minutes(Landing(spark, data_dir))


def scan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the silver table for year-to-date closes and volumes of selected symbols."""
    lake = create_seeded_lake(
        Landing(spark, data_dir), catalog.SILVER_EXCHANGE, symbol_folders=True
    )
    return lake.table(catalog.SILVER_EXCHANGE).scan(
        symbols=["ORBXUQD", "LUMQUQD", "NOSUCHUQD"],
        start=utc("2026-01-01 00:00"),
        end=utc("2026-06-03 10:30"),
        columns=["symbol", "ts", "close", "volume"],
    )


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of exchange minute bars, newest first, with the total row count."""
    columns = [*SERIES_KEY, *MEASURES]
    return explore.page(
        _read_minutes(spark, data_dir), 3, 50, order_by="ts", columns=columns
    )


def last_n_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 momentum bars per symbol, which seed its live features."""
    strategy = strategies.momentum()
    bars = closed_bars(_read_minutes(spark, data_dir), strategy.timeframe, AS_OF_TIME)
    latest = explore.last_bars(strategy.enrich(bars.select(*SERIES_KEY, "close")), 20)
    return latest.select(
        "symbol", "bar_no", "ts", "close", "close_sma_20", "close_ema_20"
    )


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's total row count, time bounds and row count for early June."""
    start = utc("2026-06-01 00:00")
    end = utc("2026-06-03 09:00")
    return explore.extent(_read_minutes(spark, data_dir), start, end)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the landed quotes."""
    return profile(Landing(spark, data_dir).read("quote_bars"), exact=True)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate statistics for every column of the landed candles in a single scan."""
    return profile(Landing(spark, data_dir).read("exchange_bars"))


def feed_latency_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise push feed latency per symbol, from five-minute bar close to bar completion."""
    candles = filter_valid_records(
        decode_messages(Landing(spark, data_dir).read("kline_messages"))
    )
    arrivals = candles.drop("ts_close", *MEASURES)
    return latency_summary(bar_closings(advancing(arrivals), Timeframe.M5))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed, unreadable and skipped payload counts and the last arrival time per source."""
    return landing_health(Landing(spark, data_dir), AS_OF_TIME)


def lake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, symbols and last update of the bronze and silver price tables."""
    landing = Landing(spark, data_dir)
    lake = create_lake(spark)

    def load_quotes() -> None:
        load_quote_bars(lake, landing.read("quote_bars"))
        splice_vendors(lake, AS_OF_TIME)

    run_in_parallel(
        spark,
        load_quotes,
        lambda: load_exchange_bars(lake, landing.read("exchange_bars")),
    )
    bronze_specs = [
        catalog.BRONZE_EXCHANGE,
        catalog.BRONZE_BROKER,
        catalog.BRONZE_DATAFEED,
    ]
    return lake.summary(
        [*bronze_specs, catalog.SILVER_EXCHANGE, catalog.SILVER_SPLICED]
    )


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every symbol's closes for the full-size and smallest charts."""
    closes = _read_minutes(spark, data_dir).select(*SERIES_KEY, "close")
    return explore.downsample(closes, max_points=(2_000, 100))


def chart_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart points and time bounds for three imagery tables with no symbol column."""
    landing = Landing(spark, data_dir)
    scenes = landing.read("scenes")
    ndvi = materialise(imagery.daily_ndvi(landing.read("pixels"), scenes))

    def get_chart_points(
        table_name: str, series: explore.ChartSeries, measure: str
    ) -> DataFrame:
        downsampled = series.points([measure], max_points=100).withColumnRenamed(
            measure, "value"
        )
        return downsampled.select(F.lit(table_name).alias("table_name"), "*")

    series_by_area = partial(explore.ChartSeries, series="area_id", time="scene_date")
    charts = [
        ("vegetation_curve", series_by_area(imagery.vegetation_curve(ndvi)), "ndvi"),
        ("mosaic_daily_ndvi", series_by_area(ndvi), "ndvi"),
        (
            "scenes",
            explore.ChartSeries(scenes, series=None, time="acquired_at"),
            "cloud_cover",
        ),
    ]
    return union_all(
        run_in_parallel(spark, *(partial(get_chart_points, *chart) for chart in charts))
    )


def rebase_to_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each symbol's close to an index starting at 100."""
    rebased = explore.rebase(_read_minutes(spark, data_dir), ["close"])
    return rebased.select(*SERIES_KEY, "close_rebased")


def pivot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the closes and volumes of the three largest symbols to wide format."""
    symbols = ["ORBXUQD", "LUMQUQD", "KESVUQD"]
    return explore.pivot(_read_minutes(spark, data_dir), symbols, ["close", "volume"])
