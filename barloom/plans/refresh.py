"""Incrementally refresh the whole lake from the landing zone.

Each landed file is ingested once (see ``intake``). Every downstream step keeps a bookmark in the
change logs of its input tables and processes only the changed spans. A step advances its bookmark
only on completion, so an interrupted run is finished by the next one.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe
from barloom.operators.dedupe import union_all
from barloom.plans import feeds, prices, strategies
from barloom.plans.ingest import load_payloads
from barloom.plans.intake import END_OF_TIME, PendingFiles
from barloom.plans.shared import rebuilding_together
from barloom.plans.updates import update_gold
from barloom.session import run_in_parallel
from barloom.sources import crops, macro
from barloom.sources.landing import Landing
from barloom.storage import Lake, TableSpec, catalog
from barloom.storage.footers import table_statistics

_SILVER_JOBS = {
    "silver_exchange_bars": catalog.SILVER_EXCHANGE,
    "splice_vendor_history": catalog.SILVER_SPLICED,
    "ingest_macro_releases": catalog.SILVER_MACRO,
    "ingest_daily_weather": catalog.SILVER_WEATHER,
    "ingest_planted_acreage": catalog.SILVER_ACREAGE,
    "composite_gas": catalog.SILVER_GAS,
}


def refresh_silver(
    landing: Landing, lake: Lake, clock: datetime
) -> dict[str, TableSpec]:
    """Load new files from all sources in parallel; return each job's silver table spec."""

    def get_pending_files(source: str, feed: str | None = None) -> PendingFiles:
        return PendingFiles(landing, lake, f"refresh/{feed or source}", source)

    def ingest_quotes() -> None:
        get_pending_files("quote_bars").load_files(
            partial(prices.load_quote_bars, lake)
        )
        prices.splice_vendors(lake, clock)

    def ingest_gas_fees() -> None:
        # Load history first so it takes precedence over snapshots for the same hour.
        get_pending_files("feed_responses", "gas_history").load_records(
            partial(feeds.decode_gas_history, clock=END_OF_TIME),
            lambda due_df: load_payloads(
                lake, due_df, catalog.BRONZE_GAS_HISTORY, catalog.SILVER_GAS
            ),
            due_at=F.col("ts"),
            clock=clock,
        )
        get_pending_files("gas_snapshots").load_files(
            partial(feeds.load_gas_snapshots, lake)
        )
        feeds.roll_up_gas(lake, clock)

    def ingest_macro_releases() -> None:
        get_pending_files("feed_responses", "macro").load_records(
            macro.decode_releases,
            lambda due_df: load_payloads(
                lake, due_df, catalog.BRONZE_MACRO, catalog.SILVER_MACRO
            ),
            due_at=Timeframe.D1.start("ts"),
            clock=clock,
        )

    def ingest_acreage() -> None:
        get_pending_files("feed_responses", "acreage").load_records(
            partial(crops.decode_acreage, last_year=END_OF_TIME.year),
            lambda due_df: load_payloads(
                lake, due_df, catalog.BRONZE_ACREAGE, catalog.SILVER_ACREAGE
            ),
            due_at=F.date_trunc("year", "ts"),
            clock=clock,
            keys=catalog.BRONZE_ACREAGE.keys,
        )

    run_in_parallel(
        lake.spark,
        ingest_quotes,
        ingest_gas_fees,
        lambda: get_pending_files("exchange_bars").load_files(
            partial(prices.load_exchange_bars, lake)
        ),
        lambda: get_pending_files("feed_responses", "weather").load_files(
            partial(feeds.load_weather, lake)
        ),
        ingest_macro_releases,
        ingest_acreage,
    )
    return dict(_SILVER_JOBS)


def refresh_gold(
    lake: Lake, clock: datetime, *, rebuild: bool = False
) -> dict[str, TableSpec]:
    """Run ``update_gold`` for the five feature strategies; return each job's gold table spec."""
    gold_strategies = strategies.feature_strategies(lake)
    update_tasks = (
        partial(update_gold, lake, strategy, clock, rebuild=rebuild)
        for strategy in gold_strategies
    )
    with rebuilding_together(lake, gold_strategies):
        run_in_parallel(lake.spark, *update_tasks)
    return {f"gold_{strategy.name}": strategy.gold for strategy in gold_strategies}


def refresh_lake(
    landing: Landing, lake: Lake, clock: datetime, *, rebuild: bool = False
) -> DataFrame:
    """Refresh bronze and silver, then gold, and return statistics for each job's table.

    Row counts, time ranges and last update times are read from the tables' file footers.
    """

    def get_job_statistics(job: str, spec: TableSpec) -> DataFrame:
        label_cols = F.lit(job).alias("job"), F.lit(spec.layer).alias("layer")
        return table_statistics(lake.table(spec)).select(*label_cols, "*")

    specs_by_job = refresh_silver(landing, lake, clock) | refresh_gold(
        lake, clock, rebuild=rebuild
    )
    return union_all(
        [get_job_statistics(job, spec) for job, spec in specs_by_job.items()]
    )
