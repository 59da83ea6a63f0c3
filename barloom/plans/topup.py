"""Incrementally load newly landed price payloads through to gold.

A backfill scans everything that has landed. An incremental load reads each landed file once (see
``intake``) and stages the few records it cannot process yet, so landed files are never re-read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import MINUTE, Timeframe, shift_time, utc
from barloom.operators.schema import empty_dataframe
from barloom.operators.splice import month_start
from barloom.plans import prices, strategies
from barloom.plans.gold import Strategy
from barloom.plans.intake import PendingFiles
from barloom.plans.updates import update_gold
from barloom.session import run_in_parallel
from barloom.sources import broker, exchange
from barloom.sources.landing import SCHEMAS, Landing
from barloom.storage import Lake


def load_exchange_incremental(
    landing: Landing,
    lake: Lake,
    clock: datetime,
    *,
    start: datetime,
    built: Sequence[Strategy] = (),
) -> None:
    """Load minute bars from newly landed archives and pages, and update the ``built`` strategies.

    The first run loads the same rows as ``prices.backfill_exchange``. Pages are accepted from that
    run's month onwards, so a month rollover leaves no gap while the archive is pending; the archive
    later adds any bars the pages missed. Archive bars are deferred until their month ends, and page
    bars until they close. Running with a different ``start`` reprocesses all payloads.
    """
    job = f"topup/exchange/{utc(start):%Y%m%dT%H%M%S%f}"
    current_month = Timeframe.D1.floor(clock).replace(day=1)
    first_month_state = lake.notes(f"{job}/month")
    if first_month_state.latest() is None:
        first_month_state.record(current_month.isoformat())

    # Both loads write to the same tables, so they run sequentially.
    PendingFiles(landing, lake, f"{job}/archives", "price_files").load_records(
        exchange.decode_archives,
        partial(prices.load_exchange_records, lake, start=start),
        due_at=month_start("ts") + F.make_ym_interval(months=F.lit(1)),
        clock=current_month,
    )
    pages_start = max(utc(start), utc(first_month_state.latest()))
    PendingFiles(landing, lake, f"{job}/pages", "price_pages").load_records(
        exchange.decode_pages,
        partial(prices.load_exchange_records, lake, start=pages_start),
        due_at=shift_time("ts", MINUTE),
        clock=Timeframe.M1.floor(clock),
    )
    for strategy in built:
        update_gold(lake, strategy, clock)


def load_vendors_incremental(
    landing: Landing, lake: Lake, clock: datetime, *, start: datetime
) -> DataFrame:
    """Load and splice new broker pages and datafeed files, then update the hourly fx gold table.

    Each vendor and symbol resumes after its bronze high-water mark; symbols new to the datafeed
    begin at ``start``. Returns the minute bars this run inserted into the spliced silver table.

    No rows are read when there is no new data. After adding an instrument code whose payloads have
    already landed, run the backfills in ``prices``, which scan all payloads.
    """
    instruments_df = landing.read("instruments")

    def ingest_broker_pages() -> None:
        PendingFiles(landing, lake, "topup/price_pages", "price_pages").load_records(
            partial(broker.decode_pages, instruments=instruments_df),
            partial(prices.resume_broker, lake, clock=clock),
            due_at=shift_time("ts", MINUTE),
            clock=Timeframe.M1.floor(clock),
        )

    def ingest_datafeed_files() -> None:
        period_state = lake.notes("topup/days")
        period = [str(utc(start)), str(utc(clock).date())]

        def process_files(files_df: DataFrame) -> None:
            prices.resume_datafeed(
                lake, files_df, instruments_df, start=start, clock=clock
            )
            period_state.record(period)

        PendingFiles(landing, lake, "topup/day_files", "price_files").load_files(
            process_files
        )
        if period_state.latest() != period:
            process_files(empty_dataframe(lake.spark, SCHEMAS["price_files"]))

    run_in_parallel(lake.spark, ingest_broker_pages, ingest_datafeed_files)
    inserted_df = prices.splice_vendors(lake, clock)
    update_gold(lake, strategies.fx(), clock)
    return inserted_df
