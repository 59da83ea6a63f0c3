"""Run live strategies on the broker's overlapping poll responses."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import MINUTE, floor_time, shift_time
from barloom.plans.gold import Strategy
from barloom.plans.ingest import load_in_layers
from barloom.plans.shared import SharedBars
from barloom.session import materialise_and_count, run_in_parallel
from barloom.storage import Lake, catalog
from barloom.streaming.deploy import deploy, get_job_name
from barloom.streaming.marks import split_marks, with_marks
from barloom.streaming.polled_bars import PollStep, get_poll_state
from barloom.streaming.runner import LiveJob


def create_polled_strategy_job(
    lake: Lake,
    quotes: DataFrame,
    *strategies: Strategy,
    sync: Callable[[], object] | None = None,
    rebuild: bool = False,
) -> LiveJob:
    """Create a job that stores new minutes from decoded broker ``quotes`` and builds each bar once.

    Minutes still incomplete when their page arrived are ignored. Stored minutes are not overwritten.

    Pages received in a symbol's first wall-clock minute initialise it, rebuilding all its completed
    bars. Each later page builds the latest completed bar, if it has data and is not built yet. A bar
    uses the minutes stored at that point and is never updated with late data.

    On startup, the job first runs ``sync``, if given, to repair silver. It then rebuilds strategies
    that changed since the last start, or all strategies if ``sync`` or ``rebuild`` is set.
    """
    job_name = get_job_name(strategies, catalog.SILVER_SPLICED)
    is_complete = shift_time("ts", MINUTE) <= F.col("ingested_at")
    strategy_states = [
        (strategy, get_poll_state(lake, strategy)) for strategy in strategies
    ]

    def initialise_job() -> None:
        if sync:
            sync()
        deploy(lake, job_name, strategies, rebuild=rebuild or sync is not None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded, marks, _ = split_marks(batch_df)
        rows_to_load = decoded.filter(is_complete | ~F.col("readable"))
        shared = SharedBars(lake, strategies)
        steps = [
            PollStep(lake, strategy, state_store, batch_id, shared)
            for strategy, state_store in strategy_states
        ]
        (pages, _), (_, inserted_minutes) = run_in_parallel(
            lake.spark,
            lambda: materialise_and_count(
                _summarize_pages(decoded.filter(is_complete), marks)
            ),
            lambda: load_in_layers(
                lake, rows_to_load, catalog.BRONZE_BROKER, catalog.SILVER_SPLICED
            ),
        )
        run_in_parallel(
            lake.spark,
            *(partial(step.finish, pages, inserted_minutes) for step in steps),
        )

    quotes_with_marks = with_marks(quotes, F.when(is_complete, F.col("ingested_at")))
    return LiveJob(lake, job_name, quotes_with_marks, process_batch, initialise_job)


def _summarize_pages(quotes: DataFrame, marks: DataFrame) -> DataFrame:
    """Return one row per symbol and page, with the end of the symbol's startup as ``started_up``."""
    page_key = ["symbol", "ingested_at", "payload_id"]
    startup_end = shift_time(floor_time("earliest", MINUTE), MINUTE).alias("started_up")
    return (
        quotes.select(*page_key)
        .distinct()
        .join(marks, "symbol")
        .select(*page_key, startup_end)
    )
