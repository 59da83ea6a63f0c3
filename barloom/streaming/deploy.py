"""Deploy strategies to a job that may have previously run with different strategies or settings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from barloom.plans.gold import Strategy, rebuild_to_last_minute
from barloom.plans.settings import signature
from barloom.session import run_in_parallel, temporary_results
from barloom.storage import Lake, TableSpec


def get_job_name(strategies: Sequence[Strategy], source: TableSpec) -> str:
    """Return the job name for these strategies, which must all read ``source``.

    The name depends only on the source, so adding a strategy never replays the feed.
    """
    gold_tables = [strategy.gold.name for strategy in strategies]
    if not gold_tables or len(set(gold_tables)) < len(gold_tables):
        raise ValueError(
            "a live job needs at least one strategy, and a gold table for each"
        )
    if any(strategy.source != source for strategy in strategies):
        raise ValueError(
            f"all strategies of this job must read the table {source.name!r}"
        )
    return f"strategies/{source.name}"


def deploy(
    lake: Lake, name: str, strategies: Sequence[Strategy], *, rebuild: bool = False
) -> None:
    """Rebuild from silver each strategy that was added or changed since the job last started.

    This applies a new symbol, feature or model to the full history and backfills strategies that
    missed a run. On its first start, a job builds each symbol when it first appears in the stream.
    ``rebuild`` forces a rebuild of all strategies, e.g. after a change that signatures do not capture.
    """
    metadata_log = lake.notes(name)
    deployed_signatures = metadata_log.latest()
    target_signatures = {
        strategy.gold.name: signature(strategy) for strategy in strategies
    }
    valid_signatures = (
        target_signatures
        if deployed_signatures is None
        else dict(target_signatures.items() & deployed_signatures.items())
    )
    valid_signatures = {} if rebuild else valid_signatures
    if stale_strategies := [
        strategy
        for strategy in strategies
        if strategy.gold.name not in valid_signatures
    ]:
        # Drop stale signatures first: until rebuilt, a table matches neither its old nor new settings.
        metadata_log.record(valid_signatures)
        with temporary_results(lake.spark):
            run_in_parallel(
                lake.spark,
                *(
                    partial(rebuild_to_last_minute, lake, strategy)
                    for strategy in stale_strategies
                ),
            )
    if stale_strategies or target_signatures != deployed_signatures:
        metadata_log.record(target_signatures)
