"""Publish a live strategy's new bars to its consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.plans.gold import Strategy
from barloom.storage import Lake
from barloom.streaming.feed import JsonFeed
from barloom.streaming.runner import current_stream_id

# Flag column: true for bars not yet published, false for bars rebuilt at startup.
IS_NEW_BAR = "_is_news"


def get_strategy_feed(lake: Lake, strategy: Strategy) -> JsonFeed:
    """Return the JSON feed that a strategy's new bars are published to."""
    return JsonFeed(lake.spark, lake.feed_path(strategy.gold.name), strategy.published)


def publish_new_bars(
    lake: Lake, strategy: Strategy, enriched_df: DataFrame, batch_id: int
) -> None:
    """Publish the bars flagged as new to the strategy's feed, if it has one."""
    if strategy.published:
        new_bars_df = enriched_df.filter(IS_NEW_BAR)
        get_strategy_feed(lake, strategy).publish(
            new_bars_df, batch_id, current_stream_id(lake.spark)
        )
