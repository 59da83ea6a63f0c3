"""Streaming strategies that revise their bars when minute data arrives late.

For the exchange, the push feed and the history service are unioned into one stream, and the first
arrival of each minute wins. For the broker, a late minute simply appears in a later poll. There is
no lateness cutoff: gold is recomputed from the affected bar onward, for that symbol only.

A published bar is republished with the next ``revision`` whenever it gains a minute or its feature
inputs from earlier bars change. Each version is also stored in a table. A version identical to the
last stored one is never published, which is enough to make replaying a micro-batch, or a whole
stream, idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.features import WindowFeature, lookback_of
from barloom.functions.time import (
    MICROSECOND,
    MINUTE,
    floor_time,
    from_micros,
    timestamp_literal,
    shift_time,
    utc,
)
from barloom.functions.values import column
from barloom.operators.arrivals import filter_advancing_from_previous
from barloom.operators.asof import asof_join
from barloom.operators.cleaning import MEASURES
from barloom.operators.dedupe import (
    ARRIVAL_COLUMNS,
    SERIES_KEY,
    first_per_key,
    union_all,
)
from barloom.operators.revisions import bar_versions, point_in_time_windows
from barloom.operators.schema import conform_to_schema
from barloom.operators.slices import slice_span
from barloom.operators.spans import Spans
from barloom.plans.gold import Strategy, with_audit_columns, read_lookback_bars
from barloom.plans.ingest import load_payloads, report_unreadable, store_in_bulk
from barloom.session import (
    broadcast_if_small,
    materialise_and_count,
    materialise_with_stats,
    run_in_parallel,
    part_of,
)
from barloom.sources.payloads import N_UNREADABLE, filter_valid_records
from barloom.storage import Lake, TableSpec, catalog
from barloom.storage.bookmarks import Bookmark
from barloom.streaming.deploy import deploy, get_job_name
from barloom.streaming.feed import RevisionFeed
from barloom.streaming.runner import LiveJob, current_stream_id

_MIN_TIMESTAMP = utc("1600-01-01")
_VERSION_COLUMNS = ("arrived_at", "closed_at", "is_watched", "is_final")
_AUDIT_COLUMNS = ("ingested_at", "live", "latency_ms")
# Columns of a published version that are used to detect whether the next one has changed.
_PUBLISHED_SCHEMA = "revision int, published_at timestamp, n_minutes long, preceding array<array<double>>"


class _PriceFeed(NamedTuple):
    """Ingestion settings for the minute data of one silver table.

    ``store`` ingests a micro-batch and returns the arrivals that advanced a symbol's high-water
    mark, each with the new mark ``ts``, ``previous_ts`` and ``ingested_at``. The ``reach`` table
    stores the first and latest of those marks. ``arrival`` is a SQL expression for a stored minute's
    arrival time, which is null if the minute is treated as always having been available.
    """

    silver: TableSpec
    reach: TableSpec
    store: Callable[..., DataFrame]
    arrival: str


def get_revision_feed(lake: Lake, strategy: Strategy) -> RevisionFeed:
    """Return the JSON feed that publishes every version of a strategy's bars."""
    path = lake.feed_path(f"revisions/{strategy.gold.name}")
    return RevisionFeed(lake.spark, path, strategy.published)


def create_push_revision_job(
    lake: Lake,
    candles: DataFrame,
    deliveries: DataFrame,
    *strategies: Strategy,
    rebuild: bool = False,
) -> LiveJob:
    """Create a job that runs strategies on decoded ``candles`` and history ``deliveries`` streams.

    The first arrival of a minute wins, with ties going to the candle. Gold bars are built up to a
    symbol's latest accepted candle. A bar is published only if its last minute is at or after the
    symbol's first accepted candle.

    Results are independent of micro-batch boundaries as long as the files of both streams are read
    in their combined arrival order. Out-of-order rows still revise their bars, but such a version
    gets the same publication time as the previous one.
    """
    pushed = candles.withColumn("filled", F.lit(False))
    combined = union_all([pushed, deliveries.withColumn("filled", F.lit(True))])
    feed = _PriceFeed(
        catalog.SILVER_EXCHANGE,
        catalog.PUSHED_HIGH_WATER_MARKS,
        _store_minutes,
        "ingested_at",
    )
    return _create_revision_job(lake, combined, feed, strategies, rebuild=rebuild)


def create_polled_revision_job(
    lake: Lake, quotes: DataFrame, *strategies: Strategy, rebuild: bool = False
) -> LiveJob:
    """Create a job that runs strategies on decoded broker ``quotes`` from overlapping polls.

    Minutes still incomplete when their page was received are ignored, and stored minutes are never
    overwritten. A page containing a completed minute closes all of its symbol's bars that have
    ended. Gold contains every closed bar, but bars that ended before the clock minute of a symbol's
    first page are not published.

    Minutes that did not come from a poll, such as the spliced history, are treated as always
    available. Results are independent of micro-batch boundaries as long as files are read in
    arrival order.
    """
    arrival_sql = "if(payload_id IS NULL, NULL, ingested_at)"
    feed = _PriceFeed(
        catalog.SILVER_SPLICED,
        catalog.POLLED_HIGH_WATER_MARKS,
        _store_polls,
        arrival_sql,
    )
    return _create_revision_job(lake, quotes, feed, strategies, rebuild=rebuild)


def _create_revision_job(
    lake: Lake,
    stream: DataFrame,
    feed: _PriceFeed,
    strategies: Sequence[Strategy],
    *,
    rebuild: bool,
) -> LiveJob:
    name = f"revising/{get_job_name(strategies, feed.silver)}"
    for strategy in strategies:
        _get_published_features(strategy)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch, stats = materialise_with_stats(
            batch, failures=N_UNREADABLE, since="unix_micros(min(ingested_at))"
        )
        if not stats["count"]:
            return
        marks_table = lake.table(feed.reach)
        earlier = broadcast_if_small(marks_table.read().select(*SERIES_KEY, "last_ts"))
        accepted = feed.store(lake, batch, earlier, has_failures=stats["failures"] > 0)
        high_water_marks, _ = materialise_and_count(
            union_all([earlier, accepted.select(*SERIES_KEY)])
            .groupBy("symbol")
            .agg(
                F.min("ts").alias("ts"),
                F.max(F.greatest("ts", "last_ts")).alias("last_ts"),
                F.max("last_ts").alias("previous"),
            )
        )
        bookmark = Bookmark(lake, name, [feed.silver])
        changed_spans = bookmark.spans(feed.silver)
        batch_start = from_micros(stats["since"])

        def revise_bars(strategy: Strategy) -> None:
            if spans := _find_stale_spans(strategy, high_water_marks, changed_spans):
                versions = _build_bar_versions(
                    lake, strategy, spans, accepted, feed.arrival, batch_start
                )
                _publish_and_store(lake, strategy, versions, spans, batch_id)

        run_in_parallel(
            lake.spark, *(partial(revise_bars, strategy) for strategy in strategies)
        )
        marks_table.upsert(part_of(high_water_marks, high_water_marks.drop("previous")))
        bookmark.advance()

    start_up = partial(deploy, lake, name, strategies, rebuild=rebuild)
    return LiveJob(lake, name, stream, process_batch, start_up)


def _get_published_features(strategy: Strategy) -> list[WindowFeature]:
    """Return the features that produce the published measures.

    Only window features are allowed, because an unbounded lookback would revise every bar.
    """
    features = [
        feature
        for feature in strategy.features
        if set(feature.outputs) & set(strategy.published)
    ]
    if unsupported := [
        feature.outputs
        for feature in features
        if not isinstance(feature, WindowFeature)
    ]:
        raise ValueError(
            f"only window features can be published as revisions, not {unsupported}"
        )
    return features


def _store_minutes(
    lake: Lake, batch: DataFrame, earlier: DataFrame, *, has_failures: bool
) -> DataFrame:
    """Store the first arrival of each minute, and return the accepted candles."""
    decoded = batch.filter("NOT filled")
    previous_marks = earlier.selectExpr("symbol", "last_ts AS previous")
    accepted, _ = materialise_and_count(
        filter_advancing_from_previous(
            filter_valid_records(decoded).join(previous_marks, "symbol", "left")
        )
    )
    arrivals = union_all(
        [accepted, batch.filter("filled").dropna(subset=list(SERIES_KEY))]
    )
    sort_key = 2 * F.unix_micros("ingested_at") + F.col("filled").cast("long")
    minutes = first_per_key(
        conform_to_schema(arrivals, catalog.BRONZE_EXCHANGE.columns),
        SERIES_KEY,
        [sort_key],
    )
    store_in_bulk(lake, minutes, catalog.BRONZE_EXCHANGE, catalog.SILVER_EXCHANGE)
    if has_failures:
        report_unreadable(lake, catalog.BRONZE_EXCHANGE.name, decoded)
    return accepted


def _store_polls(
    lake: Lake, batch: DataFrame, earlier: DataFrame, *, has_failures: bool
) -> DataFrame:
    """Store each completed minute's first arrival; return the first page per symbol and minute."""
    is_complete = shift_time("ts", MINUTE) <= F.col("ingested_at")
    rows_to_load = batch.filter(
        is_complete | ~F.col("readable") if has_failures else is_complete
    )
    last_complete_minute = shift_time(floor_time("ingested_at", MINUTE), -MINUTE).alias(
        "ts"
    )
    pages = filter_valid_records(batch.filter(is_complete)).select(
        "symbol", last_complete_minute, *ARRIVAL_COLUMNS
    )
    previous_marks = earlier.selectExpr("symbol", "last_ts AS previous")
    (accepted, _), _ = run_in_parallel(
        lake.spark,
        lambda: materialise_and_count(
            filter_advancing_from_previous(pages.join(previous_marks, "symbol", "left"))
        ),
        lambda: load_payloads(
            lake, rows_to_load, catalog.BRONZE_BROKER, catalog.SILVER_SPLICED
        ),
    )
    return accepted


def _find_stale_spans(
    strategy: Strategy, high_water_marks: DataFrame, changed_spans: DataFrame | None
) -> Spans:
    """Return each symbol's span from its first newly closed or updated bar to its open bar."""
    timeframe = strategy.timeframe
    start = timestamp_literal(None)
    if changed_spans is not None:
        high_water_marks = high_water_marks.join(
            changed_spans.select("symbol", "start"), "symbol", "left"
        )
        stale_from = timeframe.start(F.least("start", shift_time("previous", MINUTE)))
        start = F.when(F.col("previous").isNotNull(), stale_from)
    spans = strategy.select(high_water_marks).select(
        "symbol",
        start.alias("start"),
        timeframe.start(shift_time("last_ts", MINUTE)).alias("end"),
        timeframe.start("ts").alias("watched_from"),
    )
    return Spans(spans.filter("start IS NULL OR start < end"))


def _build_bar_versions(
    lake: Lake,
    strategy: Strategy,
    spans: Spans,
    accepted: DataFrame,
    arrival_sql: str,
    batch_start: datetime,
) -> DataFrame:
    """Build the versions of the bars in ``spans``, with audit columns.

    Arrival and close times from before the batch are clamped to ``batch_start``.
    """
    timeframe = strategy.timeframe
    minutes = lake.table(strategy.source).between(spans)
    arrived_at = F.greatest(F.expr(arrival_sql), timestamp_literal(batch_start))
    versions = bar_versions(minutes.withColumn("arrived_at", arrived_at), timeframe)
    # An arrival closes the bars whose last minute is after the previous high-water mark.
    closes_from = F.coalesce(
        shift_time("previous_ts", MICROSECOND), timestamp_literal(_MIN_TIMESTAMP)
    )
    close_events = accepted.select(
        "symbol",
        closes_from.alias("closes_from"),
        F.col("ts").alias("closed_by"),
        F.col("ingested_at").alias("closed_at"),
    )
    closed_versions = asof_join(
        versions.withColumn("last_minute", timeframe.last_minute("ts")),
        close_events,
        by=["symbol"],
        left_time="last_minute",
        right_time="closes_from",
        span=slice_span(timeframe.length),
    )
    annotated_versions = spans.attach(closed_versions).select(
        *versions.columns,
        F.coalesce("closed_at", timestamp_literal(batch_start)).alias("closed_at"),
        (F.col("ts") >= F.col("watched_from")).alias("is_watched"),
        F.expr("closed_by <=> last_minute AND arrived_at <= closed_at AS live"),
    )
    built_at = F.greatest("closed_at", "arrived_at")
    return with_audit_columns(annotated_versions, timeframe, built_at, F.col("live"))


def _publish_and_store(
    lake: Lake, strategy: Strategy, versions: DataFrame, spans: Spans, batch_id: int
) -> None:
    versions, _ = materialise_and_count(versions)
    lookback_ends = spans.rows.filter("start IS NOT NULL").selectExpr(
        "symbol", "start AS end"
    )
    lookback_bars = (
        read_lookback_bars(lake, strategy, lookback_ends) if strategy.features else None
    )
    if strategy.published:
        table = lake.table(catalog.published_revisions_spec(strategy.gold))
        candidates = _build_revision_candidates(strategy, versions, lookback_bars)
        new_revisions, n_revisions = materialise_and_count(
            _assign_revision_numbers(candidates, table.between(spans))
        )
        if n_revisions:
            # Publish to the feed first: once a version is in the table, a retry will skip it.
            get_revision_feed(lake, strategy).publish(
                new_revisions, batch_id, current_stream_id(lake.spark)
            )
            table.append(new_revisions)
    final_bars = part_of(versions, versions.filter("is_final").drop(*_VERSION_COLUMNS))
    lake.table(strategy.gold).upsert(
        strategy.enrich(final_bars, lookback_bars), ignoring=_AUDIT_COLUMNS
    )


def _build_revision_candidates(
    strategy: Strategy, versions: DataFrame, lookback_bars: DataFrame | None
) -> DataFrame:
    """Return each watched bar with point-in-time features ``as_of`` every possible change to it."""
    features = _get_published_features(strategy)
    if strategy.transform:
        versions, _ = materialise_and_count(strategy.transform(versions))
    if lookback_bars is not None:
        sentinel_timestamps = dict.fromkeys(
            ("arrived_at", "closed_at"), timestamp_literal(_MIN_TIMESTAMP)
        )
        lookback_versions = lookback_bars.withColumns(
            {**sentinel_timestamps, "is_watched": F.lit(False)}
        )
        versions = versions.union(
            conform_to_schema(lookback_versions, versions.schema.toNullable())
        )

    window = Window.partitionBy("symbol", "bar", "as_of").orderBy("ts")
    outputs = {
        name: value.cast("double")
        for feature in features
        for name, value in zip(feature.outputs, feature.columns(window), strict=True)
    }
    input_names = sorted({name for feature in features for name in feature.inputs})
    inputs = F.array(*map(column, input_names)).cast("array<double>")
    preceding = F.collect_list(inputs).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    available_measures = (name for name in MEASURES if name in versions.columns)
    measures = dict.fromkeys([*available_measures, *strategy.published, "n_minutes"])
    return (
        point_in_time_windows(versions, strategy.timeframe, lookback_of(features))
        .withColumns({**outputs, "preceding": preceding})
        .filter("ts = bar")
        .select(*SERIES_KEY, "as_of", *map(column, measures), "preceding")
    )


def _assign_revision_numbers(candidates: DataFrame, published: DataFrame) -> DataFrame:
    """Keep candidates that differ from the prior version; add ``revision`` and ``published_at``."""
    existing = conform_to_schema(
        published, f"symbol string, ts timestamp, {_PUBLISHED_SCHEMA}"
    )
    last_published = existing.groupBy(*SERIES_KEY).agg(
        F.max(F.struct(*existing.columns[2:])).alias("_last")
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("as_of")
    is_superseded = F.lead("as_of").over(window) <= F.col("_last.published_at")
    signature = F.struct("n_minutes", "preceding")
    last_signature = F.struct("_last.n_minutes", "_last.preceding")
    revision = F.coalesce("_last.revision", F.lit(-1)) + F.row_number().over(window)
    return (
        candidates.join(last_published, list(SERIES_KEY), "left")
        .withColumn("_counts", ~F.coalesce(is_superseded, F.lit(False)))
        .filter("_counts")
        .withColumn(
            "_counts",
            ~signature.eqNullSafe(
                F.coalesce(F.lag(signature).over(window), last_signature)
            ),
        )
        .filter("_counts")
        .withColumn("revision", revision)
        .withColumn("published_at", F.greatest("as_of", "_last.published_at"))
        .drop("as_of", "_last", "_counts")
    )
