"""A keyed table stored as plain, partitioned Parquet.

Keyed writes are idempotent, even after a partial failure, and read only the partitions that the
incoming rows belong to. Writes never drop a stored column or change its type: new columns are added,
missing columns are filled with null, and type changes are rejected before anything is written. A
table supports one writer at a time.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.time import DAY, from_micros, timestamp_literal
from barloom.functions.values import ColumnOrName, quoted
from barloom.operators.coverage import high_water_marks
from barloom.operators.dedupe import sort_order
from barloom.operators.explore import select_series
from barloom.operators.schema import (
    conform_to_schema,
    empty_dataframe,
    validate_schema_compatibility,
    merge_schemas,
    with_year_month,
)
from barloom.operators.slices import latest_per_key
from barloom.operators.spans import Span, Spans
from barloom.session import (
    broadcast_if_small,
    materialise_and_count,
    materialise_with_stats,
    is_single_partition,
    materialise,
    measure,
    get_parallelism,
)
from barloom.storage.changes import ChangeLog
from barloom.storage.files import PartitionFiles, TableFiles
from barloom.storage.folders import Folder
from barloom.storage.layout import (
    BY_MONTH,
    TableSpec,
    bucket_counts,
    bucket_columns,
    partition_glob,
    partition_predicate,
    assign_file_partitions,
    span_globs,
    with_bucket_fields,
    with_buckets,
    with_partition_values,
)

log = logging.getLogger(__name__)

# Maximum partitions to read by explicit path. Above this, list the table and let Spark prune it.
MAX_NAMED_FOLDERS = 2_000
TARGET_FILE_BYTES = 128 << 20
# Partitions rewritten per compaction batch. This also limits the size of the staged copy.
FOLDERS_PER_MERGE = 1_000

_BARE_SERIES = "symbol string, ts timestamp, year int, month int"


class Table:
    """Reader and writer for one table. A table that does not exist yet reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, changes: ChangeLog
    ):
        self.spark = spark
        self.spec = spec
        self.changes = changes
        self._files = (PartitionFiles if spec.part_of else TableFiles)(
            spark, path, spec
        )
        self.path = self._files.path
        self._has_rows = False
        self._declared: StructType | None = None
        if spec.columns:
            self._declared = with_year_month(
                empty_dataframe(spark, spec.columns), spec.time
            ).schema

    def exists(self) -> bool:
        """Return whether the table contains any rows."""
        self._has_rows = self._has_rows or self._files.any_file() is not None
        return self._has_rows

    def write_count(self) -> int:
        """Return the number of writes in the change log. An unchanged count means unchanged data."""
        return self.changes.count() if self.exists() else 0

    @property
    def uri(self) -> str:
        """The URI of the table directory, including the scheme."""
        return Folder(self.spark, self.path).uri

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the stored schema."""
        return (
            self._declared
            or self._files.stored_schema()
            or StructType.fromDDL(_BARE_SERIES)
        )

    def read(self) -> DataFrame:
        """Return the rows stored at the time of the call."""
        return self._files.read(self.schema)

    def scan(
        self,
        symbols: Sequence[str] = (),
        start: datetime | None = None,
        end: datetime | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the given symbols and columns (all if empty) from ``start`` through ``end``.

        Partitions outside the time range are pruned, and those of other symbols are not listed. When
        symbols share a partition, Parquet statistics skip files that contain only other symbols.
        """
        spans = [Span(symbol, start, end) for symbol in symbols or [None]]
        df = self._open_spans(spans, start, end)
        return select_series(df, symbols, start, end, columns, time=self.spec.time)

    def between(self, spans: Spans) -> DataFrame:
        """Return the rows within each symbol's span."""
        return spans.clip(self._open_spans(spans.listed, spans.start, spans.end))

    def latest(self, n: int, spans: Spans, *, is_first: str | None = None) -> DataFrame:
        """Return the latest ``n`` rows for each symbol before the end of its span.

        The span is searched first. Older history is read only for symbols with fewer than ``n`` rows
        in it, so inactive symbols are still found while active ones stay cheap. If ``is_first`` names
        a column flagging each symbol's first row, symbols that start in their span skip that read too.
        """
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        recent_df, recent_count = materialise_and_count(
            latest_per_key(self.between(spans), ["symbol"], n)
        )
        if spans.all_named and recent_count == n * len(spans.listed):
            return recent_df
        has_full_history = (
            F.bool_or(is_first) if is_first in recent_df.columns else F.lit(False)
        )
        coverage_df = recent_df.groupBy("symbol").agg(
            ((F.count("*") == n) | has_full_history).alias("served")
        )
        lookback_spans = Spans(
            spans.rows.filter("start IS NOT NULL")
            .join(coverage_df.filter("served"), "symbol", "left_anti")
            .selectExpr("symbol", "timestamp(NULL) AS start", "start AS end")
        )
        if not lookback_spans:
            return recent_df
        return latest_per_key(
            recent_df.unionByName(self.between(lookback_spans)), ["symbol"], n
        )

    def marks(
        self, symbols: DataFrame, expected_since: datetime | None = None
    ) -> DataFrame:
        """Return the high-water mark for each given ``symbol``, or null if it has no stored rows."""
        span_bounds = {
            "start": timestamp_literal(expected_since),
            "end": timestamp_literal(None),
        }
        spans = Spans(symbols.select("symbol").distinct().withColumns(span_bounds))
        high_water_marks_df = high_water_marks(self.latest(1, spans))
        return spans.rows.select("symbol").join(high_water_marks_df, "symbol", "left")

    def around(self, rows: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Return all candidate key matches: stored rows in the partitions and time range of ``rows``."""
        stored_df, period = self._folders_of(rows, schema or self.schema)
        time_type = stored_df.schema[self.spec.time].dataType
        lower_bound = timestamp_literal(period.start).cast(time_type)
        upper_bound = timestamp_literal(period.end).cast(time_type)
        return stored_df.filter(F.col(self.spec.time).between(lower_bound, upper_bound))

    def missing(self, rows: DataFrame, period: Span | None = None) -> DataFrame:
        """Return the rows whose key is not in the table at the time of the call.

        Passing a short ``period`` that covers all the rows avoids a scan to find their partitions.
        """
        if period and period.end - period.start <= DAY and self.spec.layout == BY_MONTH:
            stored_df = self.scan(start=period.start, end=period.end)
        else:
            stored_df = self.around(rows)
        return rows.join(stored_df, list(self.spec.keys), "left_anti")

    def validate(self, rows: DataFrame) -> None:
        """Raise ``SchemaConflictError`` if ``rows`` is incompatible with the table schema."""
        self._schemas(rows.schema)

    def first_per_key(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Deduplicate on the table's keys like ``dedupe.first_per_key``, returning ``laid_out`` rows.

        Deduplication reuses the shuffle and sort that an initial load already needs. One task sorts
        all duplicates of a key, which suits source deliveries, where each key has only a few.
        """
        dated_df = with_year_month(rows, self.spec.time)
        deduplicated_df = self._files.lay_out_firsts(dated_df, keys, sort_order(order))
        return deduplicated_df.selectExpr(*map(quoted, rows.columns))

    def insert_new(
        self, rows: DataFrame, *, laid_out: bool = False, period: Span | None = None
    ) -> DataFrame:
        """Insert and return the rows with new keys. Existing rows are never updated.

        ``rows`` must be unique by key and is read twice if the table exists. Set ``laid_out`` for
        rows from ``first_per_key``, or read directly from a table with the same layout, to skip the
        shuffle on the initial load. See ``missing`` for ``period``.
        """
        rows = self._shape(rows)
        if not self.exists():
            with self.changes.recording():
                self._files.append(rows, laid_out=laid_out, apart=True)
            log.info("%s: first load stored", self.path)
            return rows
        rows, new_count = materialise_and_count(self.missing(rows, period))
        if new_count:
            with self._recording(rows):
                self._files.append(rows, laid_out=self._needs_one_task(rows))
        log.info("%s: %d rows inserted", self.path, new_count)
        return rows

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading existing data. The caller must ensure the keys are new.

        Unlike the other writes, this is not idempotent. ``rows`` may be read twice.
        """
        conformed_df = self._shape(rows)
        with self._recording(conformed_df):
            self._files.append(
                conformed_df,
                laid_out=self._needs_one_task(rows),
                apart=not self.exists(),
            )

    def upsert(self, rows: DataFrame, *, ignoring: Sequence[str] = ()) -> None:
        """Insert new rows and fully replace those with matching keys. ``rows`` must be unique by key.

        New rows are appended, and only partitions with changed rows are rewritten. In a bucketed
        table, a partition is one file plus any files appended since the last compaction.
        Columns in ``ignoring`` are excluded from change detection.
        """
        if not self.exists():
            self.insert_new(materialise(rows))
            return
        self.validate(rows)
        rows = self._shape(
            rows if is_single_partition(rows) else materialise_and_count(rows)[0]
        )
        keys = list(self.spec.keys)
        compared_values = F.struct(
            *(quoted(name) for name in self.schema.names if name not in ignoring)
        )
        layout = self.spec.layout
        buckets = bucket_counts(self.spec.layout)
        candidates_df = self.around(rows, with_bucket_fields(self.schema, layout))
        changes_df, counts = materialise_with_stats(
            rows.join(
                candidates_df.select(*keys, *buckets, compared_values.alias("_stored")),
                keys,
                "left",
            )
            .filter(~compared_values.eqNullSafe(F.col("_stored")))
            .withColumn("_stored", F.col("_stored").isNotNull()),
            replaced="count_if(_stored)",
            new="count_if(NOT _stored)",
        )
        if counts["count"]:
            with self._recording(changes_df):
                if counts["replaced"]:
                    self._replace(changes_df.filter("_stored").drop("_stored"))
                if counts["new"]:
                    inserts_df = changes_df.filter("NOT _stored").drop(
                        "_stored", *buckets
                    )
                    self._files.append(
                        inserts_df, laid_out=self._needs_one_task(changes_df)
                    )
        log.info(
            "%s: %d rows inserted, %d replaced",
            self.path,
            counts["new"],
            counts["replaced"],
        )

    def files(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """List each data ``file`` with its ``folder`` and ``size``, without opening it.

        A time range selects the overlapping partitions. If it spans only a few months, no other
        partitions are listed.
        """
        layout = self.spec.layout
        listing_df = self._files.listing(
            list(span_globs(layout, Span(None, start, end)))
        )
        int_casts = {col_name: F.col(col_name).cast("int") for col_name in BY_MONTH}
        dated_df = with_partition_values(listing_df, BY_MONTH).withColumns(int_casts)
        return dated_df.filter(partition_predicate(layout, start, end)).select(
            *listing_df.columns
        )

    def is_settled(self) -> bool:
        """Return whether ``files`` hold exactly the table's rows; an interrupted rewrite can break this."""
        return self._files.is_settled()

    def file_count(self) -> int:
        """Return the number of data files in the table."""
        return self.files().count()

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> int:
        """Compact the small files written by live jobs and return the number of partitions rewritten.

        A partition is rewritten if it has at least twice as many files as its size requires, so one
        that fits in ``target_bytes`` ends up with a single file. In a bucketed table every partition
        does, because larger ones are split. Rows are unchanged even if compaction is interrupted,
        and no other partitions are read.

        Only partitions from ``start`` through ``end`` are considered, so the cost of compacting
        recent days each night does not grow with the table's history.
        """
        if not self.exists():
            return 0
        schema = self._files.stored_schema()
        self._files.finish_rewrites(schema)
        fragmented_df, initial_stats = self._crowded_folders(
            self.files(start, end), target_bytes
        )
        # Compacted files are smaller than their combined inputs, so another pass may help.
        file_count = initial_stats["files"]
        previous_file_count = math.inf
        while 0 < file_count < previous_file_count:
            self._merge_files(fragmented_df, schema)
            fragmented_df, stats = self._crowded_folders(
                self.files(start, end), target_bytes
            )
            file_count, previous_file_count = stats["files"], file_count
        return initial_stats["count"]

    def _crowded_folders(
        self, files: DataFrame, target_bytes: int
    ) -> tuple[DataFrame, dict[str, int]]:
        """Find partitions to compact, with their current (``files``) and target (``wanted``) file counts."""
        target_file_count = F.ceil(F.sum("size") / target_bytes).alias("wanted")
        partitions_df = files.groupBy("folder").agg(
            F.count("*").alias("files"), target_file_count
        )
        needs_compaction = (
            "files > 1" if bucket_counts(self.spec.layout) else "files >= 2 * wanted"
        )
        return materialise_with_stats(
            partitions_df.filter(needs_compaction), files="coalesce(sum(files), 0)"
        )

    def _merge_files(self, fragmented_df: DataFrame, schema: StructType) -> None:
        layout = self.spec.layout
        remaining_df = fragmented_df

        def read_partitions(partitions: list[Row]) -> DataFrame:
            paths = [partition.folder for partition in partitions]
            return self._files.read(with_bucket_fields(schema, layout), paths)

        while batch := remaining_df.orderBy("folder").take(FOLDERS_PER_MERGE):
            small_partitions = [
                partition for partition in batch if partition.wanted == 1
            ]
            compacted_df = read_partitions(small_partitions).repartition(
                get_parallelism(self.spark), *layout
            )
            if large_partitions := [
                partition for partition in batch if partition.wanted > 1
            ]:
                target_file_count = sum(
                    partition.wanted for partition in large_partitions
                )
                range_partitioned_df = read_partitions(
                    large_partitions
                ).repartitionByRange(target_file_count, *layout, *self.spec.keys)
                compacted_df = compacted_df.unionByName(
                    self._split_buckets(range_partitioned_df)
                )
            self._files.rewrite(compacted_df, laid_out=True)
            remaining_df = fragmented_df.filter(F.col("folder") > batch[-1].folder)

    def _split_buckets(self, range_partitioned_df: DataFrame) -> DataFrame:
        """Split buckets by range, keeping the first range in place so the original is overwritten."""
        layout = list(self.spec.layout)
        if not bucket_counts(self.spec.layout):
            return range_partitioned_df
        # Range boundaries are sampled, so materialise them before two query plans depend on them.
        range_partitioned_df = materialise(
            range_partitioned_df.withColumn("_range", F.spark_partition_id())
        )
        first_ranges_df = range_partitioned_df.groupBy(*layout).agg(
            F.min("_range").alias("_first")
        )
        joined_df = range_partitioned_df.join(
            broadcast_if_small(first_ranges_df), layout
        )
        split_df = assign_file_partitions(
            joined_df, self.spec.layout, F.col("_range") - F.col("_first")
        )
        return split_df.drop("_range", "_first")

    def _replace(self, updates_df: DataFrame) -> None:
        """Replace stored rows by key. In a bucketed table, updates must include their bucket columns."""
        stored_df, _ = self._folders_of(updates_df, updates_df.schema)
        unchanged_df = stored_df.join(updates_df, list(self.spec.keys), "left_anti")
        self._files.rewrite(unchanged_df.unionByName(updates_df))

    def _recording(self, rows: DataFrame) -> AbstractContextManager[None]:
        return self.changes.recording(rows if self.spec.tracked else None)

    def _needs_one_task(self, rows: DataFrame) -> bool:
        return is_single_partition(rows) and "symbol" not in self.spec.layout

    def _schemas(self, incoming_schema: StructType) -> tuple[StructType, StructType]:
        """Validate the incoming schema and return the table schemas before and after the write."""
        stored_schema = self._files.stored_schema() if self.exists() else StructType()
        merged_schema = merge_schemas(stored_schema, self._declared or incoming_schema)
        validate_schema_compatibility(merged_schema, incoming_schema)
        return stored_schema, merged_schema

    def _shape(self, rows: DataFrame) -> DataFrame:
        """Prepare the table for a write and conform ``rows`` to the merged schema."""
        rows = with_year_month(rows, self.spec.time)
        stored_schema, merged_schema = self._schemas(rows.schema)
        self._files.finish_rewrites(stored_schema)
        if merged_schema != stored_schema:
            self._files.record_schema(merged_schema)
        return conform_to_schema(rows, merged_schema)

    def _folders_of(
        self, rows: DataFrame, schema: StructType
    ) -> tuple[DataFrame, Span]:
        """Return all stored rows in the partitions ``rows`` belongs to, and the time range of ``rows``."""
        layout = self.spec.layout
        micros = F.expr(f"unix_micros(timestamp({quoted(self.spec.time)}))")
        partitions_df = (
            with_buckets(with_year_month(rows, self.spec.time), layout)
            .groupBy(*layout)
            .agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
        )
        partitions = partitions_df.take(MAX_NAMED_FOLDERS + 1)
        if len(partitions) <= MAX_NAMED_FOLDERS:
            min_ts = from_micros(
                min((partition.first for partition in partitions), default=None)
            )
            max_ts = from_micros(
                max((partition.last for partition in partitions), default=None)
            )
            patterns = [
                partition_glob(layout, partition.asDict()) for partition in partitions
            ]
            return self._files.read(schema, patterns), Span(None, min_ts, max_ts)

        partitions_df, bounds = measure(
            partitions_df, first="min(first)", last="max(last)"
        )
        period = Span(None, from_micros(bounds["first"]), from_micros(bounds["last"]))
        stored_df = self._files.read(schema, list(span_globs(layout, period)))
        stored_df = stored_df.filter(
            partition_predicate(layout, period.start, period.end)
        )
        partition_keys_df = partitions_df.select(
            *(F.col(col_name).alias(f"_{col_name}") for col_name in layout)
        )
        partition_exprs = {
            col_name: F.col(col_name) for col_name in layout
        } | bucket_columns(rows, layout)
        # Joining on the partition columns enables dynamic partition pruning.
        join_conditions = [
            expr == F.col(f"_{col_name}") for col_name, expr in partition_exprs.items()
        ]
        return (
            stored_df.join(
                broadcast_if_small(partition_keys_df), join_conditions, "left_semi"
            ),
            period,
        )

    def _open_spans(
        self, spans: Iterable[Span], start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read the partitions that overlap ``spans``, which must lie within ``start`` to ``end``."""
        layout = self.spec.layout
        patterns = [pattern for span in spans for pattern in span_globs(layout, span)]
        return self._files.read(self.schema, patterns).filter(
            partition_predicate(layout, start, end)
        )
