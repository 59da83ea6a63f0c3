"""A data lake with tables stored at ``<root>/<layer>/<table>``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.dedupe import SERIES_KEY, union_all
from barloom.session import configure_session
from barloom.storage import catalog
from barloom.storage.changes import ChangeLog
from barloom.storage.folders import Folder
from barloom.storage.footers import table_statistics, table_symbols
from barloom.storage.layout import (
    BY_SYMBOL_AND_MONTH,
    Layout,
    TableSpec,
    bucket_column_name,
    infer_layout,
)
from barloom.storage.notes import MetadataLog
from barloom.storage.table import Table

BUCKETS = 8


class Lake:
    """Provides access to the tables under ``root``, which must be reachable from all executors.

    With ``symbol_folders``, new time series tables are partitioned by symbol, year and month. This
    suits single-symbol reads, but every write opens one file per symbol and month. Otherwise, new
    gold tables hash symbols into ``buckets`` buckets per time partition; more buckets mean less
    data to rewrite when a bar changes. Existing tables keep their partition layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        symbol_folders: bool = False,
        buckets: int = BUCKETS,
    ):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._symbol_folders = symbol_folders
        self._buckets = buckets
        self._stored_layouts: dict[str, Layout] = {}
        self._tables: dict[TableSpec, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, even if it has no data yet."""
        path = f"{self.root}/{spec.folder}"
        if spec.part_of:
            parent_spec = self.table(spec.part_of).spec
            spec = replace(spec, layout=parent_spec.layout[1:], part_of=parent_spec)
        else:
            spec = replace(spec, layout=self._layout(spec, path), bucketed=False)
        if spec not in self._tables:
            change_log = ChangeLog(self.spark, f"{self.root}/changes/{spec.folder}")
            self._tables[spec] = Table(self.spark, path, spec, change_log)
        return self._tables[spec]

    def find(self, layer: str, name: str) -> Table:
        """Look up a table in the built-in catalog, falling back to a default time series spec."""
        return self.table(catalog.find(layer, name) or TableSpec(layer, name))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current contents of a table."""
        return self.table(spec).read()

    def stored_tables(self) -> list[Table]:
        """List the bronze, silver and gold tables that contain data."""
        root = Folder(self.spark, self.root)
        table_ids = [
            (layer, name)
            for layer in (catalog.BRONZE, catalog.SILVER)
            for name in (root / layer).names()
        ]
        table_ids += [
            (catalog.GOLD, f"{strategy}/{timeframe}")
            for strategy in (root / catalog.GOLD).names()
            for timeframe in (root / catalog.GOLD / strategy).names()
        ]
        tables = (self.find(layer, name) for layer, name in table_ids)
        return [table for table in tables if table.exists()]

    def inventory(self, specs: Sequence[TableSpec] = ()) -> DataFrame:
        """Return ``table_statistics`` by ``layer`` and ``table_name`` for ``specs``, or all tables.

        Statistics come from Parquet footers. Empty tables are omitted.
        """
        return self._by_table(specs, table_statistics).filter("n_rows > 0")

    def summary(self, specs: Sequence[TableSpec] = ()) -> DataFrame:
        """Return each table's ``inventory`` row count and last update, with its sorted ``symbols``.

        Symbols are also read from metadata; see ``table_symbols``.
        """

        def aggregate_symbols(table: Table) -> DataFrame:
            return table_symbols(table).agg(
                F.sort_array(F.collect_list("symbol")).alias("symbols")
            )

        join_keys = ["layer", "table_name"]
        summary_df = self.inventory(specs).join(
            self._by_table(specs, aggregate_symbols), join_keys
        )
        return summary_df.select(*join_keys, "n_rows", "symbols", "last_update")

    def stream_checkpoint(self, job: str) -> str:
        """Return a streaming job's checkpoint path, located alongside the tables it tracks."""
        return f"{self.root}/checkpoints/{job}"

    def state_path(self, name: str) -> str:
        """Return the path for streaming state that a job can rebuild from its tables."""
        return f"{self.root}/state/{name}"

    def notes(self, job: str) -> MetadataLog:
        """Return the metadata log that a job persists between runs."""
        return MetadataLog(Folder(self.spark, f"{self.root}/notes/{job}"))

    def feed_path(self, name: str) -> str:
        """Return the path where the named JSON feed is published."""
        return f"{self.root}/feeds/{name}"

    def _by_table(
        self, specs: Sequence[TableSpec], summarize: Callable[[Table], DataFrame]
    ) -> DataFrame:
        def build_summary(table: Table) -> DataFrame:
            layer = F.lit(table.spec.layer)
            name = F.lit(table.spec.name)
            return summarize(table).select(
                layer.alias("layer"), name.alias("table_name"), "*"
            )

        tables = list(map(self.table, specs)) or self.stored_tables()
        return union_all(
            list(map(build_summary, tables or [self.table(catalog.BRONZE_EXCHANGE)]))
        )

    def _layout(self, spec: TableSpec, path: str) -> Layout:
        if path not in self._stored_layouts and (
            file := Folder(self.spark, path).any_data_file()
        ):
            self._stored_layouts[path] = infer_layout(file)
        if path in self._stored_layouts:
            return self._stored_layouts[path]
        if self._symbol_folders and spec.keys in (
            SERIES_KEY,
            catalog.BRONZE_QUOTES.keys,
        ):
            return (*spec.keys[: -len(SERIES_KEY)], *BY_SYMBOL_AND_MONTH)
        return (
            (*spec.layout, bucket_column_name(self._buckets))
            if spec.bucketed
            else spec.layout
        )
