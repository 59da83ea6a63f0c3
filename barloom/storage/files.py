"""Parquet I/O for a single table: partition-pruned reads, appends and partition overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.values import quoted
from barloom.operators.schema import empty_dataframe
from barloom.operators.slices import top_per_key
from barloom.session import get_parallelism
from barloom.storage.folders import Folder, append_options
from barloom.storage.layout import (
    DECODE_PARTITION_SQL,
    STRING_PARTITION_COLUMNS,
    ENCODE_PARTITION_SQL,
    WHOLE_TABLE,
    TableSpec,
    bucket_counts,
    assign_file_partitions,
    with_bucket_fields,
    with_buckets,
)
from barloom.storage.notes import MetadataLog

_COLUMNS_DIR = "_columns"
_REWRITES_DIR = "_rewrites"
_STAGED = "_STAGED"
_APPLIED = "_APPLIED"
_SCATTER = "_scatter"


def _glob_union(patterns: Sequence[str]) -> str:
    return "{" + ",".join(sorted(set(patterns))) + "}" if all(patterns) else ""


class TableFiles:
    """Stores a table as plain partitioned Parquet that other tools can also read.

    Spark overwrites partitions one at a time, so an interrupted job can leave one missing. Rewrites
    therefore stage their rows first. Until a rewrite completes, readers fall back to the staged
    copy; if it is interrupted, the next writer completes it.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._spark = spark
        self._spec = spec
        self._order = list(dict.fromkeys([*spec.layout, *spec.keys]))
        self._root = Folder(spark, path)
        self._schemas = MetadataLog(self._root / _COLUMNS_DIR)
        self.path = self._root.path

    def any_file(self) -> str | None:
        """Return the path of any data file, or None if there are none."""
        for root in (self._root, *self._unfinished_rewrites()):
            if relative_path := root.any_data_file():
                return f"{root.path}/{relative_path}"
        return None

    def stored_schema(self) -> StructType | None:
        """Return the latest recorded schema, else infer it from a file and the layout, else None."""
        if schema_json := self._schemas.latest():
            return StructType.fromJson(schema_json)
        if not (file_path := self.any_file()):
            return None
        # Set partition types explicitly, since Spark would infer a number from symbol=007.
        schema = self._spark.read.parquet(file_path).schema
        for name in self._spec.layout:
            if name not in bucket_counts(self._spec.layout):
                schema = schema.add(
                    name, "string" if name in STRING_PARTITION_COLUMNS else "integer"
                )
        return StructType(sorted(schema, key=lambda field: field.name != "symbol"))

    def record_schema(self, schema: StructType) -> None:
        """Record the full table schema. Columns missing from older files are read as null."""
        self._schemas.record(schema.jsonValue())

    def read(
        self, schema: StructType, patterns: Sequence[str] = WHOLE_TABLE
    ) -> DataFrame:
        """Read the partitions matching any of the globs, without listing other partitions."""
        df = self._load(self._root, schema, patterns)
        for staging_dir in self._unfinished_rewrites():
            staged_df = self._load(staging_dir, schema, patterns)
            df = staged_df.unionByName(
                df.join(staged_df, list(self._spec.keys), "left_anti")
            )
        return df

    def listing(self, patterns: Sequence[str] = WHOLE_TABLE) -> DataFrame:
        """List matching files with their table-relative ``file`` and ``folder`` paths and ``size``."""
        glob = _glob_union(patterns)
        if not patterns or not self._root.has(glob):
            return empty_dataframe(self._spark, "file string, folder string, size long")
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition_depth = len(self._spec.layout)
        relative_path = F.substring_index("path", "/", -partition_depth - 1)
        return reader.load(f"{self.path}/{glob}").select(
            relative_path.alias("file"),
            F.substring_index(relative_path, "/", partition_depth).alias("folder"),
            F.col("length").alias("size"),
        )

    def is_settled(self) -> bool:
        """Return whether no rewrite is pending, so the listed files hold exactly the table's rows."""
        return not self._unfinished_rewrites()

    def append(
        self, rows: DataFrame, *, laid_out: bool = False, apart: bool = False
    ) -> None:
        """Append rows, repartitioning them to match the layout unless ``laid_out`` is set.

        With ``apart``, each file in a bucket is written to its own partition. These files can be
        overwritten individually but never merged.
        """
        rows = rows if laid_out else self._by_folder(rows)
        if apart:
            rows = assign_file_partitions(
                rows, self._spec.layout, F.spark_partition_id()
            )
        self._writer(rows).mode("append").parquet(self.path)

    def lay_out_firsts(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
    ) -> DataFrame:
        """Repartition for writing and deduplicate in one shuffle, keeping the first row per key."""
        # The extra columns are derived from the keys. Including them avoids a second shuffle.
        group_cols = list(dict.fromkeys([*self._order, *keys, _SCATTER]))
        return top_per_key(self._dealt(rows), group_cols, order_by, 1, "_place").drop(
            "_place", _SCATTER
        )

    def rewrite(self, rows: DataFrame, *, laid_out: bool = False) -> None:
        """Stage ``rows``, then overwrite the partitions they belong to."""
        writer = self._writer(rows if laid_out else self._by_folder(rows))
        with (self._root / _REWRITES_DIR).work_folder() as staging_dir:
            writer.mode("append").parquet(staging_dir.path)
            staging_dir.touch(_STAGED)
            self._swap_in(staging_dir, rows.schema)

    def finish_rewrites(self, schema: StructType) -> None:
        """Complete any interrupted rewrites. Must be called before every write."""
        for staging_dir in self._unfinished_rewrites():
            self._swap_in(staging_dir, schema)

    def _swap_in(self, staging_dir: Folder, schema: StructType) -> None:
        staged_schema = with_bucket_fields(schema, self._spec.layout)
        writer = self._writer(self._load(staging_dir, staged_schema, WHOLE_TABLE))
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        staging_dir.touch(_APPLIED)

    def _unfinished_rewrites(self) -> list[Folder]:
        if not self._root.has(f"{_REWRITES_DIR}/*/{_STAGED}"):
            return []
        rewrites_dir = self._root / _REWRITES_DIR
        staging_dirs = (rewrites_dir / name for name in rewrites_dir.names())
        return [
            folder
            for folder in staging_dirs
            if folder.has(_STAGED) and not folder.has(_APPLIED)
        ]

    def _load(
        self, root: Folder, schema: StructType, patterns: Sequence[str]
    ) -> DataFrame:
        glob = _glob_union(patterns)
        if not patterns or not root.has(glob):
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", root.path)
        df = reader.parquet(f"{root.path}/{glob}")
        return df.selectExpr(*self._columns(schema.names, DECODE_PARTITION_SQL))

    def _by_folder(self, rows: DataFrame) -> DataFrame:
        return self._dealt(rows).drop(_SCATTER)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        rows = with_buckets(rows, self._spec.layout)
        rows = rows.withColumn(_SCATTER, F.hash(*self._spec.layout))
        if "symbol" in self._spec.layout:
            # Opening files dominates the cost here. Sizing tasks by bytes alone, Spark would
            # write a small streaming micro-batch to every symbol partition from a single task.
            return rows.repartition(get_parallelism(self._spark), *self._spec.layout)
        # Range partitioning splits large partitions across tasks and enables file skipping by key.
        # The hash spreads out the many small early partitions, which would otherwise form one range.
        return rows.repartitionByRange(_SCATTER, *self._order)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = with_buckets(rows, self._spec.layout)
        return (
            rows.selectExpr(*self._columns(rows.columns, ENCODE_PARTITION_SQL))
            .sortWithinPartitions(*self._order)
            .write.partitionBy(*self._spec.layout)
            .options(**append_options())
        )

    def _columns(self, names: Sequence[str], sql_template: str) -> list[str]:
        """Build select expressions, applying ``sql_template`` to string partition columns."""
        partition_cols = set(STRING_PARTITION_COLUMNS) & set(self._spec.layout)
        expressions = {
            name: f"{sql_template.format(name)} AS {name}" for name in partition_cols
        }
        return [expressions.get(name, quoted(name)) for name in names]


class PartitionFiles(TableFiles):
    """The files in one top-level partition of a parent table.

    Rewrites are staged in the parent table, so they are all visible to readers and writers of both.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path, spec)
        parent_path, _, self._name = self.path.rpartition("/")
        self._whole = TableFiles(spark, parent_path, spec.part_of)
        self._level = spec.part_of.layout[0]

    def rewrite(self, rows: DataFrame, *, laid_out: bool = False) -> None:
        self._whole.rewrite(
            rows.withColumn(self._level, F.lit(self._spec.name)), laid_out=laid_out
        )

    def finish_rewrites(self, schema: StructType) -> None:
        self._whole.finish_rewrites(StructType(list(schema)).add(self._level, "string"))

    def _unfinished_rewrites(self) -> list[Folder]:
        return [
            staging_dir / self._name
            for staging_dir in self._whole._unfinished_rewrites()
        ]
