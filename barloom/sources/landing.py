"""The landing zone: raw data as written by the fetchers, with one Parquet table per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import configure_session, get_parallelism

_PRICES_DDL = "open double, high double, low double, close double"
_BBOX_DDL = "min_x double, min_y double, max_x double, max_y double"

SCHEMAS = {
    "exchange_bars": (
        f"symbol string, ts timestamp, ts_close timestamp, {_PRICES_DDL}, volume double, "
        "ingested_at timestamp"
    ),
    "quote_bars": (
        f"symbol string, vendor string, ts timestamp, {_PRICES_DDL}, volume double, "
        "spread_open double, spread_close double, ingested_at timestamp"
    ),
    "instruments": "symbol string, vendor string, code string, price_scale double",
    "kline_messages": "message_id long, received_at timestamp, body string",
    "price_files": "file_id long, file_path string, received_at timestamp, content binary",
    "price_pages": "page_id long, vendor string, code string, received_at timestamp, body string",
    "feed_responses": (
        "response_id long, feed string, symbol string, received_at timestamp, body string"
    ),
    "gas_snapshots": "snapshot_id long, symbol string, received_at timestamp, body string",
    "crop_areas": f"area_id long, state_code string, county string, {_BBOX_DDL}",
    "scenes": f"scene_id long, acquired_at timestamp, cloud_cover double, {_BBOX_DDL}",
    "pixels": (
        "area_id long, scene_id long, scene_date date, y int, x int, red int, nir int, scl int"
    ),
    "land_cover": "area_id long, crop_year int, y int, x int, crop_class int",
}

# Tables of raw payloads, which take far longer to decode than to read.
_PAYLOAD_TABLES = (
    "kline_messages",
    "price_files",
    "price_pages",
    "feed_responses",
    "gas_snapshots",
)
# Micro-batch size limit per task slot, so that a failure reprocesses only part of a backlog.
BATCH_BYTES_PER_SLOT = 256 << 20


class Landing:
    """Reader for ``<root>/<table>.parquet``, which may be a single file or a growing directory.

    Streams process files by modification time, so files must land in arrival order. File and row
    order within a micro-batch does not matter.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, files_per_batch: int | None = None
    ):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self.files_per_batch = files_per_batch

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read all rows of a landing table using its declared schema."""
        df = self._files(name)
        return self._spread(df, name, df)

    def stream(self, name: str, *, in_pieces: bool = True) -> DataFrame:
        """Read a landing table as a stream of existing and newly arriving files.

        If ``in_pieces`` is false, the backlog is one micro-batch and its files may be in any order.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if in_pieces and self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif in_pieces:
            max_bytes = BATCH_BYTES_PER_SLOT * get_parallelism(self.spark)
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        stream_df = reader.parquet(f"{self.root}/{{{name}}}.parquet")
        return self._spread(stream_df, name, self._files(name))

    def file_marker(self, name: str) -> int:
        """Return a hash of the table's file paths to detect new files. Costs one file listing."""
        return hash(frozenset(self._files(name).inputFiles()))

    def _files(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _spread(self, df: DataFrame, name: str, scan_df: DataFrame) -> DataFrame:
        """Repartition a payload table if its scan has too few partitions to use all cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        if name in _PAYLOAD_TABLES and scan_df.rdd.getNumPartitions() < parallelism:
            return df.repartition(parallelism)
        return df


def read_downloads(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read a directory of downloaded files into the ``price_files`` schema."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(directory))
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )
