"""A deterministic, sharded WARC (web archive) writer and its reader.

Records are range-partitioned and sorted by page id into shards of equal size. A task writes a shard
as a sequence of files, each under a temporary name until it is complete. The final name includes
the file's digest, so retried or speculative tasks are idempotent. The archive is committed by its
manifest, a Parquet table that is renamed last; readers open only the files it lists.

Tasks open the files through ``pyarrow.fs``, so the folder must be accessible to both PyArrow and
Spark: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.columns import content_digest, text_or_empty
from barloom.llm.execution import (
    prepare_skew_join,
    releasing_shuffles,
    materialize_with_metrics,
    tune_session,
)
from barloom.llm.ranges import find_range_index, sample_range_boundaries, sort_key
from barloom.llm.warc_records import (
    Capture,
    build_warcinfo_member,
    page_member,
    read_pages,
)
from barloom.session import get_parallelism
from barloom.storage.folders import Folder

_MANIFEST = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "part": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)
# Approximate size of a record, excluding its payload.
_HEADER_BYTES = 500
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file rollover, deduplication and timestamp settings for an archive.

    A shard holds about ``shard_bytes`` of pages, or less if needed to reach ``min_shards``. A file
    rolls over before the record that would take it beyond ``file_bytes`` of compressed data, but
    always holds at least one record. Payloads smaller than ``min_revisit_bytes`` are not
    deduplicated. Every record uses ``date`` as its timestamp, because the actual write time would
    make the output nondeterministic.
    """

    shard_bytes: int = 4 << 30
    min_shards: int = 24
    file_bytes: int = 1 << 30
    min_revisit_bytes: int = 0
    date: datetime = datetime.fromtimestamp(0, UTC)
    compression_level: int = 4


class _GzipMember(NamedTuple):
    shard: int
    capture: Capture
    content: bytes


def _with_sort_key(pages: DataFrame) -> DataFrame:
    page_id = F.col("page_id").cast("long")
    url = F.col("url")
    payload = text_or_empty("html")
    return pages.select(
        sort_key(page_id, url.isNull(), url, payload).alias("key"),
        page_id.alias("page_id"),
        F.make_valid_utf8(url.cast("string")).alias("url"),
        payload.cast("binary").alias("payload"),
    )


def _find_original_captures(index: DataFrame, min_bytes: int) -> DataFrame:
    """Map each key with a duplicated payload to the first capture of that payload."""
    index = index.where(F.col("size") >= min_bytes)
    duplicates = (
        index.groupBy("digest")
        .agg(
            F.min(F.struct("key", "page_id", "url")).alias("original"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    keys = index.select("digest", "key").distinct()
    return keys.join(prepare_skew_join(duplicates), "digest").select("key", "original")


def _build_members(
    rows: Iterable[dict], date: str, level: int
) -> Iterator[_GzipMember]:
    """Serialize sorted rows as gzip members; a key's ``original`` row must precede its pages."""
    for key, key_rows in groupby(rows, lambda row: row["key"]):
        original, occurrence = None, 0
        for row in key_rows:
            if row["original"]:
                original = Capture(**row["original"])
                continue
            capture = Capture(key, row["page_id"], row["url"], occurrence)
            refers_to = None if original == capture else original
            content = page_member(capture, row["payload"], refers_to, date, level)
            yield _GzipMember(row["shard"], capture, content)
            occurrence += 1


def _assign_members_to_files(
    members: Iterable[_GzipMember], file_bytes: int, date: str, level: int
) -> Iterator[tuple[tuple[int, int], _GzipMember]]:
    """Key each member by its file's (shard, part), starting each file with ``warcinfo``."""
    for shard, shard_members in groupby(members, lambda member: member.shard):
        part, size = -1, math.inf
        for member in shard_members:
            if size + len(member.content) > file_bytes:
                part, size = part + 1, 0
                warcinfo = build_warcinfo_member(member.capture.record_id, date, level)
                member = member._replace(content=warcinfo + member.content)
            size += len(member.content)
            yield (shard, part), member


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if re.match(r"[\w+.-]+:/", folder):
        return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
    if not folder.startswith("/"):
        raise ValueError(f"executors cannot find the relative path {folder!r}")
    return LocalFileSystem(), folder


def _write_file(
    folder: str, shard: int, part: int, members: Iterator[_GzipMember]
) -> dict:
    """Write one file to a temporary path, rename it, and return its manifest entry."""
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    size = 0
    num_records = 0
    first = next(members)
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            for last in chain([first], members):
                digest.update(last.content)
                size += stream.write(last.content)
                num_records += 1
    except BaseException:
        fs.delete_file(temp_path)
        raise
    name = f"{shard:06d}-{part:04d}-{digest.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{root}/{name}")
    page_id_range = (first.capture.page_id, last.capture.page_id)
    entry = (name, shard, part, num_records, size, digest.hexdigest(), *page_id_range)
    return dict(zip(_MANIFEST.names, entry, strict=True))


def _plan_shards(
    index: DataFrame, total_bytes: int, layout: ArchiveLayout
) -> tuple[Column, int]:
    """Return an expression mapping ``key`` to its shard, and the number of shards."""
    target_shards = max(layout.min_shards, math.ceil(total_bytes / layout.shard_bytes))
    weight = (F.col("size") + _HEADER_BYTES) / max(total_bytes, 1)
    boundaries = sample_range_boundaries(index, F.col("key"), weight, target_shards)
    return find_range_index(F.col("key"), boundaries), len(boundaries) + 1


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among pages with identical payloads, the smallest id becomes a response record and the rest
    become revisit records. Null ids sort last, ties are broken by a hash, and a duplicate row is a
    revisit of its first occurrence. A null ``html`` is an empty payload, and other columns are not
    stored. Empty input produces an empty manifest.

    A folder that already has a manifest is rejected; a failed write is safe to retry. Rows that
    are identical in all three columns share a shard, which is the only source of shard skew.
    """
    _resolve_filesystem(folder)
    keyed = _with_sort_key(pages)
    index, metrics = materialize_with_metrics(
        keyed.withColumns(
            {
                "digest": content_digest(F.col("payload")),
                "size": F.octet_length("payload"),
            }
        ).drop("payload"),
        total=f"coalesce(sum(size + {_HEADER_BYTES}L), 0)",
    )
    shard, num_shards = _plan_shards(index, metrics["total"], layout)
    date = layout.date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    level = layout.compression_level
    file_bytes = layout.file_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        assignments = _assign_members_to_files(
            _build_members(rows, date, level), file_bytes, date, level
        )
        for file_key, group in groupby(assignments, lambda pair: pair[0]):
            entry = _write_file(folder, *file_key, (member for _, member in group))
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST)

    # Union the originals in as separate rows instead of joining, so payloads are shuffled once.
    manifest = (
        keyed.unionByName(
            _find_original_captures(index, layout.min_revisit_bytes),
            allowMissingColumns=True,
        )
        .withColumn("shard", shard)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("key", F.col("original").isNull())
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST))
    )
    spark = pages.sparkSession
    with Folder(spark, folder).adding("manifest") as temp_path, releasing_shuffles(
        spark
    ):
        manifest.write.parquet(temp_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: name, shard, part, record count, size, SHA-256 and page id range."""
    return spark.read.schema(from_arrow_schema(_MANIFEST)).parquet(f"{folder}/manifest")


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    fs, root = _resolve_filesystem(folder)
    num_records = 0
    with fs.open_input_stream(
        f"{root}/{entry['file']}", compression=None
    ) as compressed:
        for page in read_pages(io.BufferedReader(gzip.open(compressed))):
            num_records += 1
            yield page | {"file": entry["file"]}
    if num_records != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {num_records} of its {entry['records']} records"
        )


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read a committed archive as one row per response or revisit, failing on corrupt files.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, whose
    ``payload`` is null and whose ``refers_to`` and ``refers_to_record`` identify its response. If
    ``payloads`` is false, payloads are verified but not returned.
    """
    schema = (
        _RECORDS if payloads else _RECORDS.remove(_RECORDS.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for page in _read_file(folder, entry):
                buffer.append(page)
                buffered_bytes += _HEADER_BYTES + page["payload_bytes"]
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    entries = read_manifest(tune_session(spark), folder).repartitionById(
        get_parallelism(spark), "shard"
    )
    return entries.mapInArrow(read_partition, from_arrow_schema(schema))
