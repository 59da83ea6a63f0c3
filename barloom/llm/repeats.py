"""Exact substring deduplication using per-bucket suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A byte is repeated if it lies in a window that
also occurs at another position. Equal windows are adjacent in a suffix array, and this still holds
if the suffixes are first bucketed by any function of their windows:

1. A window's *anchor* (minimizer) is its short substring with the smallest hash, and its *lead* is
   the anchor's offset in the window. Consecutive windows usually share an anchor, so a text splits
   into a few *runs* of windows, and only one fingerprint per run is shuffled. A run with a unique
   anchor cannot repeat and is pruned.
2. The bytes of the remaining runs are bucketed by anchor. Oversized buckets, such as those of
   common passages, are split using progressively longer substrings around the anchor.
3. Within each bucket, suffixes with the same lead are sorted by ``suffix_sort``. Adjacent suffixes
   with a common prefix of a full window are repeats.

No step introduces false negatives or false positives. Duplicate texts are searched only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.columns import content_digest, text_or_empty
from barloom.llm.execution import (
    PassthroughColumns,
    materialize,
    materialize_with_metrics,
)
from barloom.llm.recurrence import (
    ROUTING_SCHEMA,
    filter_recurring,
    build_routing_columns,
)
from barloom.llm.suffix_sort import SuffixSorter
from barloom.session import broadcast_if_small

MIN_BYTES = 200
BUCKET_RUNS = 20_000

_WINDOWS_PER_CHUNK = 1 << 16
_RUNS_PER_BATCH = 1 << 15
_SUFFIXES_PER_BATCH = 1 << 16
_BANDS_PER_SPLIT = 6
# Base of the anchor rolling hash, computed modulo 2^64. Any odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15

# One row per run: source text digest, start offset, window count and the anchor's offset in the
# first window. A null ``content`` means the entire run is already known to be repeated.
_RUNS_SCHEMA = (
    "digest binary, start int, windows int, lead int, recurs boolean, content binary"
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_SPAN_ARRAY_TYPE = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class _WindowParams:
    """Window length in bytes and the parameters derived from it."""

    window: int

    @property
    def anchor(self) -> int:
        """Anchor length: short enough to give long runs, long enough to be rare in unique text."""
        return min(self.window, max(16, self.window // 5))

    @property
    def leads(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.window - self.anchor + 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _iter_anchor_runs(
    texts: pa.Array, params: _WindowParams
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the runs' fingerprints, text indices, starts, window counts and leads for each chunk."""
    data, offsets = arrays.flat(texts)
    size = min(len(data), _WINDOWS_PER_CHUNK + params.window)
    powers, inverses = (
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    positions = np.arange(size, dtype=np.uint64)
    text_bounds = np.union1d(offsets, offsets - params.window + 1)
    for chunk_start in range(0, len(data) - params.window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + params.window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[params.anchor :] - prefix_sums[: -params.anchor]
        hashes *= inverses[: len(hashes)]
        # Pack the position into the low 32 bits so the minimum also gives the leftmost argmin.
        minimizers = _sliding_minimum(
            hashes >> 32 << 32 | positions[: len(hashes)], params.leads
        )
        bounds = (
            text_bounds[
                slice(
                    *np.searchsorted(
                        text_bounds, (chunk_start, chunk_start + len(minimizers))
                    )
                )
            ]
            - chunk_start
        )
        starts = np.union1d(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, np.append(bounds, 0)
        )
        n_windows = np.diff(starts, append=len(minimizers))
        text_idx = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
        in_bounds = chunk_start + starts + params.window <= offsets[text_idx + 1]
        starts = starts[in_bounds]
        n_windows = n_windows[in_bounds]
        text_idx = text_idx[in_bounds]
        anchors = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
        yield hashes[anchors], text_idx, chunk_start + starts - offsets[
            text_idx
        ], n_windows, anchors - starts


def _find_candidate_runs(texts: DataFrame, params: _WindowParams) -> DataFrame:
    """Return each text's runs with a recurring anchor, as packed (start, windows, lead) longs."""

    def fingerprint_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunks := list(_iter_anchor_runs(batch["text"], params)):
                columns = map(np.concatenate, zip(*chunks, strict=True))
                hashes, text_idx, starts, n_windows, leads = columns
                occurrence_ids = arrays.hash_strings(batch["digest"])[
                    text_idx
                ] + starts.astype(np.uint64)
                runs = {"digest": batch["digest"].take(text_idx)}
                runs["run"] = starts << 32 | n_windows << 16 | leads
                yield pa.record_batch(
                    build_routing_columns(hashes, occurrence_ids) | runs
                )

    anchors = texts.mapInArrow(
        fingerprint_runs, f"{ROUTING_SCHEMA}, digest binary, run long"
    )
    by_text = filter_recurring(anchors).groupBy("digest")
    return by_text.agg(F.sort_array(F.collect_list("run")).alias("runs"))


def _assign_buckets(
    data: np.ndarray,
    run_offsets: np.ndarray,
    runs: pa.RecordBatch,
    band_width: int,
    params: _WindowParams,
) -> Iterator[pa.RecordBatch]:
    """Add content and a bucket key to the runs starting at ``run_offsets`` in ``data``.

    Leads are grouped into bands of ``band_width``, and each run must lie within one band. The
    bucket key is the band plus the substring around the anchor that all its windows share. Among
    identical runs only the first keeps its content, so a batch adds at most one copy to a bucket.
    """
    for i in range(0, len(runs), _RUNS_PER_BATCH):
        batch, starts = (
            runs[i : i + _RUNS_PER_BATCH],
            run_offsets[i : i + _RUNS_PER_BATCH],
        )
        n_windows = batch["windows"].to_numpy()
        leads = batch["lead"].to_numpy()
        content = arrays.extract_byte_ranges(
            data, starts, starts + n_windows + params.window - 1
        )
        content_ids = content.dictionary_encode().indices.to_numpy()
        is_first_occurrence = (
            np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
        )

        anchors = starts + leads
        min_lead = leads // band_width * band_width
        max_lead = np.minimum(min_lead + band_width, params.leads) - 1
        shared_bytes = arrays.extract_byte_ranges(
            data, anchors - min_lead, anchors - max_lead + params.window
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.schema.names},
                "recurs": np.asarray(batch["recurs"])
                | (np.bincount(content_ids)[content_ids] > 1),
                "content": pc.if_else(is_first_occurrence, content, None),
                "bucket": arrays.to_struct_array(shared=shared_bytes, band=min_lead),
            }
        )


def _run_batch(
    digests: pa.Array,
    starts: np.ndarray,
    n_windows: np.ndarray,
    leads: np.ndarray,
    recurs: np.ndarray,
) -> pa.RecordBatch:
    int_columns = {"start": starts, "windows": n_windows, "lead": leads}
    int_columns = {
        name: values.astype(np.int32) for name, values in int_columns.items()
    }
    return pa.record_batch({"digest": digests, **int_columns, "recurs": recurs})


def _with_bucket_ids(df: DataFrame, map_func: Callable) -> DataFrame:
    """Apply ``map_func``, which yields ``_assign_buckets`` batches, and hash bucket keys to ids."""
    schema = f"{_RUNS_SCHEMA}, bucket struct<shared: binary, band: int>"
    return df.mapInArrow(map_func, schema).withColumn("bucket", F.xxhash64("bucket"))


def _bucket_candidate_runs(texts: DataFrame, params: _WindowParams) -> DataFrame:
    """Extract the runs that may be repeated and bucket them by anchor."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flat(batch["text"])
            packed, list_offsets = arrays.flatten_list_array(batch["runs"])
            text_idx = arrays.expand_segments(np.diff(list_offsets))[0]
            starts = packed >> 32
            n_windows = packed >> 16 & 0xFFFF
            leads = packed & 0xFFFF
            recurs = np.zeros(len(text_idx), bool)
            runs = _run_batch(
                batch["digest"].take(text_idx), starts, n_windows, leads, recurs
            )
            yield from _assign_buckets(
                data, offsets[text_idx] + starts, runs, params.leads, params
            )

    candidates = _find_candidate_runs(texts, params).hint("shuffle_hash")
    return _with_bucket_ids(texts.join(candidates, "digest"), extract_runs)


def _split_runs_by_band(
    runs: DataFrame, band_width: int, params: _WindowParams
) -> DataFrame:
    """Split runs where their leads cross a band boundary and rebucket the resulting sub-runs."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flat(batch["content"])
            max_lead = batch["lead"].to_numpy()
            min_lead = max_lead - batch["windows"].to_numpy() + 1
            run_idx, sub_run_idx = arrays.expand_segments(
                max_lead // band_width - min_lead // band_width + 1
            )
            band_start = (max_lead[run_idx] // band_width - sub_run_idx) * band_width
            leads = np.minimum(max_lead[run_idx], band_start + band_width - 1)
            n_windows = leads - np.maximum(min_lead[run_idx], band_start) + 1
            shift = max_lead[run_idx] - leads
            starts = batch["start"].to_numpy()[run_idx] + shift
            recurs = np.asarray(batch["recurs"])
            sub_runs = _run_batch(
                batch["digest"].take(run_idx), starts, n_windows, leads, recurs[run_idx]
            )
            yield from _assign_buckets(
                data, offsets[run_idx] + shift, sub_runs, band_width, params
            )

    return _with_bucket_ids(runs, split_runs)


def _rebalance_buckets(
    runs: DataFrame, params: _WindowParams, bucket_runs: int
) -> DataFrame:
    """Split oversized buckets until none remain or their runs are identical single windows."""
    finished_dfs, band_width = [], params.leads
    while True:
        runs = materialize(runs)
        unresolved = runs.filter(F.col("content").isNotNull())
        oversized = (
            unresolved.groupBy("bucket").count().filter(F.col("count") > bucket_runs)
        )
        oversized, metrics = materialize_with_metrics(
            oversized.select("bucket"), buckets="count(*)"
        )
        if band_width == 1 or not metrics["buckets"]:
            return reduce(DataFrame.unionByName, finished_dfs, runs)
        oversized = broadcast_if_small(oversized)
        finished_dfs += [
            runs.filter(F.col("content").isNull()),
            unresolved.join(oversized, "bucket", "anti"),
        ]
        band_width = -(-band_width // _BANDS_PER_SPLIT)
        runs = _split_runs_by_band(
            unresolved.join(oversized, "bucket", "semi"), band_width, params
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup runs sorted by bucket into small batches without splitting any bucket."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bucket_starts = np.append(
            0, np.flatnonzero(np.diff(rows["bucket"].to_numpy())) + 1
        )
        bucket_sizes = np.diff(
            arrays.sizes_to_offsets(rows["windows"].to_numpy())[bucket_starts]
        )
        if len(bucket_sizes):
            for chunk in arrays.chunk_slices(bucket_sizes, _SUFFIXES_PER_BATCH):
                yield rows[bucket_starts[chunk.start] : bucket_starts[chunk.stop]]
        pending = [rows[bucket_starts[-1] :]]
    yield from pending


def _find_repeated_windows(runs: pa.RecordBatch, params: _WindowParams) -> np.ndarray:
    """Return a mask over the runs' content bytes marking the start of each repeated window."""
    data, offsets = arrays.flat(runs["content"])
    n_windows = runs["windows"].to_numpy()
    max_lead = runs["lead"].to_numpy()
    buckets = np.cumsum(np.diff(runs["bucket"].to_numpy(), prepend=0) != 0)
    sorter = SuffixSorter(data, params.window)
    is_repeated = np.zeros(len(data), bool)
    # Equal windows have equal leads, so a large bucket can be sorted a few leads at a time.
    step = max(1, 2 * _SUFFIXES_PER_BATCH * params.leads // int(n_windows.sum()))
    for low in range(0, params.leads, step):
        high = np.minimum(max_lead, min(low + step, params.leads) - 1)
        run_idx, window_idx = arrays.expand_segments(
            np.maximum(high - np.maximum(max_lead - n_windows, low - 1), 0)
        )
        leads = high[run_idx] - window_idx
        groups = buckets[run_idx] * params.leads + leads
        starts = (offsets[run_idx] + max_lead[run_idx] - leads)[np.argsort(groups)]
        suffix_array, matches_prev = sorter.sort(starts, np.bincount(groups))
        is_repeated[suffix_array[matches_prev]] = is_repeated[
            suffix_array[np.flatnonzero(matches_prev) - 1]
        ] = True
    return is_repeated


def _find_repeated_spans(runs: DataFrame, params: _WindowParams) -> DataFrame:
    """Return the byte ranges of repeated windows in each text. Ranges may overlap."""

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            offsets = arrays.flat(batch["content"])[1]
            transitions = np.diff(
                _find_repeated_windows(batch, params), prepend=False, append=False
            )
            starts, stops = np.flatnonzero(transitions).reshape(-1, 2).T
            run_idx = np.searchsorted(offsets, starts, side="right") - 1
            shift = batch["start"].to_numpy()[run_idx] - offsets[run_idx]
            span_columns = {
                "digest": batch["digest"].take(run_idx),
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift + params.window - 1).astype(np.int32),
            }
            yield pa.record_batch(span_columns).filter(
                pc.invert(batch["recurs"].take(run_idx))
            )

    stop = F.col("start") + F.col("windows") + (params.window - 1)
    known_spans = runs.filter("recurs").select("digest", "start", stop.alias("stop"))
    buckets = runs.filter(F.col("content").isNotNull()).repartition("bucket")
    matched_spans = buckets.sortWithinPartitions("bucket").mapInArrow(
        search_buckets, known_spans.schema
    )
    return known_spans.union(matched_spans)


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each sorted list."""
    row_keys = pc.list_parent_indices(spans).to_numpy() << 32
    starts, stops = (
        row_keys + spans.flatten().field(name).to_numpy() for name in _SPAN_TYPE.names
    )
    stops = np.maximum.accumulate(stops)
    group_starts = np.flatnonzero(starts > np.append(-1, stops[:-1]))
    starts = starts[group_starts]
    stops = stops[np.append(group_starts[1:], len(stops)) - 1]
    list_offsets = np.searchsorted(starts >> 32, np.arange(len(spans) + 1))
    merged = arrays.to_struct_array(
        start=starts.astype(np.int32), stop=stops.astype(np.int32)
    )
    return arrays.to_list_array(merged, list_offsets)


def _spans_by_text(
    docs: DataFrame, params: _WindowParams, bucket_runs: int
) -> DataFrame:
    texts = docs.select(
        content_digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    )
    texts = texts.filter(F.octet_length("text") >= params.window)
    duplicate_text_spans = (
        texts.groupBy("digest", F.octet_length("text").alias("stop"))
        .count()
        .filter(F.col("count") > 1)
        .select("digest", F.lit(0).alias("start"), "stop")
    )
    distinct_texts = texts.dropDuplicates(["digest"]).withColumn(
        "text", F.col("text").cast("binary")
    )
    runs = _rebalance_buckets(
        _bucket_candidate_runs(distinct_texts, params), params, bucket_runs
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
        "spans"
    )
    spans = (
        _find_repeated_spans(runs, params)
        .union(duplicate_text_spans)
        .groupBy("digest")
        .agg(sorted_spans)
    )
    return materialize(
        spans.withColumn("spans", F.arrow_udf(_merge_spans, _SPAN_ARRAY_TYPE)("spans"))
    )


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Add ``repeats``: the sorted, maximal ``[start, stop)`` ranges of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere
    in the same or another text, including overlapping matches. All occurrences count, including
    the first. Substrings never cross text boundaries, so null, empty or shorter texts have no
    repeats. Any other text is a single full-length repeat if its row or text is duplicated.

    ``bucket_runs`` limits how many runs a task sorts together and does not affect the result.
    """
    if not 0 < min_bytes < 1 << 16:
        raise ValueError("min_bytes must be between 1 and 65,535")
    passthrough = PassthroughColumns(docs)
    spans = _spans_by_text(docs, _WindowParams(min_bytes), bucket_runs).hint(
        "shuffle_hash"
    )
    joined = passthrough.beside(digest=content_digest(text_or_empty())).join(
        spans, "digest", "left"
    )
    return passthrough.restore(
        joined, repeats=F.coalesce("spans", F.array().cast(_SPAN_ARRAY_TYPE))
    )


def remove_spans(
    text: Column, spans: Column, *, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be sorted and disjoint.

    If ``whole_characters`` is set, characters only partly covered by a span are kept, so valid
    UTF-8 input stays valid.
    """

    def remove_byte_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        data, offsets = arrays.flat(texts)
        text_idx = pc.list_parent_indices(ranges).to_numpy()
        starts, stops = (
            offsets[text_idx] + ranges.flatten().field(i).to_numpy() for i in (0, 1)
        )
        if whole_characters:
            is_continuation = np.append((data & 0xC0) == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation[starts]
                stops = stops - is_continuation[stops]
            stops = np.maximum(starts, stops)
        bounds = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        n_removed = np.bincount(text_idx, stops - starts, len(texts)).astype(np.int64)
        return arrays.cut(
            data[keep_mask], offsets - arrays.sizes_to_offsets(n_removed)
        ).cast(pa.binary())

    content = F.coalesce(text, F.lit("")).cast("binary")
    return F.arrow_udf(remove_byte_ranges, "binary").asNondeterministic()(
        content, spans
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text without splitting characters.

    All rows are preserved, even if their text becomes empty. Null texts stay null.
    """
    passthrough = PassthroughColumns(docs)
    repeats_df = find_repeats(passthrough.beside(text=F.col("text")), min_bytes)
    remaining_text = remove_spans(
        F.col("text"), F.col("repeats"), whole_characters=True
    ).cast("string")
    return passthrough.restore(
        repeats_df, text=F.when(F.col("text").isNotNull(), remaining_text)
    )
