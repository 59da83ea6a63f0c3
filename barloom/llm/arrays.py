"""Helpers for executor-side kernels that process text batches as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text per kernel call, chosen so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Return consecutive slices totalling about ``chunk_size`` each, never splitting an item."""
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // chunk_size)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Run ``kernel`` as an Arrow UDF over chunks of whole texts, returning one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in chunk_slices(sizes, CHUNK_BYTES)]
        )

    # Marked nondeterministic only to stop filter pushdown from evaluating the kernel twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(F.make_valid_utf8(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. The last offset must be ``len(values)``."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def flat(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string array into its concatenated bytes and string offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Copy the byte ranges ``[start, stop)`` into a binary array. Ranges may overlap."""
    view = memoryview(data)
    ranges = zip(starts.tolist(), stops.tolist(), strict=True)
    return pa.array([bytes(view[start:stop]) for start, stop in ranges], pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets, treating null lists as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), sizes_to_offsets(sizes)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(memoryview(data), "utf-8").encode("utf-32-le"), np.uint32)


def classify_code_points(
    points: np.ndarray, classifier: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Classify every code point, calling ``classifier`` once on the distinct characters."""
    distinct_points = np.flatnonzero(np.bincount(points))
    lookup_table = np.zeros(distinct_points.max(initial=0) + 1, np.uint8)
    lookup_table[distinct_points] = classifier(
        pa.array(map(chr, distinct_points.tolist()), pa.string())
    )
    return lookup_table.take(points)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer for 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute each string's 64-bit multilinear hash, with a pseudorandom factor per position."""
    data, offsets = flat(strings)
    sizes = np.diff(offsets)
    factors = splitmix64(np.arange(sizes.max(initial=0)))
    terms = factors[expand_segments(sizes)[1]] * (data.astype(np.uint64) + np.uint64(1))
    return splitmix64(segment_sums(terms, offsets))


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch, in order. ``spellings`` is the dictionary."""

    spellings: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_blank
) -> Words:
    """Split texts into maximal runs of non-separator bytes.

    The returned ``starts`` are byte offsets into ``flat(texts)``.
    """
    data, offsets = flat(texts)
    separator_mask = is_separator(data)
    word_mask = ~separator_mask
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = separator_mask[:-1] | separator_mask[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(word_mask & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(word_mask & is_boundary[1:])
    encoded = cut(
        data[word_mask], sizes_to_offsets(inclusive_ends - starts + 1)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_string())
    return Words(
        vocabulary, encoded.indices.to_numpy(), starts, np.searchsorted(starts, offsets)
    )


def lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is absent."""
    # Search in ascending order to improve cache locality between binary searches.
    order = np.argsort(values, axis=None)
    indices = np.empty(values.shape, np.intp)
    indices.put(order, np.searchsorted(sorted_keys, values.take(order)))
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices
