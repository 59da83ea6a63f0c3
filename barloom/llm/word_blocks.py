"""Dictionary-encode texts in blocks, so multi-pass jobs tokenize and hash them only once.

A block holds a few megabytes of whole texts. Its ``lexicon`` has each distinct word once, and its
``content`` stores every text as indices into that lexicon. A pass that counts words or looks them
up needs only the lexicons, in which even the most common word is one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.execution import materialize

# A word is hashed, looked up and assigned its path once per block, so blocks are larger than usual.
BLOCK_BYTES = 4 << 20
# A block id stores the index within the shard in these low bits, and the shard in the high bits.
_PART_BITS = 32


class Lexicon(NamedTuple):
    """A block's distinct words: their hashes, shapes, counts, and first and last two bytes."""

    hashes: np.ndarray
    shapes: np.ndarray
    counts: np.ndarray
    affixes: np.ndarray

    @classmethod
    def of(cls, words: arrays.Words) -> Lexicon:
        """Build a lexicon. A word's shape is a bit mask: 1 if capitalized, 2 if sentence-final."""
        data, offsets = arrays.flat(words.spellings)
        first_pos = offsets[:-1]
        last_pos = offsets[1:] - 1
        step = np.minimum(last_pos - first_pos, 1)
        affixes = data[
            np.column_stack([first_pos, first_pos + step, last_pos - step, last_pos])
        ]
        is_capitalized = pc.utf8_is_upper(
            pc.utf8_slice_codeunits(words.spellings, 0, 1)
        )
        return cls(
            arrays.hash_strings(words.spellings).view(np.int64),
            (
                np.asarray(is_capitalized) + 2 * np.isin(affixes[:, -1], list(b".!?"))
            ).astype(np.int8),
            np.bincount(words.ids, minlength=len(affixes)).astype(np.int32),
            np.ascontiguousarray(affixes).view(np.uint32).ravel(),
        )

    @classmethod
    def read(cls, serialized: pa.Scalar) -> Lexicon:
        return cls(*(column.to_numpy() for column in _unpack(serialized)))


class BlockContent(NamedTuple):
    """The ``keys`` of a block's texts and their word ids, delimited per text by ``offsets``."""

    keys: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, serialized: pa.Scalar) -> BlockContent:
        keys, words, offsets = _unpack(serialized)
        return cls(keys, words.to_numpy(), offsets.to_numpy())


def _pack(fields: Lexicon | BlockContent) -> bytes:
    batch = pa.record_batch(
        [arrays.to_list_array(field, [0, len(field)]) for field in fields],
        fields._fields,
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(serialized: pa.Scalar) -> list[pa.Array]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(
        serialized.as_buffer(), options=options
    ).read_next_batch()
    return [column.values for column in batch.columns]


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks by text size, independently of Spark's batch boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = arrays.sizes_to_offsets(pc.binary_length(rows["text"]).to_numpy() + 1)
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES))
        ) <= len(rows):
            yield rows[start:end]
            start = end
        pending = [rows[start:]]
    yield from filter(len, pending)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), lambda rows: rows["shard"][0].as_py()
    ):
        for part, rows in enumerate(_split_into_blocks(shard_batches)):
            words = arrays.split_words(rows["text"])
            keys = pa.concat_arrays([rows["key"]])
            yield pa.record_batch(
                {
                    "block": [shard << _PART_BITS | part],
                    "lexicon": [_pack(Lexicon.of(words))],
                    "content": [_pack(BlockContent(keys, words.ids, words.offsets))],
                }
            )


def encode(texts: DataFrame) -> DataFrame:
    """Encode rows of ``shard``, ``key`` and ``text`` as ``block``, ``lexicon`` and ``content``.

    A shard's rows must be contiguous within one partition, and its blocks preserve their order.
    The result is materialized.
    """
    rows = texts.select("shard", "key", "text")
    return materialize(
        rows.mapInArrow(_encode_blocks, "block long, lexicon binary, content binary")
    )


def get_block_shard(block: Column) -> Column:
    """Extract the shard from a block id."""
    return F.shiftright(block, _PART_BITS)


def word_counts(blocks: DataFrame) -> DataFrame:
    """Return each ``word`` hash with its ``shape`` and total ``count`` across all blocks."""

    def explode_lexicons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lexicon in map(Lexicon.read, batch["lexicon"]):
                yield pa.record_batch(list(lexicon[:3]), ["word", "shape", "count"])

    block_counts = blocks.select("lexicon").mapInArrow(
        explode_lexicons, "word long, shape byte, count int"
    )
    return block_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def count_total_words(texts: DataFrame) -> int:
    """Count the words in the ``text`` column without materializing them as strings."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flat(batch["text"])
            is_whitespace = arrays.is_blank(data)
            is_boundary = np.append(True, is_whitespace)
            is_boundary[offsets] = True
            yield pa.record_batch(
                {"words": [np.count_nonzero(is_boundary[:-1] & ~is_whitespace)]}
            )

    batch_counts = texts.select("text").mapInArrow(count_words, "words long")
    return batch_counts.agg(F.sum("words")).first()[0] or 0
