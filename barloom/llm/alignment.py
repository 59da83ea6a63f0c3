"""Align two tokenizers on a corpus for cross-tokenizer distillation or tokenizer transplantation.

Byte offsets where both tokenizers end a token split a text into *groups* whose A and B tokens
decode to the same bytes; ``shared_cuts`` finds these boundaries by divide and conquer. Two tokens
are *linked* if their byte ranges overlap. ``align`` returns the groups and links of every text.
``compute_alignment_stats`` also computes the document frequency of each linked id pair across the
corpus, and measures how common each text's links are.

The pair table is never collected or broadcast. Documents are packed into blocks of a few megabytes,
and each block is joined to the table on its distinct pairs. This limits skew: even a pair that
occurs in every document contributes only one row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.llm import arrays
from barloom.llm.columns import text_or_empty
from barloom.llm.execution import PassthroughColumns, materialize
from barloom.llm.shared_cuts import find_groups, find_links
from barloom.llm.tokenizer_pair import PairEncoder, TokenizerPair, Tokens

# The recursion makes many passes over its arrays, so it uses smaller chunks than other kernels.
_CHUNK_BYTES = 1 << 18

_ALIGNMENT_SCHEMA = (
    "groups array<struct<start: long, stop: long, a_ids: array<int>, b_ids: array<int>>>, "
    "links array<struct<a: long, b: long>>"
)
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SUMMARY_SCHEMA = (
    f"{', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, groups_sha256 string, "
    "n_best long, count_sum long"
)
_BLOCK_SCHEMA = (
    "pairs array<struct<a_id: long, b_id: long, documents: long>>, content binary"
)


class Alignment(NamedTuple):
    """Tokens, group start indices and linked token indices for a batch of concatenated texts."""

    a: Tokens
    b: Tokens
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Alignment:
        cuts = find_groups(a.edges, b.edges, a.offsets, b.offsets)
        return cls(a, b, *cuts, *find_links(a.edges, b.edges, *cuts))

    @property
    def group_offsets(self) -> np.ndarray:
        """Index of each text's first group."""
        return np.searchsorted(self.a_cuts, self.a.offsets)

    @property
    def link_owners(self) -> np.ndarray:
        """Index of the text that each link belongs to."""
        token_counts = np.diff(self.a.offsets)
        return np.repeat(np.arange(len(token_counts)), token_counts).take(self.a_linked)


class AlignmentStats(NamedTuple):
    """Per-document and per-id-pair statistics returned by ``compute_alignment_stats``."""

    documents: DataFrame
    pairs: DataFrame


def _iter_alignments(encoder: PairEncoder, texts: pa.Array) -> Iterator[Alignment]:
    a, b = encoder.encode(texts)
    for chunk in arrays.chunk_slices(
        pc.binary_length(texts).to_numpy() + 1, _CHUNK_BYTES
    ):
        yield Alignment.of(encoder.a.tokens(a[chunk]), encoder.b.tokens(b[chunk]))


def _with_valid_text(passthrough: PassthroughColumns) -> DataFrame:
    """Return the input rows with ``text``, blanking invalid UTF-8 since it cannot be tokenized."""
    return passthrough.beside(
        text=F.coalesce(F.try_validate_utf8(text_or_empty()), F.lit(""))
    )


def _replace_text_column(
    batch: pa.RecordBatch, chunks: list[pa.RecordBatch]
) -> pa.RecordBatch:
    """Replace the batch's ``text`` column with the columns of the concatenated ``chunks``."""
    base = batch.drop_columns("text")
    added = pa.concat_batches(chunks)
    return pa.record_batch(
        [*base.columns, *added.columns], [*base.schema.names, *added.schema.names]
    )


def _build_output_schema(df: DataFrame, added_ddl: str) -> StructType:
    return StructType([*df.drop("text").schema, *StructType.fromDDL(added_ddl)])


def _alignment_to_batch(found: Alignment) -> pa.RecordBatch:
    a = found.a
    b = found.b
    group_offsets = found.group_offsets
    text_starts = np.repeat(a.edges[a.offsets[:-1]], np.diff(group_offsets))
    groups = arrays.to_struct_array(
        start=a.edges[found.a_cuts[:-1]] - text_starts,
        stop=a.edges[found.a_cuts[1:]] - text_starts,
        a_ids=arrays.to_list_array(a.ids, found.a_cuts),
        b_ids=arrays.to_list_array(b.ids, found.b_cuts),
    )
    order = np.argsort(found.a_linked + found.b_linked)
    text_indices = found.link_owners[order]
    links = arrays.to_struct_array(
        a=found.a_linked[order] - a.offsets[text_indices],
        b=found.b_linked[order] - b.offsets[text_indices],
    )
    link_offsets = np.searchsorted(text_indices, np.arange(len(a.offsets)))
    return pa.record_batch(
        {
            "groups": arrays.to_list_array(groups, group_offsets),
            "links": arrays.to_list_array(links, link_offsets),
        }
    )


def align(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add ``groups`` and ``links`` columns covering each full text, both in text order.

    A group has ``start`` and ``stop`` byte offsets into the space-prefixed UTF-8 text, plus its
    ``a_ids`` and ``b_ids``. A link has the zero-based token indices ``a`` and ``b`` in the text.

    Special token strings are treated as plain text. A text that is null or empty, or that either
    tokenizer does not round-trip byte for byte, has no groups or links. Duplicate rows are kept.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(pair)
        for batch in batches:
            yield _replace_text_column(
                batch,
                list(
                    map(_alignment_to_batch, _iter_alignments(encoder, batch["text"]))
                ),
            )

    passthrough = PassthroughColumns(docs)
    input_df = _with_valid_text(passthrough)
    return passthrough.restore(
        input_df.mapInArrow(
            align_batches, _build_output_schema(input_df, _ALIGNMENT_SCHEMA)
        ),
        "groups",
        "links",
    )


def _make_group_hasher(vocab_size: int) -> Callable[[Alignment], list[str]]:
    """Return a function that hashes each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``."""
    id_strings = pa.array(
        [f"{n}{sep}" for sep in ",|;" for n in range(vocab_size)], pa.large_string()
    )

    def hash_groups(found: Alignment) -> list[str]:
        a, b, a_cuts, b_cuts = found[:4]
        run_lengths = np.column_stack([np.diff(a_cuts), np.diff(b_cuts)]).ravel()
        is_a = np.repeat(np.arange(len(run_lengths)) & 1 == 0, run_lengths)
        indices = np.empty(len(is_a), np.int32)
        indices[np.flatnonzero(is_a)], indices[np.flatnonzero(~is_a)] = a.ids, b.ids
        indices[a_cuts[1:] + b_cuts[:-1] - 1] += vocab_size
        indices[a_cuts[1:] + b_cuts[1:] - 1] += 2 * vocab_size
        data, offsets = arrays.flat(id_strings.take(indices))
        return [
            hashlib.sha256(data[start : stop - 1]).hexdigest() if stop > start else ""
            for start, stop in pairwise(offsets[a.offsets + b.offsets].tolist())
        ]

    return hash_groups


def _summaries(found: Alignment, digests: list[str], id_bits: int) -> pa.RecordBatch:
    """Return each text's counts, digest, and distinct id ``pairs`` with link counts (``uses``)."""
    a_ids = found.a.ids.take(found.a_linked)
    b_ids = found.b.ids.take(found.b_linked)
    keys = (found.link_owners << id_bits | a_ids) << id_bits | b_ids
    keys, link_counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(digests) + 1) << 2 * id_bits)
    return pa.record_batch(
        {
            "n_a": np.diff(found.a.offsets),
            "n_b": np.diff(found.b.offsets),
            "n_groups": np.diff(found.group_offsets),
            "n_links": arrays.segment_sums(link_counts, offsets),
            "groups_sha256": pa.array(digests, pa.string()),
            "pairs": arrays.to_list_array(keys & (1 << 2 * id_bits) - 1, offsets),
            "uses": arrays.to_list_array(link_counts, offsets),
        }
    )


def _pack_block(summaries: pa.RecordBatch, id_bits: int) -> pa.RecordBatch:
    """Build one block row: distinct ``pairs``, and documents that reference them by index."""
    (pairs, offsets), (link_counts, _) = (
        arrays.flatten_list_array(summaries[name]) for name in ("pairs", "uses")
    )
    pair_indices, distinct_pairs = pd.factorize(pairs, sort=True)
    documents = summaries.drop_columns(["pairs", "uses"])
    for name, values in (("places", pair_indices), ("uses", link_counts)):
        downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
        documents = documents.append_column(
            name, arrays.to_list_array(downcast, offsets)
        )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_batch(documents)
    pair_counts = arrays.to_struct_array(
        a_id=distinct_pairs >> id_bits,
        b_id=distinct_pairs & (1 << id_bits) - 1,
        documents=np.bincount(pair_indices),
    )
    pair_list = arrays.to_list_array(pair_counts, [0, len(pair_counts)])
    return pa.record_batch(
        {"pairs": pair_list, "content": [sink.getvalue().to_pybytes()]}
    )


def _unpack_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each block's documents and score them with the pair statistics in ``answers``."""
    for batch in blocks:
        for content, pair_stats in zip(batch["content"], batch["answers"], strict=True):
            stat_indices, count, is_best = map(np.asarray, pair_stats.values.flatten())
            documents = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
            (pair_indices, offsets), (link_counts, _) = (
                arrays.flatten_list_array(documents[n]) for n in ("places", "uses")
            )
            documents = documents.drop_columns(["places", "uses"])
            for name, values in (
                ("n_best", is_best.astype(np.int64)),
                ("count_sum", count),
            ):
                sums = arrays.segment_sums(
                    values[np.argsort(stat_indices)].take(pair_indices) * link_counts,
                    offsets,
                )
                documents = documents.append_column(name, pa.array(sums))
            yield documents


def compute_alignment_stats(docs: DataFrame, pair: TokenizerPair) -> AlignmentStats:
    """Align all texts as ``align`` does, and score each text's links against corpus-wide counts.

    ``pairs`` has every linked ``a_id`` and ``b_id``, the ``count`` of documents that link them,
    and ``is_best``: whether the pair has the highest count for its A id, including ties.

    ``documents`` has every input row, with its text replaced by: ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the number of links whose pair is best; ``count_sum``, the sum of its
    links' pair counts; and ``groups_sha256``, a digest of its ids serialized as
    ``a1,a2|b1;a3|b2,b3``. A text without tokens gets zeros and an empty digest. Rows are not
    deduplicated: each one counts as a document.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(pair)
        vocab_size = max(len(encoder.a), len(encoder.b))
        hash_groups = _make_group_hasher(vocab_size)
        id_bits = vocab_size.bit_length()
        for batch in batches:
            alignments = _iter_alignments(encoder, batch["text"])
            summaries = [
                _summaries(alignment, hash_groups(alignment), id_bits)
                for alignment in alignments
            ]
            yield _pack_block(_replace_text_column(batch, summaries), id_bits)

    passthrough = PassthroughColumns(docs)
    input_df = _with_valid_text(passthrough).drop(passthrough.column("text"))
    packed_df = input_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks_df = materialize(packed_df)
    block_pairs_df = blocks_df.select(
        "block", F.posexplode("pairs").alias("place", "pair")
    )
    block_pairs_df = block_pairs_df.select("block", "place", "pair.*")
    # Each window partition has at most one row per B token id.
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    pairs_df = materialize(
        block_pairs_df.groupBy("a_id", "b_id")
        .agg(F.sum("documents").alias("count"))
        .withColumn("is_best", F.col("count") == max_count)
    )
    block_stats_df = (
        block_pairs_df.join(pairs_df.hint("merge"), ["a_id", "b_id"])
        .repartition("block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "count", "is_best")).alias("answers"))
    )
    documents_df = (
        blocks_df.join(block_stats_df.hint("merge"), "block", "left")
        .select("content", F.coalesce("answers", F.array()).alias("answers"))
        .mapInArrow(_unpack_blocks, _build_output_schema(input_df, _SUMMARY_SCHEMA))
    )
    output_columns = (*_COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256")
    return AlignmentStats(
        passthrough.without("text").restore(documents_df, *output_columns), pairs_df
    )
