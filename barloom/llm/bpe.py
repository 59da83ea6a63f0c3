"""Byte-level BPE: encode texts to token ids with byte offsets, and decode ids back to bytes.

Encoding and decoding each take a single pass over the rows, without a shuffle.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    cut,
    flat,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    text_udf,
    flatten_list_array,
)
from barloom.llm.columns import text_or_empty
from barloom.llm.execution import tune_session, with_struct_fields
from barloom.llm.pair_merging import TOKEN_DTYPE, PairMerger, Ranks
from barloom.llm.pretokenise import find_piece_starts

_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file of ``base64-token rank`` lines. Only the driver needs the file."""
    with open(path, "rb") as lines:
        fields = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in fields}


class _Codec:
    """BPE encoder and decoder for Arrow arrays."""

    def __init__(self, ranks: Ranks) -> None:
        self._merger = PairMerger(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Unused ids map to null.
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._sizes = pc.binary_length(self._spellings).fill_null(0).to_numpy()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, byte_offsets = flat(texts)
        pieces = cut(
            data, np.append(find_piece_starts(data, byte_offsets), len(data))
        ).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        tokens = pa.array(self._merger.encode(distinct_pieces), pa.large_binary())
        ids = flat(tokens.take(pieces.indices))[0].view(TOKEN_DTYPE)
        starts = sizes_to_offsets(self._sizes[ids])[:-1]
        list_offsets = np.searchsorted(starts, byte_offsets)
        starts = (starts - np.repeat(byte_offsets[:-1], np.diff(list_offsets))).astype(
            np.int32
        )
        return to_struct_array(
            token_ids=to_list_array(ids, list_offsets),
            token_offsets=to_list_array(starts, list_offsets),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, list_offsets = flatten_list_array(token_ids)
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._sizes)))
        )
        if tokens.null_count:
            raise ValueError("the vocabulary lacks a token id that is to be decoded")
        data, byte_offsets = flat(tokens)
        return cut(data, byte_offsets[list_offsets]).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids, token_offsets = self.encode(texts).flatten()
        ids, list_offsets = flatten_list_array(token_ids)
        return to_struct_array(
            token_ids=token_ids,
            token_offsets=token_offsets,
            packed_ids=cut(
                ids.astype(TOKEN_DTYPE), TOKEN_DTYPE.itemsize * list_offsets
            ).cast(pa.binary()),
            decoded=self.decode(token_ids),
        )


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the UTF-8 byte offset at which each token starts.

    Special-token strings are encoded as ordinary text. Null or empty text produces no tokens, and
    invalid UTF-8 bytes are replaced with U+FFFD. Rows are encoded independently, so duplicates are
    preserved.
    """
    return with_struct_fields(
        docs, text_udf(_Codec(ranks).encode, _ENCODED_SCHEMA, text_or_empty())
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, empty for a null or empty list.

    The output is binary because a slice of the ids may end inside a multi-byte character. Ids
    ``[i, j)`` of an encoded text decode to its bytes from ``token_offsets[i]`` to
    ``token_offsets[j]``. An out-of-vocabulary id raises an error.
    """
    tune_session(df.sparkSession)
    codec = _Codec(ranks)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("token_ids"))


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Run ``encode`` and ``decode`` in one Python worker per task; chaining them would use two.

    Also adds ``packed_ids``, the ids packed as little-endian 32-bit integers.
    """
    return_type = f"{_ENCODED_SCHEMA}, packed_ids binary, decoded binary"
    return with_struct_fields(
        docs, text_udf(_Codec(ranks).round_trip, return_type, text_or_empty())
    )
