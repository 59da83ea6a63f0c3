"""Encode pre-tokenised pieces of text with byte-pair encoding (BPE).

A piece starts as single bytes. The adjacent pair that forms the lowest-ranked token is merged, with
ties going to the leftmost pair, until no pair forms a token. A piece that is already in the
vocabulary is encoded directly as that token.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from barloom.llm.arrays import cut, flat, sizes_to_offsets

Ranks = Mapping[bytes, int]

# Per-task cache size. Only short pieces are cached, since they are likely to recur.
_MAX_CACHED_PIECES = 200_000
_SHORT_PIECE_BYTES = 64
_NO_TOKEN = (1 << 31) - 1
TOKEN_DTYPE = np.dtype("<i4")


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Return the token IDs of one piece, using a heap of merge candidates for O(n log n) time."""
    size = len(piece)
    # Parts are indexed by start offset; a stop of 0 marks a part merged into its left neighbour.
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    candidates: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int, stop: int) -> None:
        rank = ranks.get(piece[start:stop])
        if rank is not None:
            heapq.heappush(candidates, (rank, start, middle, stop))

    for start in range(size - 1):
        push_candidate(start, start + 1, start + 2)
    while candidates:
        _, start, middle, stop = heapq.heappop(candidates)
        if stops[start] == middle and stops[middle] == stop:
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            if start > 0:
                push_candidate(prev_starts[start], start, stop)
            if stop < size:
                push_candidate(start, stop, stops[stop])
    return [ranks[piece[start:stop]] for start, stop in enumerate(stops) if stop]


class PairMerger:
    """BPE encoder that caches short pieces and merges uncached short pieces in a vectorised batch."""

    def __init__(self, ranks: Ranks) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._ids = max(ranks.values()) + 1
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        merge_ranks = {
            ranks[token[:split]] * self._ids + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merge_ranks), np.int64)
        self._joined = np.array([*merge_ranks.values(), _NO_TOKEN])
        self._known: dict[bytes, bytes] = {}

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the token IDs of each non-empty piece, packed as ``TOKEN_DTYPE``."""
        if not 0 < len(self._known) < len(self._ranks) + _MAX_CACHED_PIECES:
            packed = (
                rank.to_bytes(TOKEN_DTYPE.itemsize, "little")
                for rank in self._ranks.values()
            )
            self._known = dict(zip(self._ranks, packed, strict=True))
        cache = self._known
        uncached = [
            piece
            for piece in pieces
            if piece not in cache and len(piece) <= _SHORT_PIECE_BYTES
        ]
        cache.update(zip(uncached, self._merge_together(uncached), strict=True))
        return [
            cache.get(piece)
            or np.array(merge_pairs(piece, self._ranks), TOKEN_DTYPE).tobytes()
            for piece in pieces
        ]

    def _merge_together(self, pieces: list[bytes]) -> np.ndarray:
        """Encode a batch, applying one merge per piece in each iteration until none remain."""
        data, offsets = flat(pa.array(pieces, pa.binary()))
        tokens = self._of_byte[data]
        sizes = np.diff(offsets)
        # Start offsets of the parts of unfinished pieces; ``sizes`` holds the part count per piece.
        starts = np.arange(len(data))
        is_start = np.ones(len(data), bool)
        while len(sizes):
            bounds = sizes_to_offsets(sizes)
            active_tokens = tokens[starts]
            pair_keys = active_tokens * self._ids + np.roll(active_tokens, -1)
            ranks = self._joined[self._pairs.get_indexer(pair_keys)]
            ranks[bounds[1:] - 1] = _NO_TOKEN
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(starts)), bounds[:-1]
            )
            has_merge = best_merges >> 32 != _NO_TOKEN
            left = best_merges[has_merge] & 0xFFFFFFFF
            tokens[starts[left]], is_start[starts[left + 1]] = ranks[left], False
            starts = starts[np.repeat(has_merge, sizes) & is_start[starts]]
            sizes = sizes[has_merge] - 1
        packed = tokens[is_start].astype(TOKEN_DTYPE).view(np.uint8)
        packed_offsets = TOKEN_DTYPE.itemsize * sizes_to_offsets(is_start)[offsets]
        return cut(packed, packed_offsets).to_numpy(zero_copy_only=False)
