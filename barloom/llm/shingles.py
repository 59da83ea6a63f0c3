"""Convert texts to sets of 64-bit word shingle hashes and compute exact intersection sizes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm import arrays

# Maximum number of cells of a membership matrix held in memory at once.
_MATRIX_CELLS = 1 << 22


class TokenSets(NamedTuple):
    """Token sets stored as one flat array, delimited by offsets."""

    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def shingle_sets(texts: pa.Array, shingle_words: int) -> TokenSets:
    """Return the sorted, deduplicated shingle hashes of each text, after ASCII lower-casing.

    A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    # Pad after each text so that a short text's only shingle does not extend into the next text.
    padded = np.zeros(len(words.ids) + shingle_words * (len(texts) + 1), np.uint64)
    padded_indices = np.arange(len(words.ids)) + shingle_words * words.owners
    padded[padded_indices] = arrays.hash_strings(words.spellings)[words.ids]
    factors = arrays.splitmix64(np.arange(shingle_words)) | np.uint64(1)
    sums = sum(
        factor * padded[i : i - shingle_words] for i, factor in enumerate(factors)
    )

    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_ids, positions = arrays.expand_segments(counts)
    starts = words.offsets[text_ids] + shingle_words * text_ids + positions
    tokens = arrays.splitmix64(sums[starts]).view(np.int64)
    offsets = arrays.sizes_to_offsets(counts)
    for text_tokens in np.split(tokens, offsets[1:-1]):
        text_tokens.sort()
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = (tokens[1:] != tokens[:-1]) | (positions[1:] == 0)
    return TokenSets(
        tokens[is_first],
        arrays.sizes_to_offsets(arrays.segment_sums(is_first, offsets)),
    )


def min_hash_bands(sets: TokenSets, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one MinHash LSH key per band for each set. The sets must be non-empty.

    Two sets share a band's key with probability ``jaccard ** rows_per_band``.
    """
    keys = np.zeros((len(sets.sizes), num_bands), np.uint64)
    tokens = sets.tokens.view(np.uint64)
    for i, factor in enumerate(
        arrays.splitmix64(np.arange(num_bands * rows_per_band)) | np.uint64(1)
    ):
        min_hashes = np.minimum.reduceat(tokens * factor, sets.offsets[:-1])
        keys[:, i // rows_per_band] += arrays.splitmix64(min_hashes)
    return keys.view(np.int64)


def intersection_sizes(left: TokenSets, right: TokenSets) -> np.ndarray:
    """Compute the pairwise intersection sizes of left and right sets by matrix multiplication."""
    token_ids, uniques = pd.factorize(np.concatenate([left.tokens, right.tokens]))
    ids_by_side = np.split(token_ids, [len(left.tokens)])
    is_shared = np.all(
        [np.bincount(ids, minlength=len(uniques)) for ids in ids_by_side], axis=0
    )
    id_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    entries = [
        (len(sets.sizes), arrays.expand_segments(sets.sizes)[0], id_to_column[ids])
        for sets, ids in zip((left, right), ids_by_side, strict=True)
    ]
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    num_shared = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // max(*counts.shape, 1))
    for start in range(0, num_shared, chunk_size):
        matrices = []
        for num_rows, rows, columns in entries:
            matrix = np.zeros(
                (num_rows, min(chunk_size, num_shared - start)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            matrices.append(matrix)
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts
