"""Exact character, line and repetition counts for texts, shared by both quality operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm import arrays

SYMBOLS = "#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"
_CHARACTER_COUNTS = ("n_symbols", "n_capitals", "n_digits", "n_punctuation")
_REPETITION_COUNTS = ("n_lines", "n_dup_lines", "n_repeat_words")
STATISTICS = ("n_words", "word_chars", *_CHARACTER_COUNTS, *_REPETITION_COUNTS)


def _classify_characters(characters: pa.Array) -> np.ndarray:
    """Return each character's class as an index into ``_CHARACTER_COUNTS``.

    The two codes past the end denote other word characters and whitespace, respectively.
    """
    conditions = [
        pc.is_in(characters, pa.array(list(SYMBOLS))),
        pc.utf8_is_upper(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, r"[^\pL\pM\x20\x09-\x0D]"),
        pc.invert(pc.is_in(characters, pa.array(list(_WHITESPACE)))),
    ]
    return np.select(
        list(map(np.asarray, conditions)), range(len(conditions)), len(conditions)
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    classes = arrays.classify_code_points(
        arrays.code_points(arrays.flat(texts)[0]), _classify_characters
    )
    offsets = arrays.sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    masks = {name: classes == code for code, name in enumerate(_CHARACTER_COUNTS)}
    masks = {"word_chars": classes <= len(_CHARACTER_COUNTS), **masks}
    return {name: arrays.segment_sums(mask, offsets) for name, mask in masks.items()}


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct ``(first, second)`` pair."""
    return pd.factorize(arrays.splitmix64((first.astype(np.int64) << 32) | second))[0]


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_ltrim(encoded.dictionary, _WHITESPACE)).to_numpy() > 0
    )
    line_ids = encoded.indices.to_numpy()
    text_ids = pc.list_parent_indices(lines).to_numpy()[has_word[line_ids]]
    first_indices = np.unique(
        _pair_ids(text_ids, line_ids[has_word[line_ids]]), return_index=True
    )[1]
    counts, distinct_counts = (
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids, text_ids[first_indices])
    )
    return {"n_lines": counts, "n_dup_lines": counts - distinct_counts}


def _count_repeated_words(words: arrays.Words) -> np.ndarray:
    text_ids = words.owners
    term_ids = _pair_ids(text_ids, words.ids)
    # A trigram can only repeat within a text if each of its three words does.
    is_repeated = np.bincount(term_ids)[term_ids] > 1
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_ids[:-2] == text_ids[2:])
    )
    trigram_ids = _pair_ids(
        _pair_ids(term_ids[starts], term_ids[starts + 1]), term_ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram = np.zeros(len(text_ids), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return arrays.segment_sums(in_repeated_trigram, words.offsets)


def compute_text_statistics(
    texts: pa.Array, words: arrays.Words
) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text, given its already split ``words``."""
    return {
        "n_words": words.counts,
        **_count_characters(texts),
        **_count_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }
