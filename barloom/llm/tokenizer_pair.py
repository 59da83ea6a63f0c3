"""Encode the same text bytes with a byte-level BPE (A) and a SentencePiece model (B).

B prepends a space to every text, so A's input gets the same prefix. Neither tokenizer produces a
token that spans a word and the following space. Texts are therefore split at those boundaries, and
each task encodes every distinct word only once.

Requires the tokenizers, tiktoken and sentencepiece packages on both the driver and the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from barloom.llm import arrays

# The byte-level pre-tokenizer's split regex, and SentencePiece's whitespace marker.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACE_SIGN = "▁"

# Bytes that can end a whitespace character. Splitting at a space that follows one is unsafe.
_ENDS_BLANK = np.isin(
    np.arange(256),
    [chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()],
)
# tiktoken applies the same merges many times faster. Use it for short words in the long-established
# Latin, Greek and Cyrillic blocks, whose letters are classified the same in all Unicode versions.
_PLAIN_WORD = r"^[\x{00}-\x{24F}\x{386}-\x{4FF}]{1,200}$"
_REMEMBERED_BYTES = 64 << 20
_WORDS_AT_ONCE = 20_000


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes; non-printable bytes use code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, so executors do not need access to the files."""

    byte_bpe: str
    piece_model: bytes

    @classmethod
    def read(
        cls, byte_bpe_path: str | Path, piece_model_path: str | Path
    ) -> TokenizerPair:
        """Load a ``tokenizers`` JSON file and a SentencePiece model.

        Raises ``ValueError`` if either tokenizer cannot be applied word by word.
        """
        pair = cls(
            Path(byte_bpe_path).read_text("utf-8"), Path(piece_model_path).read_bytes()
        )
        config = json.loads(pair.byte_bpe)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_byte_level or config.get("normalizer"):
            raise ValueError(f"{byte_bpe_path} is not a plain byte-level BPE")
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(
                f"the ids of {byte_bpe_path} do not follow the order of its merges"
            )
        processor = sentencepiece.SentencePieceProcessor(model_proto=pair.piece_model)
        if any(re.search(b"[^ ] ", piece) for piece in _piece_spellings(processor)):
            raise ValueError(f"the pieces of {piece_model_path} run across spaces")
        return pair


def _piece_spellings(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(n)
            else piece.replace(_SPACE_SIGN, " ").encode()
        )
        for n, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]


def _byte_level_spellings(tokenizer: tokenizers.Tokenizer) -> list[bytes]:
    alphabet = _byte_alphabet()
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        token_bytes[token_id] = bytes(map(alphabet.__getitem__, token))
    return token_bytes


class Tokens(NamedTuple):
    """Flattened token ids of several texts, their byte ``edges``, and each text's token offset."""

    ids: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """Maps token ids to their bytes."""

    def __init__(self, token_bytes: Sequence[bytes]) -> None:
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = pc.binary_length(self._spellings).to_numpy()

    def __len__(self) -> int:
        return len(self._spellings)

    def tokens(self, encoded: pa.Array) -> Tokens:
        """Flatten lists of token ids and compute their byte offsets."""
        ids, offsets = arrays.flatten_list_array(encoded)
        return Tokens(ids, arrays.sizes_to_offsets(self._lengths.take(ids)), offsets)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        ids, offsets = arrays.flatten_list_array(encoded)
        data, edges = arrays.flat(self._spellings.take(ids))
        return arrays.cut(data, edges[offsets])


class PairEncoder:
    """Runs both tokenizers within one task, with a size-limited cache of encoded words."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._byte_bpe = tokenizers.Tokenizer.from_str(pair.byte_bpe)
        self._byte_bpe.encode_special_tokens = True
        token_bytes = _byte_level_spellings(self._byte_bpe)
        ranks = {token: token_id for token_id, token in enumerate(token_bytes) if token}
        self._ranked = tiktoken.Encoding(
            "byte_bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._pieces = sentencepiece.SentencePieceProcessor(
            model_proto=pair.piece_model
        )
        self.a, self.b = Vocabulary(token_bytes), Vocabulary(
            _piece_spellings(self._pieces)
        )
        self._nothing = self._known = self._encode_words(
            pa.array([], pa.large_binary())
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the A and B token ids of each text, encoded with a leading space.

        Both lists are empty if the text is empty or does not round-trip through both tokenizers.
        """
        data, offsets = arrays.flat(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + arrays.sizes_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_ENDS_BLANK[data[:-1]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = arrays.cut(data, word_offsets).dictionary_encode()
        entries, word_ids = (
            self._look_up(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )

        bounds = np.searchsorted(word_offsets, offsets)
        is_lossless = (
            arrays.segment_sums(np.asarray(entries["is_lossy"])[word_ids], bounds) == 0
        )
        word_ids = word_ids[np.repeat(is_lossless, np.diff(bounds))]
        bounds = arrays.sizes_to_offsets(np.diff(bounds) * is_lossless)
        word_tokens = (entries[side].take(word_ids) for side in "ab")
        a, b = (
            arrays.to_list_array(ids.values, ids.offsets.to_numpy()[bounds])
            for ids in word_tokens
        )
        return a, b

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._nothing
        indices = np.array(pc.index_in(words, self._known["word"]).fill_null(-1))
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        starts = range(0, len(cache_misses), _WORDS_AT_ONCE)
        new_batches = (
            self._encode_words(words.take(cache_misses[i : i + _WORDS_AT_ONCE]))
            for i in starts
        )
        self._known = pa.concat_batches([self._known, *new_batches])
        return self._known.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        texts = words.view(pa.large_string())
        strings = texts.to_pylist()
        plain_mask = np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD))
        encode_fast = self._ranked.encode_ordinary
        encode_fallback = self._byte_bpe.encode
        a_ids = [
            (
                encode_fast(word)
                if is_plain
                else encode_fallback(word, add_special_tokens=False).ids
            )
            for word, is_plain in zip(strings, plain_mask.tolist(), strict=True)
        ]
        # B adds the leading space itself, unless the rest of the word is empty.
        space_ids = [self._pieces.piece_to_id(_SPACE_SIGN)]
        piece_ids = self._pieces.encode([word[1:] for word in strings], num_threads=1)
        b_ids = [ids or space_ids for ids in piece_ids]
        a, b = (pa.array(ids, pa.list_(pa.int32())) for ids in (a_ids, b_ids))
        mismatches = pc.not_equal(self.a.decode(a), words), pc.not_equal(
            self.b.decode(b), words
        )
        return pa.record_batch(
            {"word": words, "a": a, "b": b, "is_lossy": pc.or_(*mismatches)}
        )
