import hashlib
import random
import struct
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import arrays, bpe, queries
from barloom.llm.pair_merging import TOKEN_DTYPE, PairMerger, merge_pairs
from barloom.llm.pretokenise import find_piece_starts
from tests.llm import corpus

# Pre-tokenization regex used by the byte-level BPE vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return queries.load_default_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_splits_match_regex(texts):
    pieces = [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]
    expected = list(accumulate(map(len, pieces), initial=0))[:-1]
    assert (
        find_piece_starts(*arrays.flat(pa.array(texts, pa.string()))).tolist()
        == expected
    )


def test_splits_match_regex_for_all_short_strings():
    alphabet = "' \nsrelx1!"
    texts = [
        "".join(chars) for size in range(6) for chars in product(alphabet, repeat=size)
    ]
    assert_splits_match_regex(texts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("' \t\n\x1c\x85\xa0\u2003stmdrvelSé字٣½😀.", max_size=30), max_size=5
    )
)
def test_splits_match_regex_for_mixed_scripts(texts):
    assert_splits_match_regex(texts)


def test_ids_offsets_and_round_trip_on_edge_case_rows(spark, ranks, library):
    code_points = (n for n in range(0, 0x32000, 3) if not 0xD800 <= n < 0xE000)
    unicode_sample = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    texts = [unicode_sample, "ab" * 10_000, "we'll   see\n\n<|endoftext|> ", "\x00"]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = corpus.records(bpe.decode(bpe.encode(docs, ranks), ranks))

    assert len(actual) == len(rows)
    corpus.assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        sizes = map(len, library.decode_tokens_bytes(row["token_ids"]))
        assert row["token_offsets"] == list(accumulate(sizes, initial=0))[:-1]
        assert row["decoded"] == (row["text"] or "").encode()


def test_batch_merging_matches_per_word_encoding(ranks, library):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aaeilnrstü", k=rng.randint(1, 70))) for _ in range(3000)
    ]
    packed = PairMerger(ranks).encode([word.encode() for word in words])
    for word, tokens in zip(words, packed, strict=True):
        assert np.frombuffer(tokens, TOKEN_DTYPE).tolist() == library.encode_ordinary(
            word
        )


def test_merge_pairs_round_trips_very_long_piece(ranks, library):
    piece = b"a" * 300_001
    assert library.decode_bytes(merge_pairs(piece, ranks)) == piece


def test_decode_handles_empty_and_null_input_and_rejects_unknown_ids(spark, ranks):
    assert (
        bpe.decode(bpe.encode(corpus.documents(spark, []), ranks), ranks).collect()
        == []
    )
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids")
    assert bpe.decode(null_ids_df, ranks).first().decoded == b""
    with pytest.raises(Exception, match="lacks a token id"):
        bpe.decode(spark.sql("SELECT array(1, 999999) AS token_ids"), ranks).collect()


def test_token_round_trip_query_digests_match_tiktoken(spark, small_data_dir, library):
    def compute_count_and_digests(text):
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    docs = queries.read_table(spark, small_data_dir, "documents").collect()
    actual = queries.token_round_trip(spark, small_data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc.doc_id, *compute_count_and_digests(doc.text)) for doc in docs
    )
