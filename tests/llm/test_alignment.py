import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm import alignment, queries, shared_cuts, tokenizer_pair
from tests.compare import assert_rows_equal
from tests.llm import corpus

# Synthetic edge cases: whitespace runs, special tokens, mixed scripts and a character that
# tokenizer B cannot round-trip.
EDGE_CASE_TEXTS = [
    *(
        "a  b   c",
        " a",
        "a ",
        "  ",
        "a\xa0  b　 \n\r\n c\x85  d",
        "it's we'll 'd",
        "a▁b",
    ),
    *(
        "<|endoftext|> <s></s><unk> <0x41>",
        "日本語 😀👍🏽 привет мир ﬁ① \x00\x1c �",
        "\U00011f04a 𞓐b",
    ),
    *("1234567890" * 300, "a" * 5_001, "x" + " " * 3_000 + "y", "=-" * 2_000),
]


@pytest.fixture(scope="module")
def pair():
    return queries.load_default_tokenizer_pair()


@pytest.fixture(scope="module")
def plain_alignment(pair):
    """Return a reference aligner that matches both libraries' full-text encodings byte by byte."""
    byte_bpe = tokenizers.Tokenizer.from_str(pair.byte_bpe)
    byte_bpe.encode_special_tokens = True
    sp_processor = sentencepiece.SentencePieceProcessor(model_proto=pair.piece_model)

    def get_token_bytes(token_id):
        piece = sp_processor.id_to_piece(token_id)
        if sp_processor.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align(text):
        b_ids = sp_processor.encode(text or "")
        if b"".join(map(get_token_bytes, b_ids)) != f" {text}".encode():
            return [], [], []
        a_encoding = byte_bpe.encode(f" {text}", add_special_tokens=False)
        a_ids = a_encoding.ids
        sizes = (
            list(map(len, a_encoding.tokens)),
            [len(get_token_bytes(n)) for n in b_ids],
        )
        byte_to_a, byte_to_b = (
            [i for i, size in enumerate(side) for _ in range(size)] for side in sizes
        )
        boundaries = sorted({0} | set(accumulate(sizes[0])) & set(accumulate(sizes[1])))
        groups = [
            (
                start,
                end,
                a_ids[byte_to_a[start] : byte_to_a[end - 1] + 1],
                b_ids[byte_to_b[start] : byte_to_b[end - 1] + 1],
            )
            for start, end in pairwise(boundaries)
        ]
        links = sorted(set(zip(byte_to_a, byte_to_b, strict=True)))
        return (
            groups,
            links,
            [(a_ids[a_index], b_ids[b_index]) for a_index, b_index in links],
        )

    return align


def reference_survey(rows, plain_alignment):
    aligned = [(row[0], *plain_alignment(row[1])) for row in rows]
    counts = Counter(id_pair for *_, pairs in aligned for id_pair in set(pairs))
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    doc_stats = []
    for doc_id, groups, _, pairs in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[2:]) for group in groups
        )
        doc_stats.append(
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (2, 3)),
                *(len(groups), len(pairs)),
                sum(counts[id_pair] == max_counts[id_pair[0]] for id_pair in pairs),
                sum(counts[id_pair] for id_pair in pairs),
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return doc_stats, [
        (*ids, count, count == max_counts[ids[0]]) for ids, count in counts.items()
    ]


@given(
    st.lists(
        st.tuples(st.sets(st.integers(1, 99)), st.sets(st.integers(1, 99))), max_size=4
    )
)
def test_find_groups_returns_exactly_the_shared_boundaries(texts):
    text_offsets = 100 * np.arange(len(texts) + 1)
    a_offsets, b_offsets = (
        np.sort(
            [
                *text_offsets,
                *(
                    100 * n + offset
                    for n, text in enumerate(texts)
                    for offset in text[side]
                ),
            ]
        )
        for side in (0, 1)
    )
    bounds = (
        np.searchsorted(offsets, text_offsets) for offsets in (a_offsets, b_offsets)
    )
    a_indices, b_indices = shared_cuts.find_groups(a_offsets, b_offsets, *bounds)
    assert (
        a_offsets[a_indices].tolist()
        == b_offsets[b_indices].tolist()
        == sorted({*a_offsets} & {*b_offsets})
    )


def test_find_groups_finds_single_boundary_far_from_midpoint():
    a_offsets = np.arange(0, 2_000_001, 2)
    b_offsets = np.array([0, 2, *range(3, 2_000_000, 2), 2_000_000])
    bounds = (np.array([0, len(offsets) - 1]) for offsets in (a_offsets, b_offsets))
    assert shared_cuts.find_groups(a_offsets, b_offsets, *bounds)[0].tolist() == [
        0,
        1,
        1_000_000,
    ]


def test_groups_and_links_match_reference(spark, pair, plain_alignment):
    rng = random.Random(0)
    fragments = [*"   \n\t'sab1.é\xa0Жя日😀", "the", "ing", "'ll"]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(1_500)]
    texts += [
        f"a{chr(code_point)}b 1{chr(code_point)} {chr(code_point)}  ."
        for code_point in range(0x520)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + texts), *corpus.make_edge_case_rows()[:-1]]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = corpus.records(alignment.align(docs, pair))
    assert len(actual) == len(rows)
    for row in actual:
        groups, links, _ = plain_alignment(row["text"])
        assert [tuple(group.values()) for group in row["groups"]] == groups
        assert [tuple(link.values()) for link in row["links"]] == links
    corpus.assert_conflicting_columns_preserved(actual)


def test_alignment_stats_aggregate_edge_case_rows_across_blocks(
    spark, pair, plain_alignment
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *corpus.make_edge_case_rows()]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows, partitions=5))
    actual, (expected_docs, expected_pairs) = alignment.compute_alignment_stats(
        docs, pair
    ), reference_survey(rows, plain_alignment)
    assert_rows_equal(
        actual.documents.drop("lang", "source", *corpus.CONFLICTING_COLUMNS),
        expected_docs,
    )
    assert_rows_equal(actual.pairs, expected_pairs)
    corpus.assert_conflicting_columns_preserved(corpus.records(actual.documents))


def test_word_cache_eviction_does_not_change_token_ids(pair, monkeypatch):
    batches = [pa.array([corpus.generate_text(n, 300), "a▁b"]) for n in (1, 2, 1)]
    expected = list(map(tokenizer_pair.PairEncoder(pair).encode, batches))
    monkeypatch.setattr(tokenizer_pair, "_REMEMBERED_BYTES", 0)
    assert list(map(tokenizer_pair.PairEncoder(pair).encode, batches)) == expected


def test_handles_empty_corpus_and_invalid_utf8(spark, pair):
    assert (
        alignment.compute_alignment_stats(
            corpus.documents(spark, []), pair
        ).documents.collect()
        == []
    )
    assert alignment.align(corpus.documents(spark, []), pair).collect() == []
    # These bytes are deliberately invalid UTF-8.
    invalid_df = spark.range(0, 1, 1, 1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert_rows_equal(
        alignment.compute_alignment_stats(invalid_df, pair).documents,
        [(0, 0, 0, 0, 0, 0, "")],
    )


def test_rejects_tokenizer_that_modifies_input():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    with pytest.raises(ValueError, match="plain byte-level"):
        tokenizer_pair.TokenizerPair.read(
            f"{tokenizer_dir}/word_bpe_49k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
        )


def test_tokenizer_alignment_query_matches_reference(
    spark, small_data_dir, plain_alignment
):
    rows = queries.read_table(spark, small_data_dir, "documents").collect()
    expected, _ = reference_survey(rows, plain_alignment)
    assert_rows_equal(queries.tokenizer_alignment(spark, small_data_dir), expected)
