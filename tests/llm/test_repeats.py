import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from barloom.llm import queries, repeats
from barloom.llm.suffix_sort import MODULUS, SuffixSorter
from tests.compare import assert_rows_equal
from tests.llm import corpus


def reference_repeated_spans(texts, size):
    """Return the repeated spans of each distinct text by counting all `size`-byte windows."""
    encoded = [(text or "").encode() for text in texts]
    windows = (
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    window_counts = Counter(map(hash, windows))
    spans_by_text = {}
    for text, data in zip(texts, encoded, strict=True):
        spans = spans_by_text[text] = []
        for i in range(len(data) - size + 1):
            if window_counts[hash(data[i : i + size])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + size))
    return spans_by_text


def assert_matches_reference(docs, size, **options):
    actual = corpus.records(repeats.find_repeats(docs, size, **options))
    assert len(actual) == docs.count()
    expected = reference_repeated_spans([row["text"] for row in actual], size)
    for row in actual:
        assert [(span["start"], span["stop"]) for span in row["repeats"]] == expected[
            row["text"]
        ]
    return actual


@pytest.mark.parametrize("modulus", [MODULUS, 1009])
def test_suffix_sort_is_exact_despite_hash_collisions(modulus):
    for seed in range(20):
        data = np.random.default_rng(seed).integers(0, 2, 140, np.uint8) * 255
        starts = np.arange(130)
        group_sizes = np.array([1, 0, 2, 27, 100])
        sorted_starts, equals_previous = SuffixSorter(data, 7, modulus).sort(
            starts, group_sizes
        )
        groups = np.repeat(range(5), group_sizes)
        keys = [
            (groups[start], bytes(data[start : start + 7])) for start in sorted_starts
        ]
        assert sorted(sorted_starts) == list(starts) and keys == sorted(keys)
        assert equals_previous.tolist() == [
            a == b for a, b in zip([None, *keys], keys, strict=False)
        ]


def test_find_repeats_handles_length_threshold_and_edge_case_rows(spark):
    passage = corpus.generate_text("passage", 80).encode("ascii", "ignore").decode()
    tail = corpus.make_edge_case_rows()[-1][1][-400:]
    shared = [passage[:200]] * 2 + [passage[201:400]] * 2
    texts = [f"{n}{part}{n}" for n, part in enumerate(shared)]
    texts += [
        "x" * 200,
        "y" * 201,
        "z" * 70_000,
        "abc" * 90,
        "short",
        "short",
        f"5{tail}5",
    ]
    # Matches must not cross document boundaries: the two halves form a repeat only if concatenated.
    full_text = corpus.generate_text("halves", 60)[:240]
    texts += [full_text, full_text[:120], full_text[120:]]
    docs = corpus.documents(spark, [*enumerate(texts), *corpus.make_edge_case_rows()])
    actual = assert_matches_reference(corpus.with_conflicting_columns(docs), 200)
    assert {row["doc_id"] for row in actual if row["repeats"]} == {
        0,
        1,
        5,
        6,
        7,
        10,
        9006,
        9007,
    }
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("size", [12, 22])
def test_find_repeats_matches_reference_on_random_binary_strings(spark, size):
    rng = random.Random(size)
    lengths = [rng.randrange(4 * size) for _ in range(size**2 // 2)]
    texts = ["".join(rng.choices("ab", k=length)) for length in lengths]
    assert_matches_reference(corpus.documents(spark, enumerate(texts)), size)


def test_oversized_buckets_are_split_without_losing_repeats(spark):
    common = corpus.generate_text("common", 70)
    texts = [
        f"{corpus.generate_text(n, 30)} {common[n % 7 :]} {corpus.generate_text(~n, 30)}"
        for n in range(150)
    ]
    texts += [corpus.edited(corpus.generate_text("near", 200), n, 4) for n in range(40)]
    assert_matches_reference(
        corpus.documents(spark, enumerate(texts)), 200, bucket_runs=5
    )


def test_remove_repeats_respects_utf8_character_boundaries(spark):
    # In UTF-8, the accented letters share their first byte and the Greek letters share their last.
    middle = "0123456789" * 2
    rows = [(1, f"aα{middle}éb"), (2, f"cϱ{middle}èd"), (3, None), (4, middle)]
    result_df = repeats.remove_repeats(corpus.documents(spark, rows), 20).select(
        "doc_id", "text"
    )
    assert_rows_equal(result_df, [(1, "aαéb"), (2, "cϱèd"), (3, None), (4, "")])


def test_remove_repeats_handles_empty_input(spark):
    assert repeats.remove_repeats(corpus.documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    spans = reference_repeated_spans([doc.text for doc in docs], 200)
    expected = []
    for doc in docs:
        data = doc.text.encode()
        bounds = [
            0,
            *(offset for span in spans[doc.text] for offset in span),
            len(data),
        ]
        deduplicated = b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
        counts = (len(data), len(data) - len(deduplicated), len(spans[doc.text]))
        expected.append((doc.doc_id, *counts, hashlib.sha256(deduplicated).hexdigest()))
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
