import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import likeness, sketches
from tests.llm import corpus


def shingles(text):
    words = corpus.split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_set_metrics(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    pairs_df = pairs_df.select(
        *(sketches.compute_sketch(F.col(name)).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    metrics = (
        sketches.estimate_jaccard(a, b),
        sketches.estimate_containment(a, b),
        sketches.distinct_shingles(a),
    )
    return np.array(pairs_df.select(*metrics).collect(), float)


def compute_exact_set_metrics(pairs):
    shingle_sets = [(shingles(a), shingles(b)) for a, b in pairs]
    return np.array(
        [
            (len(a & b) / len(a | b), len(a & b) / len(a), len(a))
            for a, b in shingle_sets
        ]
    )


def test_estimates_are_exact_for_short_texts(spark):
    text = corpus.generate_text(1, 90)
    pairs = [(text, corpus.edited(text, 1, 3)), ("One two", "ONE\ttwo"), ("a b", "b a")]
    pairs += [("x " * 99, "")]
    assert estimate_set_metrics(spark, pairs) == pytest.approx(
        compute_exact_set_metrics(pairs)
    )
    assert estimate_set_metrics(spark, [(None, " "), ("", "word")]).tolist() == [
        [1, 1, 0],
        [0, 1, 0],
    ]


def test_estimates_are_unbiased_for_long_texts(spark):
    texts = [corpus.generate_text(n, 2000) for n in range(60)]
    pairs = [
        (text, f"{corpus.edited(text, n, 5 * n)} {corpus.generate_text(~n, 1500)}")
        for n, text in enumerate(texts)
    ]
    estimated = estimate_set_metrics(spark, pairs)
    exact = compute_exact_set_metrics(pairs)
    errors = (estimated - exact) / np.maximum(exact, 1)
    assert np.abs(errors.mean(axis=0)).max() < 0.03
    assert errors.std(axis=0).max() < 1.3 / sketches.SKETCH_SIZE**0.5


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = corpus.split_words(corpus.generate_text(2, 3000))
    chunks = [(None, " ".join(words[i : i + 504])) for i in range(0, 3000, 500)]
    rows = [*chunks, chunks[0], (1, " ".join(words)), (2, None)]
    sketches_df = sketches.with_sketch(corpus.documents(spark, rows))
    merged = dict(sketches.merge_by_key(sketches_df, "doc_id").collect())
    assert (
        merged[None] == merged[1]
        and len(merged[1]) == sketches.SKETCH_SIZE
        and merged[2] == []
    )
    partial_sketches = (
        sketches.compute_sketch(F.lit(" ".join(half)))
        for half in (words[:1504], words[1500:])
    )
    assert (
        spark.range(1).select(sketches.merge(*partial_sketches)).first()[0] == merged[1]
    )


def test_sketches_handle_edge_case_rows_and_hex_round_trip(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    docs = sketches.with_sketch(docs)
    actual = corpus.records(
        docs.withColumn("back", sketches.from_hex(sketches.to_hex(docs.sketch)))
    )
    assert len(actual) == len(corpus.make_edge_case_rows())
    for row in actual:
        assert row["back"] == row["sketch"] == sorted(set(row["sketch"]))
        assert len(row["sketch"]) == min(
            len(shingles(row["text"])), sketches.SKETCH_SIZE
        )
    corpus.assert_conflicting_columns_preserved(actual)
    corpus.assert_no_python_udfs(docs)
    empty_df = sketches.with_sketch(corpus.documents(spark, []))
    assert sketches.merge_by_key(empty_df, "lang").collect() == []


def test_similarity_to_edited_and_next_document_approximates_exact_jaccard(spark):
    def compare_with_truncated(docs):
        truncated = F.left("text", (F.length("text") * 0.7).cast("int"))
        return likeness.compare_versions(
            likeness.arrange_in_ring(docs).withColumn("edited", truncated)
        )

    texts = [
        f"{corpus.generate_text(n // 2, 50)} {corpus.generate_text(n, 10 * n)}"
        for n in range(30)
    ]
    actual = (
        compare_with_truncated(corpus.documents(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    edited_texts = [text[: int(len(text) * 0.7)] for text in texts]
    next_texts = texts[1:] + texts[:1]
    for column, other_texts in (
        ("near_edited", edited_texts),
        ("near_next", next_texts),
    ):
        expected = compute_exact_set_metrics(zip(texts, other_texts, strict=True))[:, 0]
        assert [row[column] for row in actual[:7]] == pytest.approx(expected[:7])
        assert [row[column] for row in actual] == pytest.approx(expected, abs=0.12)

    edge_case_df = compare_with_truncated(
        corpus.with_conflicting_columns(
            corpus.documents(spark, corpus.make_edge_case_rows())
        )
    )
    corpus.assert_no_python_udfs(edge_case_df)
    rows = edge_case_df.collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    assert sorted(row.doc_id for row in rows if row.near_next == 1) == [
        9001,
        9002,
        9006,
    ]
    assert compare_with_truncated(corpus.documents(spark, [])).collect() == []
