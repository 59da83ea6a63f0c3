import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.llm import isotonic, kernel_ridge, queries
from barloom.llm.quality_classifier import (
    STATISTICS,
    with_statistics_vector,
    score,
    train,
)
from tests.llm import corpus


def make_labelled_document(doc_id):
    """Return a synthetic (doc_id, text, quality) row, corrupting every third in one of three ways."""
    text = corpus.generate_text(doc_id, 60 + doc_id % 200)
    corrupted = [
        text.upper(),
        text.replace(" ", " | "),
        " ".join(text.split()[:3] * 40),
    ]
    return (doc_id, text, 1) if doc_id % 3 else (doc_id, corrupted[doc_id // 3 % 3], 0)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def describe_rows(spark, rows):
    return with_statistics_vector(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_labelled_document(n) for n in range(300)]
    label_rows = [(doc_id, quality) for doc_id, _, quality in rows]
    label_rows += [
        (None, 1),
        (4, None),
        (5, 7),
        (3, 1),
        (9001, 0),
        (9006, 1),
        (9007, 1),
        (77777, 0),
    ]
    docs = describe_rows(
        spark, [row[:2] for row in rows] + corpus.make_edge_case_rows()
    )
    return train(docs, labels(spark, label_rows))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = kernel_ridge.FourierMap.draw(np.ones(3), scales, 20_000, 0).features(
        points
    )
    squared_distances = np.square((points[:, None] - points) / scales).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_distributed_ridge_matches_local_solution(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(9_000, 2))
    fold = rng.integers(3, size=9_000)
    target = (np.hypot(*points.T) < 1).astype(float)
    examples = pa.table({"point": points.tolist(), "target": target, "fold": fold})
    feature_map = kernel_ridge.FourierMap.draw(np.zeros(2), np.ones(2), 30, 0)
    partitioned_df = spark.createDataFrame(examples).repartition(3)
    normal_equations = kernel_ridge.build_normal_equations(
        partitioned_df, feature_map, 3
    )
    fit = kernel_ridge.fit_ridge(normal_equations, [1e6, 0.25])
    features = feature_map.features(points)

    def fit_reference_ridge(mask):
        design = np.vstack([features[mask], 0.5 * np.eye(60)])
        return np.linalg.lstsq(design, np.append(target[mask], np.zeros(60)))[0]

    assert fit.penalty == 0.25
    assert fit.weights == pytest.approx(fit_reference_ridge(fold >= 0), abs=1e-8)
    assert fit.without_fold[:, 1] == pytest.approx(
        fit_reference_ridge(fold != 1), abs=1e-8
    )
    # The decision boundary is a circle, so the classes are not linearly separable.
    assert np.mean((features @ fit.weights > 0.5) == target) > 0.95


def test_pool_adjacent_violators_matches_max_min_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 40)
    positives = rng.binomial(counts, np.linspace(0, 1, 40))
    starts = isotonic.pool_adjacent_violators(counts, positives)
    pooled_rates = np.add.reduceat(positives, starts) / np.add.reduceat(counts, starts)

    def positive_rate(low, high):
        return positives[low : high + 1].sum() / counts[low : high + 1].sum()

    expected = [
        max(
            min(positive_rate(low, high) for high in range(i, 40))
            for low in range(i + 1)
        )
        for i in range(40)
    ]
    assert np.repeat(pooled_rates, np.diff([*starts, 40])) == pytest.approx(expected)


def test_calibration_recovers_true_probabilities(spark):
    samples_df = spark.range(0, 200_000, 1, 4).withColumns(
        {"score": F.rand(1), "luck": F.rand(99)}
    )
    target = (F.col("luck") < F.col("score") ** 3).cast("int")
    grid = np.linspace(0.05, 0.95, 19)
    curve = isotonic.calibrate(samples_df.withColumn("target", target))
    assert curve(grid) == pytest.approx(grid**3, abs=0.03)


def test_statistics_vector_for_short_text(spark):
    actual = (
        with_statistics_vector(
            corpus.documents(spark, [(1, "Ab 12 #\nwords.\nwords.")])
        )
        .first()
        .statistics
    )
    expected = {
        "length": np.log(6),
        "word_length": np.log1p(17 / 5),
        "line_length": np.log1p(5 / 3),
        "variety": np.log(5) / np.log(6),
        "repeated_words": 0,
    }
    ratios = {"blanks": 4 / 21, "symbols": 1 / 17, "capitals": 1 / 17, "digits": 2 / 17}
    ratios |= {
        "punctuation": 2 / 17,
        "repeated_lines": 1 / 3,
        "top_word": 0.4,
        "short_words": 0.6,
    }
    expected |= {name: np.sqrt(ratio) for name, ratio in ratios.items()}
    assert dict(zip(STATISTICS, actual, strict=True)) == pytest.approx(expected)


def test_classifies_unseen_documents(spark, model):
    unseen = {n: make_labelled_document(n) for n in range(1000, 1200)}
    scored_df = score(describe_rows(spark, [row[:2] for row in unseen.values()]), model)
    actual = scored_df.sort("ridge_score").collect()
    assert all((row.score >= 0.3) == unseen[row.doc_id][2] for row in actual)
    assert [row.score for row in actual] == sorted(row.score for row in actual)


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *corpus.make_edge_case_rows(),
        (1, corpus.generate_text("twice", 75), "xx", "elsewhere"),
    ]
    actual = corpus.records(score(describe_rows(spark, rows), model))
    assert len(actual) == len(rows) and all(0 <= row["score"] <= 1 for row in actual)
    scores = {row["doc_id"]: row["ridge_score"] for row in actual}
    assert (scores[1], scores[9001]) == pytest.approx((scores[9006], scores[9002]))
    assert all(
        (row["score"] >= 0.3) == bool(corpus.split_words(row["text"])) for row in actual
    )
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    ("given", "expected"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, given, expected):
    docs = describe_rows(spark, [make_labelled_document(n)[:2] for n in range(4)])
    constant_model = train(docs, labels(spark, given))
    assert [row.score for row in score(docs, constant_model).collect()] == [
        expected
    ] * 4


def test_train_and_score_handle_empty_input(spark):
    empty_df = describe_rows(spark, [])
    assert score(empty_df, train(empty_df, labels(spark, [(1, 1)]))).collect() == []


def test_quality_scores_query_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    label_rows = (
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    for label in (0, 1):
        held_out = [
            predictions[doc_id]
            for doc_id, quality in label_rows
            if quality == label and predictions[doc_id].held_out
        ]
        assert (
            np.mean([row.predicted == label for row in held_out]) >= (0.8, 0.97)[label]
        )

    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = [
        (doc_id, quality ^ predictions[doc_id].held_out)
        for doc_id, quality in label_rows
    ]
    labels(spark, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    for row in queries.quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(predictions[row.doc_id].score, abs=1e-6)
