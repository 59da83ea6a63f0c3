import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.llm import covariance, quality, queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm import corpus


def reference_statistics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def generate_numeric_text(seed):
    rng = random.Random(seed)
    return " ".join(str(rng.randrange(10**5)) for _ in range(120))


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab😀#  \n\r\xa0", k=n % 70)) for n in range(400)]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    actual = corpus.records(quality.with_statistics(corpus.documents(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert reference_statistics(row["text"]).items() <= row.items()


def test_chi_square_quantiles_match_published_table():
    assert covariance.chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert covariance.chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_multi_block_mcd_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    true_cov = np.array([[400.0, 240], [240, 225]])
    inliers = rng.multivariate_normal([50, -20], true_cov, 8000)
    points = np.vstack([inliers, rng.normal([120, -80], 15, (4000, 2))])
    table = {
        "group": ["a"] * len(points) + ["flat"] * 9,
        "point": points.tolist() + [[1, 2]] * 9,
    }
    estimates_df = covariance.fit_mcd(
        spark.createDataFrame(pa.table(table)), 2, block_points=300
    )
    estimates = {row.group: row for row in estimates_df.collect()}
    whitener = np.reshape(estimates["a"].whitener, (2, 2))
    assert estimates["a"].centre == pytest.approx(inliers.mean(axis=0), abs=0.5)
    assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(true_cov, rel=0.08)
    assert estimates["flat"].centre == pytest.approx([1, 2])


def reference_mcd(points):
    """Return 3D Mahalanobis distances from a multi-start reweighted MCD with no variance floor."""

    def squared_distances(subset):
        deviations = points - subset.mean(axis=0)
        return np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(np.cov(subset.T)), deviations
        )

    rng, candidates = np.random.default_rng(0), []
    for _ in range(30):
        support = rng.choice(points, 8, replace=False)
        for _ in range(40):
            support = points[
                np.argsort(squared_distances(support))[: len(points) // 2 + 1]
            ]
        candidates.append(support)
    raw_sq_distances = squared_distances(
        min(candidates, key=lambda support: np.linalg.det(np.cov(support.T)))
    )
    # 9.348 is the 97.5% chi-square quantile. 2.457 and 1.078 are the consistency factors for
    # 50% and 97.5% coverage of a normal distribution.
    return np.sqrt(squared_distances(points[raw_sq_distances / 2.457 <= 9.348]) / 1.078)


def test_mcd_distances_match_reference_for_realistically_small_variances(spark):
    rng = np.random.default_rng(1)
    true_cov = [[0.06, 0, 0], [0, 0.02, 0.02], [0, 0.02, 0.03]]
    inliers = rng.multivariate_normal([16, 1.3, 2.4], true_cov, 3000)
    points = np.vstack([inliers, rng.normal([15, 3, 1], 0.4, (700, 3))])
    table = pa.table({"group": ["a"] * len(points), "point": points.tolist()})
    estimate = covariance.fit_mcd(
        spark.createDataFrame(table), 3, block_points=1000
    ).first()
    distances = np.linalg.norm(
        (points - estimate.centre) @ np.reshape(estimate.whitener, (3, 3)).T, axis=1
    )
    # The reference consistency factor ignores outliers, so it underestimates distances by 2% here.
    # The two searches also converge on slightly different support sets.
    assert distances == pytest.approx(reference_mcd(points), rel=0.06, abs=0.03)
    assert np.mean(distances[: len(inliers)] ** 2) == pytest.approx(3, rel=0.04)


def make_statistics_rows(spark, capital_counts, punctuation_counts, sources):
    """Build statistics for synthetic 1,000-word texts with varying capital and punctuation counts."""
    defaults = dict.fromkeys(quality.STATISTICS, 0) | {
        "n_words": 1000,
        "n_lines": 9,
        "lang": "en",
    }
    overrides = {
        "n_capitals": capital_counts,
        "n_punctuation": punctuation_counts,
        "source": sources,
    }
    table = pa.table(overrides | {"text_hash": np.arange(len(punctuation_counts))})
    literals = {
        name: F.lit(value) for name, value in defaults.items() if name not in overrides
    }
    return spark.createDataFrame(table).withColumns(
        literals | {"word_chars": F.lit(10_000)}
    )


def test_correlation_outlier_is_rejected_only_with_fitted_covariance(spark):
    rng = np.random.default_rng(2)
    sentence_counts = rng.integers(100, 300, 800)
    capital_counts = [120, *sentence_counts + rng.integers(-9, 9, 800)]
    punctuation_counts = [280, *sentence_counts]
    stats_df = make_statistics_rows(
        spark, capital_counts, punctuation_counts, ["web"] * len(punctuation_counts)
    )
    fitted_df = quality.fit_profiles(stats_df)
    uncorrelated_df = fitted_df.withColumn(
        "whitener", F.lit(np.eye(quality._NUM_FEATURES).ravel().tolist())
    )
    for profiles_df, expected_hashes in ((fitted_df, [0]), (uncorrelated_df, [])):
        rejected = (
            quality.evaluate_quality(stats_df, profiles_df).filter("NOT kept").collect()
        )
        assert [row.text_hash for row in rejected] == expected_hashes


def test_shrinkage_toward_language_profile_decreases_with_source_size(spark):
    sizes = {"web": 3000, "a": 1, "b": 25, "c": 99, "d": 100, "e": 450}
    sources = [name for name, size in sizes.items() for _ in range(size)]
    capital_counts = [100 if source == "web" else 10_000 for source in sources]
    profiles_df = quality.fit_profiles(
        make_statistics_rows(spark, capital_counts, [0] * len(sources), sources)
    )
    centres = {json.loads(row.scope)[1]: row.centre[2] for row in profiles_df.collect()}
    lang_centre = centres.pop("web")
    source_centre = np.arcsin(1) / np.arcsin(0.1)
    source_weights = {
        name: (centre - lang_centre) / (source_centre - lang_centre)
        for name, centre in centres.items()
    }
    assert source_weights == pytest.approx(
        {name: sizes[name] / (sizes[name] + 50) for name in centres}
    )


def test_mcd_handles_groups_with_empty_blocks(spark):
    table = {
        "group": list("abcde") * 80,
        "point": [[float(n), 2.0] for n in range(5)] * 80,
    }
    estimates_df = covariance.fit_mcd(
        spark.createDataFrame(pa.table(table)), 2, block_points=10
    )
    centres = {row.group: row.centre for row in estimates_df.collect()}
    assert centres == {group: pytest.approx([n, 2]) for n, group in enumerate("abcde")}


def test_templated_texts_are_filtered_without_block_skew(spark, monkeypatch):
    block_dfs = []
    original_blocks = covariance._blocks

    def spy_blocks(*args):
        block_dfs.append(original_blocks(*args))
        return block_dfs[-1]

    monkeypatch.setattr(covariance, "_blocks", spy_blocks)
    # Synthetic data: one template with many serial numbers, plus one all-uppercase text.
    template = corpus.generate_text(0, 60)
    count = covariance.BLOCK_POINTS + 1000
    rows = [(n, f"{template} {n:06}") for n in range(count)] + [(-1, template.upper())]
    filtered_df = quality.drop_low_quality(corpus.documents(spark, rows)).select(
        "doc_id"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(count))
    block_sizes = [
        len(row.points) // quality._NUM_FEATURES for row in block_dfs[0].collect()
    ]
    # Each document contributes one point at each of three scopes: source, language and corpus.
    assert sum(block_sizes) == 3 * len(rows)
    assert max(block_sizes) <= covariance.BLOCK_POINTS


def test_outliers_are_detected_per_source(spark):
    valid_rows = [(n, corpus.generate_text(n, 60 + 3 * n)) for n in range(150)]
    valid_rows += [
        (n, generate_numeric_text(n), "en", "ledgers") for n in range(200, 320)
    ]
    valid_rows += [(400, corpus.generate_text(400, 200), "xx", "tiny")]
    # Synthetic low-quality texts: all uppercase, symbol-heavy, and many duplicates of a text that
    # would be normal in another source.
    low_quality_rows = [(500, corpus.generate_text(500, 200).upper())]
    low_quality_rows += [(501, corpus.generate_text(501, 200).replace(" ", " | "))]
    low_quality_rows += [(n, generate_numeric_text(1)) for n in range(600, 900)]
    low_quality_rows += [
        (900, corpus.generate_text(900, 49)),
        (901, " ".join([corpus.generate_text(901, 40)] * 2)),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(
            spark, valid_rows + low_quality_rows + corpus.make_edge_case_rows()
        )
    )
    filtered_df = quality.drop_low_quality(docs)
    actual = corpus.records(filtered_df)
    non_blank_rows = [
        row for row in corpus.make_edge_case_rows() if corpus.split_words(row[1])
    ]
    expected = Counter(row[:2] for row in valid_rows + non_blank_rows)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == expected
    assert filtered_df.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("rows", [[], [(1, corpus.generate_text(1, 50)), (2, None)]])
def test_tiny_corpus_is_filtered_by_fixed_rules(spark, rows):
    filtered_df = quality.drop_low_quality(corpus.documents(spark, rows))
    assert [row.doc_id for row in filtered_df.collect()] == [row[0] for row in rows[:1]]


def test_quality_verdicts_query_matches_sql_and_labels(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df.drop("kept", "distance"), data_dir, queries_sql.TEXT_STATISTICS
    )
    rows = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.95
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.3
