"""Quality filtering: reject documents that are statistical outliers for their language and source.

Two base rules reject documents too short or too repetitive to evaluate. Every other document is
mapped to a feature vector. A robust mean and covariance are estimated for each language and source,
and a document is rejected if its Mahalanobis distance is improbably large. Thresholds are therefore
adaptive: a digit ratio that is normal in one source can indicate low quality in another.

Each (language, source) group has its own estimate, however small it is. Smaller groups are shrunk
more strongly towards the language estimate, which is likewise shrunk towards the corpus estimate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.columns import bind, text_or_empty
from barloom.llm.covariance import (
    Ellipsoid,
    chi_square_quantile,
    fit_mcd,
    shrink_estimates,
)
from barloom.llm.execution import PassthroughColumns, materialize, with_struct_fields
from barloom.llm.text_counts import STATISTICS, compute_text_statistics
from barloom.session import broadcast_if_small

# Ratio features as (numerator, denominator, scale). The scale is a plausible difference between two
# good documents, even where the ratio is nearly always zero. It matters only in groups where so
# many documents have the same ratio that its estimated variance is zero.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.002),
    ("n_capitals", "word_chars", 0.01),
    ("n_digits", "word_chars", 0.01),
    ("n_punctuation", "word_chars", 0.005),
    ("n_dup_lines", "n_lines", 0.05),
    ("n_repeat_words", "n_words", 0.05),
)
# Scale of the log mean word length feature.
_WORD_LENGTH_UNIT = 0.1
_NUM_FEATURES = len(_RATIO_FEATURES) + 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules and for outlier detection.

    ``prior_documents`` is the shrinkage strength as a document pseudo-count: the weight of a
    language in the estimate of each of its sources, and of the corpus in that of each language.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    outlier_probability: float = 1e-3
    prior_documents: float = 50


def _compute_statistics(texts: pa.Array) -> pa.Array:
    return arrays.to_struct_array(
        **compute_text_statistics(texts, arrays.split_words(texts))
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add exact ``STATISTICS`` over each full text (all 0 for null text) and its ``text_hash``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines end at a
    line feed and count only if they contain a word; ``n_dup_lines`` counts repeats of earlier lines.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    doc_stats = with_struct_fields(
        docs, arrays.text_udf(_compute_statistics, schema, text_or_empty())
    )
    return doc_stats.withColumn("text_hash", F.xxhash64(text_or_empty()))


def _fails_base_rules(rules: QualityRules) -> Column:
    num_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * num_words
    )
    return (num_words < max(rules.min_words, 1)) | is_repetitive


def _feature_vector() -> Column:
    """Build the scaled feature vector; the arcsine transform stabilises the variance of ratios."""
    ratios = (
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        / math.asin(math.sqrt(scale))
        for numerator, denominator, scale in _RATIO_FEATURES
    )
    return F.array(
        F.log(F.try_divide("word_chars", "n_words")) / _WORD_LENGTH_UNIT, *ratios
    )


def _scope_keys() -> Column:
    """Return a document's grouping keys at the (language, source), language and corpus levels."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return F.array(
        F.to_json(F.array(lang, source)), F.to_json(F.array(lang)), F.lit("[]")
    )


def _blend_profile(levels: list[dict], prior_documents: float) -> dict[str, object]:
    """Blend the estimates of a source, its language and the corpus, given in that order."""
    weights, remaining = [], 1.0
    for level in levels[:-1]:
        weights.append(remaining * level["count"] / (level["count"] + prior_documents))
        remaining -= weights[-1]
    weights.append(remaining)
    estimates = [
        Ellipsoid(
            np.array(level["centre"]),
            np.reshape(level["whitener"], (_NUM_FEATURES, _NUM_FEATURES)),
        )
        for level in levels
    ]
    # The corpus estimate has no prior, and fitting half of a tiny corpus underestimates its variance.
    centre, whitener = shrink_estimates(
        estimates, weights, doubt=(_NUM_FEATURES / levels[-1]["count"]) ** 2
    )
    typical_words = math.exp(np.dot(weights, [level["log_words"] for level in levels]))
    return {
        "centre": centre,
        "whitener": whitener.ravel(),
        "typical_words": typical_words,
    }


def fit_profiles(
    doc_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit a profile for each language and source from all rows returned by ``with_statistics``.

    Only documents that pass the base rules are used, deduplicated per source so that a large group
    of duplicates cannot dominate the estimate. Null is treated as a regular language or source.
    Empty input produces no profiles.
    """

    def blend_profiles(hierarchies: pa.Array) -> pa.Array:
        return pa.array(
            [
                _blend_profile(levels, rules.prior_documents)
                for levels in hierarchies.to_pylist()
            ]
        )

    features = materialize(
        doc_stats.filter(~_fails_base_rules(rules))
        .select(
            _scope_keys().alias("scopes"),
            _feature_vector().alias("point"),
            "n_words",
            "text_hash",
        )
        .distinct()
    )
    row_id = F.xxhash64("scopes", "text_hash").alias("identity")
    members = features.select(
        F.explode("scopes").alias("group"), "point", "n_words", row_id
    )
    lengths = members.groupBy("group").agg(F.avg(F.log("n_words")).alias("log_words"))
    level = F.struct("breadth", "count", "centre", "whitener", "log_words")
    schema = "centre array<double>, whitener array<double>, typical_words double"
    return (
        features.select("scopes")
        .distinct()
        .select(
            F.col("scopes")[0].alias("scope"),
            F.posexplode("scopes").alias("breadth", "group"),
        )
        .join(fit_mcd(members, _NUM_FEATURES).join(lengths, "group"), "group")
        .groupBy("scope")
        .agg(F.sort_array(F.collect_list(level)).alias("levels"))
        .withColumn("profile", F.arrow_udf(blend_profiles, schema)("levels"))
        .select("scope", "profile.*")
    )


def _mahalanobis_distance() -> Column:
    def whitened_norm(deviation: Column) -> Column:
        def whitened_coordinate(row: int) -> Column:
            # The whitener is the inverse of a Cholesky factor, so it is lower triangular.
            return sum(
                F.col("whitener")[row * _NUM_FEATURES + i] * deviation[i]
                for i in range(row + 1)
            )

        return F.sqrt(
            sum(F.pow(whitened_coordinate(row), 2) for row in range(_NUM_FEATURES))
        )

    # Feature variance is inversely proportional to length, so scale down distances for short texts.
    length_factor = F.sqrt(
        F.least(F.col("n_words") / F.col("typical_words"), F.lit(1.0))
    )
    deviation = F.zip_with("point", "centre", lambda value, centre: value - centre)
    return length_factor * bind(deviation, whitened_norm)


def evaluate_quality(
    doc_stats: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, Mahalanobis ``distance`` and ``kept`` to ``with_statistics`` output.

    For texts shorter than is typical of their group, the covariance is inflated proportionally.
    The distance is null if the base rules fail (as for null and empty texts) or there is no profile;
    such documents are evaluated by the base rules alone. Duplicate rows are preserved.
    """
    passthrough = PassthroughColumns(doc_stats)
    scoring_columns = {
        "point": _feature_vector(),
        "scope": _scope_keys()[0],
        "n_words": F.col("n_words"),
    }
    df = passthrough.beside(base_failed=_fails_base_rules(rules), **scoring_columns)
    df = df.join(broadcast_if_small(profiles), "scope", "left")
    df = df.withColumn(
        "distance", F.when(~F.col("base_failed"), _mahalanobis_distance())
    )
    max_distance = math.sqrt(
        chi_square_quantile(1 - rules.outlier_probability, _NUM_FEATURES)
    )
    is_accepted = F.coalesce(F.col("distance") <= max_distance, ~F.col("base_failed"))
    return passthrough.restore(df, "base_failed", "distance", kept=is_accepted)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit profiles on ``docs`` and return the documents that pass ``evaluate_quality``, unchanged.

    Statistics are computed twice, for fitting and for evaluation, to avoid shuffling the text.
    """
    passthrough = PassthroughColumns(docs)
    required_columns = {name: F.col(name) for name in ("text", "lang", "source")}
    doc_stats = with_statistics(passthrough.beside(**required_columns))
    return passthrough.restore(
        evaluate_quality(doc_stats, fit_profiles(doc_stats, rules), rules).filter(
            "kept"
        )
    )
