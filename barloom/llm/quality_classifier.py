"""Quality classifier: kernel ridge regression on document statistics, followed by calibration.

1. ``with_statistics_vector`` computes a short feature vector from each document's full text.
2. Random Fourier features approximate a Gaussian kernel on those vectors. Ridge regression is
   fitted to the labels from normal equations aggregated across partitions; see ``kernel_ridge``.
3. Isotonic regression maps ridge scores to probabilities. It is fitted on out-of-fold scores to
   avoid the optimistic bias of in-sample predictions.

Training uses every labelled document, and the amount of data collected to the driver does not
depend on the document count. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.columns import text_or_empty
from barloom.llm.execution import PassthroughColumns, materialize_with_metrics
from barloom.llm.isotonic import Calibration, calibrate
from barloom.llm.kernel_ridge import FourierMap, fit_ridge, build_normal_equations
from barloom.llm.text_counts import compute_text_statistics

STATISTICS = (
    *("length", "word_length", "line_length", "variety"),
    *("blanks", "symbols", "capitals", "digits", "punctuation"),
    *("repeated_lines", "repeated_words", "top_word", "short_words"),
)

_SHORT_WORD_CHARS = 3
# Statistics range from 0 to a few units. This floor avoids over-scaling near-constant features.
_MIN_STDDEV = 0.05
# Target examples per task, chosen so that a task's input is larger than the equations it outputs.
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters controlling model size and smoothness.

    ``waves`` is the number of frequencies used to approximate the kernel. A ``bandwidth`` of 1 sets
    the length scale to a shift of one standard deviation in all statistics at once. The ridge
    penalty is selected from ``penalties`` by cross-validation with ``folds`` folds.
    """

    waves: int = 192
    bandwidth: float = 1.0
    penalties: tuple[float, ...] = (10.0, 1.0, 0.1, 0.01)
    folds: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.folds < 2
            or min(self.waves, self.bandwidth, min(self.penalties, default=0)) <= 0
        ):
            raise ValueError(
                "waves, bandwidth and penalties must be above 0, and folds above 1"
            )


@dataclass(frozen=True)
class QualityModel:
    """A trained model: feature map, ridge weights and probability calibration curve."""

    fourier: FourierMap
    weights: np.ndarray
    calibration: Calibration


def _word_counts(words: arrays.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word count, top word frequency and short word count."""
    pairs, frequencies = np.unique(words.owners << 32 | words.ids, return_counts=True)
    max_frequency = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_frequency, pairs >> 32, frequencies)
    is_short = pc.utf8_length(words.spellings).to_numpy() <= _SHORT_WORD_CHARS
    n_short = arrays.segment_sums(is_short[words.ids], words.offsets)
    return (
        np.bincount(pairs >> 32, minlength=len(max_frequency)),
        max_frequency,
        n_short,
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = arrays.split_words(texts)
    counts = compute_text_statistics(texts, words)
    n_words, word_chars, n_lines = (
        counts[name] for name in ("n_words", "word_chars", "n_lines")
    )
    n_distinct, max_frequency, n_short = _word_counts(words)
    n_chars = pc.utf8_length(texts).to_numpy()

    def sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Return the ratio's square root to spread out small values, where most differences lie."""
        return np.sqrt(numerator / np.maximum(denominator, 1))

    features = {
        "length": np.log1p(n_words),
        "word_length": np.log1p(word_chars / np.maximum(n_words, 1)),
        "line_length": np.log1p(n_words / np.maximum(n_lines, 1)),
        # Unlike the plain type-token ratio, the log ratio is nearly independent of text length.
        "variety": np.log1p(n_distinct) / np.log1p(np.maximum(n_words, 1)),
        "blanks": sqrt_ratio(n_chars - word_chars, n_chars),
        "symbols": sqrt_ratio(counts["n_symbols"], word_chars),
        "capitals": sqrt_ratio(counts["n_capitals"], word_chars),
        "digits": sqrt_ratio(counts["n_digits"], word_chars),
        "punctuation": sqrt_ratio(counts["n_punctuation"], word_chars),
        "repeated_lines": sqrt_ratio(counts["n_dup_lines"], n_lines),
        "repeated_words": sqrt_ratio(counts["n_repeat_words"], n_words),
        "top_word": sqrt_ratio(max_frequency, n_words),
        "short_words": sqrt_ratio(n_short, n_words),
    }
    matrix = np.column_stack([features[name] for name in STATISTICS])
    return arrays.to_list_array(
        matrix.ravel(), len(STATISTICS) * np.arange(len(texts) + 1)
    )


def with_statistics_vector(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, each full text's ``STATISTICS`` vector (all zeros if null or empty)."""
    passthrough = PassthroughColumns(docs)
    stats_df = passthrough.beside(
        statistics=arrays.text_udf(
            _compute_statistics, "array<double>", text_or_empty()
        )
    )
    return passthrough.restore(stats_df, "statistics")


def _build_examples(stats_df: DataFrame, labels: DataFrame, n_folds: int) -> DataFrame:
    """Join feature vectors to labels. Duplicate texts share a fold to prevent leakage."""
    quality = F.col("quality").cast("double")
    targets = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("target"))
    )
    features = stats_df.select("doc_id", F.col("statistics").alias("point"))
    fold = F.pmod(F.xxhash64("point"), n_folds).alias("fold")
    return features.join(targets, "doc_id").select("point", "target", fold)


def train(
    stats_df: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the ``with_statistics_vector`` rows whose ``doc_id`` has a ``quality`` of 0 or 1.

    Other labels and null ids are ignored. Conflicting labels for an id resolve to 0, and duplicate
    documents count once per occurrence. With no labels, every score is 0.5; with a single class,
    every score equals that class's label.
    """

    def build_array_agg_sql(agg_func: str) -> str:
        exprs = (f"coalesce({agg_func}(point[{i}]), 0)" for i in range(len(STATISTICS)))
        return f"array({', '.join(exprs)})"

    examples, metrics = materialize_with_metrics(
        _build_examples(stats_df, labels, config.folds),
        count="count(*)",
        centre=build_array_agg_sql("avg"),
        spread=build_array_agg_sql("stddev_pop"),
    )
    length_scale = config.bandwidth * math.sqrt(len(STATISTICS))
    scales = length_scale * np.maximum(metrics["spread"], _MIN_STDDEV)
    fourier = FourierMap.draw(
        np.array(metrics["centre"]), scales, config.waves, config.seed
    )
    examples = examples.coalesce(1 + metrics["count"] // _EXAMPLES_PER_TASK)
    fit = fit_ridge(
        build_normal_equations(examples, fourier, config.folds), config.penalties
    )

    def predict_out_of_fold(features: pa.Array, fold: pa.Array) -> pa.Array:
        scores_by_fold = fourier.predict(features, fit.without_fold)
        return pa.array(scores_by_fold[np.arange(len(features)), fold.to_numpy()])

    predictions = examples.withColumn(
        "score", F.arrow_udf(predict_out_of_fold, "double")("point", "fold")
    )
    return QualityModel(fourier, fit.weights, calibrate(predictions))


def score(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``ridge_score`` and ``score`` (probability of label 1) to ``with_statistics_vector`` rows.

    Scores depend only on the text, so identical texts and duplicate rows get the same score. Null
    and empty texts are scored from their statistics like any other text.
    """

    def predict_scores(features: pa.Array) -> pa.Array:
        ridge_scores = model.fourier.predict(features, model.weights)
        return arrays.to_struct_array(
            ridge_score=ridge_scores, score=model.calibration(ridge_scores)
        )

    passthrough = PassthroughColumns(stats_df)
    scores = F.arrow_udf(predict_scores, "ridge_score double, score double")(
        "statistics"
    )
    outputs = {name: F.col("scores")[name] for name in ("ridge_score", "score")}
    return passthrough.restore(passthrough.beside(scores=scores), **outputs)
