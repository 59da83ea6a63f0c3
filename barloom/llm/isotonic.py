"""Calibrate scores to probabilities with isotonic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores are quantized to this many levels per unit, so the level count does not grow with the data.
_LEVELS_PER_UNIT = 1_024


class Calibration(NamedTuple):
    """A non-decreasing piecewise linear curve through the points, constant outside their range."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def pool_adjacent_violators(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the start index of each pool in the isotonic fit to the levels' positive rates."""
    pools: list[tuple[int, int, int]] = []
    for start, (count, n_positive) in enumerate(
        zip(counts.tolist(), positives.tolist(), strict=True)
    ):
        while pools and pools[-1][2] * count >= n_positive * pools[-1][1]:
            start, prev_count, prev_n_positive = pools.pop()
            count = count + prev_count
            n_positive = n_positive + prev_n_positive
        pools.append((start, count, n_positive))
    return np.array([start for start, _, _ in pools], np.int64)


def calibrate(scored_df: DataFrame) -> Calibration:
    """Fit the probability that ``target`` is 1 as a non-decreasing function of ``score``.

    All rows are used. Each pool's positive rate is placed at its mean score and the points are
    linearly interpolated, which preserves the ranking of scores between them (centred isotonic
    regression). Empty input gives a constant probability of 0.5.
    """
    level = (F.round(F.col("score") * _LEVELS_PER_UNIT) / _LEVELS_PER_UNIT).alias(
        "level"
    )
    level_counts = scored_df.groupBy(level).agg(
        F.count("*"), F.count_if(F.col("target") == 1)
    )
    levels, counts, positives = map(
        np.asarray, level_counts.toArrow().sort_by("level").columns
    )
    if not len(levels):
        return Calibration(np.zeros(1), np.full(1, 0.5))
    pool_starts = pool_adjacent_violators(counts, positives)
    pool_sizes = np.add.reduceat(counts, pool_starts)
    means = (
        np.add.reduceat(sums, pool_starts) / pool_sizes
        for sums in (levels * counts, positives)
    )
    return Calibration(*means)
