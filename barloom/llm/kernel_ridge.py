"""Gaussian kernel ridge regression over all rows of a DataFrame.

Random Fourier features (Rahimi and Recht, 2007) map a point to a few hundred sines and cosines
whose inner products approximate the kernel. The regression is then linear and depends on the data
only through the normal equations, a fixed-size matrix that each partition accumulates locally.

The equations are accumulated per fold. Subtracting a fold from the total gives the model with that
fold held out, so cross-validating the penalty needs no extra pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.llm import arrays
from barloom.llm.execution import releasing_shuffles

# Number of points transformed at a time, which caps the size of the feature matrix.
_POINTS_PER_BATCH = 2_048


class FourierMap(NamedTuple):
    """Feature map whose inner products approximate ``exp(-|(x - y) / scales| ** 2 / 2)``."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scales: np.ndarray, n_frequencies: int, seed: int
    ) -> FourierMap:
        """Sample frequencies from the kernel's spectrum; each gives a cosine and a sine feature."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(scales), n_frequencies)
        )
        return cls(centre, samples / scales[:, None])

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1]

    def features(self, points: np.ndarray) -> np.ndarray:
        angles = (points - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])

    def in_parts(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive slices of a column of points, each with its features."""
        points = arrays.flatten_list_array(column)[0].reshape(
            len(column), len(self.centre)
        )
        for start in range(0, len(points), _POINTS_PER_BATCH):
            chunk = slice(start, start + _POINTS_PER_BATCH)
            yield chunk, self.features(points[chunk])

    def predict(self, column: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return predictions for a weight vector, or for each column of a weight matrix."""
        predictions = np.empty((len(column), *weights.shape[1:]))
        for chunk, features in self.in_parts(column):
            predictions[chunk] = features @ weights
        return predictions


class RidgeFit(NamedTuple):
    """``weights`` fitted on all rows, and one column of ``without_fold`` per held-out fold."""

    weights: np.ndarray
    without_fold: np.ndarray
    penalty: float


def build_normal_equations(
    examples: DataFrame, feature_map: FourierMap, n_folds: int
) -> np.ndarray:
    """Sum, per ``fold``, the outer products of each ``point``'s features and its ``target``.

    Partial sums are shuffled by matrix row, so no single task or the driver receives all of them.
    """
    dim = feature_map.width + 1

    def to_record_batch(row_indices: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        values = arrays.to_list_array(
            sums[row_indices].ravel(), dim * np.arange(len(row_indices) + 1)
        )
        return pa.record_batch({"line": row_indices, "sums": values})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_folds, dim, dim))
        for batch in batches:
            fold_ids = batch["fold"].to_numpy()
            targets = batch["target"].to_numpy()
            for chunk, features in feature_map.in_parts(batch["point"]):
                augmented = np.column_stack([features, targets[chunk]])
                for fold in range(n_folds):
                    fold_rows = augmented[fold_ids[chunk] == fold]
                    sums[fold] += fold_rows.T @ fold_rows
        sums = sums.reshape(-1, dim)
        yield to_record_batch(np.flatnonzero(sums.any(axis=1)), sums)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_folds * dim, dim))
        for batch in batches:
            values = arrays.flatten_list_array(batch["sums"])[0].reshape(-1, dim)
            np.add.at(sums, batch["line"].to_numpy(), values)
        yield to_record_batch(np.flatnonzero(sums.any(axis=1)), sums)

    partial_sums = examples.mapInArrow(sum_partition, "line long, sums array<double>")
    with releasing_shuffles(examples.sparkSession):
        merged = (
            partial_sums.repartition("line")
            .mapInArrow(merge_partial_sums, partial_sums.schema)
            .toArrow()
        )
    total = np.zeros((n_folds * dim, dim))
    total[merged["line"].to_numpy()] = arrays.flatten_list_array(merged["sums"])[
        0
    ].reshape(-1, dim)
    return total.reshape(n_folds, dim, dim)


def _solve(equations: np.ndarray, penalty: float) -> np.ndarray:
    gram = equations[:-1, :-1]
    moments = equations[:-1, -1]
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)


def _squared_error(equations: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1.0)
    return augmented_weights @ equations @ augmented_weights


def fit_ridge(fold_equations: np.ndarray, penalties: Sequence[float]) -> RidgeFit:
    """Solve the output of ``build_normal_equations``, choosing the penalty by cross-validation."""
    total = fold_equations.sum(axis=0)
    cv_weights = {
        penalty: [_solve(total - held_out, penalty) for held_out in fold_equations]
        for penalty in penalties
    }
    best_penalty = min(
        cv_weights,
        key=lambda penalty: sum(
            map(_squared_error, fold_equations, cv_weights[penalty])
        ),
    )
    return RidgeFit(
        _solve(total, best_penalty),
        np.column_stack(cv_weights[best_penalty]),
        best_penalty,
    )
