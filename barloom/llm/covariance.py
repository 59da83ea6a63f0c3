"""Per-group minimum covariance determinant (MCD) estimation, using all points in each group.

A group's MCD estimate is the mean and covariance of the half of its points whose covariance has
the smallest determinant, which gives it a 50% breakdown point. It is computed with concentration
steps (C-steps; Rousseeuw and Van Driessen, 1999): refit on the half of the points nearest to the
current estimate, which never increases the determinant.

Groups are randomly partitioned into blocks. A multi-start search on one block provides the initial
estimate. Each step over the full group then aggregates moments into distance bins, block by block,
so no task holds more than one block and the nearest half can be derived from the binned sums.

A feature that is constant in half of a group would make the covariance singular and put any other
value at infinite distance. Only such features get a variance floor, of up to one unit, so they
should be scaled to make a difference of one unit negligible. The scale of the other features has
no effect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.values import quoted
from barloom.llm.arrays import flatten_list_array
from barloom.llm.execution import materialize, materialize_with_metrics
from barloom.session import broadcast_if_small

BLOCK_POINTS = 20_000

_STARTS, _FIRST_STEPS, _FINALISTS = 12, 2, 2
# Stop iterating once a step lowers the log-determinant by less than this.
_TOLERANCE = 1e-3
# The reweighted estimate uses all points within this distance quantile of the raw estimate.
_REWEIGHTING_QUANTILE = 0.975
_TAIL_REFINEMENTS = 2
# Squared distances are grouped into log-scale bins that are 5% wide.
_BINS_PER_LOG = 20
_LEAST_DISTANCE = 1e-6
# Fraction of the squared interquartile range added to each variance to handle exact collinearity.
_RELATIVE_RIDGE = 1e-4
# Decay exponent of the variance floor, applied to the ratio of tied values to half the points.
_FLOOR_FADING = 4

_ESTIMATES = (
    "group string, raw_centre array<double>, raw_whitener array<double>, log_determinant double, "
    "centre array<double>, whitener array<double>, floor array<double>, count long"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    term_indices = range(int(x + 10 * math.sqrt(x)) + 50 if x > 0 else 0)
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in term_indices
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _consistency_factor(share: float, dof: int) -> float:
    """Return the covariance correction factor for the central ``share`` of a normal sample."""
    return share / chi_square_cdf(chi_square_quantile(share, dof), dof + 2)


class Ellipsoid(NamedTuple):
    """A location and covariance estimate, stored as a centre and a whitening matrix."""

    centre: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(
        cls, moments: np.ndarray, floor: np.ndarray, inflation: float = 1.0
    ) -> Ellipsoid:
        """Build an estimate from the summed outer products of points augmented with a leading 1."""
        centre = moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)
        cholesky_factor = np.linalg.cholesky(inflation * covariance + np.diag(floor))
        return cls(centre, np.linalg.inv(cholesky_factor))

    @property
    def log_determinant(self) -> float:
        return -2 * float(np.log(np.diag(self.whitener)).sum())

    @property
    def covariance(self) -> np.ndarray:
        cholesky_factor = np.linalg.inv(self.whitener)
        return cholesky_factor @ cholesky_factor.T

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        return np.square((points - self.centre) @ self.whitener.T).sum(axis=1)


def shrink_estimates(
    estimates: Sequence[Ellipsoid], weights: Sequence[float], doubt: float
) -> Ellipsoid:
    """Return the mean and covariance of a weighted mixture, adding ``doubt`` to each variance."""
    centre = np.average([est.centre for est in estimates], axis=0, weights=weights)
    second_moments = [
        est.covariance + np.outer(est.centre - centre, est.centre - centre)
        for est in estimates
    ]
    covariance = np.average(second_moments, axis=0, weights=weights) + doubt * np.eye(
        len(centre)
    )
    return Ellipsoid(centre, np.linalg.inv(np.linalg.cholesky(covariance)))


def variance_floor(points: np.ndarray) -> np.ndarray:
    """Return the term added to each variance: about 1 if half the points tie, else decaying to 0."""
    mode_counts = np.array(
        [np.unique(values, return_counts=True)[1].max() for values in points.T]
    )
    q1, q3 = np.quantile(points, [0.25, 0.75], axis=0)
    tie_floor = np.minimum(2 * mode_counts / len(points), 1) ** _FLOOR_FADING
    return tie_floor + _RELATIVE_RIDGE * np.square(q3 - q1)


def _moments(points: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(points)), points])
    return augmented.T @ augmented


def _run_concentration_steps(
    points: np.ndarray, floor: np.ndarray, estimate: Ellipsoid, steps: float
) -> Ellipsoid:
    half = len(points) // 2
    while steps > 0:
        nearest = np.argpartition(estimate.squared_distances(points), half)[: half + 1]
        previous = estimate
        estimate = Ellipsoid.of(_moments(points[nearest]), floor)
        converged = (
            abs(previous.log_determinant - estimate.log_determinant) < _TOLERANCE
        )
        steps = 0 if converged else steps - 1
    return estimate


def search_block(points: np.ndarray, floor: np.ndarray) -> Ellipsoid:
    """Run C-steps from the median and from small random subsets, and return the best estimate."""
    rng = np.random.default_rng(0)
    median = np.median(points, axis=0)
    deviations = np.sqrt(np.median(np.square(points - median), axis=0) + floor)
    subsets = (rng.choice(points, len(median) + 1) for _ in range(_STARTS))
    starts = [Ellipsoid(median, np.diag(1 / deviations))]
    starts += [Ellipsoid.of(_moments(subset), floor) for subset in subsets]
    candidates = [
        _run_concentration_steps(points, floor, start, _FIRST_STEPS) for start in starts
    ]
    top_candidates = sorted(candidates, key=lambda estimate: estimate.log_determinant)[
        :_FINALISTS
    ]
    converged = (
        _run_concentration_steps(points, floor, candidate, math.inf)
        for candidate in top_candidates
    )
    return min(converged, key=lambda estimate: estimate.log_determinant)


def _blocks(points: DataFrame, block_points: int) -> DataFrame:
    block_counts = points.groupBy("group").agg(
        F.ceil(F.count("*") / block_points).alias("blocks")
    )
    row_hash = F.xxhash64(*(quoted(name) for name in points.columns if name != "group"))
    return (
        points.join(broadcast_if_small(block_counts), "group")
        .groupBy("group", F.pmod(row_hash, "blocks").alias("block"))
        .agg(F.flatten(F.sort_array(F.collect_list("point"))).alias("points"))
    )


def _to_matrices(column: pa.Array, n_features: int) -> list[np.ndarray]:
    values, offsets = flatten_list_array(column)
    return [block.reshape(-1, n_features) for block in np.split(values, offsets[1:-1])]


def _fit_initial_estimates(blocks: DataFrame, n_features: int) -> DataFrame:
    """Average each group's ``floor`` over all blocks and fit a raw estimate on its first block."""

    def compute_floors(points: pa.Array) -> pa.Array:
        return pa.array(list(map(variance_floor, _to_matrices(points, n_features))))

    def search_blocks(points: pa.Array, floor: pa.Array) -> pa.Array:
        estimates = map(
            search_block,
            _to_matrices(points, n_features),
            flatten_list_array(floor)[0].reshape(-1, n_features),
        )
        return pa.array([_raw_fields(estimate) for estimate in estimates])

    mean_floor = F.array(*(F.avg(F.col("floor")[axis]) for axis in range(n_features)))
    first_blocks = (
        blocks.withColumn(
            "floor", F.arrow_udf(compute_floors, "array<double>")("points")
        )
        .groupBy("group")
        .agg(F.min("block").alias("block"), mean_floor.alias("floor"))
    )
    return_type = (
        "raw_centre array<double>, raw_whitener array<double>, log_determinant double"
    )
    return (
        blocks.join(broadcast_if_small(first_blocks), ["group", "block"])
        .withColumn("raw", F.arrow_udf(search_blocks, return_type)("points", "floor"))
        .select("group", "floor", "raw.*")
        # A single block's determinant is not a valid baseline for the first full-group step.
        .withColumn("log_determinant", F.lit(math.inf))
    )


def _raw_fields(estimate: Ellipsoid) -> dict[str, object]:
    return {
        "raw_centre": estimate.centre,
        "raw_whitener": estimate.whitener.ravel(),
        "log_determinant": estimate.log_determinant,
    }


def _moments_by_distance(
    blocks: DataFrame, estimates: DataFrame, n_features: int
) -> DataFrame:
    """Aggregate point moments by group and by binned distance from the group's raw estimate."""

    def compute_binned_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns(["points"]).to_pylist()
            for row, points in zip(
                rows, _to_matrices(batch["points"], n_features), strict=True
            ):
                whitener = np.reshape(row["raw_whitener"], (n_features, n_features))
                raw_estimate = Ellipsoid(np.array(row["raw_centre"]), whitener)
                distances = raw_estimate.squared_distances(points)
                bins = np.ceil(_BINS_PER_LOG * np.log(distances + _LEAST_DISTANCE))
                distinct_bins = np.unique(bins)
                yield pa.record_batch(
                    {
                        "group": [row["group"]] * len(distinct_bins),
                        "before": [row["log_determinant"]] * len(distinct_bins),
                        "floor": [row["floor"]] * len(distinct_bins),
                        "bin": distinct_bins,
                        "moments": [
                            _moments(points[bins == bin_id]).ravel()
                            for bin_id in distinct_bins
                        ],
                    }
                )

    sums_sql = ", ".join(f"sum(moments[{i}])" for i in range((n_features + 1) ** 2))
    binned_schema = "group string, before double, floor array<double>, bin double, moments array<double>"
    return (
        blocks.join(estimates, "group")
        .mapInArrow(compute_binned_moments, binned_schema)
        .groupBy("group", "before", "floor", "bin")
        .agg(F.expr(f"array({sums_sql})").alias("moments"))
    )


def _correct_for_truncation(
    inlier_moments: np.ndarray,
    floor: np.ndarray,
    raw_estimate: Ellipsoid,
    cutoff: float,
) -> Ellipsoid:
    """Fit an estimate to the points within ``cutoff``, correcting for the truncated tail.

    The tail mass depends on the estimated variance, so the two are refined iteratively.
    """
    n_features = len(raw_estimate.centre)
    reweighted = Ellipsoid.of(inlier_moments, floor)
    for _ in range(_TAIL_REFINEMENTS):
        variance_ratio = (
            np.square(raw_estimate.whitener @ np.linalg.inv(reweighted.whitener)).sum()
            / n_features
        )
        inlier_fraction = max(
            chi_square_cdf(cutoff / variance_ratio, n_features), _REWEIGHTING_QUANTILE
        )
        reweighted = Ellipsoid.of(
            inlier_moments, floor, _consistency_factor(inlier_fraction, n_features)
        )
    return reweighted


def _step(blocks: DataFrame, estimates: DataFrame, n_features: int) -> DataFrame:
    """Run one C-step per group, also computing the reweighted estimate to use on convergence."""
    cutoff = _consistency_factor(0.5, n_features) * chi_square_quantile(
        _REWEIGHTING_QUANTILE, n_features
    )

    def fit_group(bins: pa.Table) -> pa.Table:
        bins, floor = bins.sort_by("bin"), np.array(bins["floor"][0].as_py())
        moments = np.reshape(
            bins["moments"].to_pylist(), (-1, n_features + 1, n_features + 1)
        )
        counts = moments[:, 0, 0]
        remaining_support = counts.sum() // 2 + 1 - (counts.cumsum() - counts)
        raw_estimate = Ellipsoid.of(
            np.tensordot(np.clip(remaining_support / counts, 0, 1), moments, 1), floor
        )
        inlier_mask = (remaining_support > 0) | (
            bins["bin"].to_numpy() <= _BINS_PER_LOG * math.log(cutoff)
        )
        reweighted = _correct_for_truncation(
            moments[inlier_mask].sum(axis=0), floor, raw_estimate, cutoff
        )
        row = {
            "group": bins["group"][0].as_py(),
            **_raw_fields(raw_estimate),
            "centre": reweighted.centre,
            "whitener": reweighted.whitener.ravel(),
            "floor": floor,
            "count": round(counts.sum()),
            "improved": bins["before"][0].as_py() - raw_estimate.log_determinant
            >= _TOLERANCE,
        }
        return pa.Table.from_pylist([row])

    by_group = _moments_by_distance(blocks, estimates, n_features).groupBy("group")
    return by_group.applyInArrow(fit_group, f"{_ESTIMATES}, improved boolean")


def fit_mcd(
    points: DataFrame, n_features: int, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Fit a reweighted MCD estimate per ``group`` of ``point`` arrays of length ``n_features``.

    Returns ``group``, its point ``count``, ``centre`` and ``whitener`` (in row-major order). A
    point's Mahalanobis distance is the norm of ``whitener @ (point - centre)``. Each group iterates
    until convergence, which is guaranteed because the determinant has a positive lower bound.

    Rows are assigned to blocks by hashing all columns except ``group``. If many points may be
    identical, add a column that distinguishes them, or they will all land in the same block.
    """
    blocks = materialize(_blocks(points, block_points))
    active = materialize(_fit_initial_estimates(blocks, n_features))
    result = None
    while True:
        estimates, metrics = materialize_with_metrics(
            _step(blocks, active, n_features), left="count_if(improved)"
        )
        converged = estimates.filter(~F.col("improved")).select(
            "group", "count", "centre", "whitener"
        )
        result = converged if result is None else result.union(converged)
        if not metrics["left"]:
            return result
        active = estimates.filter("improved")
