"""Train the direction model, either pooled across symbols or per symbol.

Both modes use Newton's method to minimise the total log loss plus an L2 penalty (half the sum of
squared weights), with unscaled returns and an unpenalised intercept. Each iteration aggregates the
examples into 28 sums per model, and convergence takes a few iterations. MLlib fits one model at a
time, and its L-BFGS needs dozens of passes over the data for feature values as small as returns.
"""

from __future__ import annotations

import logging
import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.models.direction import N_RETURNS, RETURNS, log_odds, probability
from barloom.operators.dedupe import union_all
from barloom.session import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    materialise,
    measure,
    size_in_bytes,
)

log = logging.getLogger(__name__)

# Newton's method needs only a few iterations, so a fit that hits this limit has failed.
MAX_STEPS = 200
# The L2 penalty gives the loss a curvature of at least 1 in every weight, so this tolerance also
# roughly bounds the distance of the weights from their optimum.
GRADIENT_TOLERANCE = 1e-5

_NOISE = 1e-12
_N_COEFFICIENTS = 1 + N_RETURNS
# Schema of one model's optimiser state. Each array holds the intercept followed by the weights.
_SEARCH = "trial array<double>, best array<double>, best_loss double, converged boolean"
_SUMS = ["loss", "gradient", "hessian"]


class ConvergenceError(ArithmeticError):
    """Raised when the optimiser fails to converge."""


def fit_pooled(examples: DataFrame) -> DataFrame:
    """Fit one model across all symbols and return a single row of coefficients and metrics.

    The coefficients are null unless the training set contains both classes. Raises
    ``ConvergenceError`` if the optimiser does not converge.
    """
    examples, label_counts = measure(
        examples.select(*RETURNS, "label", "is_test"),
        up="count_if(NOT is_test AND label = 1)",
        down="count_if(NOT is_test AND label = 0)",
    )
    intercept = weights = None
    if label_counts["up"] and label_counts["down"]:
        prior_logit = math.log(label_counts["up"] / label_counts["down"])
        intercept, *weights = _optimize_pooled(
            examples.where("NOT is_test"), prior_logit
        )
    model_cols = {
        "intercept": F.lit(intercept).cast("double"),
        "weights": F.lit(weights).cast("array<double>"),
    }
    return (
        examples.withColumns(model_cols)
        .agg(*_metric_aggregates())
        .withColumns(model_cols)
    )


def fit_by_symbol(examples: DataFrame) -> DataFrame:
    """Fit one model per symbol and return a row of coefficients and metrics for each.

    All symbols are updated together in each iteration, because a per-group fit would put a symbol's
    whole history in one task. A symbol's coefficients are null if its training set lacks a class,
    or if its fit fails, in which case ``converged`` is false. Other symbols are unaffected.
    """
    examples = materialise(examples.select("symbol", *RETURNS, "label", "is_test"))
    models = broadcast_if_small(
        _optimize_by_symbol(examples.where("NOT is_test")).selectExpr(
            "symbol",
            "if(converged, best[0], NULL) AS intercept",
            f"if(converged, slice(best, 2, {N_RETURNS}), NULL) AS weights",
            "converged",
        )
    )
    metrics = (
        examples.join(models, "symbol", "left")
        .groupBy("symbol")
        .agg(*_metric_aggregates())
    )
    return metrics.join(models, "symbol", "left")


def _metric_aggregates() -> list[Column]:
    """Return aggregates for the split sizes, positive rate and train and test accuracy.

    The examples must have ``intercept`` and ``weights`` columns.
    """
    logit = log_odds(
        F.col("intercept"), F.col("weights"), [F.col(name) for name in RETURNS]
    )
    is_correct = ((logit > 0) == (F.col("label") == 1)).cast("int")
    is_test = F.col("is_test")
    return [
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.avg("label").alias("positive_rate"),
        F.avg(F.when(~is_test, is_correct)).alias("train_accuracy"),
        F.avg(F.when(is_test, is_correct)).alias("test_accuracy"),
    ]


def _optimize_pooled(train_df: DataFrame, prior_logit: float) -> list[float]:
    initial_coefs = [prior_logit] + [0.0] * N_RETURNS
    state = pd.DataFrame(
        {"trial": [initial_coefs], "best": [initial_coefs], "best_loss": math.inf}
    )
    terms, sums = _log_loss_terms(), _sums()
    for _ in range(MAX_STEPS):
        trial_df = train_df.withColumn("trial", F.lit(np.array(state["trial"][0])))
        state = _newton_step(
            state.join(trial_df.withColumns(terms).agg(*sums).toPandas())
        )
        if state["converged"][0]:
            return state["best"][0].tolist()
    raise ConvergenceError(
        f"the direction model had not converged after {MAX_STEPS} steps"
    )


def _optimize_by_symbol(train_df: DataFrame) -> DataFrame:
    prior_logit = F.log(F.try_divide(F.sum("label"), F.sum(1 - F.col("label"))))
    state = (
        train_df.groupBy("symbol")
        .agg(F.array(prior_logit, *[F.lit(0.0)] * N_RETURNS).alias("trial"))
        .where("trial[0] IS NOT NULL")
        .selectExpr(
            "*", "trial AS best", "double('inf') AS best_loss", "false AS converged"
        )
    )
    terms, sums = _log_loss_terms(), _sums()
    for _ in range(MAX_STEPS):
        state, stats = measure(
            state, open="count_if(NOT converged)", size=size_in_bytes(state)
        )
        if stats["open"] == 0:
            break
        active = state.where("NOT converged")
        lookup = F.broadcast(active) if stats["size"] <= MAX_BROADCAST_BYTES else active
        totals = (
            train_df.join(lookup, "symbol")
            .withColumns(terms)
            .groupBy("symbol")
            .agg(*sums)
        )
        updated = _merge_by_symbol(totals, active).mapInPandas(
            lambda batches: map(_newton_step, batches), f"symbol string, {_SEARCH}"
        )
        state = state.where("converged").unionByName(updated).hint("rebalance")
    else:
        log.warning(
            "symbols that have not converged after %d steps get no model", MAX_STEPS
        )
    return state


def _merge_by_symbol(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two DataFrames with one row per symbol, using a union and an aggregation.

    Spark estimates a join's size as the product of its inputs and keeps estimates across
    checkpoints. A join here would square the estimate in every iteration, until computing it
    took minutes.
    """
    unioned = union_all([left, right])
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name) for name in unioned.columns[1:]
    )
    return unioned.groupBy("symbol").agg(*agg_exprs)


def _log_loss_terms() -> dict[str, Column]:
    """Return the per-row log loss at ``trial`` and its first two derivatives w.r.t. the logit."""
    trial, label = F.col("trial"), F.col("label")
    logit = log_odds(
        trial[0], F.slice(trial, 2, N_RETURNS), [F.col(name) for name in RETURNS]
    )
    return {
        "loss": F.greatest(logit, F.lit(0.0))
        - logit * label
        + F.log1p(F.exp(-F.abs(logit))),
        "error": probability(logit) - label,
        "slope": probability(logit) * probability(-logit),
    }


def _sums() -> list[Column]:
    """Return aggregates of the log loss terms: the loss, gradient and Hessian upper triangle."""
    features = ["1", *RETURNS]
    pairs = combinations_with_replacement(features, 2)
    gradient = ", ".join(f"sum(error * {name})" for name in features)
    hessian = ", ".join(f"sum(slope * {left} * {right})" for left, right in pairs)
    agg_exprs = ["sum(loss)", f"array({gradient})", f"array({hessian})"]
    return [
        F.expr(expr).alias(name) for expr, name in zip(agg_exprs, _SUMS, strict=True)
    ]


def _newton_step(search: pd.DataFrame) -> pd.DataFrame:
    """Take a Newton step for each model whose loss improved; backtrack halfway for the rest."""
    penalty_mask = np.array([0.0] + [1.0] * N_RETURNS)
    row_idx, col_idx = np.triu_indices(_N_COEFFICIENTS)
    trial = np.stack(search["trial"])
    best = np.stack(search["best"])
    loss = search["loss"].to_numpy() + (penalty_mask * trial**2).sum(axis=1) / 2
    gradient = np.stack(search["gradient"]) + penalty_mask * trial
    hessian = np.empty((len(search), _N_COEFFICIENTS, _N_COEFFICIENTS))
    hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = np.stack(
        search["hessian"]
    )
    hessian += np.diag(penalty_mask + np.finfo(float).eps)
    step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]

    # Near the optimum, a real improvement is smaller than the rounding error in the summed loss.
    improved = loss <= search["best_loss"].to_numpy() * (1 + _NOISE)
    is_gradient_small = np.abs(gradient).max(axis=1) < GRADIENT_TOLERANCE
    # With an extreme return, floating-point error alone can keep the gradient above its tolerance.
    is_step_small = (np.abs(step) <= _NOISE * np.abs(trial)).all(axis=1)
    return search.drop(columns=_SUMS).assign(
        trial=list(np.where(improved[:, None], trial - step, (trial + best) / 2)),
        best=list(np.where(improved[:, None], trial, best)),
        best_loss=np.where(improved, loss, search["best_loss"]),
        converged=improved & (is_gradient_small | is_step_small),
    )
