"""Logistic regression that predicts from recent returns whether the next close is higher.

Training and scoring build their features with the same function, so the returns are always in
the same order as the weights: newest first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barloom.features import WindowFeature, add_features
from barloom.functions.time import Timeframe
from barloom.functions.values import nan_to_null
from barloom.operators.slices import number_rows, slice_span
from barloom.session import broadcast_if_small, materialise

N_RETURNS = 5
RETURNS = tuple(f"f{lag}" for lag in range(N_RETURNS))
TEST_FRACTION = Fraction(1, 5)

_SYMBOL_MODEL_COL = "_model"


@dataclass(frozen=True)
class DirectionModel:
    """Model coefficients: an intercept and one weight per return, newest first."""

    intercept: float
    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) != N_RETURNS:
            raise ValueError(
                f"the model needs {N_RETURNS} weights, not {len(self.weights)}"
            )


def log_odds(intercept: Column, weights: Column, features: Sequence[Column]) -> Column:
    """Return the intercept plus the dot product of the ``weights`` array and the features."""
    return sum((weights[i] * feature for i, feature in enumerate(features)), intercept)


def probability(logit: Column) -> Column:
    """Apply the logistic function. Extreme log odds saturate at 0 or 1 without raising."""
    return 1 / (1 + F.exp(-logit))


def _predict_probability(
    intercept: Column, weights: Column, returns: Sequence[Column]
) -> Column:
    return nan_to_null(probability(log_odds(intercept, weights, returns)))


def _recent_closes(series: WindowSpec, n: int) -> list[Column]:
    return [nan_to_null(F.lag("close", lag).over(series)) for lag in range(n)]


def _returns(closes: Sequence[Column]) -> list[Column]:
    """Compute returns from newest-first closes; null for a missing close or a zero divisor."""
    return [
        F.try_divide(close - prev_close, prev_close)
        for close, prev_close in pairwise(closes)
    ]


class DirectionSignal(WindowFeature):
    """Predicted probability that the next close is higher.

    The signal is null where a return is undefined, and on all rows if no model could be trained.
    """

    inputs = ("close",)
    lookback = N_RETURNS

    def __init__(self, model: DirectionModel | None, output: str = "ml_signal"):
        self.model = model
        self.outputs = (output,)

    def columns(self, series: WindowSpec) -> Sequence[Column]:
        if self.model is None:
            return [F.lit(None)]
        intercept = F.lit(self.model.intercept)
        weights = F.lit(list(self.model.weights))
        return [_predict_probability(intercept, weights, _Returns().columns(series))]


class _Returns(WindowFeature):
    inputs = ("close",)
    outputs = RETURNS
    lookback = N_RETURNS

    def columns(self, series: WindowSpec) -> Sequence[Column]:
        return _returns(_recent_closes(series, N_RETURNS + 1))


class PerSymbolDirectionSignal(WindowFeature):
    """``DirectionSignal`` using the per-symbol model that ``with_own_model`` joins to each bar.

    ``version`` identifies the set of models so that a live job can detect a change.
    """

    inputs = ("close",)
    lookback = N_RETURNS

    def __init__(self, version: str = "", output: str = "ml_signal"):
        self.version = version
        self.outputs = (output,)

    def columns(self, series: WindowSpec) -> Sequence[Column]:
        model = F.col(_SYMBOL_MODEL_COL)
        return [
            _predict_probability(
                model["intercept"], model["weights"], _Returns().columns(series)
            )
        ]


def with_own_model(bars: DataFrame, models: DataFrame) -> DataFrame:
    """Join each symbol's ``intercept`` and ``weights`` to its bars as a temporary struct column."""
    lookup = models.select(
        "symbol", F.struct("intercept", "weights").alias(_SYMBOL_MODEL_COL)
    )
    return bars.join(lookup, "symbol", "left")


def score_by_symbol(
    bars: DataFrame, models: DataFrame, timeframe: Timeframe | str
) -> DataFrame:
    """Add ``ml_signal`` using each symbol's ``intercept`` and ``weights``; null if it has none."""
    bars = with_own_model(bars, broadcast_if_small(models))
    step = Timeframe(timeframe).length
    return add_features(bars, [PerSymbolDirectionSignal()], step=step).drop(
        _SYMBOL_MODEL_COL
    )


class _PreviousExample(WindowFeature):
    """Training example for the previous bar, labelled by the current close to avoid look-ahead."""

    inputs = ("close",)
    outputs = ("_seconds", *RETURNS, "label")
    lookback = N_RETURNS + 1

    def columns(self, series: WindowSpec) -> Sequence[Column]:
        outcome, *closes = _recent_closes(series, N_RETURNS + 2)
        return [
            F.unix_seconds(F.lag("ts").over(series)),
            *_returns(closes),
            outcome > closes[0],
        ]


def training_table(
    bars: DataFrame, timeframe: Timeframe | str, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Build one labelled example per bar that has all its returns and a next close.

    ``label`` is 1 if the next close is higher. ``is_test`` flags the latest ``test_fraction`` of
    each symbol's examples, rounded up. A random split would leak future data into training.
    """
    step = Timeframe(timeframe).length
    examples = materialise(
        add_features(
            bars.select("symbol", "ts", "close"), [_PreviousExample()], step=step
        )
        .dropna(subset=list(_PreviousExample.outputs))
        .select(
            "symbol",
            F.timestamp_seconds(F.col("_seconds").cast("long")).alias("ts"),
            *RETURNS,
            F.col("label").cast("int"),
        )
    )
    n_following = F.col("n_rows") - F.col("row_no")
    is_test = (
        n_following * test_fraction.denominator
        < F.col("n_rows") * test_fraction.numerator
    )
    numbered = number_rows(examples, ["symbol"], slice_span(step))
    return numbered.select(*examples.columns, is_test.alias("is_test"))
