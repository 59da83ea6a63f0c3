import math

import numpy as np
import pytest

from barloom.features import add_features
from barloom.models import training
from barloom.models.direction import (
    RETURNS,
    DirectionModel,
    DirectionSignal,
    score_by_symbol,
)
from barloom.models.training import fit_by_symbol, fit_pooled
from barloom.plans import models, strategies
from tests.brute_force import fit_logistic_regression
from tests.builders import MINUTES_SCHEMA, NAN, at, frame, make_rising_minutes
from tests.compare import assert_rows_equal, collect_tuples

EXAMPLES_SCHEMA = f"symbol string, {', '.join(f'{n} double' for n in RETURNS)}, label int, is_test boolean"


def test_train_test_split_is_chronological(spark):
    examples_df = models.direction_examples(
        frame(spark, MINUTES_SCHEMA, make_rising_minutes("A")), at(60)
    )
    expected = [
        ("A", at(5 * k), *(5 / (10 + 5 * (k - lag)) for lag in range(5)), 1, k >= 9)
        for k in range(5, 11)
    ]
    assert_rows_equal(examples_df, expected)


def test_first_weight_applies_to_latest_return(spark):
    closes = [1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 1e300, 0.0, 1.0, NAN]
    rows = [("A", at(i), close) for i, close in enumerate(closes)]
    signal = DirectionSignal(DirectionModel(0.0, (1.0, 0.0, 0.0, 0.0, 0.0)))
    scored_df = add_features(
        frame(spark, "symbol string, ts timestamp, close double", rows), [signal]
    )
    signals = [*[None] * 5, 1 / (1 + math.exp(-1)), 1.0, 1 / (1 + math.e), None, None]
    assert_rows_equal(
        scored_df, [(*row, value) for row, value in zip(rows, signals, strict=True)]
    )


def test_symbol_without_model_has_null_signal(spark):
    closes = [
        (symbol, at(5 * i), 2.0**i)
        for symbol in ("A", "NEW", "UNFIT")
        for i in range(6)
    ]
    bars_df = frame(spark, "symbol string, ts timestamp, close double", closes)
    model_rows = [("A", -1.0, [3.0, 0.0, 0.0, 0.0, -2.0]), ("UNFIT", None, None)]
    models_df = frame(
        spark, "symbol string, intercept double, weights array<double>", model_rows
    )
    expected = [(*bar, 0.5 if bar[:2] == ("A", at(25)) else None) for bar in closes]
    assert_rows_equal(score_by_symbol(bars_df, models_df, "5m"), expected)


def samples(kind: str) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(len(kind))
    inputs = rng.normal(size=(500, 5))
    labels = (
        inputs[:, 0] - inputs[:, 1] + rng.normal(scale=0.3, size=500) > 0.2
    ).astype(int)
    if kind == "tiny":
        inputs /= 1_000
    if kind == "outliers":
        inputs /= 100
        inputs[:3, 0], inputs[3:5, 2] = (1e7, -1.0, 300.0), (1e4, 2e4)
    return inputs, labels


def make_example_rows(symbol, inputs, labels):
    pairs = enumerate(zip(inputs.tolist(), labels.tolist(), strict=True))
    return [(symbol, *row, label, index >= 400) for index, (row, label) in pairs]


@pytest.mark.parametrize("kind", ["plain", "tiny", "outliers"])
def test_pooled_fit_converges_to_optimum(spark, kind):
    inputs, labels = samples(kind)
    fitted = fit_pooled(
        frame(spark, EXAMPLES_SCHEMA, make_example_rows("A", inputs, labels))
    ).first()
    expected = fit_logistic_regression(inputs[:400], labels[:400])
    assert [fitted.intercept, *fitted.weights] == pytest.approx(expected, abs=5e-5)
    assert kind != "plain" or fitted.test_accuracy > 0.85


def test_symbols_are_fitted_independently(spark):
    datasets = {kind: samples(kind) for kind in ("plain", "tiny", "outliers")}
    rows = [
        row
        for kind, dataset in datasets.items()
        for row in make_example_rows(kind, *dataset)
    ]
    rows += [("one label", *[0.1] * 5, 1, False), ("one label", *[0.2] * 5, 0, True)]
    fitted = {
        row.symbol: row
        for row in fit_by_symbol(frame(spark, EXAMPLES_SCHEMA, rows)).collect()
    }
    for kind, (inputs, labels) in datasets.items():
        expected = fit_logistic_regression(inputs[:400], labels[:400])
        assert [fitted[kind].intercept, *fitted[kind].weights] == pytest.approx(
            expected, abs=5e-5
        )
    assert fitted["plain"].test_accuracy > 0.85
    untrained = fitted["one label"]
    assert untrained.positive_rate == 0.5
    assert (untrained.weights, untrained.test_accuracy) == (None, None)


def test_non_converging_fit_produces_no_model(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_STEPS", 2)
    easy_rows = [("easy", *[0.0] * 5, label, False) for label in (0, 1)]
    examples_df = frame(
        spark, EXAMPLES_SCHEMA, make_example_rows("hard", *samples("plain")) + easy_rows
    )
    with pytest.raises(training.ConvergenceError):
        fit_pooled(examples_df)
    fitted_df = fit_by_symbol(examples_df).select("symbol", "intercept", "converged")
    assert_rows_equal(fitted_df, [("hard", None, False), ("easy", 0.0, True)])


def test_loads_latest_saved_model(spark, lake):
    for strategy in (strategies.ml_signal, strategies.own_ml_signal):
        with pytest.raises(FileNotFoundError, match="train or save one first"):
            strategy(lake)

    model = DirectionModel(0.5, (1.0, 2.0, 3.0, 4.0, 5.0))
    models.save_model(lake, model, at())
    assert models.load_model(lake) == model

    report_df = models.train_model(
        lake, frame(spark, MINUTES_SCHEMA, make_rising_minutes("A")), at(60)
    )
    assert collect_tuples(report_df.select("n_train", "n_test", "intercept")) == [
        (4, 2, None)
    ]
    assert models.load_model(lake) is None


def test_loads_latest_model_per_symbol(spark, lake):
    minutes_df = frame(
        spark, MINUTES_SCHEMA, make_rising_minutes("A") + make_rising_minutes("B")
    )
    models.train_models_by_symbol(lake, minutes_df, at(45))
    models.train_models_by_symbol(lake, minutes_df.filter("symbol = 'A'"), at(60))
    latest_df = models.load_models_by_symbol(lake).select(
        "symbol", "trained_at", "n_train"
    )
    assert_rows_equal(latest_df, [("A", at(60), 4), ("B", at(45), 2)])
