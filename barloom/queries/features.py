"""Resampling and rolling feature queries over the full exchange history."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from barloom.features import (
    Bars,
    Ema,
    Entropy,
    Feature,
    Skewness,
    Sma,
    StatefulFeature,
    add_features,
)
from barloom.functions.time import Timeframe
from barloom.operators.bars import resample_many
from barloom.operators.schema import with_year_month
from barloom.queries.inputs import exchange_minutes
from barloom.sources.landing import Landing

# The highest close so far and the bars since it was first reached; both NaN before any close.
Peak = tuple[float, float]


class RunningPeak(StatefulFeature):
    """Example user-defined feature that tracks the all-time high close and its age in bars."""

    inputs = ("close",)
    outputs = ("peak_close", "bars_since_peak")
    lookback = 1

    def start(self, stored: Bars) -> Peak:
        peaks, ages = (stored[name] for name in self.outputs)
        return (peaks[-1], ages[-1]) if len(peaks) else (np.nan, np.nan)

    def run(self, state: Peak, bars: Bars) -> Sequence[np.ndarray]:
        peak, age = state
        closes = bars["close"]
        peaks = np.fmax.accumulate(np.concatenate([[peak], closes]))
        is_new_peak = ~np.isnan(closes) & ~(closes <= peaks[:-1])
        position = np.arange(1, len(closes) + 1)
        peak_position = np.fmax(
            np.fmax.accumulate(np.where(is_new_peak, position, np.nan)), -age
        )
        return peaks[1:], position - peak_position

    def summarise(self, bars: Bars) -> tuple[Peak, int]:
        peaks, ages = self.run((np.nan, np.nan), bars)
        return (peaks[-1], ages[-1]), len(peaks)

    def advance(self, state: Peak, summary: tuple[Peak, int]) -> Peak:
        (peak, age), (chunk_peak, n_bars) = state, summary
        return (
            chunk_peak
            if np.isnan(peak) or chunk_peak[0] > peak
            else (peak, age + n_bars)
        )


def _minute_features(
    spark: SparkSession, data_dir: str, *features: Feature
) -> DataFrame:
    input_columns = dict.fromkeys(
        name for feature in features for name in feature.inputs
    )
    minute_bars = exchange_minutes(Landing(spark, data_dir)).select(
        "symbol", "ts", *input_columns
    )
    return add_features(minute_bars, features)


def resample_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to every timeframe from three minutes to one day, including incomplete bars."""
    timeframes = [timeframe for timeframe in Timeframe if timeframe is not Timeframe.M1]
    bars = resample_many(exchange_minutes(Landing(spark, data_dir)), timeframes)
    return with_year_month(bars.drop("n_minutes"))


def rolling_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 20- and 30-bar simple moving averages of minute closes."""
    return _minute_features(
        spark, data_dir, Sma("close", 5), Sma("close", 20), Sma("close", 30)
    )


def rolling_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 20-bar exponential moving averages of minute closes."""
    return _minute_features(spark, data_dir, Ema("close", 5), Ema("close", 20))


def rolling_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar rolling entropy of minute closes."""
    return _minute_features(spark, data_dir, Entropy("close", 50))


def rolling_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar rolling skewness of minute closes."""
    return _minute_features(spark, data_dir, Skewness("close", 50))


def custom_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two built-in features and a user-defined stateful feature in a single run."""
    features = (Ema("close", 5), Sma("volume", 20), RunningPeak())
    return _minute_features(spark, data_dir, *features).drop("volume")
