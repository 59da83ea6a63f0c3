"""Per-symbol rolling and stateful features, with identical results in batch and streaming."""

from barloom.features.apply import add_features, lookback_of
from barloom.features.base import (
    Bars,
    Feature,
    FrameFeature,
    StatefulFeature,
    WindowFeature,
)
from barloom.features.rolling import Ema, Entropy, RollingSum, Skewness, Sma

__all__ = [
    "Bars",
    "Ema",
    "Entropy",
    "Feature",
    "FrameFeature",
    "RollingSum",
    "Skewness",
    "Sma",
    "StatefulFeature",
    "WindowFeature",
    "add_features",
    "lookback_of",
]
