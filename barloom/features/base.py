"""Base classes for features.

A feature reads named columns of a symbol's bars in time order and appends named double columns.
Windows are row-based rather than time-based, and never look ahead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, WindowSpec

# Consecutive bars of one symbol, oldest first: a float array per column, with NaN for null.
Bars = Mapping[str, np.ndarray]


class Feature:
    """Base class declaring a feature's input columns, output columns and lookback."""

    inputs: Sequence[str]
    outputs: Sequence[str]
    # Number of stored bars needed to compute the feature incrementally.
    lookback: int


class Rolling(Feature):
    """A feature with one output, computed from the last ``window`` values of one column."""

    label: str
    min_window = 1

    def __init__(self, source: str, window: int, output: str | None = None):
        if window < self.min_window:
            raise ValueError(
                f"{self.label} needs a window of at least {self.min_window} rows"
            )
        self.source = source
        self.window = window
        self.output = output or f"{source}_{self.label}_{window}"
        self.inputs = (source,)
        self.outputs = (self.output,)
        self.lookback = window - 1


class WindowFeature(Feature, ABC):
    """A feature implemented with Spark window functions. Preferred because it runs in the JVM."""

    @abstractmethod
    def columns(self, series: WindowSpec) -> Sequence[Column]:
        """Return one expression per output, looking back at most ``lookback`` rows in ``series``."""


class StatefulFeature(Feature, ABC):
    """A NumPy feature that maintains state across an unbounded number of bars.

    A long series is split across tasks. Its slices are summarised in parallel, the summaries
    are applied in order to get each slice's initial state, and the slices then run in parallel.
    States and summaries can be any small picklable values.
    """

    @abstractmethod
    def start(self, stored: Bars) -> Any:
        """Initialise state from the latest stored bars, which include this feature's outputs.

        The arrays are empty at the beginning of a series.
        """

    @abstractmethod
    def run(self, state: Any, bars: Bars) -> Sequence[np.ndarray]:
        """Compute one array per output for ``bars``, starting from ``state``."""

    @abstractmethod
    def summarise(self, bars: Bars) -> Any:
        """Return a summary of ``bars`` for ``advance``, independent of any prior state."""

    @abstractmethod
    def advance(self, state: Any, summary: Any) -> Any:
        """Return the state after the summarised bars."""


def push_to_buffer(buffer: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return ``buffer`` with ``values`` appended, dropping the oldest items to keep its length."""
    return np.concatenate([buffer, values])[len(values) :]


def frames(buffer: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a sliding window per value, covering it and the ``len(buffer)`` preceding values."""
    return sliding_window_view(np.concatenate([buffer, values]), len(buffer) + 1)


class FrameFeature(Rolling, StatefulFeature):
    """A NumPy statistic over the last ``window`` values; NaN if there are fewer or any is missing."""

    @abstractmethod
    def measure(self, windows: np.ndarray) -> np.ndarray:
        """Compute the statistic for each row of ``windows``, which contains only finite values."""

    def start(self, stored: Bars) -> np.ndarray:
        return push_to_buffer(np.full(self.lookback, np.nan), stored[self.source])

    def run(self, state: np.ndarray, bars: Bars) -> Sequence[np.ndarray]:
        windows = frames(state, bars[self.source])
        is_complete = np.isfinite(windows).all(axis=1)
        result = np.full(len(windows), np.nan)
        result[is_complete] = self.measure(windows[is_complete])
        return [result]

    def summarise(self, bars: Bars) -> np.ndarray:
        return bars[self.source][-self.window :]

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        return push_to_buffer(state, summary)
