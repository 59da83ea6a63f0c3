"""Built-in rolling features. Each is NaN while its window is incomplete or has a missing value."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barloom.features.base import (
    Bars,
    FrameFeature,
    Rolling,
    StatefulFeature,
    WindowFeature,
    frames,
    push_to_buffer,
)
from barloom.functions.values import column, finite_or_nan

# Absolute skewness below this tolerance is floating-point noise from a symmetric window.
SKEWNESS_NOISE = 1e-6


class RollingSum(FrameFeature, WindowFeature):
    """The sum of the last ``window`` values."""

    label = "sum"

    def columns(self, series: WindowSpec) -> Sequence[Column]:
        value = finite_or_nan(column(self.source).cast("double"))
        total = F.sum(value).over(series.rowsBetween(-self.lookback, 0))
        return [
            F.when(F.row_number().over(series) >= self.window, total).otherwise(
                math.nan
            )
        ]

    def measure(self, windows: np.ndarray) -> np.ndarray:
        return windows.sum(axis=1)


class Sma(RollingSum):
    """The simple moving average."""

    label = "sma"

    def columns(self, series: WindowSpec) -> Sequence[Column]:
        return [total / self.window for total in super().columns(series)]

    def measure(self, windows: np.ndarray) -> np.ndarray:
        return windows.mean(axis=1)


class Entropy(FrameFeature):
    """Shannon entropy in nats, over equal-width bins that span the window's range.

    The number of bins follows Sturges' rule (7 bins for 50 values). A constant window gives 0.
    """

    label = "entropy"

    def measure(self, windows: np.ndarray) -> np.ndarray:
        n_bins = math.ceil(math.log2(self.window)) + 1
        shifted = windows - windows.min(axis=1, keepdims=True)
        value_range = shifted.max(axis=1, keepdims=True)
        scaled = shifted / np.where(value_range > 0, value_range, 1) * n_bins
        bins = np.minimum(scaled.astype(np.intp), n_bins - 1)
        flat_indices = bins + n_bins * np.arange(len(bins))[:, None]
        counts = np.bincount(
            flat_indices.ravel(), minlength=n_bins * len(bins)
        ).reshape(-1, n_bins)
        return (counts / self.window * np.log(self.window / np.maximum(counts, 1))).sum(
            axis=1
        )


class Skewness(FrameFeature):
    """The bias-corrected sample skewness. Undefined (NaN) for a constant window."""

    label = "skewness"
    min_window = 3

    def measure(self, windows: np.ndarray) -> np.ndarray:
        n = self.window
        # Subtract the window's last value before centring. This is exact for nearby prices, so
        # small changes at a high price level don't lose precision.
        deviations = windows - windows[:, -1:]
        deviations -= deviations.mean(axis=1, keepdims=True)
        squares = deviations * deviations
        with np.errstate(divide="ignore", invalid="ignore"):
            biased = (squares * deviations).mean(axis=1) / squares.mean(axis=1) ** 1.5
        skewness = biased * math.sqrt(n * (n - 1)) / (n - 2)
        return np.where(np.abs(skewness) < SKEWNESS_NOISE, 0.0, skewness)


class Ema(Rolling, StatefulFeature):
    """The exponential moving average with smoothing factor ``2 / (window + 1)``.

    It is seeded with the mean of the first full window, and resets after a missing value.

    Each bar applies the affine map ``scale * previous + offset`` to the average. These compose, so
    a whole slice is summarised by one pair and the average is exact over any length of history.
    The state is the last ``window - 1`` values and the average.
    """

    label = "ema"

    def start(self, stored: Bars) -> tuple[np.ndarray, float]:
        averages = stored[self.output]
        buffer = push_to_buffer(np.full(self.lookback, np.nan), stored[self.source])
        return buffer, averages[-1] if len(averages) else np.nan

    def run(self, state: tuple[np.ndarray, float], bars: Bars) -> Sequence[np.ndarray]:
        buffer, average = state
        scale, offset, is_valid = self._steps(
            buffer, not np.isnan(average), bars[self.source]
        )
        scale, offset = _scan_affine_maps(scale, offset)
        return [np.where(is_valid, scale * np.nan_to_num(average) + offset, np.nan)]

    def summarise(self, bars: Bars) -> tuple:
        # Only the first window's updates depend on earlier slices, so keep its raw values.
        values = bars[self.source]
        head = values[: self.window]
        rest = values[self.window :]
        if not len(rest):
            return head, 1.0, 0.0, head
        scale, offset, is_valid = self._steps(head[1:], np.isfinite(head).all(), rest)
        scale, offset = _scan_affine_maps(scale, offset)
        return (
            head,
            scale[-1],
            offset[-1] if is_valid[-1] else np.nan,
            values[-self.window :],
        )

    def advance(
        self, state: tuple[np.ndarray, float], summary: tuple
    ) -> tuple[np.ndarray, float]:
        head, scale, offset, tail = summary
        (averages,) = self.run(state, {self.source: head})
        return push_to_buffer(state[0], tail), offset + (
            scale * averages[-1] if scale else 0.0
        )

    def _steps(
        self, buffer: np.ndarray, was_valid: bool, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each bar's scale and offset, and a mask of bars where the average is defined."""
        alpha = 2 / (self.window + 1)
        with np.errstate(invalid="ignore"):
            means = frames(buffer, values).mean(axis=1)
        is_valid = np.isfinite(means)
        uses_previous = is_valid & np.concatenate([[was_valid], is_valid[:-1]])
        scale = np.where(uses_previous, 1 - alpha, 0.0)
        offset = np.select([uses_previous, is_valid], [alpha * values, means], 0.0)
        return scale, offset, is_valid


def _scan_affine_maps(
    scale: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the affine maps up to each position with a recursive-doubling prefix scan."""
    scale, offset = scale.copy(), offset.copy()
    stride = 1
    while stride < len(scale):
        offset[stride:] += scale[stride:] * offset[:-stride]
        scale[stride:] = scale[stride:] * scale[:-stride]
        stride *= 2
    return scale, offset
