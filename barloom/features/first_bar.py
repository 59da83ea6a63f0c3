"""A feature that flags the first bar of each series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barloom.features.base import Bars, StatefulFeature, WindowFeature

IS_FIRST = "is_first_bar"


class FirstBar(WindowFeature, StatefulFeature):
    """A flag that is 1 on a symbol's first bar and 0 on all others.

    A job that finds the flag in a new symbol's latest bars can skip scanning for older ones. This
    is both a window and a stateful feature, so it runs in whichever pass the others already need.
    """

    inputs = ("close",)
    outputs = (IS_FIRST,)
    lookback = 1

    def columns(self, series: WindowSpec) -> Sequence[Column]:
        return [F.lag("ts").over(series).isNull()]

    def start(self, stored: Bars) -> bool:
        return len(stored["close"]) == 0

    def run(self, state: bool, bars: Bars) -> Sequence[np.ndarray]:
        return [(np.arange(len(bars["close"])) == 0) & state]

    def summarise(self, bars: Bars) -> None:
        return None

    def advance(self, state: bool, summary: None) -> bool:
        return False
