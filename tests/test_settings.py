"""Tests that a strategy's signature changes with any setting and is otherwise stable."""

import subprocess
import sys
import threading
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path
from types import ModuleType

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barloom.plans import strategies
from barloom.plans.settings import signature
from barloom.sources.landing import Landing
from barloom.streaming.jobs import create_live_strategy_job
from tests.builders import at, write_landing_file, push_body, make_rising_minutes
from tests.compare import assert_rows_equal

FACTORS = {"close": 1}
config = ModuleType("config")


def scaled(bars, factor):
    return bars.withColumn("scaled", F.col("close") * factor)


def by_closure(value):
    return lambda bars: scaled(bars, value)


def by_column(factor):
    scaled_close = F.col("close") * factor
    return lambda bars: bars.withColumn("scaled", scaled_close)


def by_keyword(factor):
    return lambda bars, *, multiplier=factor: scaled(bars, multiplier)


def by_global(factor):
    FACTORS["close"] = factor
    return lambda bars: scaled(bars, FACTORS["close"])


def by_module(factor):
    config.FACTOR = factor
    return lambda bars: scaled(bars, config.FACTOR)


def by_class(factor):
    return type("Fixed", (), {"factor": factor, "__call__": Scale.__call__})()


@dataclass(slots=True)
class Scale:
    factor: float

    def __call__(self, bars):
        return scaled(bars, self.factor)


TRANSFORMS = {
    "column": by_column,
    "long array": lambda factor: by_closure(np.insert(np.zeros(5_000), 2_500, factor)),
    "pandas": lambda factor: by_closure(pd.DataFrame({"factor": [factor]})),
    "frame": lambda factor: by_closure(SparkSession.active().range(factor)),
    "keyword": by_keyword,
    "object": Scale,
    "method": lambda factor: Scale(factor).__call__,
    "partial": lambda factor: partial(scaled, factor=factor),
    "global": by_global,
    "module": by_module,
    "class": by_class,
}


def with_transform(transform):
    return replace(strategies.plain_bars(), transform=transform)


@pytest.mark.parametrize("make", TRANSFORMS.values(), ids=TRANSFORMS)
def test_signature_tracks_values_referenced_by_transform(spark, make):
    original, unchanged, changed = (
        signature(with_transform(make(factor))) for factor in (2, 2, 3)
    )
    assert original == unchanged != changed


def test_unserialisable_value_always_changes_signature(spark):
    for opaque_value in (threading.Lock(), F.udf(abs)("close")):
        strategy = with_transform(by_closure(opaque_value))
        assert signature(strategy) != signature(strategy)


def test_signature_is_stable_across_processes():
    code = "from tests.test_settings import *; print(signature(with_transform(Scale({'a', 'b'}))))"
    stdout = subprocess.check_output(
        [sys.executable, "-c", code], cwd=Path(__file__).parents[1]
    )
    assert stdout.decode().strip() == signature(with_transform(Scale({"b", "a"})))


def test_builtin_strategies_have_stable_signatures(lake):
    def get_builtin_signatures():
        feed_strategies = [strategies.known_gas(lake), strategies.known_macro(lake)]
        return list(
            map(signature, [*strategies.feature_strategies(lake), *feed_strategies])
        )

    assert get_builtin_signatures() == get_builtin_signatures()


def test_restart_with_changed_column_expression_rebuilds_gold(spark, lake, tmp_path):
    write_landing_file(tmp_path, "exchange_bars", [])
    write_landing_file(
        tmp_path, "kline_messages", [(0, at(5), push_body(make_rising_minutes("A")[4]))]
    )
    for factor in (2, 3):
        strategy = with_transform(by_column(factor))
        create_live_strategy_job(Landing(spark, tmp_path), lake, strategy).catch_up()
        assert_rows_equal(lake.read(strategy.gold).select("scaled"), [(15.0 * factor,)])
