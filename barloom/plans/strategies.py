"""Built-in strategy definitions.

Overlays re-read their tables on every call, so live bars see rows written since the job started.
A missing table is read as empty and produces null overlay columns.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.features import Ema, Entropy, Skewness, Sma
from barloom.features.stress import stress_index
from barloom.functions.time import Timeframe
from barloom.models.direction import (
    DirectionSignal,
    PerSymbolDirectionSignal,
    with_own_model,
)
from barloom.operators.asof import overlay, overlay_point_in_time
from barloom.operators.cleaning import PRICES
from barloom.plans.gold import Strategy, Transform
from barloom.plans.models import load_model, load_models_by_symbol
from barloom.session import broadcast_if_small, measure
from barloom.storage import Lake, catalog

MACRO_SERIES = "TERMSPREAD"
GAS_NETWORK = "MAIN"

PRICE_AVERAGES = (Sma("close", 20), Ema("close", 20))
_GAS_PRICES = {price: f"gas_{price}" for price in PRICES}
_RATE_NAMES = {
    "columns": {"value": "rate"},
    "time_as": "rate_ts",
    "age_as": "rate_age_hours",
}


def plain_bars(timeframe: Timeframe | str = "5m") -> Strategy:
    """Exchange bars with no features or overlays."""
    return Strategy("bars", catalog.SILVER_EXCHANGE, timeframe)


def momentum(timeframe: Timeframe | str = "5m") -> Strategy:
    """Exchange bars with simple and exponential moving averages of the close."""
    return Strategy("momentum", catalog.SILVER_EXCHANGE, timeframe, PRICE_AVERAGES)


def fx(timeframe: Timeframe | str = "1h") -> Strategy:
    """Spliced vendor bars with simple and exponential moving averages of the close."""
    return Strategy("fx", catalog.SILVER_SPLICED, timeframe, PRICE_AVERAGES)


def _build_rate_strategy(
    name: str, series: str, timeframe: Timeframe | str, add_rate: Transform
) -> Strategy:
    features = (*PRICE_AVERAGES, Entropy("rate", 50), Skewness("rate", 50))
    overlay_kwargs = {"overlays": [catalog.SILVER_MACRO], "overlay_series": [series]}
    return Strategy(
        name, catalog.SILVER_SPLICED, timeframe, features, add_rate, **overlay_kwargs
    )


def _build_gas_strategy(
    name: str, network: str, timeframe: Timeframe | str, add_gas_fees: Transform
) -> Strategy:
    overlay_kwargs = {"overlays": [catalog.SILVER_GAS], "overlay_series": [network]}
    return Strategy(
        name,
        catalog.SILVER_EXCHANGE,
        timeframe,
        transform=add_gas_fees,
        **overlay_kwargs,
    )


def macro_overlay(
    lake: Lake, series: str = MACRO_SERIES, timeframe: Timeframe | str = "1h"
) -> Strategy:
    """Spliced bars with the latest released macro rate, its age, and its entropy and skewness."""

    def add_rate(bars_df: DataFrame) -> DataFrame:
        return overlay(bars_df, lake.read(catalog.SILVER_MACRO), series, **_RATE_NAMES)

    return _build_rate_strategy("macro_overlay", series, timeframe, add_rate)


def known_macro(
    lake: Lake, series: str = MACRO_SERIES, timeframe: Timeframe | str = "1h"
) -> Strategy:
    """Point-in-time ``macro_overlay`` for live jobs, using releases received by ``built_at``."""

    def add_rate(bars_df: DataFrame) -> DataFrame:
        enriched_df = overlay_point_in_time(
            bars_df, lake.read(catalog.SILVER_MACRO), series, **_RATE_NAMES
        )
        return enriched_df.withColumn("built_at", F.col("ingested_at"))

    return replace(
        _build_rate_strategy("known_macro", series, timeframe, add_rate), as_known=True
    )


def gas_overlay(
    lake: Lake, network: str = GAS_NETWORK, timeframe: Timeframe | str = "1h"
) -> Strategy:
    """Exchange bars with the latest hourly gas fee candle starting at or before each bar."""

    def add_gas_fees(bars_df: DataFrame) -> DataFrame:
        candles_df = lake.table(catalog.SILVER_GAS).scan([network])
        return overlay(bars_df, candles_df, network, _GAS_PRICES, time_as="gas_ts")

    return replace(
        _build_gas_strategy("gas_overlay", network, timeframe, add_gas_fees),
        features=PRICE_AVERAGES,
    )


def known_gas(
    lake: Lake, network: str = GAS_NETWORK, timeframe: Timeframe | str = "5m"
) -> Strategy:
    """Exchange bars with the latest gas fee candle available at bar close, for live jobs."""

    def add_gas_fees(bars_df: DataFrame) -> DataFrame:
        candles_df = lake.table(catalog.SILVER_GAS).scan([network])
        return overlay_point_in_time(
            bars_df, candles_df, network, _GAS_PRICES, time_as="gas_ts"
        )

    return replace(
        _build_gas_strategy("known_gas", network, timeframe, add_gas_fees),
        as_known=True,
    )


def crop_stress(lake: Lake) -> Strategy:
    """Daily spliced bars with the same-day national drought index and its moving average."""
    source = catalog.SILVER_SPLICED
    overlays = [catalog.SILVER_WEATHER, catalog.SILVER_ACREAGE]

    def add_stress_index(bars_df: DataFrame) -> DataFrame:
        stress_df = stress_index(*map(lake.read, overlays))
        return bars_df.join(broadcast_if_small(stress_df), "ts", "left")

    features = (*PRICE_AVERAGES, Sma("stress_index", 30, "stress_sma_30"))
    return Strategy(
        "crop_stress",
        source,
        Timeframe.D1,
        features,
        add_stress_index,
        overlays=overlays,
    )


def feature_strategies(lake: Lake) -> list[Strategy]:
    """Return the five built-in strategies that do not require a model."""
    return [momentum(), fx(), macro_overlay(lake), gas_overlay(lake), crop_stress(lake)]


def ml_signal(lake: Lake, timeframe: Timeframe | str = "5m") -> Strategy:
    """Exchange bars scored by the lake's latest direction model. Requires a saved model."""
    signal = DirectionSignal(load_model(lake))
    output_cols = ("close", *signal.outputs)
    return Strategy(
        "ml_signal", catalog.SILVER_EXCHANGE, timeframe, [signal], published=output_cols
    )


def own_ml_signal(lake: Lake, timeframe: Timeframe | str = "5m") -> Strategy:
    """Exchange bars scored by each symbol's latest saved model; scores are null without one."""
    models_df, metrics = measure(
        load_models_by_symbol(lake).select("symbol", "intercept", "weights"),
        version="hex(bit_xor(xxhash64(symbol, intercept, weights)))",
    )
    signal = PerSymbolDirectionSignal(metrics["version"])
    add_model = partial(with_own_model, models=broadcast_if_small(models_df))
    source = catalog.SILVER_EXCHANGE
    output_cols = ("close", *signal.outputs)
    return Strategy(
        "own_ml_signal", source, timeframe, [signal], add_model, output_cols
    )
