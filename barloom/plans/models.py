"""Train direction models and persist them in the lake, versioned by training time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.time import Timeframe, timestamp_literal
from barloom.models.direction import DirectionModel, training_table
from barloom.models.training import fit_by_symbol, fit_pooled
from barloom.operators.bars import closed_bars
from barloom.operators.dedupe import first_per_key
from barloom.session import materialise
from barloom.storage import Lake, TableSpec, catalog


def direction_examples(
    minutes: DataFrame, clock: datetime, timeframe: Timeframe | str = "5m"
) -> DataFrame:
    """Build the training table from the bars that are closed as of ``clock``."""
    return training_table(closed_bars(minutes, timeframe, clock), timeframe)


def _save_models(
    lake: Lake, spec: TableSpec, models: DataFrame, clock: datetime
) -> DataFrame:
    models = materialise(models.withColumn("trained_at", timestamp_literal(clock)))
    lake.table(spec).upsert(models)
    return models


def train_model(
    lake: Lake, minutes: DataFrame, clock: datetime, timeframe: Timeframe | str = "5m"
) -> DataFrame:
    """Train and save one pooled model for all symbols; return it with its accuracy metrics."""
    model_df = fit_pooled(direction_examples(minutes, clock, timeframe))
    return _save_models(lake, catalog.DIRECTION_MODELS, model_df, clock)


def train_models_by_symbol(
    lake: Lake, minutes: DataFrame, clock: datetime, timeframe: Timeframe | str = "5m"
) -> DataFrame:
    """Train and save one model per symbol; return the models with their accuracy metrics."""
    models_df = fit_by_symbol(direction_examples(minutes, clock, timeframe))
    return _save_models(lake, catalog.DIRECTION_MODELS_BY_SYMBOL, models_df, clock)


def save_model(lake: Lake, model: DirectionModel, clock: datetime) -> None:
    """Save an externally trained model, using ``clock`` as its training time."""
    model_df = lake.spark.range(1, numPartitions=1).select(
        F.lit(model.intercept).alias("intercept"),
        F.lit(list(model.weights)).alias("weights"),
    )
    _save_models(lake, catalog.DIRECTION_MODELS, model_df, clock)


def _read_saved_models(lake: Lake, spec: TableSpec) -> DataFrame:
    table = lake.table(spec)
    if not table.exists():
        raise FileNotFoundError(
            f"no direction model in {table.path}; train or save one first"
        )
    return table.read()


def load_model(lake: Lake) -> DirectionModel | None:
    """Return the latest saved model, or None if that training run had too little data to fit."""
    latest = (
        _read_saved_models(lake, catalog.DIRECTION_MODELS)
        .orderBy(F.desc("trained_at"))
        .first()
    )
    if latest.intercept is None:
        return None
    return DirectionModel(latest.intercept, tuple(latest.weights))


def load_models_by_symbol(lake: Lake) -> DataFrame:
    """Return the latest saved model for each symbol."""
    trained_at_desc = -F.unix_micros("trained_at")
    models_df = _read_saved_models(lake, catalog.DIRECTION_MODELS_BY_SYMBOL)
    return first_per_key(models_df, ["symbol"], [trained_at_desc])
