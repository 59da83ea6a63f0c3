"""Direction model queries on five-minute exchange bars: training data, training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.models.direction import N_RETURNS, DirectionModel, score_by_symbol
from barloom.operators.bars import closed_bars
from barloom.plans import models, strategies
from barloom.plans.gold import build_gold_bars
from barloom.queries.gold import PRICES, VOLUME, rebuild_and_read_bars
from barloom.queries.inputs import (
    AS_OF_TIME,
    exchange_minutes,
    create_seeded_lake,
    create_lake,
)
from barloom.session import materialise
from barloom.sources.landing import Landing
from barloom.storage import catalog

# Hand-picked coefficients for queries that score without training.
SUPPLIED_MODEL = DirectionModel(intercept=0.05, weights=(40.0, 15.0, -10.0, 5.0, -2.0))


def _build_training_report(models_df: DataFrame, *key_cols: str) -> DataFrame:
    weight_cols = (F.col("weights")[i].alias(f"w{i}") for i in range(N_RETURNS))
    stats_cols = ("n_train", "n_test", "positive_rate")
    return models_df.select(
        *key_cols,
        *stats_cols,
        "intercept",
        *weight_cols,
        "train_accuracy",
        "test_accuracy",
    )


def direction_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged returns labeled with the next bar's direction, split chronologically per symbol."""
    return models.direction_examples(
        exchange_minutes(Landing(spark, data_dir)), AS_OF_TIME
    )


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single model on all symbols and return its coefficients and accuracy metrics."""
    minute_bars_df = exchange_minutes(Landing(spark, data_dir))
    return _build_training_report(
        models.train_model(create_lake(spark), minute_bars_df, AS_OF_TIME)
    )


def train_direction_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per symbol and return the coefficients and accuracy metrics of each."""
    minute_bars_df = exchange_minutes(Landing(spark, data_dir))
    models_df = models.train_models_by_symbol(
        create_lake(spark), minute_bars_df, AS_OF_TIME
    )
    return _build_training_report(models_df, "symbol")


def score_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bar with the supplied model, without training."""
    lake = create_lake(spark)
    models.save_model(lake, SUPPLIED_MODEL, AS_OF_TIME)
    minute_bars_df = exchange_minutes(Landing(spark, data_dir))
    scored_df = build_gold_bars(minute_bars_df, strategies.ml_signal(lake), AS_OF_TIME)
    return scored_df.select("symbol", "ts", "close", "ml_signal")


def score_direction_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per symbol, then score every bar with its symbol's model."""
    lake = create_lake(spark)
    bars_df = materialise(
        closed_bars(exchange_minutes(Landing(spark, data_dir)), "5m", AS_OF_TIME)
    )
    models_df = models.train_models_by_symbol(lake, bars_df, AS_OF_TIME)
    return score_by_symbol(bars_df.select("symbol", "ts", "close"), models_df, "5m")


def gold_ml_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table of bars scored by a model trained on the same silver data."""
    lake = create_seeded_lake(Landing(spark, data_dir), catalog.SILVER_EXCHANGE)
    models.train_model(lake, lake.read(catalog.SILVER_EXCHANGE), AS_OF_TIME)
    return rebuild_and_read_bars(
        lake, strategies.ml_signal(lake), PRICES, VOLUME, "ml_signal double"
    )
