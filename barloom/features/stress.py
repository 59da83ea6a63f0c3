"""Drought stress per state from daily precipitation, and its acreage-weighted national index.

Stress is the recent precipitation deficit relative to a baseline, so positive means drier than
usual. Both baselines average over the state's full history, so they have look-ahead bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.features import RollingSum, add_features
from barloom.functions.time import DAY
from barloom.functions.values import nan_to_null
from barloom.operators.asof import asof_join
from barloom.operators.slices import slice_span

# Absolute seasonal stress below this tolerance is floating-point noise from averaging equal sums.
STRESS_NOISE = 1e-9


def _rain_sums(weather: DataFrame, *window_sizes: int) -> DataFrame:
    """Compute n-row rolling sums as ``precip_<n>d``; null for partial windows or missing values."""
    features = [RollingSum("precip", days, f"precip_{days}d") for days in window_sizes]
    return add_features(
        weather.select("symbol", "ts", "precip"), features, step=DAY
    ).select(
        F.col("symbol").alias("state_code"),
        "ts",
        *(nan_to_null(feature.output).alias(feature.output) for feature in features),
    )


def rain_stress(weather: DataFrame) -> DataFrame:
    """Compute stress from 30-day precipitation relative to the state's all-season mean.

    Days with an incomplete window and states with a zero baseline are dropped.
    """
    # Window partitions stay small: one row per day, or 36,525 rows per state per century.
    state_window = Window.partitionBy("state_code")
    baseline = F.col("baseline")
    return (
        _rain_sums(weather, 30)
        .dropna(subset=["state_code", "precip_30d"])
        .withColumn("baseline", F.avg("precip_30d").over(state_window))
        .filter(baseline != 0)
        .withColumn("stress", (baseline - F.col("precip_30d")) / baseline)
    )


def seasonal_stress(weather: DataFrame) -> DataFrame:
    """Compute stress from 90-day precipitation relative to the state's day-of-year mean."""
    # Each window partition has one row per year.
    day_of_year_window = Window.partitionBy("state_code", F.dayofyear("ts"))
    climatology = F.col("climatology")
    stress = F.try_divide(climatology - F.col("precip_90d"), climatology)
    return (
        _rain_sums(weather, 30, 90)
        .withColumn("climatology", F.avg("precip_90d").over(day_of_year_window))
        .withColumn(
            "stress", F.when(F.abs(stress) < STRESS_NOISE, 0.0).otherwise(stress)
        )
    )


def with_acreage(
    stress: DataFrame,
    acreage: DataFrame,
    commodity: str = "WHEAT",
    crop_class: str = "WINTER",
) -> DataFrame:
    """As-of join the latest ``planted_acres`` and its ``released_at`` to each state and day.

    A day is dropped if there is no release yet or the latest one withheld the figure. An older
    figure would describe a crop that has since been harvested.
    """
    releases = acreage.filter(
        (F.col("commodity") == commodity) & (F.col("class_desc") == crop_class)
    ).select("state_code", F.col("ts").alias("released_at"), "planted_acres")
    joined_df = asof_join(
        stress,
        releases,
        by=["state_code"],
        right_time="released_at",
        span=slice_span(DAY),
    )
    return joined_df.filter(nan_to_null("planted_acres").isNotNull())


def stress_index(weather: DataFrame, acreage: DataFrame) -> DataFrame:
    """Compute daily mean stress across states, weighted by point-in-time winter wheat acreage."""
    acres = F.col("planted_acres")
    return (
        with_acreage(rain_stress(weather), acreage)
        .groupBy("ts")
        .agg(
            F.try_divide(F.sum(F.col("stress") * acres), F.sum(acres)).alias(
                "stress_index"
            ),
            F.sum(acres).alias("total_acres"),
            # Each state has one row per day, so this equals the distinct state count.
            F.count("*").alias("n_states"),
        )
    )
