"""Align NDVI curves by day of crop season, and compare them across seasons and with crop data.

A season runs from 1 September to 31 August and is named for the year in which it ends. Inputs
have at most one row per area and day, so every window partition here is bounded in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_MONTH = 9
LAST_GRID_DAY = 364
# Inclusive range of season days in which winter wheat reaches peak NDVI.
SPRING_DAYS = (180, 260)
STAGES = ("HEADED", "HARVESTED")


def season_of(date_col: str = "scene_date") -> Column:
    """Return the season that a date belongs to."""
    return F.year(date_col) + (F.month(date_col) >= FIRST_MONTH).cast("int")


def first_day_of(season: Column) -> Column:
    """Return the start date of a season."""
    return F.make_date(season - 1, F.lit(FIRST_MONTH), F.lit(1))


def align_seasons(df: DataFrame, date_col: str = "scene_date") -> DataFrame:
    """Add ``season`` and ``season_day``, the zero-based day offset from the season's start."""
    start = first_day_of(season_of(date_col))
    return df.withColumns(
        {"season": season_of(date_col), "season_day": F.datediff(date_col, start)}
    )


def daily_grid(observations: DataFrame) -> DataFrame:
    """Linearly interpolate ``ndvi`` onto days 0 to 364 for each area and season.

    Days before the first observation and after the last are null.
    """
    season_window = Window.partitionBy("area_id", "season").orderBy("season_day")
    day = F.col("season_day")
    next_day = F.col("next_day")
    grid_day = F.col("grid_day")
    ndvi = F.col("ndvi")
    # Each observation covers the days up to the next; the first and last extend to the grid bounds.
    first = F.when(F.col("is_first"), 0).otherwise(day)
    last = F.coalesce(next_day - 1, F.lit(LAST_GRID_DAY))
    interpolated = ndvi + (F.col("next_ndvi") - ndvi) * (grid_day - day) / (
        next_day - day
    )
    return (
        observations.withColumns(
            {
                "is_first": F.lag(day).over(season_window).isNull(),
                "next_day": F.lead(day).over(season_window),
                "next_ndvi": F.lead(ndvi).over(season_window),
            }
        )
        .withColumn(
            "grid_day", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .select(
            "area_id",
            "season",
            grid_day.alias("season_day"),
            F.when(grid_day == day, ndvi)
            .when(grid_day > day, interpolated)
            .alias("ndvi"),
        )
    )


def anomaly(grid: DataFrame) -> DataFrame:
    """Compute each area's daily NDVI anomaly: its latest season minus the mean of earlier ones."""
    day_window = Window.partitionBy("area_id", "season_day")
    is_current = F.col("season") == F.col("latest")
    return (
        grid.withColumn("latest", F.max("season").over(day_window))
        .groupBy("area_id", "season_day")
        .agg(
            F.max("season").alias("season"),
            F.max(F.when(is_current, F.col("ndvi"))).alias("current_ndvi"),
            F.avg(F.when(~is_current, F.col("ndvi"))).alias("baseline_ndvi"),
        )
        .withColumn("anomaly", F.col("current_ndvi") - F.col("baseline_ndvi"))
    )


def peaks_and_yields(
    observations: DataFrame,
    areas: DataFrame,
    yields: DataFrame,
    day_range: tuple[int, int] = SPRING_DAYS,
) -> DataFrame:
    """Return the peak NDVI within ``day_range`` and the county yield for each area and season."""
    peak = F.max(F.when(F.col("season_day").between(*day_range), F.col("ndvi")))
    season_yields = yields.withColumnRenamed("year", "season")
    return (
        observations.groupBy("area_id", "season")
        .agg(peak.alias("peak_ndvi"))
        .join(areas.select("area_id", "state_code", "county"), "area_id")
        .join(season_yields, ["state_code", "county", "season"], "left")
        .select(
            "area_id", "season", "state_code", "county", "peak_ndvi", "yield_bu_acre"
        )
    )


def stage_dates(
    progress: DataFrame, stages: Sequence[str] = STAGES, threshold: float = 50.0
) -> DataFrame:
    """Return the first week each stage reached ``threshold`` per state and year (null if never)."""

    def get_first_week(stage: str) -> Column:
        reached = F.upper("short_desc").contains(stage.upper()) & (
            F.col("pct") >= threshold
        )
        return F.min(F.when(reached, F.col("week_ending"))).alias(
            f"{stage.lower()}_date"
        )

    return progress.groupBy("state_code", "year").agg(*map(get_first_week, stages))
