"""Satellite imagery and land cover queries, from scene selection to seasonal crop signals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import imagery, land_cover, seasons
from barloom.plans import vegetation
from barloom.plans.crops import refresh_crops
from barloom.queries.inputs import create_lake
from barloom.sources import crops
from barloom.sources.landing import Landing


def select_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 2025 scenes with low cloud cover that intersect each area."""
    landing = Landing(spark, data_dir)
    areas = landing.read("crop_areas")
    scenes = landing.read("scenes")
    return imagery.select_scenes(areas, scenes, date(2025, 1, 1), date(2025, 12, 31))


def mosaic_daily_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one mosaic per area and day, with the NDVI of each unobscured pixel."""
    landing = Landing(spark, data_dir)
    return imagery.daily_ndvi(landing.read("pixels"), landing.read("scenes"))


def crop_cover_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the winter wheat share of land cover per area and year."""
    landing = Landing(spark, data_dir)
    shares = land_cover.crop_share(
        landing.read("land_cover"), landing.read("crop_areas")
    )
    return shares.withColumnsRenamed({"n_crop": "n_wheat", "share": "wheat_share"})


def eroded_crop_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the winter wheat mask per area and year, flagging field-core pixels."""
    landing = Landing(spark, data_dir)
    return land_cover.crop_mask(landing.read("land_cover"), landing.read("crop_areas"))


def _load_ndvi_and_mask(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return mosaic_daily_ndvi(spark, data_dir), eroded_crop_mask(spark, data_dir)


def vegetation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NDVI per area and date, flagging each year's peak."""
    return imagery.vegetation_curve(mosaic_daily_ndvi(spark, data_dir))


def peak_scene_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels from the peak NDVI date of each area and year."""
    peaks = imagery.peak_images(mosaic_daily_ndvi(spark, data_dir))
    return peaks.select("area_id", "year", "y", "x", "scene_date", "ndvi")


def crop_vegetation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDVI curves for wheat pixels and field cores, with heading and harvest dates."""
    landing = Landing(spark, data_dir)
    stages = seasons.stage_dates(crops.weekly_progress(landing.read("feed_responses")))
    ndvi, mask = _load_ndvi_and_mask(spark, data_dir)
    return vegetation.crop_curve(ndvi, mask, landing.read("crop_areas"), stages)


def nearest_scene_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare NDVI with and without the wheat mask on each year's scene date nearest 15 May."""
    return vegetation.compare_masked_ndvi(*_load_ndvi_and_mask(spark, data_dir))


def season_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed mean NDVI of field cores by season and day of season."""
    observations = vegetation.season_observations(*_load_ndvi_and_mask(spark, data_dir))
    return observations.select("area_id", "scene_date", "season", "season_day", "ndvi")


def season_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate field-core NDVI onto a common 365-day grid per season."""
    return seasons.daily_grid(season_observations(spark, data_dir))


def vegetation_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily NDVI in each area's latest season with the mean of its earlier seasons."""
    return seasons.anomaly(season_daily_grid(spark, data_dir))


def season_peak_vs_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each season's peak spring NDVI to the official county yield."""
    landing = Landing(spark, data_dir)
    areas = landing.read("crop_areas")
    yields = crops.county_yields(landing.read("feed_responses"))
    return seasons.peaks_and_yields(season_observations(spark, data_dir), areas, yields)


def refresh_crop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the crop tables in a new lake and report each table's row count and date range."""
    return refresh_crops(Landing(spark, data_dir), create_lake(spark))
