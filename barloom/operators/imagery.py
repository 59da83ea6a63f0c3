"""Satellite imagery as a table of pixels: scene selection, daily mosaics and NDVI time series."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.time import DAY, timestamp_literal
from barloom.operators.boxes import BBOX_COLUMNS, join_intersecting
from barloom.operators.dedupe import first_per_key
from barloom.session import broadcast_if_small

MAX_CLOUD_COVER = 30.0
# Scene classification (SCL) codes for cloud shadow, likely cloud, cloud, thin cirrus and snow.
OBSCURED_CLASSES = (3, 8, 9, 10, 11)
# Avoids division by zero when both bands are zero.
NDVI_EPSILON = 1e-6

IMAGE_KEY = ("area_id", "scene_date")
PIXEL_KEY = (*IMAGE_KEY, "y", "x")

# NDVI is split into fixed-point parts of this many bits, so billions of values sum exactly.
_PART_BITS, _PARTS = 22, 3


def _is_clear(max_cloud_cover: float) -> Column:
    return F.col("cloud_cover") < max_cloud_cover


def select_scenes(
    areas: DataFrame,
    scenes: DataFrame,
    first_day: date,
    last_day: date,
    max_cloud_cover: float = MAX_CLOUD_COVER,
) -> DataFrame:
    """Return the low-cloud scenes that intersect each area within the inclusive UTC date range."""
    acquired_at = F.col("acquired_at")
    clear_scenes = scenes.filter(
        _is_clear(max_cloud_cover)
        & (acquired_at >= timestamp_literal(first_day.isoformat()))
        & (acquired_at < timestamp_literal((last_day + DAY).isoformat()))
    )
    area_scenes = join_intersecting(
        areas.select("area_id", *BBOX_COLUMNS), clear_scenes
    )
    return area_scenes.select("area_id", "scene_id", "acquired_at", "cloud_cover")


def daily_ndvi(
    pixels: DataFrame, scenes: DataFrame, max_cloud_cover: float = MAX_CLOUD_COVER
) -> DataFrame:
    """Mosaic each day's low-cloud scenes into one image per area and compute per-pixel NDVI.

    Each pixel comes from the lowest ``scene_id`` with data, even if it is obscured in that scene.
    Obscured pixels have a null ``ndvi``.
    """
    clear_scenes = scenes.filter(_is_clear(max_cloud_cover)).select("scene_id")
    red = F.col("red").cast("double")
    nir = F.col("nir").cast("double")
    is_visible = F.col("scl").isNull() | ~F.col("scl").isin(*OBSCURED_CLASSES)
    ndvi = F.when(is_visible, (nir - red) / (nir + red + NDVI_EPSILON))
    scene_pixels = (
        pixels.filter(F.col("red").isNotNull() & F.col("nir").isNotNull())
        .join(clear_scenes, "scene_id", "left_semi")
        .select(*PIXEL_KEY, "scene_id", ndvi.alias("ndvi"))
    )
    return first_per_key(scene_pixels, PIXEL_KEY, ["scene_id"])


def _exact_mean(value: Column) -> Column:
    """Compute a mean that is independent of summation order, so identical images tie exactly."""
    scales = [2.0 ** (_PART_BITS * part) for part in range(1, _PARTS + 1)]
    rounded = [F.lit(0.0), *(F.rint(value * scale) / scale for scale in scales)]
    return sum(F.avg(finer - coarser) for finer, coarser in pairwise(reversed(rounded)))


def image_means(ndvi: DataFrame) -> DataFrame:
    """Return the mean NDVI and count of visible pixels per area and date (null and 0 if none)."""
    return ndvi.groupBy(*IMAGE_KEY).agg(
        _exact_mean(F.col("ndvi")).alias("ndvi"), F.count("ndvi").alias("n_pixels")
    )


def _is_first_in_year(*order: Column) -> Column:
    # The input has one row per area and date, so a window partition holds at most 366 rows.
    year_window = Window.partitionBy("area_id", F.year("scene_date")).orderBy(
        *order, "scene_date"
    )
    return F.row_number().over(year_window) == 1


def _is_peak_ndvi() -> Column:
    return _is_first_in_year(F.coalesce("ndvi", F.lit(-1.0)).desc())


def vegetation_curve(ndvi: DataFrame) -> DataFrame:
    """Return the mean NDVI per date with visible pixels; ``is_peak`` flags each year's maximum."""
    return (
        image_means(ndvi)
        .filter(F.col("n_pixels") > 0)
        .withColumn("is_peak", _is_peak_ndvi())
    )


def peak_images(ndvi: DataFrame) -> DataFrame:
    """Return the peak-NDVI image's pixels per area and ``year``; fully obscured images score -1."""
    peaks = image_means(ndvi).withColumn("is_peak", _is_peak_ndvi()).filter("is_peak")
    keys_df = broadcast_if_small(peaks.select(*IMAGE_KEY))
    return ndvi.join(keys_df, list(IMAGE_KEY), "left_semi").withColumn(
        "year", F.year("scene_date")
    )


def masked_means(ndvi: DataFrame, mask: DataFrame, crop_year: Column) -> DataFrame:
    """Return the mean NDVI of all pixels, crop pixels and core crop pixels per area and date.

    ``crop_year`` selects which year's mask applies to a pixel's date.
    """
    ndvi_value = F.col("ndvi")
    is_core = F.col("is_core")
    return (
        ndvi.withColumn("crop_year", crop_year)
        .join(mask, ["area_id", "crop_year", "y", "x"], "left")
        .groupBy(*IMAGE_KEY)
        .agg(
            F.avg(ndvi_value).alias("ndvi_all"),
            F.avg(F.when(is_core.isNotNull(), ndvi_value)).alias("ndvi_crop"),
            F.avg(F.when(is_core, ndvi_value)).alias("ndvi_core"),
        )
    )


def nearest_dates(images: DataFrame, month: int, day: int) -> DataFrame:
    """Return the row nearest to the given month and day for each area and ``year``.

    Expects one row per area and date. Ties resolve to the earlier date.
    """
    target_date = F.make_date(F.year("scene_date"), F.lit(month), F.lit(day))
    is_nearest = _is_first_in_year(F.abs(F.datediff("scene_date", target_date)))
    nearest_images = (
        images.withColumn("_nearest", is_nearest).filter("_nearest").drop("_nearest")
    )
    return nearest_images.withColumn("year", F.year("scene_date"))
