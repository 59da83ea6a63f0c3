"""Build crop-masked NDVI time series from imagery, land cover and official crop statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.imagery import IMAGE_KEY, masked_means, nearest_dates
from barloom.operators.seasons import align_seasons, season_of


def crop_means(
    ndvi_df: DataFrame, mask_df: DataFrame, areas_df: DataFrame, stages_df: DataFrame
) -> DataFrame:
    """Return mean crop NDVI per area and date, with growth stage dates for that state and year."""
    year = F.year("scene_date")
    return (
        masked_means(ndvi_df, mask_df, year)
        .withColumn("year", year)
        .join(areas_df.select("area_id", "state_code"), "area_id")
        .join(stages_df, ["state_code", "year"], "left")
        .drop("state_code", "year", "ndvi_all")
    )


def crop_curve(
    ndvi_df: DataFrame, mask_df: DataFrame, areas_df: DataFrame, stages_df: DataFrame
) -> DataFrame:
    """Return ``crop_means`` for the dates with at least one visible crop pixel."""
    means_df = crop_means(
        ndvi_df.filter("ndvi IS NOT NULL"), mask_df, areas_df, stages_df
    )
    return means_df.filter("ndvi_crop IS NOT NULL")


def compare_masked_ndvi(
    ndvi_df: DataFrame, mask_df: DataFrame, month: int = 5, day: int = 15
) -> DataFrame:
    """Compare masked and unmasked mean NDVI on each year's scene date nearest the crop's peak.

    If the mask is aligned with the crop, the masked mean is the higher of the two.
    """
    means_df = masked_means(ndvi_df, mask_df, F.year("scene_date"))
    nearest_df = nearest_dates(means_df, month, day)
    return nearest_df.select("area_id", "year", "scene_date", "ndvi_all", "ndvi_crop")


def season_observations(ndvi_df: DataFrame, mask_df: DataFrame) -> DataFrame:
    """Return the mean ``ndvi`` of core field pixels per area and date, aligned by growing season.

    Autumn dates use the next year's mask, since that crop has already been planted.
    """
    visible_df = ndvi_df.filter(F.col("ndvi").isNotNull()).withColumn(
        "crop_year", season_of()
    )
    core_pixels_df = visible_df.join(
        mask_df.filter("is_core"), ["area_id", "crop_year", "y", "x"], "left_semi"
    )
    return align_seasons(
        core_pixels_df.groupBy(*IMAGE_KEY).agg(F.avg("ndvi").alias("ndvi"))
    )
