"""Incrementally update vegetation curves as satellite tiles arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.operators.imagery import IMAGE_KEY, daily_ndvi, image_means
from barloom.plans.ingest import store
from barloom.session import broadcast_if_small, materialise
from barloom.storage import Lake, catalog
from barloom.streaming.runner import LiveJob


def create_curve_update_job(
    lake: Lake, pixels: DataFrame, load_scenes: Callable[[], DataFrame]
) -> LiveJob:
    """Create a job that stores new pixels and recomputes the mean for each affected area and date.

    Tiles may arrive out of order and arbitrarily late. A late tile can supersede pixels for its
    date, so the date is recomputed from all its stored tiles rather than adjusted incrementally.
    ``load_scenes`` returns the current catalogue, which must list a scene before its pixels land.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        new_pixels = materialise(batch.distinct())
        store(lake, new_pixels, catalog.BRONZE_PIXELS)
        affected_keys = broadcast_if_small(new_pixels.select(*IMAGE_KEY).distinct())
        stored_pixels = lake.table(catalog.BRONZE_PIXELS).around(affected_keys)
        tiles = stored_pixels.join(affected_keys, list(IMAGE_KEY), "left_semi")
        lake.table(catalog.SILVER_VEGETATION).upsert(
            image_means(daily_ndvi(tiles, load_scenes()))
        )

    return LiveJob(lake, "vegetation", pixels, process_batch)
