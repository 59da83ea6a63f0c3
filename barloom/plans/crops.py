"""Build the crop signal tables: imagery-derived curves and official statistics for comparison."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators import imagery, land_cover, seasons
from barloom.operators.dedupe import union_all
from barloom.plans import vegetation
from barloom.plans.ingest import report_unreadable
from barloom.session import run_in_parallel, materialise
from barloom.sources import crops, rasters
from barloom.sources.landing import Landing
from barloom.storage import Lake, TableSpec, catalog


def load_land_cover(lake: Lake, files: DataFrame, areas: DataFrame) -> None:
    """Load each area's pixel classes from yearly raster tiles and report unreadable tiles."""
    pixels = rasters.read_land_cover(files, areas)
    first_day = F.make_date("crop_year", F.lit(1), F.lit(1))
    table = lake.table(catalog.SILVER_LAND_COVER)
    table.insert_new(materialise(pixels.withColumn("first_day", first_day)))
    report_unreadable(lake, table.spec.name, rasters.decode_tiles(files))


def read_vegetation_curve(lake: Lake) -> DataFrame:
    """Read the current vegetation curves.

    Dates with no visible pixels are filtered out. They are still stored so that an upsert can
    overwrite an existing data point when a late-arriving tile obscures that date.
    """
    return lake.read(catalog.SILVER_VEGETATION).filter(F.col("n_pixels") > 0)


def read_crop_curve(lake: Lake) -> DataFrame:
    """Read the current crop curves, excluding dates with no visible crop pixels."""
    return lake.read(catalog.GOLD_CROP_CURVES).filter(F.col("ndvi_crop").isNotNull())


def refresh_crops(landing: Landing, lake: Lake) -> DataFrame:
    """Rebuild the crop tables from all landed imagery and return a summary of each table.

    The daily mosaics and crop mask are as large as the imagery, so they are materialised once and
    reused across tables. Late-arriving tiles and new statistics update only the affected rows.
    """
    areas = landing.read("crop_areas")
    responses = landing.read("feed_responses")
    ndvi, mask = run_in_parallel(
        lake.spark,
        lambda: materialise(
            imagery.daily_ndvi(landing.read("pixels"), landing.read("scenes"))
        ),
        lambda: materialise(land_cover.crop_mask(landing.read("land_cover"), areas)),
    )
    observations = materialise(vegetation.season_observations(ndvi, mask))
    stages = seasons.stage_dates(crops.weekly_progress(responses))
    anomaly = seasons.anomaly(seasons.daily_grid(observations))
    harvests = seasons.peaks_and_yields(
        observations, areas, crops.county_yields(responses)
    )

    first_day = seasons.first_day_of(F.col("season"))
    rows_by_table = {
        catalog.SILVER_VEGETATION: imagery.image_means(ndvi),
        catalog.GOLD_CROP_CURVES: vegetation.crop_means(ndvi, mask, areas, stages),
        catalog.GOLD_CROP_ANOMALY: anomaly.withColumn(
            "day", F.date_add(first_day, "season_day")
        ),
        catalog.GOLD_CROP_HARVESTS: harvests.withColumn("first_day", first_day),
    }
    writes = (
        partial(lake.table(spec).upsert, rows) for spec, rows in rows_by_table.items()
    )
    run_in_parallel(lake.spark, *writes)
    curves = {
        catalog.SILVER_VEGETATION: read_vegetation_curve(lake),
        catalog.GOLD_CROP_CURVES: read_crop_curve(lake),
    }
    return union_all(
        [_summarize_table(lake, spec, curves.get(spec)) for spec in rows_by_table]
    )


def _summarize_table(lake: Lake, spec: TableSpec, rows: DataFrame | None) -> DataFrame:
    """Return a table's layer, row count and time range, computed over ``rows`` if provided."""
    return (lake.read(spec) if rows is None else rows).agg(
        F.lit(spec.name).alias("job"),
        F.lit(spec.layer).alias("layer"),
        F.count("*").alias("n_rows"),
        F.min(spec.time).cast("timestamp").alias("first_ts"),
        F.max(spec.time).cast("timestamp").alias("last_ts"),
    )
