"""Clip yearly land cover to areas and resample it to the finer imagery grid.

Cell ``(y, x)`` spans ``30x`` to ``30x + 30`` metres, and pixel ``(y, x)`` is centred at
``10x + 5``; likewise in ``y``. Both grids use the coordinate system of the areas' bounding boxes.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.boxes import BBOX_COLUMNS

WINTER_WHEAT = 24
CELL_METRES = 30
PIXEL_METRES = 10
PIXELS_PER_CELL = CELL_METRES // PIXEL_METRES
EROSION_PASSES = 3

CELL_KEY = ("area_id", "crop_year", "y", "x")

# This many passes need a 7x7 cell neighbourhood, the largest that fits in a 64-bit mask.
_MAX_EROSION_PASSES = 3 * PIXELS_PER_CELL


def _with_bbox(df: DataFrame, areas: DataFrame) -> DataFrame:
    return df.join(areas.select("area_id", *BBOX_COLUMNS), "area_id")


def crop_share(
    cells: DataFrame, areas: DataFrame, crop_class: int = WINTER_WHEAT
) -> DataFrame:
    """Count all cells and crop cells overlapping each area per year, with the crop ``share``."""
    overlaps = F.lit(True)
    for axis in "xy":
        low = F.col(axis).cast("double") * CELL_METRES
        overlaps &= F.greatest(low, f"min_{axis}") < F.least(
            low + CELL_METRES, f"max_{axis}"
        )
    return (
        _with_bbox(cells, areas)
        .filter(overlaps)
        .select(*CELL_KEY, "crop_class")
        .distinct()
        .groupBy("area_id", "crop_year")
        .agg(
            F.count("*").alias("n_cells"),
            F.count_if(F.col("crop_class") == crop_class).alias("n_crop"),
        )
        .withColumn("share", F.col("n_crop") / F.col("n_cells"))
    )


def _inside_grid(margin: int) -> Column:
    """Check that the pixel and all pixels within ``margin`` are centred inside the bounding box."""
    is_inside = F.lit(True)
    for axis in "xy":
        centre = (F.col(axis) + 0.5) * PIXEL_METRES
        is_inside &= centre - margin * PIXEL_METRES >= F.col(f"min_{axis}")
        is_inside &= centre + margin * PIXEL_METRES <= F.col(f"max_{axis}")
    return is_inside


def _explode_offsets(masks: dict[tuple[int, int], int]) -> Column:
    """Explode an offset-to-bitmask mapping into rows of ``dy``, ``dx`` and ``bits``."""
    structs_sql = ", ".join(
        f"named_struct('dy', {dy}, 'dx', {dx}, 'bits', {mask}L)"
        for (dy, dx), mask in masks.items()
    )
    return F.inline(F.expr(f"array({structs_sql})"))


def crop_mask(
    cells: DataFrame,
    areas: DataFrame,
    crop_class: int = WINTER_WHEAT,
    passes: int = EROSION_PASSES,
) -> DataFrame:
    """Return the crop pixels per area and year; ``is_core`` flags those away from field edges.

    A pixel takes the class of the cell that contains it. It is core if it remains after ``passes``
    of erosion: all pixels within that Manhattan distance are crop pixels inside the area.

    Erosion is computed on the coarse grid. Each cell gets a bitmask of its crop neighbours, and
    each of its pixels requires a fixed subset of those bits. With three passes this aggregates
    9 rows per cell, compared with 225 for a per-pixel check.
    """
    if not 0 <= passes <= _MAX_EROSION_PASSES:
        raise ValueError(f"erosion takes 0 to {_MAX_EROSION_PASSES} passes")
    cell_radius = math.ceil(passes / PIXELS_PER_CELL)
    neighbours = product(range(-cell_radius, cell_radius + 1), repeat=2)
    masks = {neighbour: 1 << index for index, neighbour in enumerate(neighbours)}
    pixel_offsets = product(range(-passes, passes + 1), repeat=2)
    kernel = [(dy, dx) for dy, dx in pixel_offsets if abs(dy) + abs(dx) <= passes]
    required_masks = {
        (y, x): sum(
            {
                masks[(y + dy) // PIXELS_PER_CELL, (x + dx) // PIXELS_PER_CELL]
                for dy, dx in kernel
            }
        )
        for y, x in product(range(PIXELS_PER_CELL), repeat=2)
    }

    crop_bits, bits = F.col("present"), F.col("bits")
    crop_cells = (
        cells.filter(F.col("crop_class") == crop_class)
        .select(*CELL_KEY, _explode_offsets(masks))
        .withColumns(
            {axis: F.col(axis).cast("long") - F.col(f"d{axis}") for axis in "yx"}
        )
        .groupBy(*CELL_KEY)
        .agg(F.bit_or(bits).alias("present"))
        .filter(crop_bits.bitwiseAND(masks[0, 0]) != 0)
    )
    return (
        _with_bbox(crop_cells, areas)
        .select("*", _explode_offsets(required_masks))
        .withColumns(
            {axis: F.col(axis) * PIXELS_PER_CELL + F.col(f"d{axis}") for axis in "yx"}
        )
        .filter(_inside_grid(0))
        .select(
            "area_id",
            "crop_year",
            *(F.col(axis).cast("int") for axis in "yx"),
            (_inside_grid(passes) & (crop_bits.bitwiseAND(bits) == bits)).alias(
                "is_core"
            ),
        )
    )
