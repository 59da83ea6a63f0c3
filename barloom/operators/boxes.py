"""Spatial join on 2D bounding boxes that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")

# Ratio of cell widths between grid levels n and n - 1. Level 0 cells are one unit wide.
_LEVEL_RATIO = 2.0
# Coordinates are clamped to this absolute value when assigning boxes to grid cells.
_MAX_GRID_COORDINATE = 1e15
_CELL_KEY = ["_level", "_cell_x", "_cell_y"]


def join_intersecting(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each pair of rows whose bounding boxes intersect or touch, exactly once.

    Each side's ``BBOX_COLUMNS`` are returned as the structs ``left_box`` and ``right_box``.

    This is an equi-join on the cells of a hierarchical grid. A pair is matched at the level that
    fits its larger box, where each box covers at most four cells, so boxes of very different sizes
    can be mixed without tuning a cell size.
    """
    left = _with_extent_and_level(left, "left")
    right = _with_extent_and_level(right, "right")
    levels_df = (
        left.select("_left.level").union(right.select("_right.level")).distinct()
    )
    # Safe to collect: the grid bounds allow at most 52 levels.
    levels = [row.level for row in levels_df.collect()]
    left_extent = F.col("_left")
    right_extent = F.col("_right")
    is_reference_cell = F.col("_level") == F.greatest(
        left_extent["level"], right_extent["level"]
    )
    intersects = F.lit(True)
    for axis in "xy":
        # Deduplicate pairs by keeping only the cell containing the intersection's lower corner.
        corner = F.greatest(left_extent[f"low_{axis}"], right_extent[f"low_{axis}"])
        is_reference_cell &= F.col(f"_cell_{axis}") == _cell_index(corner)
        intersects &= F.col(f"left_box.min_{axis}") <= F.col(f"right_box.max_{axis}")
        intersects &= F.col(f"right_box.min_{axis}") <= F.col(f"left_box.max_{axis}")
    return (
        _explode_to_grid_cells(left, left_extent, levels)
        .join(_explode_to_grid_cells(right, right_extent, levels), _CELL_KEY)
        .filter(is_reference_cell & intersects)
        .drop("_left", "_right", *_CELL_KEY)
    )


def _with_extent_and_level(df: DataFrame, side: str) -> DataFrame:
    """Pack the box into a struct and add its grid extent and the finest level that fits it."""

    def clamp(name: str) -> Column:
        return F.greatest(
            F.least(name, F.lit(_MAX_GRID_COORDINATE)), F.lit(-_MAX_GRID_COORDINATE)
        )

    extent = {}
    for axis in "xy":
        extent[f"low_{axis}"] = F.least(clamp(f"min_{axis}"), clamp(f"max_{axis}"))
        extent[f"high_{axis}"] = F.greatest(clamp(f"min_{axis}"), clamp(f"max_{axis}"))
    widths = [extent[f"high_{axis}"] - extent[f"low_{axis}"] for axis in "xy"]
    extent["level"] = F.ceil(F.log(_LEVEL_RATIO, F.greatest(*widths, F.lit(1.0))))
    return df.withColumns(
        {
            f"{side}_box": F.struct(*BBOX_COLUMNS),
            f"_{side}": F.struct(
                *(value.alias(name) for name, value in extent.items())
            ),
        }
    ).drop(*BBOX_COLUMNS)


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(_LEVEL_RATIO, "_level"))


def _explode_to_grid_cells(
    df: DataFrame, extent: Column, levels: list[int]
) -> DataFrame:
    """Explode each box to one row per covered cell, at its own and every coarser level in use."""
    box_levels = F.filter(
        F.lit(levels).cast("array<long>"), lambda level: level >= extent["level"]
    )
    df = df.withColumn("_level", F.explode(box_levels))
    for axis in "xy":
        cells = F.sequence(
            _cell_index(extent[f"low_{axis}"]), _cell_index(extent[f"high_{axis}"])
        )
        df = df.withColumn(f"_cell_{axis}", F.explode(cells))
    return df
