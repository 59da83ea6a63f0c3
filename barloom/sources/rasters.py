"""Yearly land-cover rasters, ingested as tiles in the ESRI ASCII grid format.

Tiles are stored at ``land_cover/<year>/<name>.asc``. The header gives the dimensions, lower-left
corner, cell size and no-data value; one line of class codes per raster row follows, top row first.
Tiles use the same coordinate system as the areas' bounding boxes, but may have any origin and
cell size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.parsing import number, strip
from barloom.functions.values import finite_or_null
from barloom.operators.boxes import BBOX_COLUMNS, join_intersecting
from barloom.operators.dedupe import first_per_key
from barloom.operators.land_cover import CELL_KEY, PIXEL_METRES
from barloom.session import materialise, get_parallelism
from barloom.sources.payloads import LINEAGE_COLUMNS, to_payloads

_ARRIVAL_ORDER = ("ingested_at", "payload_id")
_PATH_PATTERN = r"(?:^|/)land_cover/(\d{4})/[^/]+\.asc$"
_HEADER_PATTERN = r"\A(?:\s*[A-Za-z_]+[ \t]+\S+[ \t]*\r?\n)+"


def _header_value(key: str) -> Column:
    return finite_or_null(
        number(F.regexp_extract("header", rf"(?im)^\s*{key}\s+(\S+)", 1))
    )


def _tile_origin(axis: str) -> Column:
    """Return the origin on ``axis``; headers give the lower-left cell's corner or its centre."""
    centre = _header_value(f"{axis}llcenter")
    return F.coalesce(
        _header_value(f"{axis}llcorner"), centre - _header_value("cellsize") / 2
    )


def _to_text_payloads(files: DataFrame) -> DataFrame:
    tiles = files.filter(F.col("file_path").rlike(_PATH_PATTERN))
    payloads = to_payloads(tiles, "file_id", "file_path", "content")
    return payloads.withColumn("text", F.col("body").cast("string"))


def decode_tiles(files: DataFrame) -> DataFrame:
    """Return the year, bounding box and grid metadata of each tile in ``files``, without cell data.

    A tile is ``readable`` if its header is complete and describes a non-empty grid.
    """
    min_x = _tile_origin("x")
    min_y = _tile_origin("y")
    cell_size = _header_value("cellsize")
    has_valid_extent = F.expr(
        "cell_size > 0 AND n_rows > 0 AND max_x > min_x AND max_y > min_y"
    )
    return (
        _to_text_payloads(files)
        .withColumn("header", F.regexp_extract("text", _HEADER_PATTERN, 0))
        .select(
            *LINEAGE_COLUMNS,
            F.regexp_extract("subject", _PATH_PATTERN, 1)
            .cast("int")
            .alias("crop_year"),
            min_x.alias("min_x"),
            min_y.alias("min_y"),
            (min_x + _header_value("ncols") * cell_size).alias("max_x"),
            (min_y + _header_value("nrows") * cell_size).alias("max_y"),
            cell_size.alias("cell_size"),
            _header_value("nrows").try_cast("long").alias("n_rows"),
            _header_value("nodata_value").alias("no_data"),
        )
        .withColumn("readable", F.coalesce(has_valid_extent, F.lit(False)))
    )


def _overlapping_pixels(axis: str) -> Column:
    """Return indices of pixels centred within the area's bounds and the tile's half-open bounds."""
    area, tile = F.col("left_box"), F.col("right_box")

    def to_pixel_index(coordinate: Column) -> Column:
        return coordinate / PIXEL_METRES - 0.5

    first = F.ceil(to_pixel_index(F.greatest(area[f"min_{axis}"], tile[f"min_{axis}"])))
    last = F.least(
        F.floor(to_pixel_index(area[f"max_{axis}"])),
        F.ceil(to_pixel_index(tile[f"max_{axis}"])) - 1,
    )
    return F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))


def _cell_index(axis: str) -> Column:
    """Return the tile row or column containing the pixel centre, counted from the lower left."""
    centre = (F.col(axis) + 0.5) * PIXEL_METRES
    return F.floor((centre - F.col(f"right_box.min_{axis}")) / F.col("cell_size"))


def read_land_cover(files: DataFrame, areas: DataFrame) -> DataFrame:
    """Resample ``crop_class`` to the imagery pixels of each area and year by nearest neighbour.

    ``files`` has the ``price_files`` schema. Areas are joined to tile headers first, so only the
    raster rows that an area needs are split into cells. No-data pixels are dropped. Where tiles
    overlap, the earliest ingested tile with data takes precedence.
    """
    payloads = _to_text_payloads(files)
    tiles = materialise(decode_tiles(files)).filter("readable")
    overlaps = materialise(
        join_intersecting(areas.select("area_id", *BBOX_COLUMNS), tiles)
    )
    lines = F.split(F.regexp_replace("text", _HEADER_PATTERN, ""), "\n")
    raster_rows = (
        payloads.join(
            overlaps.select("payload_id").distinct(), "payload_id", "left_semi"
        ).select("payload_id", F.posexplode(lines).alias("row", "line"))
        # Repartition explicitly: each line is small, but explodes into thousands of pixels.
        .repartition(get_parallelism(files.sparkSession), "payload_id", "row")
    )
    cell_value = number(F.get("cells", _cell_index("x").cast("int")))
    pixels = (
        overlaps.withColumn("y", F.explode(_overlapping_pixels("y")))
        .withColumn("row", (F.col("n_rows") - 1 - _cell_index("y")).cast("int"))
        .join(raster_rows, ["payload_id", "row"])
        .withColumn("cells", F.split(strip(F.col("line")), r"\s+"))
        .withColumn("x", F.explode(_overlapping_pixels("x")))
        .withColumn(
            "crop_class", F.nullif(cell_value, F.col("no_data")).try_cast("int")
        )
        .filter(F.col("crop_class").isNotNull())
        .select(*CELL_KEY, "crop_class", *_ARRIVAL_ORDER)
    )
    return first_per_key(pixels, CELL_KEY, _ARRIVAL_ORDER).drop(*_ARRIVAL_ORDER)
