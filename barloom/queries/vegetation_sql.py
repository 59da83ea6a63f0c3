"""DuckDB SQL equivalents of the queries in ``vegetation``."""

from barloom.queries.feeds_sql import CROP_STAGE_DATES, PARSE_COUNTY_YIELDS
from barloom.queries.sql_parts import table_report

SELECT_SCENES = """
    SELECT area_id, scene_id, acquired_at, cloud_cover
    FROM crop_areas AS a
    JOIN scenes AS s
      ON a.min_x <= s.max_x AND s.min_x <= a.max_x AND a.min_y <= s.max_y AND s.min_y <= a.max_y
    WHERE year(acquired_at) = 2025 AND cloud_cover < 30
"""

MOSAIC_DAILY_NDVI = """
    SELECT area_id, scene_date, y, x, scene_id,
           CASE WHEN scl IN (3, 8, 9, 10, 11) THEN NULL
                ELSE (nir::DOUBLE - red) / (nir::DOUBLE + red + 1e-6) END AS ndvi
    FROM pixels JOIN scenes USING (scene_id)
    WHERE red IS NOT NULL AND nir IS NOT NULL AND cloud_cover < 30
    QUALIFY row_number() OVER (PARTITION BY area_id, scene_date, y, x ORDER BY scene_id) = 1
"""

CROP_COVER_SHARE = """
    SELECT area_id, crop_year, count(*) AS n_cells, count(*) FILTER (crop_class = 24) AS n_wheat,
           n_wheat / n_cells AS wheat_share
    FROM (SELECT DISTINCT * FROM land_cover) JOIN crop_areas USING (area_id)
    WHERE least(30 * x + 30, max_x) > greatest(30 * x, min_x)
      AND least(30 * y + 30, max_y) > greatest(30 * y, min_y)
    GROUP BY area_id, crop_year
"""

_PIXEL_CLASSES = """
    SELECT area_id, crop_year, y, x, crop_class
    FROM (
        SELECT DISTINCT area_id, crop_year, (3 * y + dy)::INT AS y, (3 * x + dx)::INT AS x,
               crop_class
        FROM land_cover, range(3) AS down(dy), range(3) AS across(dx)
    )
    JOIN crop_areas USING (area_id)
    WHERE 10 * x + 5 BETWEEN min_x AND max_x AND 10 * y + 5 BETWEEN min_y AND max_y
"""

ERODED_CROP_MASK = f"""
    WITH wheat AS (FROM ({_PIXEL_CLASSES}) WHERE crop_class = 24)
    SELECT area_id, crop_year, p.y, p.x, count(*) = 25 AS is_core
    FROM wheat AS p JOIN wheat AS near USING (area_id, crop_year)
    WHERE abs(p.y - near.y) + abs(p.x - near.x) <= 3
    GROUP BY area_id, crop_year, p.y, p.x
"""

_AREA_YEAR_WINDOW = "PARTITION BY area_id, year(scene_date)"

VEGETATION_CURVE = f"""
    SELECT *, row_number() OVER ({_AREA_YEAR_WINDOW} ORDER BY ndvi DESC, scene_date) = 1 AS is_peak
    FROM (
        SELECT area_id, scene_date, avg(ndvi) AS ndvi, count(*) AS n_pixels
        FROM ({MOSAIC_DAILY_NDVI}) WHERE ndvi IS NOT NULL
        GROUP BY area_id, scene_date
    )
"""

PEAK_SCENE_MAP = f"""
    SELECT area_id, year(scene_date)::INT AS year, y, x, scene_date, ndvi
    FROM (
        SELECT *, coalesce(avg(ndvi) OVER (PARTITION BY area_id, scene_date), -1) AS score
        FROM ({MOSAIC_DAILY_NDVI})
    )
    QUALIFY rank() OVER ({_AREA_YEAR_WINDOW} ORDER BY score DESC, scene_date) = 1
"""

_MASKED_MEANS = f"""
    SELECT area_id, crop_year AS year, scene_date, avg(ndvi) AS ndvi_all,
           avg(ndvi) FILTER (is_core IS NOT NULL) AS ndvi_crop,
           avg(ndvi) FILTER (is_core) AS ndvi_core
    FROM (SELECT *, year(scene_date)::INT AS crop_year FROM ({MOSAIC_DAILY_NDVI}))
    LEFT JOIN ({ERODED_CROP_MASK}) USING (area_id, crop_year, y, x)
    GROUP BY area_id, crop_year, scene_date
"""

CROP_VEGETATION_CURVE = f"""
    SELECT area_id, scene_date, ndvi_crop, ndvi_core, headed_date, harvested_date
    FROM ({_MASKED_MEANS})
    JOIN crop_areas USING (area_id)
    LEFT JOIN ({CROP_STAGE_DATES}) USING (state_code, year)
    WHERE ndvi_crop IS NOT NULL
"""

NEAREST_SCENE_CHECK = f"""
    SELECT area_id, year, scene_date, ndvi_all, ndvi_crop
    FROM ({_MASKED_MEANS})
    QUALIFY row_number() OVER (
        {_AREA_YEAR_WINDOW} ORDER BY abs(scene_date - make_date(year, 5, 15)), scene_date
    ) = 1
"""

SEASON_OBSERVATIONS = f"""
    SELECT area_id, scene_date, crop_year AS season,
           (scene_date - make_date(crop_year - 1, 9, 1))::INT AS season_day, avg(ndvi) AS ndvi
    FROM (
        SELECT *, year(scene_date + INTERVAL 4 MONTH)::INT AS crop_year FROM ({MOSAIC_DAILY_NDVI})
    )
    JOIN ({ERODED_CROP_MASK}) USING (area_id, crop_year, y, x)
    WHERE is_core AND ndvi IS NOT NULL
    GROUP BY area_id, crop_year, scene_date
"""

SEASON_DAILY_GRID = f"""
    WITH seen AS ({SEASON_OBSERVATIONS}),
    grid AS (
        SELECT area_id, season, unnest(range(365))::INT AS season_day
        FROM (SELECT DISTINCT area_id, season FROM seen)
    )
    SELECT g.*,
           CASE WHEN a.season_day = g.season_day THEN a.ndvi
                ELSE a.ndvi + (b.ndvi - a.ndvi) * (g.season_day - a.season_day)
                              / (b.season_day - a.season_day) END AS ndvi
    FROM grid AS g
    ASOF LEFT JOIN seen AS a
        ON a.area_id = g.area_id AND a.season = g.season AND a.season_day <= g.season_day
    ASOF LEFT JOIN seen AS b
        ON b.area_id = g.area_id AND b.season = g.season AND b.season_day > g.season_day
"""

VEGETATION_ANOMALY = f"""
    SELECT area_id, season_day, season, ndvi AS current_ndvi,
           avg(ndvi) OVER (
               PARTITION BY area_id, season_day ORDER BY season
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS baseline_ndvi,
           ndvi - baseline_ndvi AS anomaly
    FROM ({SEASON_DAILY_GRID})
    QUALIFY season = max(season) OVER (PARTITION BY area_id)
"""

SEASON_PEAK_VS_YIELD = f"""
    SELECT area_id, season, state_code, county, peak_ndvi, yield_bu_acre
    FROM (
        SELECT area_id, season, season AS year,
               max(ndvi) FILTER (season_day BETWEEN 180 AND 260) AS peak_ndvi
        FROM ({SEASON_OBSERVATIONS}) GROUP BY area_id, season
    )
    JOIN crop_areas USING (area_id)
    LEFT JOIN ({PARSE_COUNTY_YIELDS}) USING (state_code, county, year)
"""

_SEASON_START = "make_date(season - 1, 9, 1)"
_CROP_TABLES = {
    ("vegetation", "silver"): f"SELECT scene_date AS day FROM ({VEGETATION_CURVE})",
    (
        "crops/curves",
        "gold",
    ): f"SELECT scene_date AS day FROM ({CROP_VEGETATION_CURVE})",
    (
        "crops/anomaly",
        "gold",
    ): f"SELECT {_SEASON_START} + season_day AS day FROM ({VEGETATION_ANOMALY})",
    (
        "crops/harvests",
        "gold",
    ): f"SELECT {_SEASON_START} AS day FROM ({SEASON_PEAK_VS_YIELD})",
}

REFRESH_CROP_TABLES = table_report(_CROP_TABLES, "day::TIMESTAMPTZ")
