import random
from datetime import date
from itertools import product

import pytest

from barloom.features import stress
from barloom.operators import imagery, land_cover, seasons
from tests.builders import NAN, at, frame
from tests.compare import assert_rows_equal, collect_tuples

WEATHER_SCHEMA = "symbol string, ts timestamp, precip double"
ACREAGE_SCHEMA = "state_code string, commodity string, class_desc string, ts timestamp, planted_acres double"
OBSERVATIONS_SCHEMA = "area_id long, season int, season_day int, ndvi double"


def test_missing_precipitation_invalidates_only_windows_containing_it(spark):
    precip = {"WET": [NAN] + [1.0] * 30 + [31.0], "DRY": [0.0] * 40}
    rows = [
        (state, at(days=i), mm)
        for state, days in precip.items()
        for i, mm in enumerate(days)
    ]
    expected = [
        ("WET", at(days=30), 30.0, 45.0, 1 / 3),
        ("WET", at(days=31), 60.0, 45.0, -1 / 3),
    ]
    assert_rows_equal(stress.rain_stress(frame(spark, WEATHER_SCHEMA, rows)), expected)


def test_stress_index_is_weighted_by_point_in_time_acreage(spark):
    rows = [(state, at(days=i), 1.0) for state in "ABC" for i in range(30)]
    rows += [("A", at(days=30), 61.0), ("B", at(days=30), 1.0), ("C", at(days=30), 5.0)]
    releases = [
        ("A", "WHEAT", "WINTER", at(), 300.0),
        ("A", "WHEAT", "DURUM", at(days=1), 9.0),
        ("B", "WHEAT", "WINTER", at(days=29, hours=16), 100.0),
        ("C", "WHEAT", "WINTER", at(), 50.0),
        ("C", "WHEAT", "WINTER", at(days=1), NAN),
    ]
    index = stress.stress_index(
        frame(spark, WEATHER_SCHEMA, rows), frame(spark, ACREAGE_SCHEMA, releases)
    )
    assert_rows_equal(
        index, [(at(days=29), 0.5, 300.0, 1), (at(days=30), -0.375, 400.0, 2)]
    )


def test_daily_ndvi_uses_lowest_id_clear_scene_with_data_per_pixel(spark):
    cloud_cover = {1: 30.0, 2: 29.9, 3: 0.0, 4: None, 5: NAN}
    scenes = frame(
        spark,
        "scenes",
        [(i, at(), c, 0.0, 0.0, 1.0, 1.0) for i, c in cloud_cover.items()],
    )
    pixel_rows = [
        *((scene_id, 0, 1000, 3000, 4) for scene_id in (1, 3, 3, 4, 5, 6)),
        (2, 0, None, 1, 4),
        (2, 1, 1, 2, 9),
        (3, 1, 1, 2, 4),
        (2, 2, 0, 0, None),
    ]
    pixels = frame(
        spark, "pixels", [(1, s, date(2024, 5, 1), 0, *rest) for s, *rest in pixel_rows]
    )
    actual = imagery.daily_ndvi(pixels, scenes).select("x", "scene_id", "ndvi")
    assert_rows_equal(actual, [(0, 3, 0.5), (1, 2, None), (2, 2, 0.0)])


def test_ties_are_broken_by_earliest_date(spark):
    ndvi_by_date = {
        date(2024, 5, 10): 0.5,
        date(2024, 5, 20): 0.5,
        date(2025, 1, 1): None,
    }
    rows = [(1, day, 0, 0, value) for day, value in ndvi_by_date.items()]
    ndvi = frame(
        spark, "area_id long, scene_date date, y int, x int, ndvi double", rows
    )
    expected = [(date(2024, 5, 10),), (date(2025, 1, 1),)]
    assert_rows_equal(imagery.peak_images(ndvi).select("scene_date"), expected)
    assert_rows_equal(imagery.nearest_dates(ndvi, 5, 15).select("scene_date"), expected)
    assert_rows_equal(
        imagery.vegetation_curve(ndvi).filter("is_peak").select("scene_date"),
        expected[:1],
    )


@pytest.mark.parametrize("passes", [0, 1, 3, 4])
def test_crop_mask_erosion_matches_brute_force(spark, passes):
    rng = random.Random(passes)
    grid = product(range(-7, 7), repeat=2)
    classes = {cell: rng.choices([24, 1, None], [30, 1, 1])[0] for cell in grid}
    rows = [(1, 2024, *cell, class_code) for cell, class_code in classes.items()]
    cells = frame(spark, "land_cover", rows * 2)
    areas = frame(spark, "crop_areas", [(1, "KS", "X", -175.0, -300.0, 164.0, 155.0)])
    wheat_pixels = {
        (y, x)
        for y, x in product(range(-30, 16), range(-18, 16))
        if classes.get((y // 3, x // 3)) == 24
    }
    eroded = wheat_pixels
    for _ in range(passes):
        eroded = {
            (y, x)
            for y, x in eroded
            if {(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)} <= eroded
        }
    assert eroded
    mask = land_cover.crop_mask(cells, areas, passes=passes)
    assert_rows_equal(
        mask, [(1, 2024, *pixel, pixel in eroded) for pixel in wheat_pixels]
    )


def test_crop_share_excludes_cells_that_only_touch_bounding_box(spark):
    classes = {-1: 24, 0: 24, 1: None, 2: 24}
    cells = frame(
        spark,
        "land_cover",
        [(1, 2024, 0, x, class_code) for x, class_code in classes.items()] * 2,
    )
    areas = frame(spark, "crop_areas", [(1, "KS", "X", 0.0, 29.0, 60.0, 90.0)])
    assert_rows_equal(land_cover.crop_share(cells, areas), [(1, 2024, 2, 1, 0.5)])


def test_seasons_start_in_september(spark):
    expected = [
        (date(2022, 9, 1), 2023, 0),
        (date(2022, 12, 31), 2023, 121),
        (date(2024, 8, 31), 2024, 365),
    ]
    dates = frame(spark, "scene_date date", [row[:1] for row in expected])
    assert_rows_equal(seasons.align_seasons(dates), expected)


def test_daily_grid_interpolates_without_extrapolating(spark):
    observations = [
        (1, 2024, 10, 0.2),
        (1, 2024, 14, 0.6),
        (2, 2024, 363, 0.0),
        (2, 2024, 365, 1.0),
    ]
    grid = seasons.daily_grid(
        frame(spark, OBSERVATIONS_SCHEMA, [*observations, (3, 2024, 365, 1.0)])
    )
    assert sorted(row[:3] for row in collect_tuples(grid)) == list(
        product((1, 2, 3), [2024], range(365))
    )
    expected = [
        (10, 0.2),
        (11, 0.3),
        (12, 0.4),
        (13, 0.5),
        (14, 0.6),
        (363, 0.0),
        (364, 0.5),
    ]
    assert_rows_equal(grid.dropna().select("season_day", "ndvi"), expected)


def test_anomaly_baseline_skips_missing_seasons(spark):
    grid = [(1, 2022, 0, 0.3), (1, 2023, 0, None), (1, 2024, 0, 0.4), (2, 2022, 0, 0.9)]
    expected = [(1, 0, 2024, 0.4, 0.3, 0.1), (2, 0, 2022, 0.9, None, None)]
    assert_rows_equal(
        seasons.anomaly(frame(spark, OBSERVATIONS_SCHEMA, grid)), expected
    )


def test_peak_distinguishes_close_means_and_breaks_ties_by_earliest_date(spark):
    def make_pixel_rows(area_id, month, bands):
        return [
            (area_id, 1, date(2024, month, 1), 0, x, *pixel, 4)
            for x, pixel in enumerate(bands)
        ]

    band_values = [(1000 + 7 * n, 3000 + 13 * n) for n in range(500)]
    pixels = make_pixel_rows(1, 5, [(1000, 3000)]) + make_pixel_rows(
        1, 6, [(1001, 3003)]
    )
    for month in range(1, 9):
        pixels += make_pixel_rows(
            2, month, random.Random(month).sample(band_values, 500)
        )
    scenes = frame(spark, "scenes", [(1, at(), 0.0, 0.0, 0.0, 1.0, 1.0)])
    curve = imagery.vegetation_curve(
        imagery.daily_ndvi(frame(spark, "pixels", pixels), scenes)
    )
    peaks = curve.filter("is_peak").select("area_id", "scene_date")
    assert_rows_equal(peaks, [(1, date(2024, 6, 1)), (2, date(2024, 1, 1))])
