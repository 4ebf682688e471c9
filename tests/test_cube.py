"""The space-time cube fills gaps, and its cells are never copied whole to every task."""

from datetime import date

from tests.joins import broadcast_keys
from wayfarer.operators import raster


def test_cube_fills_gaps_without_copying_its_cells(spark):
    cells = spark.createDataFrame(
        [("a", "heat", 0.5, 0.5, 3.0), ("a", "heat", 1.5, 0.5, None), ("b", "heat", 0.5, 0.5, 7.0),
         ("b", "heat", 0.501, 0.5, 4.0), ("b", "heat", 2.5, 0.5, 6.0), ("c", "rain", 9.0, 9.0, 1.0)],
        "raster_id string, band string, x double, y double, value float")
    cube = raster.space_time_cube(raster.stack_time_slices(cells, "2024-01-01"))
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    assert sorted(map(tuple, cube.collect())) == [
        ("heat", 0.5, 0.5, january, 3.0), ("heat", 0.5, 0.5, february, 4.0),
        ("heat", 2.5, 0.5, january, 0.0), ("heat", 2.5, 0.5, february, 6.0), ("rain", 9.0, 9.0, january, 1.0)]
    assert broadcast_keys(cube) <= {"raster_id", "variable"}
