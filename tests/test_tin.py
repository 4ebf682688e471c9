"""Triangulation: empty circles, a filled hull, the rule for ties; tiles and planes on whole surfaces."""

import random

import numpy as np
import pytest

from wayfarer.operators.triangles import surface_at_cells, triangulate
from wayfarer.plans import terrain


def twice_area(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def hull(points):
    """Corners of the convex hull, turning left."""
    def chain(some):
        out = []
        for p in some:
            while len(out) > 1 and twice_area(out[-2], out[-1], p) <= 0:
                out.pop()
            out.append(p)
        return out[:-1]
    some = sorted(points)
    return chain(some) + chain(some[::-1])


def beyond_circle(corners, p):
    """Positive inside the circle through three points, 0 on it."""
    a, b, c = ((x - p[0], y - p[1]) for x, y in corners)
    square, cross = (lambda v: v[0] ** 2 + v[1] ** 2), (lambda u, v: u[0] * v[1] - u[1] * v[0])
    return square(a) * cross(b, c) + square(b) * cross(c, a) + square(c) * cross(a, b)


@pytest.mark.parametrize("seed", range(60))
def test_triangles_have_empty_circles_and_start_ties_at_the_lowest_point(seed):
    draw = random.Random(seed)
    side = draw.randint(2, 14)  # small grids have many points on one circle
    points = sorted({(draw.randrange(side), draw.randrange(side)) for _ in range(draw.randint(3, 60))}, key=lambda p: p[::-1])
    found = triangulate(np.array(points)).tolist()
    corners = hull(points)
    assert sum(twice_area(*(points[k] for k in t)) for t in found) == sum(twice_area(corners[0], a, b) for a, b in zip(corners[1:], corners[2:]))
    for t in found:
        on_circle = []
        for k, p in enumerate(points):
            place = beyond_circle([points[i] for i in t], p)
            assert place <= 0
            on_circle += [k] if place == 0 else []
        assert min(on_circle) in t


def frames(spark, points, n):
    cells = spark.createDataFrame([("r", r, c, float(c)) for r in range(n) for c in range(n)], "raster_id string, row int, col int, x double")
    return spark.createDataFrame([("r", r, c, z) for (c, r), z in points.items()], "raster_id string, row int, col int, z double"), cells


def values(rows):
    return {(r.row, r.col): r.elevation for r in rows.collect()}


def test_tiles_give_the_surface_of_one_tile(spark):
    draw = random.Random(3)
    spots = [(c, r) for r in range(90) for c in range(90) if draw.random() < 0.04 and not (20 < r < 60 and 30 < c < 70)]  # with a wide gap
    points, cells = frames(spark, {p: draw.uniform(0, 100) for p in spots}, 90)
    tiled, whole = values(surface_at_cells(points, cells, tile=10, margin=6)), values(surface_at_cells(points, cells, tile=1000))
    assert tiled.keys() == whole.keys() and all(abs(tiled[k] - whole[k]) < 1e-9 for k in whole)
    corners = hull(spots)
    assert set(whole) == {(r, c) for r in range(90) for c in range(90) if all(twice_area(a, b, (c, r)) >= 0 for a, b in zip(corners, corners[1:] + corners[:1]))}


def test_planes_stay_planes_and_lines_have_no_surface(spark):
    draw = random.Random(9)
    spots = {(draw.randrange(60), draw.randrange(60)) for _ in range(150)}
    got = values(surface_at_cells(*frames(spark, {(c, r): 2 + 0.5 * c - 0.25 * r for c, r in spots}, 60), tile=16, margin=8))
    assert len(got) > 3000 and all(abs(v - (2 + 0.5 * c - 0.25 * r)) < 1e-9 for (r, c), v in got.items())
    assert values(surface_at_cells(*frames(spark, {(0, 0): 0.0, (4, 0): 10.0, (0, 4): 20.0}, 5)))[1, 1] == 7.5
    assert values(surface_at_cells(*frames(spark, {(k, k): 1.0 for k in range(5)}, 5))) == {}
    points, cells = frames(spark, {(0, 0): 0.0}, 3)
    assert surface_at_cells(points.where("false"), cells).count() == 0


def test_surface_of_the_thinned_cloud_covers_its_hull(spark, sf01):
    points = {}
    for r in terrain.lidar_thinning(spark, sf01).collect():
        points.setdefault(r.raster_id, {})[r.col, r.row] = r.z
    got = {}
    for r in terrain.tin_surface_cells(spark, sf01).collect():
        got.setdefault(r.raster_id, {})[r.col, r.row] = r.elevation
    assert got and got.keys() <= points.keys()
    for raster, cells in got.items():
        assert all(abs(cells[p] - z) < 1e-6 for p, z in points[raster].items())
