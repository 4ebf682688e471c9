"""Planar geometry as Spark column expressions.

Geometries are plain columns: points are x/y doubles, rings and paths are
`array<struct<x,y>>`.  Everything here is a built-in expression (arithmetic
and higher-order array functions), so it runs inside the JVM next to the data.
Coordinates are compared exactly as stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    """Twice the signed area of triangle abc: > 0 counter-clockwise, 0 collinear."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_intersect(a: tuple, b: tuple, c: tuple, d: tuple) -> tuple[Column, Column]:
    """(closed segments ab and cd share a point, they cross properly at one interior point)."""
    o1 = F.signum(orient(*a, *b, *c))
    o2 = F.signum(orient(*a, *b, *d))
    o3 = F.signum(orient(*c, *d, *a))
    o4 = F.signum(orient(*c, *d, *b))
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    overlap = (
        (F.greatest(F.least(a[0], b[0]), F.least(c[0], d[0])) <= F.least(F.greatest(a[0], b[0]), F.greatest(c[0], d[0])))
        & (F.greatest(F.least(a[1], b[1]), F.least(c[1], d[1])) <= F.least(F.greatest(a[1], b[1]), F.greatest(c[1], d[1])))
    )
    touch = F.when(collinear, overlap).otherwise((o1 * o2 <= 0) & (o3 * o4 <= 0))
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return touch, proper


def edge_indices(ring: Column) -> Column:
    """0 .. size-2, the start index of every edge; empty for fewer than two vertices."""
    return F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(F.array().cast("array<int>"))


def _pt(ring: Column, i: Column) -> tuple[Column, Column]:
    p = ring[i]
    return p["x"], p["y"]


def ring_area(ring: Column) -> Column:
    """Signed shoelace area of a closed ring (first vertex = last), relative to its first vertex."""
    x0, y0 = _pt(ring, F.lit(0))

    def term(acc, i):
        xi, yi = _pt(ring, i)
        xj, yj = _pt(ring, i + 1)
        return acc + ((xi - x0) * (yj - y0) - (xj - x0) * (yi - y0))

    return F.aggregate(edge_indices(ring), F.lit(0.0), term) / 2


def polygon_inner_point(rings: Column) -> tuple[Column, Column]:
    """A point strictly inside a polygon, concave ones and those with holes included.

    It lies on a horizontal line between the two lowest different heights of
    vertices, halfway between the first two edges that the line crosses.
    """
    heights = F.array_sort(F.array_distinct(F.transform(F.flatten(rings), lambda p: p["y"])))
    y = (F.get(heights, F.lit(0)) + F.get(heights, F.lit(1))) / 2

    def crossings(ring: Column) -> Column:
        def crossing(i: Column) -> Column:
            (ax, ay), (bx, by) = _pt(ring, i), _pt(ring, i + 1)
            return F.when((ay > y) != (by > y), ax + (y - ay) * (bx - ax) / (by - ay))

        return F.transform(edge_indices(ring), crossing)

    xs = F.array_sort(F.filter(F.flatten(F.transform(rings, crossings)), lambda x: x.isNotNull()))
    return (F.get(xs, F.lit(0)) + F.get(xs, F.lit(1))) / 2, y


def ring_centroid(ring: Column) -> tuple[Column, Column]:
    """Area centroid (x, y) of a closed ring."""
    x0, y0 = _pt(ring, F.lit(0))

    def acc_fn(acc, i):
        xi, yi = _pt(ring, i)
        xj, yj = _pt(ring, i + 1)
        ax, ay, bx, by = xi - x0, yi - y0, xj - x0, yj - y0
        cr = ax * by - bx * ay
        return F.struct((acc["sx"] + (ax + bx) * cr).alias("sx"), (acc["sy"] + (ay + by) * cr).alias("sy"))

    sums = F.aggregate(
        edge_indices(ring),
        F.struct(F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy")),
        acc_fn,
    )
    a = ring_area(ring)
    return x0 + sums["sx"] / (6 * a), y0 + sums["sy"] / (6 * a)


def polygon_area(rings: Column) -> Column:
    """Area within the first ring, holes (all others) left out."""
    areas = F.transform(rings, lambda ring: F.abs(ring_area(ring)))
    return 2 * areas[0] - F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a)


def polygon_centroid(rings: Column) -> tuple[Column, Column]:
    """Area centroid (x, y) of a polygon whose rings after the first are holes."""
    x0, y0 = ring_centroid(rings[0])
    area = F.abs(ring_area(rings[0]))

    def less_holes(whole: Column, axis: int) -> Column:
        moment = lambda acc, ring: acc + F.abs(ring_area(ring)) * (ring_centroid(ring)[axis] - whole)
        holes = F.aggregate(F.slice(rings, F.lit(2), F.size(rings)), F.lit(0.0), moment)
        return whole - holes / polygon_area(rings)

    alone = (F.size(rings) == 1) | (area == 0)
    return F.when(alone, x0).otherwise(less_holes(x0, 0)), F.when(alone, y0).otherwise(less_holes(y0, 1))


def point_on_ring(px: Column, py: Column, ring: Column) -> Column:
    """True when the point lies on an edge of the ring."""

    def on_edge(i):
        xi, yi = _pt(ring, i)
        xj, yj = _pt(ring, i + 1)
        return (
            (orient(xi, yi, xj, yj, px, py) == 0)
            & px.between(F.least(xi, xj), F.greatest(xi, xj))
            & py.between(F.least(yi, yj), F.greatest(yi, yj))
        )

    return F.exists(edge_indices(ring), on_edge)


def _crosses_odd(px: Column, py: Column, ring: Column) -> Column:
    """True when a ray from the point crosses the ring an odd number of times."""

    def cross(acc, i):
        xi, yi = _pt(ring, i)
        xj, yj = _pt(ring, i + 1)
        c = ((yi > py) != (yj > py)) & (px < (xj - xi) * (py - yi) / (yj - yi) + xi)
        return acc != F.coalesce(c, F.lit(False))

    return F.aggregate(edge_indices(ring), F.lit(False), cross)


def ring_bbox(ring: Column) -> tuple[Column, Column, Column, Column]:
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def circle_ring(x: Column, y: Column, radius: float, segments: int = 64) -> Column:
    """Closed polygon of `segments` sides around (x, y), vertex j at angle 2*pi*j/segments from east.

    The closing vertex repeats the first one exactly.
    """
    open_ring = F.transform(
        F.sequence(F.lit(0), F.lit(segments - 1)),
        lambda j: F.struct(
            (x + radius * F.cos(j * (2 * math.pi / segments))).alias("x"),
            (y + radius * F.sin(j * (2 * math.pi / segments))).alias("y"),
        ),
    )
    return F.concat(open_ring, F.slice(open_ring, 1, 1))


def point_in_polygon(px: Column, py: Column, rings: Column) -> Column:
    """True when the point is inside a polygon with holes; of its boundary, left and lower sides count as inside."""
    return F.aggregate(rings, F.lit(False), lambda acc, ring: acc != _crosses_odd(px, py, ring))


def _on_boundary(px: Column, py: Column, rings: Column) -> Column:
    return F.exists(rings, lambda ring: point_on_ring(px, py, ring))


def point_in_polygon_strict(px: Column, py: Column, rings: Column) -> Column:
    """True when the point is inside a polygon with holes and not on its boundary."""
    return point_in_polygon(px, py, rings) & ~_on_boundary(px, py, rings)


def point_in_polygon_closed(px: Column, py: Column, rings: Column) -> Column:
    """True when the point is inside a polygon with holes or on its boundary."""
    return point_in_polygon(px, py, rings) | _on_boundary(px, py, rings)
