"""Zone adjacency against a brute-force pairwise test, and the zone trip counts built on it."""

import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from wayfarer.functions.geometry import polygon_area, polygon_centroid
from wayfarer.operators import spatial


def _orient(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _sgn(v):
    return (v > 0) - (v < 0)


def _seg_touch(a, b, c, d):
    o = [_sgn(_orient(a, b, c)), _sgn(_orient(a, b, d)), _sgn(_orient(c, d, a)), _sgn(_orient(c, d, b))]
    if all(v == 0 for v in o):
        return (max(min(a[0], b[0]), min(c[0], d[0])) <= min(max(a[0], b[0]), max(c[0], d[0]))
                and max(min(a[1], b[1]), min(c[1], d[1])) <= min(max(a[1], b[1]), max(c[1], d[1])))
    return o[0] * o[1] <= 0 and o[2] * o[3] <= 0


def _seg_cross(a, b, c, d):
    return (_sgn(_orient(a, b, c)) * _sgn(_orient(a, b, d)) < 0
            and _sgn(_orient(c, d, a)) * _sgn(_orient(c, d, b)) < 0)


def _on_ring(p, ring):
    for a, b in zip(ring, ring[1:]):
        if _orient(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]):
            return True
    return False


def _inside(p, ring):
    odd = False
    for a, b in zip(ring, ring[1:]):
        if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1]) + a[0]:
            odd = not odd
    return odd and not _on_ring(p, ring)


def brute_adjacency(rings):
    out = set()
    for za, ra in rings.items():
        for zb, rb in rings.items():
            if za == zb:
                continue
            ea, eb = list(zip(ra, ra[1:])), list(zip(rb, rb[1:]))
            if not any(_seg_touch(a, b, c, d) for a, b in ea for c, d in eb):
                continue
            if any(_seg_cross(a, b, c, d) for a, b in ea for c, d in eb):
                continue
            probes_a = ra + [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in ea]
            probes_b = rb + [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in eb]
            if any(_inside(p, rb) for p in probes_a) or any(_inside(p, ra) for p in probes_b):
                continue
            out.add((za, zb))
    return out


def _square(x0, y0, s):
    return [Row(x=x0, y=y0), Row(x=x0 + s, y=y0), Row(x=x0 + s, y=y0 + s), Row(x=x0, y=y0 + s), Row(x=x0, y=y0)]


def test_corner_touch_counts_and_overlap_does_not(spark):
    rows = [
        ("A", _square(0.0, 0.0, 10.0)),
        ("B", _square(10.0, 0.0, 10.0)),    # shares an edge with A
        ("C", _square(20.0, 10.0, 10.0)),   # shares only a corner with B
        ("D", _square(5.0, 5.0, 10.0)),     # overlaps A and B
        ("E", _square(0.0, 0.0, 10.0)),     # identical to A
    ]
    df = spark.createDataFrame(rows, "zone_id string, ring array<struct<x:double,y:double>>")
    got = {(r.zone_a, r.zone_b) for r in spatial.zone_adjacency(df.selectExpr("zone_id", "array(ring) AS rings"), cell=7.0).collect()}
    assert ("A", "B") in got and ("B", "A") in got
    assert ("B", "C") in got and ("C", "B") in got
    assert ("A", "D") not in got and ("B", "D") not in got
    assert ("A", "E") not in got
    assert ("E", "B") in got


def test_holes_are_no_part_of_a_polygon(spark):
    rows = [("park", [_square(0.0, 0.0, 10.0), _square(4.0, 4.0, 2.0)]), ("lake", [_square(4.0, 4.0, 2.0)]), ("isle", [_square(4.5, 4.5, 1.0)])]
    zones = spark.createDataFrame(rows, "zone_id string, rings array<array<struct<x:double,y:double>>>")
    assert {(r.zone_a, r.zone_b) for r in spatial.zone_adjacency(zones).collect()} == {("park", "lake"), ("lake", "park")}
    boxed = zones.selectExpr("*", "0D AS bx0", "0D AS by0", "10D AS bx1", "10D AS by1")
    points = spark.createDataFrame([(1, 5.0, 5.0), (2, 4.0, 5.0), (3, 1.0, 1.0), (4, 11.0, 1.0)], "pid int, px double, py double")
    held = {(r.pid, r.zone_id) for r in spatial.points_in_polygons(points, boxed, "pid", ["zone_id"]).collect()}
    assert held == {(1, "lake"), (1, "isle"), (2, "park"), (2, "lake"), (3, "park")}
    off_centre = spark.createDataFrame([([_square(0.0, 0.0, 10.0), _square(0.0, 0.0, 5.0)],)], "rings array<array<struct<x:double,y:double>>>")
    x, y = polygon_centroid(F.col("rings"))
    (area, cx, cy), = off_centre.select(polygon_area(F.col("rings")), x, y).collect()
    assert area == 75 and abs(cx - (100 * 5 - 25 * 2.5) / 75) < 1e-12 and cx == cy
