"""Polylines as Spark tables: building, segments, locating points and walking along measures.

A line is one row with an ordered `coords array<struct<x,y>>`.  For joins it
is exploded into a segment table with each segment's start measure `m0` (the
distance along the line from its first vertex).  Nearest-segment search is a
grid equi-join: segments are keyed by every grid cell their bounding box
touches, points by the 3x3 cells around them.  A hit closer than one cell
size is provably the nearest; the few points without such a hit fall back to
an exact scan of their own line only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.projection import lonlat_to_utm


def build_polylines(vertices: DataFrame, key: str, order: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """One row per `key` with `coords` ordered by `order`, `n_points` and `length_m`; fewer than two vertices dropped."""
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(x).alias("_x"), F.col(y).alias("_y"))))
    lines = vertices.groupBy(key).agg(ordered.alias("_v"))
    coords = F.transform("_v", lambda v: F.struct(v["_x"].alias("x"), v["_y"].alias("y")))
    lines = lines.select(key, coords.alias("coords")).withColumn("n_points", F.size("coords").cast("int"))
    lines = lines.where(F.col("n_points") >= 2)
    return lines.withColumn("length_m", polyline_length(F.col("coords")))


def polyline_length(coords: Column) -> Column:
    """Sum of straight segment lengths of a coordinate array."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(coords) - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc
        + F.when(
            i < F.size(coords),
            F.hypot(coords[i]["x"] - coords[i - 1]["x"], coords[i]["y"] - coords[i - 1]["y"]),
        ).otherwise(F.lit(0.0)),
    )


def route_polylines(shapes: DataFrame) -> DataFrame:
    """Projected line per shape_id, vertices by shape_pt_sequence (ties: lower latitude, then longitude)."""
    x, y = lonlat_to_utm(F.col("shape_pt_lon"), F.col("shape_pt_lat"))
    v = shapes.select("shape_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon", x.alias("x"), y.alias("y"))
    return build_polylines(v, "shape_id", ["shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"]).select(
        "shape_id", "n_points", "length_m", "coords"
    )


def line_segments(lines: DataFrame, key: str) -> DataFrame:
    """Segment table: key, seg (index), ax, ay, bx, by, seg_len, m0 (start measure)."""
    seg = lines.select(
        key, F.posexplode(F.arrays_zip(F.slice("coords", 1, F.size("coords") - 1).alias("a"),
                                       F.slice("coords", 2, F.size("coords")).alias("b"))).alias("seg", "p")
    ).select(
        key, "seg", F.col("p.a.x").alias("ax"), F.col("p.a.y").alias("ay"), F.col("p.b.x").alias("bx"),
        F.col("p.b.y").alias("by"),
    )
    seg = seg.withColumn("seg_len", F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")))
    w = Window.partitionBy(key).orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    return seg.withColumn("m0", F.coalesce(F.sum("seg_len").over(w), F.lit(0.0)))


def _project_onto_segment(px: Column, py: Column) -> tuple[Column, Column, Column, Column]:
    """(t, qx, qy, dist) of the closest point of segment (ax,ay)-(bx,by) to (px, py)."""
    dx = F.col("bx") - F.col("ax")
    dy = F.col("by") - F.col("ay")
    len2 = dx * dx + dy * dy
    raw = ((px - F.col("ax")) * dx + (py - F.col("ay")) * dy) / len2
    t = F.when(len2 > 0, F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    qx = F.col("ax") + t * dx
    qy = F.col("ay") + t * dy
    return t, qx, qy, F.hypot(px - qx, py - qy)


def _cells_of_box(x0: Column, y0: Column, x1: Column, y1: Column, size: float) -> Column:
    """All (cx, cy) grid cells a box touches."""
    return F.flatten(
        F.transform(
            F.sequence(F.floor(F.least(x0, x1) / size), F.floor(F.greatest(x0, x1) / size)),
            lambda cx: F.transform(
                F.sequence(F.floor(F.least(y0, y1) / size), F.floor(F.greatest(y0, y1) / size)),
                lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")),
            ),
        )
    )


def neighbour_cells(px: Column, py: Column, size: float, reach: int = 1) -> Column:
    """The (2*reach+1)^2 grid cells around a point's cell."""
    cx = F.floor(px / size)
    cy = F.floor(py / size)
    return F.flatten(F.transform(
        F.sequence(cx - reach, cx + reach),
        lambda i: F.transform(F.sequence(cy - reach, cy + reach), lambda j: F.struct(i.alias("cx"), j.alias("cy")))))


def segment_cells(segments: DataFrame, size: float) -> DataFrame:
    """Segments keyed by each grid cell their bounding box touches."""
    return segments.select(
        "*", F.explode(_cells_of_box(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), size)).alias("cell")
    ).select("*", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy")).drop("cell")


def locate_on_lines(points: DataFrame, segments: DataFrame, keys: list[str], point_id: list[str],
                    cell: float = 250.0) -> DataFrame:
    """For each point (with px, py), the closest point on the segments sharing its `keys`.

    Returns point_id columns, keys, measure_m (lowest on equal distance), offset_m, qx, qy.
    Exact: grid candidates settle points nearer than `cell`; the rest scan their line.
    """
    seg_cols = ["seg", "ax", "ay", "bx", "by", "seg_len", "m0"]
    pts = points.select(*point_id, *[k for k in keys if k not in point_id], "px", "py")

    def best(joined: DataFrame) -> DataFrame:
        t, qx, qy, dist = _project_onto_segment(F.col("px"), F.col("py"))
        scored = joined.select(
            *point_id, *[k for k in keys if k not in point_id],
            F.struct(dist.alias("d"), (F.col("m0") + t * F.col("seg_len")).alias("m"), qx.alias("qx"),
                     qy.alias("qy")).alias("c"),
        )
        return scored.groupBy(*point_id, *[k for k in keys if k not in point_id]).agg(F.min("c").alias("c"))

    near_pts = pts.select("*", F.explode(neighbour_cells(F.col("px"), F.col("py"), cell)).alias("cell")).select(
        "*", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy")
    ).drop("cell")
    near_segs = segment_cells(segments.select(*keys, *seg_cols), cell)
    first = best(near_pts.join(near_segs, [*keys, "cx", "cy"]))
    settled = first.where(F.col("c.d") < cell)
    rest = pts.join(settled.select(*point_id, *[k for k in keys if k not in point_id]),
                    [*point_id, *[k for k in keys if k not in point_id]], "left_anti")
    fallback = best(rest.join(segments.select(*keys, *seg_cols), keys))
    out = settled.unionByName(fallback)
    return out.select(
        *point_id, *[k for k in keys if k not in point_id], F.col("c.m").alias("measure_m"),
        F.col("c.d").alias("offset_m"), F.col("c.qx").alias("qx"), F.col("c.qy").alias("qy"),
    )


def points_at_measures(points: DataFrame, segments: DataFrame, key: str, lengths: DataFrame,
                       bucket: float = 200.0) -> DataFrame:
    """x, y of the point at `measure_m` along the line `key`, clamped to the line's ends.

    Segments are keyed by every measure bucket they span, so the lookup is an
    equi-join on (key, bucket) followed by a range test.
    """
    p = points.join(lengths.select(key, "length_m"), key).withColumn(
        "_m", F.least(F.greatest(F.col("measure_m"), F.lit(0.0)), F.col("length_m"))
    ).withColumn("_b", F.floor(F.col("_m") / bucket))
    s = segments.select(
        key, "seg", "ax", "ay", "bx", "by", "seg_len", "m0",
        F.explode(F.sequence(F.floor(F.col("m0") / bucket), F.floor((F.col("m0") + F.col("seg_len")) / bucket))).alias("_b"),
    )
    j = p.join(s, [key, "_b"]).where((F.col("_m") >= F.col("m0")) & (F.col("_m") <= F.col("m0") + F.col("seg_len")))
    frac = F.when(F.col("seg_len") > 0, (F.col("_m") - F.col("m0")) / F.col("seg_len")).otherwise(F.lit(0.0))
    j = j.withColumn("_x", F.col("ax") + frac * (F.col("bx") - F.col("ax"))).withColumn(
        "_y", F.col("ay") + frac * (F.col("by") - F.col("ay"))
    )
    base = [c for c in points.columns]
    pick = j.groupBy(*base).agg(F.min(F.struct("seg", "_x", "_y")).alias("_p"))
    return pick.select(*base, F.col("_p._x").alias("x"), F.col("_p._y").alias("y"))
