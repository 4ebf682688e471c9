"""Spatial joins on plain coordinate columns.

Every spatial predicate is evaluated after an equi-join on grid cells, so
Spark plans hash or sort-merge joins instead of nested loops: features are
keyed by each cell their bounding box touches, probe points by their cell (or
the 3x3 block around it for distance searches whose radius is one cell).
Pairs found in several cells are merged by the aggregation that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geometry import (
    point_in_polygon_closed,
    point_in_polygon_strict,
    polygon_inner_point,
    ring_bbox,
    segments_intersect,
)
from wayfarer.operators.lines import _cells_of_box, neighbour_cells


def layer(features: DataFrame, name: str) -> DataFrame:
    """Rows of one map layer."""
    return features.where(F.col("layer") == name)


def polygons(features: DataFrame, name: str) -> DataFrame:
    """Polygon layer rows with their `rings`, the outer one (`ring`) and its bounding box."""
    p = layer(features, name).where(F.col("geom_kind") == "Polygon").withColumn("rings", F.col("coords"))
    p = p.withColumn("ring", F.col("coords").getItem(0))
    x0, y0, x1, y1 = ring_bbox(F.col("ring"))
    return p.withColumn("bx0", x0).withColumn("by0", y0).withColumn("bx1", x1).withColumn("by1", y1)


def ring_edges(polys: DataFrame, id_col: str) -> DataFrame:
    """One row per edge of all `rings`: id, i (place in its ring), ax, ay, bx, by."""
    e = polys.select(id_col, F.explode("rings").alias("ring")).select(
        id_col,
        F.posexplode(F.arrays_zip(F.slice("ring", 1, F.size("ring") - 1).alias("a"),
                                  F.slice("ring", 2, F.size("ring")).alias("b"))).alias("i", "p"),
    ).where(F.col("p.b").isNotNull())
    return e.select(id_col, "i", F.col("p.a.x").alias("ax"), F.col("p.a.y").alias("ay"),
                    F.col("p.b.x").alias("bx"), F.col("p.b.y").alias("by"))


def _edge_cells(edges: DataFrame, cell: float) -> DataFrame:
    return edges.select(
        "*", F.explode(_cells_of_box(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), cell)).alias("c")
    ).select("*", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).drop("c")


def zone_adjacency(zones: DataFrame, cell: float = 500.0) -> DataFrame:
    """Ordered pairs (zone_a, zone_b) of different zones whose boundaries meet and interiors do not overlap.

    `zones` has zone_id and rings.  Boundaries meet when any two edges share a
    point (a shared corner suffices).  Interiors overlap when two edges cross
    properly, or a probe point of one zone (a vertex, an edge midpoint or a point
    inside it) lies strictly inside the other.
    """
    edges = _edge_cells(ring_edges(zones, "zone_id"), cell)
    a = edges.select(*[F.col(c).alias(f"{c}_a") for c in ["zone_id", "ax", "ay", "bx", "by"]], "cx", "cy")
    b = edges.select(*[F.col(c).alias(f"{c}_b") for c in ["zone_id", "ax", "ay", "bx", "by"]], "cx", "cy")
    j = a.join(b, ["cx", "cy"]).where(F.col("zone_id_a") != F.col("zone_id_b"))
    touch, proper = segments_intersect(
        (F.col("ax_a"), F.col("ay_a")), (F.col("bx_a"), F.col("by_a")),
        (F.col("ax_b"), F.col("ay_b")), (F.col("bx_b"), F.col("by_b")),
    )
    pairs = j.groupBy(F.col("zone_id_a").alias("zone_a"), F.col("zone_id_b").alias("zone_b")).agg(
        F.max(touch.cast("int")).alias("touch"), F.max(proper.cast("int")).alias("cross")
    ).where(F.col("touch") == 1)
    cx, cy = polygon_inner_point(F.col("rings"))
    corners = ring_edges(zones, "zone_id").select("zone_id", F.explode(F.array(
        F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")),
        F.struct(((F.col("ax") + F.col("bx")) / 2).alias("x"), ((F.col("ay") + F.col("by")) / 2).alias("y")))).alias("p"))
    inner = zones.select("zone_id", F.struct(cx.alias("x"), cy.alias("y")).alias("p"))
    probes = corners.unionByName(inner).select("zone_id", F.col("p.x").alias("px"), F.col("p.y").alias("py"))
    rings = zones.select(F.col("zone_id").alias("other"), F.col("rings").alias("other_rings"))
    cand = pairs.where(F.col("cross") == 0).select("zone_a", "zone_b")
    forward = cand.join(probes.withColumnRenamed("zone_id", "zone_a"), "zone_a").join(
        rings.withColumnRenamed("other", "zone_b"), "zone_b"
    )
    backward = cand.join(probes.withColumnRenamed("zone_id", "zone_b"), "zone_b").join(
        rings.withColumnRenamed("other", "zone_a"), "zone_a"
    )
    inside = F.max(point_in_polygon_strict(F.col("px"), F.col("py"), F.col("other_rings")).cast("int"))
    overlap = forward.unionByName(backward).groupBy("zone_a", "zone_b").agg(inside.alias("overlap"))
    return cand.join(overlap.where(F.col("overlap") == 1), ["zone_a", "zone_b"], "left_anti").select(
        "zone_a", "zone_b"
    )


def points_in_polygons(points: DataFrame, polys: DataFrame, pid: str, poly_cols: list[str], cell: float = 500.0
                       ) -> DataFrame:
    """(pid, poly_cols...) for every polygon holding the point, boundary included.

    `points` has pid, px, py; `polys` has rings, bounding box and `poly_cols`.
    """
    pc = polys.select(
        *poly_cols, "rings",
        F.explode(_cells_of_box(F.col("bx0"), F.col("by0"), F.col("bx1"), F.col("by1"), cell)).alias("c"),
    ).select(*poly_cols, "rings", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
    pts = points.select(pid, "px", "py", F.floor(F.col("px") / cell).alias("cx"), F.floor(F.col("py") / cell).alias("cy"))
    j = pts.join(pc, ["cx", "cy"])
    return j.where(point_in_polygon_closed(F.col("px"), F.col("py"), F.col("rings"))).select(pid, *poly_cols)


def count_within(points: DataFrame, targets: DataFrame, pid: str, radius: float) -> DataFrame:
    """(pid, n) with n = targets (tx, ty rows) at distance <= radius; points without any get 0."""
    p = points.select(pid, "px", "py", F.explode(neighbour_cells(F.col("px"), F.col("py"), radius)).alias("c")).select(
        pid, "px", "py", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")
    )
    t = targets.select("tx", "ty", F.floor(F.col("tx") / radius).alias("cx"), F.floor(F.col("ty") / radius).alias("cy"))
    near = p.join(t, ["cx", "cy"]).where(F.hypot(F.col("px") - F.col("tx"), F.col("py") - F.col("ty")) <= radius)
    counts = near.groupBy(pid).agg(F.count(F.lit(1)).alias("n"))
    return points.select(pid).distinct().join(counts, pid, "left").select(pid, F.coalesce("n", F.lit(0)).alias("n"))
