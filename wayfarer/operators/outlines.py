"""Merge polygons of one kind into districts with a single outline.

Edges are cut wherever another edge of the same kind meets them, so that two edges
are either the same piece of line or share no more than ends.  A piece is part of the
outline if exactly one side of it is covered: borders between merged polygons have both
sides covered, and pieces inside another polygon do too.  All of this happens between
neighbours on map tiles; only the outline pieces of a district meet in one task, which
links them into its closed rings.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geometry import orient, point_in_polygon, ring_area
from wayfarer.operators.dissolve import connected_components
from wayfarer.operators.lines import segment_cells
from wayfarer.operators.tiles import RINGS, polygons_in_tiles
from wayfarer.session import materialize


def _edges(polygons: DataFrame) -> DataFrame:
    """Edges of all rings (fid, kind, eid, ax, ay, bx, by) that have the polygon on their left; the first ring is the outer one."""
    rings = polygons.select("fid", "kind", F.posexplode("rings").alias("ring_no", "ring")).where(F.size("ring") > 3)
    turned = (ring_area(F.col("ring")) < 0) != (F.col("ring_no") > 0)
    rings = rings.withColumn("ring", F.when(turned, F.reverse("ring")).otherwise(F.col("ring")))
    ends = F.arrays_zip(F.slice("ring", F.lit(1), F.size("ring") - 1).alias("a"), F.slice("ring", F.lit(2), F.size("ring") - 1).alias("b"))
    edges = rings.select("fid", "kind", "ring_no", F.posexplode(ends).alias("n", "e"))
    edges = edges.select("fid", "kind", F.struct("fid", "ring_no", "n").alias("eid"), F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"), F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"))
    return edges.where("ax <> bx OR ay <> by")


def _meeting_points(a: tuple[Column, ...], b: tuple[Column, ...]) -> Column:
    """Points at which edge `b` cuts edge `a`: ends that touch it, or the place where they cross."""
    (ax, ay, bx, by), (cx, cy, dx, dy) = a, b
    o1, o2 = orient(ax, ay, bx, by, cx, cy), orient(ax, ay, bx, by, dx, dy)
    o3, o4 = orient(cx, cy, dx, dy, ax, ay), orient(cx, cy, dx, dy, bx, by)
    between = lambda x, y: x.between(F.least(ax, bx), F.greatest(ax, bx)) & y.between(F.least(ay, by), F.greatest(ay, by))
    at = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    touching = F.array(F.when((o1 == 0) & between(cx, cy), at(cx, cy)), F.when((o2 == 0) & between(dx, dy), at(dx, dy)))
    share = o1 / (o1 - o2)
    crossing = F.when(F.signum(o1) * F.signum(o2) * F.signum(o3) * F.signum(o4) > 0, F.when(F.signum(o1) != F.signum(o2), at(cx + share * (dx - cx), cy + share * (dy - cy))))
    return F.filter(F.concat(touching, F.array(crossing)), lambda p: p.isNotNull())


def _pieces(edges: DataFrame, size: float) -> DataFrame:
    """Edges cut where others of their kind meet them: fid, kind and the ends s and e of each piece."""
    ends = ("ax", "ay", "bx", "by")
    cells = segment_cells(edges, size)
    other = cells.select("kind", "cx", "cy", F.col("eid").alias("other"), *(F.col(c).alias(f"o_{c}") for c in ends))
    pairs = cells.join(other, ["kind", "cx", "cy"]).where(F.col("eid") != F.col("other"))
    own, its = tuple(F.col(c) for c in ends), tuple(F.col(f"o_{c}") for c in ends)
    # Both edges of a crossing must give the same point, so it is always worked out from the same one.
    first = F.col("eid") < F.col("other")
    a = tuple(F.when(first, x).otherwise(y) for x, y in zip(own, its))
    b = tuple(F.when(first, y).otherwise(x) for x, y in zip(own, its))
    both = F.concat(_meeting_points(a, b), _meeting_points(b, a))
    on_own = lambda p: p["x"].between(F.least("ax", "bx"), F.greatest("ax", "bx")) & p["y"].between(F.least("ay", "by"), F.greatest("ay", "by"))
    cuts = pairs.select("eid", F.explode(F.filter(both, on_own)).alias("p")).groupBy("eid").agg(F.collect_set("p").alias("cuts"))
    along = lambda p: F.struct(((p["x"] - F.col("ax")) * (F.col("bx") - F.col("ax")) + (p["y"] - F.col("ay")) * (F.col("by") - F.col("ay"))).alias("t"), p["x"].alias("x"), p["y"].alias("y"))
    point = lambda x, y: F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    stops = F.array_sort(F.transform(F.array_distinct(F.concat(F.array(point("ax", "ay"), point("bx", "by")), F.coalesce("cuts", F.array().cast("array<struct<x:double,y:double>>")))), along))
    cut = edges.join(cuts, "eid", "left").withColumn("stops", stops)
    cut = cut.select("fid", "kind", F.explode(F.arrays_zip(F.slice("stops", F.lit(1), F.size("stops") - 1).alias("s"), F.slice("stops", F.lit(2), F.size("stops") - 1).alias("e"))).alias("i"))
    return cut.select("fid", "kind", F.struct("i.s.x", "i.s.y").alias("s"), F.struct("i.e.x", "i.e.y").alias("e"))


def link_rings(starts: np.ndarray, ends: np.ndarray) -> list[list[tuple[float, float]]]:
    """Closed rings from edges that have the shape on their left; where several go on, the ring turns left as sharply as it can."""
    leaving: dict[tuple[float, float], list[tuple[float, float]]] = {}
    for s, e in zip(map(tuple, starts.tolist()), map(tuple, ends.tolist())):
        leaving.setdefault(s, []).append(e)
    rings = []
    for first in sorted(leaving):
        while leaving[first]:
            ring = [first, leaving[first].pop()]
            while ring[-1] != first:
                (px, py), (x, y) = ring[-2:]
                back = math.atan2(py - y, px - x)
                choices = leaving[x, y]
                turn = [(back - math.atan2(q[1] - y, q[0] - x)) % (2 * math.pi) or 2 * math.pi for q in choices]
                ring.append(choices.pop(turn.index(min(turn))))
            rings.append(ring)
    return rings


def merged_districts(polygons: DataFrame, size: float = 1000.0) -> DataFrame:
    """Districts of polygons (fid, kind, rings) of one kind that overlap or share some length of border, also by way of others.

    Returns district_id (the lowest fid), kind, n_features, area_m2, perimeter_m and shape.
    Null is a kind of its own.  A corner in common joins nobody.  Coordinates are compared
    as stored, so borders that don't meet exactly stay apart.
    """
    polygons = polygons.withColumn("kind", F.struct(F.col("kind").isNull().alias("none"), F.coalesce("kind", F.lit("")).alias("name")))  # nulls would not join
    pieces = materialize(_pieces(_edges(polygons), size))
    forward = F.col("s") < F.col("e")
    low, high = F.least("s", "e"), F.greatest("s", "e")
    lines = materialize(pieces.groupBy("kind", low.alias("low"), high.alias("high")).agg(
        F.max(forward).alias("left"), F.max(~forward).alias("right"), F.collect_set("fid").alias("owners")))

    # Pieces of line inside other polygons of their kind.
    px, py = (F.col("low.x") + F.col("high.x")) / 2, (F.col("low.y") + F.col("high.y")) / 2
    middles = lines.select("kind", "low", "high", "owners", px.alias("px"), py.alias("py"), F.floor(px / size).alias("tx"), F.floor(py / size).alias("ty"))
    covers = middles.join(polygons_in_tiles(polygons.select("fid", "kind", "rings"), size), ["kind", "tx", "ty"])
    covers = covers.where(~F.array_contains("owners", F.col("fid")) & point_in_polygon(F.col("px"), F.col("py"), F.col("rings")))
    inside = materialize(covers.select("kind", "low", "high", F.col("owners")[0].alias("owner"), "fid"))

    together = lines.where(F.size("owners") > 1).select(F.col("owners")[0].alias("a"), F.explode("owners").alias("b")).where("a <> b")
    links = together.union(inside.select("owner", "fid")).distinct()
    member = connected_components(polygons.select(F.col("fid").alias("pid")), links).withColumnRenamed("pid", "fid")

    outline = lines.where("left <> right").join(inside, ["kind", "low", "high"], "left_anti")
    outline = outline.select(F.col("owners")[0].alias("fid"), F.when(F.col("left"), F.col("low")).otherwise(F.col("high")).alias("s"), F.when(F.col("left"), F.col("high")).otherwise(F.col("low")).alias("e"))
    outline = outline.join(member, "fid").select("component", F.col("s.x").alias("sx"), F.col("s.y").alias("sy"), F.col("e.x").alias("ex"), F.col("e.y").alias("ey"))

    def linked(edges: pd.DataFrame) -> pd.DataFrame:
        starts, ends = edges[["sx", "sy"]].to_numpy(), edges[["ex", "ey"]].to_numpy()
        a, b = starts - starts[0], ends - starts[0]
        area = float((a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]).sum() / 2)
        rings = [[{"x": x, "y": y} for x, y in ring] for ring in link_rings(starts, ends)]
        return pd.DataFrame({"component": edges["component"][:1], "area_m2": area, "perimeter_m": float(np.hypot(*(b - a).T).sum()), "shape": [rings]})

    shapes = outline.groupBy("component").applyInPandas(linked, f"component long, area_m2 double, perimeter_m double, shape {RINGS}")
    kinds = polygons.join(member, "fid").groupBy("component").agg(F.first("kind").alias("kind"), F.count("*").alias("n_features"))
    return kinds.join(shapes, "component").select(
        F.col("component").alias("district_id"), F.when(~F.col("kind.none"), F.col("kind.name")).alias("kind"), "n_features", "area_m2", "perimeter_m", "shape")
