"""Dissolve: merge polygon pieces by key, optionally one row per connected part.

Two pieces with the same key are connected when their boundaries share a
stretch of positive length (collinear, overlapping edges), found with a grid
equi-join of edges.  To find connected parts, every piece's neighbours are linked to
the least of them, first those above the piece and then those below, until each part
is a star around its least piece.  That takes few rounds, however long a chain is.
Links are stored as a table every round: a checkpoint would carry the optimizer's
constraints on, and these multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geometry import orient, polygon_area
from wayfarer.operators.lines import _cells_of_box
from wayfarer.operators.spatial import ring_edges
from wayfarer.session import stored_table


def shared_boundary_pairs(polys: DataFrame, key: str, cell: float = 500.0) -> DataFrame:
    """(a, b) piece ids with the same key whose boundaries share a stretch of positive length."""
    e = ring_edges(polys.select(F.col("pid"), key, "rings"), "pid").join(polys.select("pid", key), "pid")
    e = e.select("*", F.explode(_cells_of_box(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), cell)).alias("c")
                 ).select("*", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).drop("c")
    a = e.select(F.col("pid").alias("a"), key, "cx", "cy", *[F.col(c).alias(f"{c}1") for c in ("ax", "ay", "bx", "by")])
    b = e.select(F.col("pid").alias("b"), key, "cx", "cy", *[F.col(c).alias(f"{c}2") for c in ("ax", "ay", "bx", "by")])
    j = a.join(b, [key, "cx", "cy"]).where(F.col("a") != F.col("b"))
    col = (orient(F.col("ax1"), F.col("ay1"), F.col("bx1"), F.col("by1"), F.col("ax2"), F.col("ay2")) == 0) & (
        orient(F.col("ax1"), F.col("ay1"), F.col("bx1"), F.col("by1"), F.col("bx2"), F.col("by2")) == 0)
    horizontal = F.abs(F.col("bx1") - F.col("ax1")) >= F.abs(F.col("by1") - F.col("ay1"))

    def overlap(p1, q1, p2, q2):
        return F.least(F.greatest(p1, q1), F.greatest(p2, q2)) - F.greatest(F.least(p1, q1), F.least(p2, q2))

    ov = F.when(horizontal, overlap(F.col("ax1"), F.col("bx1"), F.col("ax2"), F.col("bx2"))).otherwise(
        overlap(F.col("ay1"), F.col("by1"), F.col("ay2"), F.col("by2")))
    return j.where(col & (ov > 0)).select("a", "b").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(pid, component) with component = the least pid of its connected part."""
    upper, lower = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored_table(edges.where("a <> b").select(upper, lower).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = stored_table(below.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        same = hung.join(links, ["a", "b"], "left_anti").isEmpty() and hung.count() == links.count()
        links = hung
        if same:
            return nodes.select("pid").join(links.toDF("pid", "least"), "pid", "left").select(
                "pid", F.coalesce("least", "pid").alias("component"))


def dissolve_polygons(polys: DataFrame, key: str, sum_cols: tuple[str, ...] = (), single_part: bool = True
                      ) -> DataFrame:
    """Per key (and connected part): pieces, summed area and summed attributes.

    `polys` has pid, key (text), rings and the `sum_cols`.  Pieces without a key form a group of their own.
    """
    polys = polys.withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit("")))  # null keys would not join
    p = polys.withColumn("area_m2", polygon_area(F.col("rings")))
    if single_part:
        comp = connected_components(p.select("pid"), shared_boundary_pairs(p, key))
        p = p.join(comp, "pid")
        group = [key, F.col("component").alias("part_id")]
    else:
        group = [key]
    aggs = [F.count(F.lit(1)).alias("n_pieces"), F.sum("area_m2").alias("area_m2")]
    aggs += [F.sum(c).alias(f"sum_{c}") for c in sum_cols]
    return p.groupBy(*group).agg(*aggs).withColumn(key, F.when(F.col(key) != "", F.expr(f"substring(`{key}`, 2)")))
