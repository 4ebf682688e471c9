"""Trail suitability scoring over overlaid map layers.

A location scores ownership (inside a county named as the owner), population
density (census blocks), nearby points of interest (within a catchment
radius) and land use.  Trails are cut wherever any of those inputs can
change along them: at polygon edges and at catchment circles.  Each piece is
scored at its midpoint, so scores are exact per piece and covered length is
conserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.geometry import circle_ring, polygon_centroid, ring_area
from wayfarer.operators.coverage import PIECE, pieces_by_holder
from wayfarer.operators.lines import _cells_of_box, neighbour_cells
from wayfarer.operators.spatial import count_within, layer, points_in_polygons, polygons, ring_edges
from wayfarer.session import materialize

CATCHMENT_M = 804.672  # half a mile
OWNER_COUNTY = "Scott"

# Density class limits (people per unit area): first limit not exceeded gives score 1..5.
DENSITY_LIMITS = [0.0, 127.86, 1153.93, 2067.72, 14145.72]
# Points of interest within the catchment: first limit not exceeded gives score 1..5.
POI_LIMITS = [3, 6, 9, 12, 24]
# Covered trail length in metres: first limit not exceeded gives score 5, 4, 3, 2, 1.
LENGTH_LIMITS = [344.979553, 549.762013, 875.750044, 1474.132243, 4405.65987]
# Land-use labels by score.
LAND_USE_SCORES = {
    1: ["Major Highway", "Major Railway", "Airport or Airstrip", "Open Water"],
    2: ["Mixed Use Industrial", "Industrial or Utility", "Extractive"],
    3: ["Agricultural", "Farmstead", "Mixed Use Commercial", "Office", "Single Family Detached"],
    4: ["Seasonal/Vacation", "Single Family Attached", "Manufactured Housing Park", "Golf Course",
        "Retail and Other Commercial"],
    5: ["Undeveloped", "Park, Recreational, or Preserve", "Institutional", "Mixed Use Residential", "Multifamily"],
}


def classify_breaks(value: Column, limits: list[float], scores: list[int]) -> Column:
    """Score of the first limit the value does not exceed; NULL past the last or for NULL."""
    expr = None
    for lim, sc in zip(limits, scores):
        cond = value <= lim
        expr = F.when(cond, F.lit(sc)) if expr is None else expr.when(cond, F.lit(sc))
    return expr.cast("int")


def land_use_score(label: Column) -> Column:
    pairs = [(lab, sc) for sc, labs in LAND_USE_SCORES.items() for lab in labs]
    m = F.create_map(*[x for lab, sc in pairs for x in (F.lit(lab), F.lit(sc))])
    return m[label].cast("int")


def poi_buffers(pois: DataFrame, radius: float = CATCHMENT_M, segments: int = 64) -> DataFrame:
    """feature_id, 65-vertex catchment ring and its area for every POI row."""
    pt = F.col("coords")[0][0]
    ring = circle_ring(pt["x"], pt["y"], radius, segments)
    return pois.select("feature_id", ring.alias("ring")).withColumn("area_m2", F.abs(ring_area(F.col("ring"))))


def score_points(points: DataFrame, features: DataFrame, pid: str = "pid") -> DataFrame:
    """Suitability inputs and score at each point (pid, px, py).

    Returns pid, in_county, public_owned, density_score, poi_score, land_use_score,
    desc2020 and final_score.  On shared borders the lowest feature_id holds a point.
    """
    def holder(name: str, value: Column, alias: str) -> DataFrame:
        polys = polygons(features, name).withColumn(alias, value)
        hits = points_in_polygons(points, polys, pid, ["feature_id", alias])
        return hits.groupBy(pid).agg(F.min_by(F.col(alias), F.col("feature_id")).alias(alias),
                                     F.lit(True).alias(f"has_{name}"))

    county = holder("county", F.col("props")["CO_NAME"], "co_name")
    blocks = holder("census_blocks", F.col("props")["Density"].try_cast("double"), "density")
    land = holder("land_use", F.col("props")["DESC2020"], "desc2020")
    pois = layer(features, "pois").select(F.col("coords")[0][0]["x"].alias("tx"), F.col("coords")[0][0]["y"].alias("ty"))
    near = count_within(points, pois, pid, CATCHMENT_M)
    j = (
        points.select(pid).join(county, pid, "left").join(blocks, pid, "left").join(land, pid, "left")
        .join(near, pid, "left")
    )
    public = F.when(F.col("co_name") == OWNER_COUNTY, 5).otherwise(0)
    dens = classify_breaks(F.coalesce(F.col("density"), F.lit(0.0)), DENSITY_LIMITS, [1, 2, 3, 4, 5])
    poi = classify_breaks(F.coalesce(F.col("n"), F.lit(0)), POI_LIMITS, [1, 2, 3, 4, 5])
    lus = land_use_score(F.col("desc2020"))
    out = j.select(
        pid, F.coalesce(F.col("has_county"), F.lit(False)).alias("in_county"), public.cast("int").alias("public_owned"),
        dens.alias("density_score"), poi.alias("poi_score"), lus.alias("land_use_score"), "desc2020",
    )
    return out.withColumn(
        "final_score",
        (F.col("public_owned") + F.col("density_score") + F.col("poi_score") + F.col("land_use_score")).cast("int"),
    )


def parcel_suitability(features: DataFrame) -> DataFrame:
    """Score at the area centroid of every land-use polygon; points outside every county dropped."""
    lu = polygons(features, "land_use")
    cx, cy = polygon_centroid(F.col("rings"))
    pts = lu.select(F.col("feature_id").alias("pid"), cx.alias("px"), cy.alias("py"))
    scored = score_points(pts, features).where(F.col("in_county"))
    return scored.select(
        F.col("pid").alias("feature_id"), "desc2020", "public_owned", "density_score", "poi_score",
        "land_use_score", "final_score",
    )


def _segment_circle_params(px: Column, py: Column, qx: Column, qy: Column, cx: Column, cy: Column, r: float) -> Column:
    """Parameters t in (0, 1) where segment p->q crosses the circle of radius r around c."""
    dx, dy = qx - px, qy - py
    fx, fy = px - cx, py - cy
    a = dx * dx + dy * dy
    b = 2 * (fx * dx + fy * dy)
    c = fx * fx + fy * fy - r * r
    disc = b * b - 4 * a * c
    root = F.sqrt(F.greatest(disc, F.lit(0.0)))
    t1 = (-b - root) / (2 * a)
    t2 = (-b + root) / (2 * a)
    ok = (a > 0) & (disc >= 0)
    return F.when(ok, F.filter(F.array(t1, t2), lambda t: (t > 0) & (t < 1))).otherwise(F.array().cast("array<double>"))


def _segment_segment_param(px, py, qx, qy, ax, ay, bx, by) -> Column:
    """Parameter t in (0, 1) along p->q where it meets edge a-b (non-parallel); else NULL."""
    rx, ry = qx - px, qy - py
    sx, sy = bx - ax, by - ay
    den = rx * sy - ry * sx
    t = ((ax - px) * sy - (ay - py) * sx) / den
    u = ((ax - px) * ry - (ay - py) * rx) / den
    return F.when((den != 0) & (t > 0) & (t < 1) & (u >= 0) & (u <= 1), t)


def _at(t: str) -> Column:
    """The point at parameter `t` of segment (sx0, sy0)-(sx1, sy1), whose ends are kept as stored."""
    along = lambda a, b: F.when(F.col(t) == 1, F.col(b)).otherwise(F.col(a) + F.col(t) * (F.col(b) - F.col(a)))
    return F.struct(along("sx0", "sx1").alias("x"), along("sy0", "sy1").alias("y"))


def trail_pieces(trails: DataFrame, features: DataFrame, cell: float = 500.0) -> DataFrame:
    """Trail segments cut at every polygon edge and catchment circle: trail_id, seg, t0, px, py (midpoint), start, end, length_m."""
    tr = trails.select(F.col("feature_id").alias("trail_id"), F.col("coords")[0].alias("path"))
    segs = tr.select(
        "trail_id",
        F.posexplode(F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("a"),
                                  F.slice("path", 2, F.size("path")).alias("b"))).alias("seg", "p"),
    ).select("trail_id", "seg", F.col("p.a.x").alias("sx0"), F.col("p.a.y").alias("sy0"),
             F.col("p.b.x").alias("sx1"), F.col("p.b.y").alias("sy1"))
    seg_cells = segs.select(
        "*", F.explode(_cells_of_box(F.col("sx0"), F.col("sy0"), F.col("sx1"), F.col("sy1"), cell)).alias("c")
    ).select("*", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).drop("c")
    edges = None
    for name in ("county", "census_blocks", "land_use"):
        e = ring_edges(polygons(features, name).withColumnRenamed("feature_id", "poly_id"), "poly_id")
        edges = e if edges is None else edges.unionByName(e)
    edge_cells = edges.select(
        "ax", "ay", "bx", "by",
        F.explode(_cells_of_box(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), cell)).alias("c"),
    ).select("ax", "ay", "bx", "by", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
    t_edge = seg_cells.join(edge_cells, ["cx", "cy"]).select(
        "trail_id", "seg",
        _segment_segment_param(F.col("sx0"), F.col("sy0"), F.col("sx1"), F.col("sy1"), F.col("ax"), F.col("ay"),
                               F.col("bx"), F.col("by")).alias("t"),
    ).where(F.col("t").isNotNull())
    pois = layer(features, "pois").select(F.col("coords")[0][0]["x"].alias("ox"), F.col("coords")[0][0]["y"].alias("oy"))
    big = CATCHMENT_M
    seg_big = segs.select(
        "*", F.explode(_cells_of_box(F.col("sx0"), F.col("sy0"), F.col("sx1"), F.col("sy1"), big)).alias("c")
    ).select("*", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).drop("c")
    poi_cells = pois.select("ox", "oy", F.explode(neighbour_cells(F.col("ox"), F.col("oy"), big)).alias("c")).select(
        "ox", "oy", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")
    )
    t_circ = seg_big.join(poi_cells, ["cx", "cy"]).select(
        "trail_id", "seg",
        F.explode(_segment_circle_params(F.col("sx0"), F.col("sy0"), F.col("sx1"), F.col("sy1"), F.col("ox"),
                                         F.col("oy"), big)).alias("t"),
    )
    cuts = t_edge.unionByName(t_circ).groupBy("trail_id", "seg").agg(F.collect_set("t").alias("ts"))
    with_cuts = segs.join(cuts, ["trail_id", "seg"], "left").withColumn(
        "ts", F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.coalesce("ts", F.array().cast("array<double>")))))
    )
    pieces = with_cuts.select(
        "trail_id", "seg", "sx0", "sy0", "sx1", "sy1",
        F.explode(F.arrays_zip(F.slice("ts", 1, F.size("ts") - 1).alias("t0"), F.slice("ts", 2, F.size("ts")).alias("t1"))).alias("iv"),
    )
    seg_len = F.hypot(F.col("sx1") - F.col("sx0"), F.col("sy1") - F.col("sy0"))
    tm = (F.col("iv.t0") + F.col("iv.t1")) / 2
    return pieces.select(
        "trail_id", "seg", F.col("iv.t0").alias("t0"),
        (F.col("sx0") + tm * (F.col("sx1") - F.col("sx0"))).alias("px"),
        (F.col("sy0") + tm * (F.col("sy1") - F.col("sy0"))).alias("py"),
        _at("iv.t0").alias("start"), _at("iv.t1").alias("end"),
        ((F.col("iv.t1") - F.col("iv.t0")) * seg_len).alias("length_m"),
    ).where(F.col("length_m") > 0)


def split_trails(features: DataFrame) -> DataFrame:
    """Trail parts between consecutive overlay borders, each with the inputs and score of its piece.

    Returns trail_id, seg, t0 (start parameter on the segment), x0, y0, x1, y1, length_m, in_county and scores.
    """
    trails = layer(features, "trails").where(F.col("geom_kind") == "LineString")
    pieces = trail_pieces(trails, features).withColumn("pid", F.concat_ws("#", "trail_id", "seg", "t0"))
    scored = score_points(pieces.select("pid", "px", "py"), features)
    return pieces.join(scored, "pid").drop("pid")


def trail_scorecard(features: DataFrame) -> DataFrame:
    """Per trail: covered length, length-weighted suitability, length score and overall score."""
    trails = layer(features, "trails").where(F.col("geom_kind") == "LineString")
    pieces = trail_pieces(trails, features).withColumn("pid", F.concat_ws("#", "trail_id", "seg", "t0"))
    scored = score_points(pieces.select("pid", "px", "py"), features)
    j = pieces.join(scored, "pid").where(F.col("in_county"))
    agg = j.groupBy(F.col("trail_id").alias("feature_id")).agg(
        F.sum("length_m").alias("covered_length_m"),
        F.sum(F.col("final_score") * F.col("length_m")).alias("score_len"),
        F.max(F.col("final_score").isNull().cast("int")).alias("any_null"),
    )
    weighted = F.when(F.col("any_null") == 0, F.col("score_len") / F.col("covered_length_m"))
    length_score = classify_breaks(F.col("covered_length_m"), LENGTH_LIMITS, [5, 4, 3, 2, 1])
    return agg.where(F.col("covered_length_m") > 0).select(
        "feature_id", "covered_length_m", weighted.alias("weighted_score"), length_score.alias("length_score"),
        (weighted + length_score).alias("overall_score"),
    )


def score_sections(features: DataFrame, least_m: float = 0.01) -> DataFrame:
    """Longest stretches of each trail with one final_score, in order along the line.

    Stretches shorter than `least_m` are passed over, and a section goes on behind one
    if the score there is the same.  Parts outside every county have no row.
    """
    trails = layer(features, "trails").where(F.col("geom_kind") == "LineString")
    pieces = materialize(trail_pieces(trails, features).withColumn("pid", F.concat_ws("#", "trail_id", "seg", "t0")))
    scored = pieces.join(score_points(pieces.select("pid", "px", "py"), features), "pid")
    along = Window.partitionBy("trail_id").orderBy("seg", "t0")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind = F.when(F.col("in_county"), F.concat(F.lit("score "), F.coalesce(F.col("final_score").cast("string"), F.lit("none")))).otherwise("uncovered")
    scored = scored.withColumn("to_m", F.sum("length_m").over(so_far)).withColumn("from_m", F.col("to_m") - F.col("length_m")).withColumn("kind", kind)
    scored = scored.withColumn("new", (F.col("kind") != F.lag("kind", 1, "").over(along)).cast("int")).withColumn("stretch", F.sum("new").over(so_far))
    vertex = F.when(F.col("t0") == 0, F.struct("from_m", "start"))
    stretches = scored.groupBy("trail_id", "stretch", "kind").agg(
        F.first("final_score").alias("final_score"), F.min("from_m").alias("from_m"), F.max("to_m").alias("to_m"),
        F.min_by("start", "from_m").alias("start"), F.max_by("end", "to_m").alias("end"), F.collect_list(vertex).alias("vertices"))

    order = Window.partitionBy("trail_id").orderBy("stretch")
    long = F.col("to_m") - F.col("from_m") >= least_m
    before = F.last(F.when(long, F.col("kind")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = stretches.withColumn("new", (long & ~F.coalesce(before == F.col("kind"), F.lit(False))).cast("int"))
    joined = joined.withColumn("section", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    next_long = F.first(F.when(long, F.col("section")), ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    joined = joined.withColumn("within", long | F.coalesce(next_long == F.col("section"), F.lit(False))).where("within")
    sections = joined.groupBy("trail_id", "section").agg(
        F.max(F.when(long, F.col("kind"))).alias("kind"), F.max(F.when(long, F.col("final_score"))).alias("final_score"),
        F.min("from_m").alias("from_m"), F.max("to_m").alias("to_m"), F.min_by("start", "from_m").alias("start"), F.max_by("end", "to_m").alias("end"),
        F.array_sort(F.flatten(F.collect_list("vertices"))).alias("vertices")).where("kind <> 'uncovered'")
    inner = F.transform(F.filter("vertices", lambda v: v["from_m"] > F.col("from_m")), lambda v: v["start"])
    return sections.select(
        F.col("trail_id").alias("feature_id"), F.row_number().over(Window.partitionBy("trail_id").orderBy("section")).alias("section"), "from_m", "to_m",
        (F.col("to_m") - F.col("from_m")).alias("length_m"), "final_score", F.concat(F.array("start"), inner, F.array("end")).alias("path"))


def quantile_breaks(values: DataFrame, col: str, k: int = 5, accuracy: int = 1_000_000) -> DataFrame:
    """k class limits at ranks i*n/k, from distributed quantile summaries; the last is the maximum."""
    probs = [i / k for i in range(1, k)]
    agg = values.agg(
        F.percentile_approx(col, probs, accuracy).alias("q"), F.max(col).alias("mx"), F.count(col).alias("n")
    )
    limits = F.concat(F.col("q"), F.array(F.col("mx")))
    out = agg.select(F.posexplode(limits).alias("i", "upper"), "n")
    return out.select((F.col("i") + 1).cast("int").alias("class"), F.col("upper").cast("double").alias("upper"),
                      F.col("n").cast("bigint").alias("n_values"))


def overlay_union(features: DataFrame) -> DataFrame:
    """Full overlay of county, land use, census blocks and POI catchments.

    Each evenly covered piece takes the county name, density text and land-use label
    of the lowest-id polygon holding it, and the number of catchments covering it.
    """
    values = {"county": ("CO_NAME", "co_name"), "land_use": ("DESC2020", "desc2020"), "census_blocks": ("Density", "density")}
    shapes = {name: polygons(features, name).select(F.col("feature_id").alias("fid"), "rings") for name in values}
    catchments = poi_buffers(layer(features, "pois")).select(F.col("feature_id").alias("fid"), F.array("ring").alias("rings"))
    pieces = pieces_by_holder(shapes, catchments)
    for name, (prop, column) in values.items():
        held = polygons(features, name).select(F.col("feature_id").alias(name), F.col("props")[prop].alias(column)).dropDuplicates([name])
        pieces = pieces.join(held, name, "left")
    return pieces.select(
        *PIECE, "n_covering", F.col("county").alias("county_id"), "co_name", F.col("land_use").alias("land_use_id"), "desc2020",
        F.col("census_blocks").alias("census_blocks_id"), "density", F.col("n_counted").cast("bigint").alias("poi_count"),
    )
