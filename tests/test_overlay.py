"""Trail scoring: brute-force parcel scores, a sampled trail integral and the scoring rules."""

import math
import os

from pyspark.sql import functions as F

from tests.test_zones import _inside, _on_ring
from wayfarer.operators import overlay
from wayfarer.plans import overlay_jobs


def _centroid(r):
    x0, y0 = r[0]
    a = sx = sy = 0.0
    for (xi, yi), (xj, yj) in zip(r, r[1:]):
        ax, ay, bx, by = xi - x0, yi - y0, xj - x0, yj - y0
        c = ax * by - bx * ay
        a += c
        sx += (ax + bx) * c
        sy += (ay + by) * c
    a /= 2
    return x0 + sx / (6 * a), y0 + sy / (6 * a)


def _layers(spark, d):
    rows = spark.read.parquet(os.path.join(d, "map_features.parquet")).collect()
    out = {}
    for r in rows:
        out.setdefault(r.layer, []).append(r)
    return out


def _holder(layers, name, p):
    best = None
    for r in layers.get(name, []):
        ring = [(v.x, v.y) for v in r.coords[0]]
        if _inside(p, ring) or _on_ring(p, ring):
            if best is None or r.feature_id < best.feature_id:
                best = r
    return best


def _first(v, limits, scores):
    for lim, s in zip(limits, scores):
        if v <= lim:
            return s
    return None


def _score(layers, p):
    county = _holder(layers, "county", p)
    if county is None:
        return None
    public = 5 if county.props.get("CO_NAME") == "Scott" else 0
    blk = _holder(layers, "census_blocks", p)
    try:
        dens = float(blk.props.get("Density")) if blk is not None else 0.0
    except (TypeError, ValueError):
        dens = 0.0
    dscore = _first(dens, overlay.DENSITY_LIMITS, [1, 2, 3, 4, 5])
    n = sum(1 for r in layers.get("pois", []) if math.hypot(r.coords[0][0].x - p[0], r.coords[0][0].y - p[1]) <= 804.672)
    pscore = _first(n, overlay.POI_LIMITS, [1, 2, 3, 4, 5])
    lu = _holder(layers, "land_use", p)
    label = lu.props.get("DESC2020") if lu is not None else None
    lscore = next((s for s, labs in overlay.LAND_USE_SCORES.items() if label in labs), None)
    parts = [public, dscore, pscore, lscore]
    return None if any(v is None for v in parts) else sum(parts), parts


def test_parcel_scores_match_brute_force(spark, sf01):
    layers = _layers(spark, sf01)
    want = {}
    for r in layers["land_use"]:
        p = _centroid([(v.x, v.y) for v in r.coords[0]])
        s = _score(layers, p)
        if s is not None:
            want[r.feature_id] = s[0]
    got = {r.feature_id: r.final_score for r in overlay_jobs.suitability_by_land_parcel(spark, sf01).collect()}
    assert got == want and got


def test_trail_scores_match_sampled_integral(spark, sf01):
    layers = _layers(spark, sf01)
    got = {r.feature_id: r for r in overlay_jobs.trail_scorecard(spark, sf01).collect()}
    for tr in layers["trails"]:
        path = [(v.x, v.y) for v in tr.coords[0]]
        covered = total = 0.0
        for (ax, ay), (bx, by) in zip(path, path[1:]):
            seg = math.hypot(bx - ax, by - ay)
            steps = max(1, int(seg / 2))
            for k in range(steps):
                t = (k + 0.5) / steps
                s = _score(layers, (ax + t * (bx - ax), ay + t * (by - ay)))
                if s is not None:
                    covered += seg / steps
                    total += (s[0] or 0) * seg / steps
        if covered == 0:
            assert tr.feature_id not in got
            continue
        row = got[tr.feature_id]
        assert abs(row.covered_length_m - covered) <= 0.01 * covered + 2
        if row.weighted_score is not None:
            assert abs(row.weighted_score - total / covered) <= 0.05


def test_scoring_rules_worked_examples(spark):
    df = spark.createDataFrame([(500.0, 4, "Undeveloped")], "d double, n int, lu string")
    row = df.select(
        overlay.classify_breaks(F.col("d"), overlay.DENSITY_LIMITS, [1, 2, 3, 4, 5]).alias("ds"),
        overlay.classify_breaks(F.col("n"), overlay.POI_LIMITS, [1, 2, 3, 4, 5]).alias("ps"),
        overlay.land_use_score(F.col("lu")).alias("ls"),
    ).first()
    assert 5 + row.ds + row.ps + row.ls == 15
    length = spark.createDataFrame([(400.0,)], "l double").select(
        overlay.classify_breaks(F.col("l"), overlay.LENGTH_LIMITS, [5, 4, 3, 2, 1]).alias("s")
    ).first().s
    weighted = (100 * 10 + 300 * 14) / 400
    assert (weighted, length, weighted + length) == (13.0, 4, 17.0)


def test_poi_buffer_ring_closes_exactly(spark, sf01):
    rows = overlay_jobs.poi_buffers(spark, sf01).collect()
    for r in rows:
        assert len(r.ring) == 65 and r.ring[0] == r.ring[64]
        assert abs(r.area_m2 - 0.5 * 64 * 804.672 ** 2 * math.sin(2 * math.pi / 64)) < 1e-3


def test_dissolve_matches_brute_force_components(spark, sf01):
    from wayfarer.operators.dissolve import dissolve_polygons

    def area(r):
        return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(r, r[1:])) / 2)

    def shares(r1, r2):
        for a, b in zip(r1, r1[1:]):
            for c, d in zip(r2, r2[1:]):
                o1 = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
                o2 = (b[0] - a[0]) * (d[1] - a[1]) - (b[1] - a[1]) * (d[0] - a[0])
                if o1 or o2:
                    continue
                i = 0 if abs(b[0] - a[0]) >= abs(b[1] - a[1]) else 1
                if min(max(a[i], b[i]), max(c[i], d[i])) - max(min(a[i], b[i]), min(c[i], d[i])) > 0:
                    return True
        return False

    layers = _layers(spark, sf01)
    pieces = [(r.feature_id, r.props.get("DESC2020"), [(v.x, v.y) for v in r.coords[0]]) for r in layers["land_use"]]
    pieces = [p for p in pieces if p[1] is not None]
    parent = {p[0]: p[0] for p in pieces}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(pieces):
        for b in pieces[i + 1:]:
            if a[1] == b[1] and shares(a[2], b[2]):
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for pid, key, ring in pieces:
        k = (key, find(pid))
        n, s = want.get(k, (0, 0.0))
        want[k] = (n + 1, s + area(ring))
    df = spark.createDataFrame([(p[0], p[1], [{"x": x, "y": y} for x, y in p[2]]) for p in pieces],
                               "pid bigint, desc2020 string, ring array<struct<x:double,y:double>>").withColumn("rings", F.array("ring"))
    got = {(r.desc2020, r.part_id): (r.n_pieces, r.area_m2) for r in dissolve_polygons(df, "desc2020").collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-9) for k in want)


def test_overlap_pieces_conserve_area_and_count_coverage(spark, sf01):
    import random

    from wayfarer.functions.geometry import ring_area

    buffers = overlay_jobs.poi_buffers(spark, sf01)
    pieces = overlay_jobs.poi_overlap_counts(spark, sf01)
    total = buffers.agg(F.sum(F.abs(ring_area(F.col("ring"))))).first()[0]
    covered = pieces.agg(F.sum(F.col("area_m2") * F.col("n_covering"))).first()[0]
    assert math.isclose(total, covered, rel_tol=1e-9)
    rings = [[(p.x, p.y) for p in r.ring] for r in buffers.collect()]
    rows = pieces.collect()
    rnd = random.Random(3)
    for r in rnd.sample(rows, min(200, len(rows))):
        x = (r.s0 + r.s1) / 2
        lo, hi = (r.low_s0 + r.low_s1) / 2, (r.up_s0 + r.up_s1) / 2
        y = lo + (hi - lo) * 0.5
        n = sum(1 for ring in rings if _inside((x, y), ring))
        assert n == r.n_covering


def test_overlay_union_conserves_area(spark, sf01):
    from wayfarer.functions.geometry import ring_area
    from wayfarer.operators.spatial import layer, polygons

    feats = spark.read.parquet(f"{sf01}/map_features.parquet")
    total = 0.0
    for name in ("county", "land_use", "census_blocks"):
        total += polygons(feats, name).agg(F.sum(F.abs(ring_area(F.col("ring"))))).first()[0]
    total += overlay.poi_buffers(layer(feats, "pois")).agg(F.sum("area_m2")).first()[0]
    pieces = overlay_jobs.overlay_union(spark, sf01)
    got = pieces.agg(F.sum(F.col("area_m2") * F.col("n_covering"))).first()[0]
    assert math.isclose(total, got, rel_tol=1e-9)
    covered_by = pieces.select(
        (F.col("county_id").isNotNull().cast("int") + F.col("land_use_id").isNotNull().cast("int")
         + F.col("census_blocks_id").isNotNull().cast("int") + F.col("poi_count")).alias("k"), "n_covering")
    assert covered_by.where("k < 1").count() == 0


def test_sections_follow_the_score_along_each_trail(spark, sf01):
    layers = _layers(spark, sf01)
    card = {r.feature_id: r for r in overlay_jobs.trail_scorecard(spark, sf01).collect()}
    sections = {}
    for r in overlay_jobs.trail_score_sections(spark, sf01).orderBy("feature_id", "section").collect():
        sections.setdefault(r.feature_id, []).append(r)
    assert set(sections) == set(card)
    for fid, rows in sections.items():
        assert [r.section for r in rows] == list(range(1, len(rows) + 1))
        assert math.isclose(sum(r.length_m for r in rows), card[fid].covered_length_m, abs_tol=0.1)
        if card[fid].weighted_score is not None:
            assert math.isclose(sum(r.length_m * r.final_score for r in rows) / sum(r.length_m for r in rows), card[fid].weighted_score, rel_tol=1e-4)
        for a, b in zip(rows, rows[1:]):
            assert b.from_m >= a.to_m - 1e-6 and (a.final_score != b.final_score or b.from_m > a.to_m + 0.009)
        for r in rows:
            walked = [math.dist(p, q) for p, q in zip(r.path, r.path[1:])]
            assert math.isclose(sum(walked), r.length_m, abs_tol=1e-6) and all(walked)
            (x0, y0), (x1, y1) = max(zip(r.path, r.path[1:]), key=lambda e: math.dist(*e))
            assert _score(layers, ((2 * x0 + x1) / 3, (2 * y0 + y1) / 3))[0] == r.final_score


def test_pieces_do_not_grow_with_the_height_of_the_map(spark):
    """Two towers of the same shapes side by side have as many pieces as one above the other."""
    from wayfarer.operators.coverage import pieces_by_holder

    def pieces(places):
        shape = lambda x, y: [[{"x": x + a, "y": y + b} for a, b in ((10.0, 10.0), (310.0, 40.0), (170.0, 380.0), (10.0, 10.0))]]
        rows = [(k, shape(x + shift, y + shift)) for k, (x, y, shift) in enumerate((x, y, s) for x, y in places for s in (0.0, 33.0))]
        shapes = spark.createDataFrame(rows, "fid long, rings array<array<struct<x:double,y:double>>>")
        return pieces_by_holder({"land": shapes}, shapes.limit(0)).collect()

    one = pieces([(0.0, 0.0)])
    many = pieces([(0.0, 500.0 * k) for k in range(20)])
    assert len(many) == 20 * len(one)
    assert math.isclose(sum(r.area_m2 * r.n_covering for r in many), 20 * 2 * (300 * 370 - 160 * 30) / 2, rel_tol=1e-9)
    assert {r.land for r in one} == {0, 1} and {r.n_covering for r in one} == {1, 2}
