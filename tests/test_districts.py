"""Merged outlines and coverage areas against shapes painted on squared paper, one square metre a square."""

import collections
import math
import random

import numpy as np
import pytest

from wayfarer.operators.coverage import areas_by_holder, even_parts
from wayfarer.operators.outlines import merged_districts
from wayfarer.operators.tiles import in_tiles
from wayfarer.plans import overlay_jobs

SHAPES = "fid long, kind string, rings array<array<struct<x:double,y:double>>>"
SIDE = 24


def box(x0, y0, x1, y1, back=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [(float(x), float(y)) for x, y in (ring[::-1] if back else ring)]


def random_boxes(seed, n, kinds):
    """Boxes made up for the test; some have a hole, some lie on others, some share only a corner."""
    draw, out = random.Random(seed), []
    for fid in range(n):
        w, h = draw.randint(1, 7), draw.randint(1, 7)
        x, y = draw.randint(0, SIDE - w), draw.randint(0, SIDE - h)
        rings = [box(x, y, x + w, y + h, draw.random() < 0.5)]
        if w > 2 and h > 2 and draw.random() < 0.5:
            rings.append(box(x + 1, y + 1, x + w - 1, y + h - 1, draw.random() < 0.5))
        out.append((fid * 3 + 1, draw.choice(kinds), rings))
    return out


def squares(rings):
    inside = lambda ring, x, y: min(p[0] for p in ring) < x < max(p[0] for p in ring) and min(p[1] for p in ring) < y < max(p[1] for p in ring)
    return {(x, y) for x in range(SIDE) for y in range(SIDE) if sum(inside(r, x + 0.5, y + 0.5) for r in rings) % 2}


def sides(cells):
    """Unit edges around a set of squares that only one square has."""
    count = collections.Counter()
    for x, y in cells:
        count.update([("h", x, y), ("h", x, y + 1), ("v", x, y), ("v", x + 1, y)])
    return {e for e, n in count.items() if n == 1}


def painted_districts(shapes):
    cells = {fid: squares(rings) for fid, _, rings in shapes}
    kind = {fid: k for fid, k, _ in shapes}
    group = {fid: fid for fid in cells}
    for a in cells:
        for b in cells:
            if a < b and kind[a] == kind[b] and (cells[a] & cells[b] or sides(cells[a]) & sides(cells[b])) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {f: low if g == high else g for f, g in group.items()}
    out = {}
    for g in set(group.values()):
        members = [f for f in group if group[f] == g]
        whole = set().union(*(cells[f] for f in members))
        out[g] = (kind[g], len(members), len(whole), len(sides(whole)), whole)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_districts_match_painted_ones(spark, seed):
    shapes = random_boxes(seed, 45, ["a", "b", None])
    got = {r.district_id: r for r in merged_districts(spark.createDataFrame(shapes, SHAPES), size=5.0).collect()}
    want = painted_districts(shapes)
    assert set(got) == set(want)
    for d, (kind, n, area, perimeter, cells) in want.items():
        r = got[d]
        assert (r.kind, r.n_features) == (kind, n) and r.area_m2 == pytest.approx(area) and r.perimeter_m == pytest.approx(perimeter)
        crossings = lambda x, y: sum((a.y > y) != (b.y > y) and a.x < x for ring in r.shape for a, b in zip(ring, ring[1:]))
        assert {(x, y) for x in range(SIDE) for y in range(SIDE) if crossings(x + 0.5, y + 0.5) % 2} == cells
        assert all(ring[0] == ring[-1] for ring in r.shape)


def test_slanted_polygons_merge_without_gaps(spark):
    draw = random.Random(5)
    corner = lambda: (draw.uniform(0, 30), draw.uniform(0, 30))
    shapes = [(i, "k", [[a := corner(), corner(), corner(), a]]) for i in range(25)]
    got = merged_districts(spark.createDataFrame(shapes, SHAPES), size=7.0).collect()
    edges = [(i, *p, *q) for i, _, (ring,) in shapes for p, q in zip(ring, ring[1:])]
    area, covers = even_parts(np.array([e[0] for e in edges]), np.array([e[1:] for e in edges]), len(shapes))
    assert sum(r.area_m2 for r in got) == pytest.approx(area[covers.any(axis=1)].sum())
    assert sum(r.n_features for r in got) == len(shapes)


def test_areas_match_painted_ones(spark):
    layers = {n: random_boxes(s, 20, ["x"]) for n, s in (("low", 1), ("high", 2))}
    counted = random_boxes(3, 15, ["x"])
    frame = lambda rows: spark.createDataFrame(rows, SHAPES)
    want = collections.Counter()
    cells = {n: {f: squares(r) for f, _, r in rows} for n, rows in (*layers.items(), ("counted", counted))}
    for x in range(SIDE):
        for y in range(SIDE):
            held = [min((f for f, c in cells[n].items() if (x, y) in c), default=None) for n in layers]
            n = sum((x, y) in c for c in cells["counted"].values())
            if n or held != [None, None]:
                want[(*held, n)] += 1
    for size in (5.0, 1000.0):
        got = areas_by_holder({n: frame(rows) for n, rows in layers.items()}, frame(counted), size).where("area_m2 > 1e-6").collect()
        assert {(r.low, r.high, r.n_covering): round(r.area_m2, 6) for r in got} == want


def test_tiles_share_out_a_polygon():
    ring = np.array([(0.5, 0.5), (9.5, 3.0), (4.0, 9.5), (0.5, 0.5)])
    shoelace = lambda r: float((r[:-1, 0] * r[1:, 1] - r[1:, 0] * r[:-1, 1]).sum() / 2)
    parts = list(in_tiles([ring], 2.0))
    assert sum(shoelace(r) for _, _, rings in parts for r in rings) == pytest.approx(shoelace(ring))
    for x, y, rings in parts:
        assert all((r >= (2 * x, 2 * y)).all() and (r <= (2 * x + 2, 2 * y + 2)).all() for r in rings)


def test_blocks_keep_their_area(spark, sf01):
    blocks = {r.feature_id: r for r in spark.read.parquet(f"{sf01}/map_features.parquet").where("layer = 'census_blocks'").collect()}
    found = collections.Counter()
    for r in overlay_jobs.overlay_piece_areas(spark, sf01).collect():
        found[r.block_id] += r.area_m2
    for fid, r in blocks.items():
        xs, ys = [p.x for p in r.coords[0]], [p.y for p in r.coords[0]]
        assert math.isclose(found[fid], (max(xs) - min(xs)) * (max(ys) - min(ys)), abs_tol=20)
    assert sum(r.n_features for r in overlay_jobs.land_use_districts(spark, sf01).collect()) == 20
