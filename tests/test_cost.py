"""Cost distance against a plain Dijkstra, independence from tile size, and a valid least-cost route."""

import heapq
import math

import numpy as np
from pyspark.sql import functions as F

from tests.joins import broadcast_keys
from wayfarer.operators import cost, raster
from wayfarer.plans import cost_jobs, terrain


def dijkstra(cells, s):
    """cells: {(r, c): cost}; source (0, 0)."""
    dist = {}
    if cells.get((0, 0)) is None:
        return dist
    heap = [(0.0, 0, 0)]
    best = {(0, 0): 0.0}
    while heap:
        d, r, c = heapq.heappop(heap)
        if (r, c) in dist:
            continue
        dist[(r, c)] = d
        for dr in (-1, 0, 1):
            for dc in (-1, 0, 1):
                if dr == dc == 0:
                    continue
                n = (r + dr, c + dc)
                cn = cells.get(n)
                if cn is None or n in dist:
                    continue
                nd = d + (cells[(r, c)] + cn) / 2 * s * (math.sqrt(2) if dr and dc else 1.0)
                if nd < best.get(n, float("inf")):
                    best[n] = nd
                    heapq.heappush(heap, (nd, *n))
    return dist


def _surfaces(spark, sf01):
    costs = cost_jobs.cost_surfaces(spark, sf01)
    rows = costs.collect()
    by = {}
    for r in rows:
        key = (r.scenario, r.raster_id)
        cells, _ = by.setdefault(key, ({}, r.s))
        if r.cost is not None:
            cells[(r.row, r.col)] = float(r.cost)
    return costs, by


def test_cost_distance_matches_dijkstra_at_any_tile_size(spark, sf01):
    costs, by = _surfaces(spark, sf01)
    want = {}
    for key, (cells, s) in by.items():
        for cell, d in dijkstra(cells, s).items():
            want[(*key, *cell)] = d
    for tile in (32, 200):
        got = {(r.scenario, r.raster_id, r.row, r.col): r.dist for r in cost.cost_distance(costs, tile=tile).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6) for k in want)


def test_unit_steps(spark):
    df = spark.createDataFrame(
        [("a", "r", 0, 0, 2.0, 30.0), ("a", "r", 0, 1, 4.0, 30.0), ("a", "r", 1, 1, 4.0, 30.0)],
        "scenario string, raster_id string, row int, col int, cost double, s double",
    )
    got = {(r.row, r.col): r.dist for r in cost.cost_distance(df).collect()}
    assert math.isclose(got[(0, 1)], 90.0) and math.isclose(got[(1, 1)], 90.0 * math.sqrt(2), rel_tol=1e-12)


def test_route_walks_back_to_source(spark, sf01):
    path = cost_jobs.least_cost_route(spark, sf01).orderBy("scenario", "raster_id", "step").collect()
    assert path
    by = {}
    for r in path:
        by.setdefault((r.scenario, r.raster_id), []).append(r)
    for rows in by.values():
        assert [r.step for r in rows] == list(range(len(rows)))
        assert (rows[-1].row, rows[-1].col) == (0, 0) and rows[-1].dist == 0
        for a, b in zip(rows, rows[1:]):
            assert max(abs(a.row - b.row), abs(a.col - b.col)) == 1
            assert b.dist < a.dist


def test_tile_following_equals_pointer_doubling(spark, sf01):
    from wayfarer.session import materialize

    costs = cost_jobs.cost_surfaces(spark, sf01)
    dist = materialize(cost.cost_distance(costs))
    links = materialize(cost.cost_backlinks(dist, costs))
    a = sorted(tuple(r) for r in cost.least_cost_paths(links, dist).collect())
    b = sorted(tuple(r) for r in cost.follow_paths(links, dist, tile=40).collect())
    assert a == b and a


def test_cost_surface_copies_no_table(spark):
    """Land cover has as many cells as the slope that it is joined to."""
    slope = spark.createDataFrame([("elev_00", 0, 0, 5.0, 5.0, 2.0)], "raster_id string, row int, col int, x double, y double, slope_deg double")
    land = spark.createDataFrame([("lc_00", 5.0, 5.0, 2)], "raster_id string, x double, y double, lc_class int")
    costs = raster.weighted_cost(slope, land)
    assert broadcast_keys(costs) == set()
    assert {r.cost for r in costs.collect()} == {8}


def test_cost_surfaces_take_a_stored_slope(spark, sf01):
    """The route job stores the slope, so its costs come from the stored one."""
    flat = raster.slope_degrees(terrain._cells(spark, sf01, keep_frame=True)).withColumn("slope_deg", F.lit(0.0))
    costs = cost_jobs.cost_surfaces(spark, sf01, flat).agg(F.min("cost"), F.max("cost")).first()
    assert costs[0] >= 9 and costs[1] == 11  # slope class 1 and the cheapest land, which costs 6


def test_one_tile_is_searched_as_by_dijkstra():
    """Cells are taken many at a time, also where a detour is cheaper than the straight way."""
    rng = np.random.default_rng(3)
    costs = np.full((42, 42), np.nan)
    costs[1:-1, 1:-1] = rng.choice([1.0, 11.0, np.nan], (40, 40), p=[0.5, 0.3, 0.2])
    costs[1, 1] = 1.0
    inside = np.zeros(costs.shape, bool)
    inside[1:-1, 1:-1] = True
    dist = np.full(costs.shape, np.inf)
    dist[1, 1] = 0.0
    cost.spread(costs, dist, inside, 10.0)
    want = dijkstra({(r, c): costs[r + 1, c + 1] for r, c in np.argwhere(~np.isnan(costs[1:-1, 1:-1])).tolist()}, 10.0)
    got = {(r - 1, c - 1): dist[r, c] for r, c in np.argwhere(np.isfinite(dist)).tolist()}
    assert len(want) > 1000 and got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)
