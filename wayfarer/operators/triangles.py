"""Triangulated surfaces over points that lie on grid cells.

Every map tile triangulates its own points and those around it.  A triangle whose
circle is no wider than that margin is final, since no unseen point can lie in the
circle; cells under final triangles get their value at once.  Points with final
triangles all around are done.  The cells and points that are left, along the outer edge and
around wide gaps, go on to tiles four times as large with wider margins, until one tile holds the
rest.  The triangles found among fewer points are the true ones wherever a cell is left.

Predicates are exact.  Where more than three points lie on one empty circle, the
diagonals start from the point with the lowest row, then column: that point counts as a
trifle lower on the paraboloid whose hull the triangulation is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import materialize

FAR = -1  # the corner at infinity that closes the outside


def _turn(a, b, c):
    """Positive if a, b, c turn left, 0 on a line; points are (x, y) or arrays of them."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _in_circle(points: list[tuple[int, int]], corners: tuple[int, int, int], p: int) -> bool:
    """Exact test of point `p` against the circle through a left-turning triangle; point numbers decide ties."""
    (px, py), (a, b, c) = points[p], ([points[k][0] - points[p][0], points[k][1] - points[p][1]] for k in corners)
    square = lambda v: v[0] * v[0] + v[1] * v[1]
    cross = lambda u, v: u[0] * v[1] - u[1] * v[0]
    det = square(a) * cross(b, c) + square(b) * cross(c, a) + square(c) * cross(a, b)
    if det:
        return det > 0
    lowest = min(corners)
    if p < lowest:
        return True
    k = corners.index(lowest)
    return _turn(points[corners[(k + 1) % 3]], points[corners[(k + 2) % 3]], (px, py)) < 0


def triangulate(points: np.ndarray) -> np.ndarray:
    """Delaunay triangles, by point numbers and turning left, of different whole-numbered points (x, y) sorted by y and x.

    Points are added one by one; the triangles whose circle a new one lies in make way
    for triangles around it.  Outside triangles end in a corner at infinity, so the result always fills the hull.
    """
    exact = list(map(tuple, points.tolist()))
    x, y = points.T.astype(np.float64)
    third = next((k for k in range(2, len(exact)) if _turn(exact[0], exact[1], exact[k])), None)
    if third is None:
        return np.zeros((0, 3), np.int64)
    first = [0, 1, third] if _turn(exact[0], exact[1], exact[third]) > 0 else [1, 0, third]
    a, b, c = first
    corners = np.full((4 * len(exact) + 8, 3), FAR)
    used, free = 4, []
    corners[:4] = [(a, b, c), (b, a, FAR), (c, b, FAR), (a, c, FAR)]
    order = np.random.default_rng(0).permutation(len(exact))
    for p in order[~np.isin(order, first)].tolist():
        i, j, k = corners[:used].T
        ax, ay, bx, by, cx, cy = x[i] - x[p], y[i] - y[p], x[j] - x[p], y[j] - y[p], x[k] - x[p], y[k] - y[p]
        a2, b2, c2 = ax * ax + ay * ay, bx * bx + by * by, cx * cx + cy * cy
        left = ax * by - bx * ay
        det = a2 * (bx * cy - cx * by) + b2 * (cx * ay - ax * cy) + c2 * left
        outer = k == FAR
        hit = np.where(outer, (left > 0) | (left == 0) & (ax * bx + ay * by < 0), det > 0) & (i != FAR)
        unsure = np.flatnonzero(~outer & (np.abs(det) <= 1e-14 * (a2 + b2 + c2) ** 2))
        for t in unsure.tolist():
            hit[t] = _in_circle(exact, tuple(corners[t].tolist()), p)
        gone = np.flatnonzero(hit).tolist()
        sides = {(t[s], t[(s + 1) % 3]) for t in corners[gone].tolist() for s in range(3)}
        corners[gone] = FAR
        free += gone
        for u, v in sides:
            if (v, u) not in sides:
                if free:
                    at = free.pop()
                else:
                    at, used = used, used + 1
                corners[at] = (v, p, FAR) if u == FAR else (p, u, FAR) if v == FAR else (u, v, p)
    corners = corners[:used]
    return corners[(corners != FAR).all(axis=1)]


def _widths(points: np.ndarray, triangles: np.ndarray) -> np.ndarray:
    """Diameter of each triangle's circle."""
    a, b, c = (points[triangles[:, k]].astype(np.float64) for k in range(3))
    side = lambda p, q: np.hypot(*(p - q).T)
    return side(a, b) * side(b, c) * side(c, a) / np.abs(_turn(a.T, b.T, c.T))


def heights(points: np.ndarray, z: np.ndarray, triangles: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Height at each of `cells` (x, y, sorted by y) on the plane of the triangle that holds it, NaN where none does."""
    out = np.full(len(cells), np.nan)
    low, high = (np.searchsorted(cells[:, 1], f(points[triangles, 1], axis=1), side) for f, side in ((np.min, "left"), (np.max, "right")))
    for (a, b, c), first, last in zip(triangles.tolist(), low.tolist(), high.tolist()):
        here = cells[first:last].T
        parts = np.stack([_turn(points[b], points[c], here), _turn(points[c], points[a], here), _turn(points[a], points[b], here)])
        mine = (parts >= 0).all(axis=0)
        out[first:last][mine] = z[[a, b, c]] @ parts[:, mine] / _turn(points[a], points[b], points[c])
    return out


def _in_tile(columns: list[str], tile: int, widest: float):
    """What a tile does with its points and cells; triangles with circles up to `widest` are final."""

    def in_tile(around: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        """Values of cells (elevation), cells that are left (neither), and points that are left (z)."""
        around = around.sort_values(["row", "col"], ignore_index=True)
        cells = cells.sort_values(["row", "col"], ignore_index=True)
        if around.empty:
            return cells.assign(elevation=np.nan, z=np.nan)[[*columns, "elevation", "z"]][: None if widest < np.inf else 0]
        xy = around[["col", "row"]].to_numpy(np.int64)
        triangles = triangulate(xy)
        final = _widths(xy, triangles) <= widest
        height = heights(xy, around["z"].to_numpy(), triangles[final], cells[["col", "row"]].to_numpy(np.int64))
        cells = cells.assign(elevation=height, z=np.nan)[[*columns, "elevation", "z"]]
        if widest == np.inf:
            return cells[~np.isnan(height)]
        # A point is done if final triangles close a ring around it.
        inner = triangles[final]
        sides = np.concatenate([inner[:, [k, (k + 1) % 3]] for k in range(3)])
        n = len(xy)
        open_ = ~np.isin(sides[:, 0] * n + sides[:, 1], sides[:, 1] * n + sides[:, 0])
        left = np.ones(n, bool)
        left[inner.ravel()] = False
        left[sides[open_].ravel()] = True
        own = (around["row"] // tile == around["tr"]) & (around["col"] // tile == around["tc"])
        rest = around[left & own].reindex(columns=[*columns, "elevation", "z"])
        return pd.concat([cells, rest]) if len(rest) else cells

    return in_tile


def surface_at_cells(points: DataFrame, cells: DataFrame, tile: int = 256, margin: int = 64) -> DataFrame:
    """`cells` (raster_id, row, col, ...) with their `elevation` on the triangulated surface of their raster's `points` (raster_id, row, col, z).

    Cells outside the hull of the points have no row, nor have rasters whose points lie on one line.
    """
    columns = cells.columns
    extent = points.agg(F.min(F.least("row", "col")), F.max(F.greatest("row", "col"))).first()
    if extent[0] is None:
        return cells.limit(0).withColumn("elevation", F.lit(0.0))
    kinds = dict(cells.dtypes)
    table = ", ".join(f"`{c}` {kinds[c]}" for c in columns)
    done = None
    while True:
        last = tile > extent[1] - extent[0]
        corner = lambda c: F.floor(F.col(c) / tile) if not last else F.lit(0).cast("long")
        around = lambda c: F.sequence(F.floor((F.col(c) - margin) / tile), F.floor((F.col(c) + margin) / tile)) if not last else F.array(F.lit(0).cast("long"))
        renewed = points.select(*(F.col(c).alias(c) for c in points.columns))  # both sides may come from one table
        seen = renewed.select("*", F.explode(around("row")).alias("tr")).select("*", F.explode(around("col")).alias("tc"))
        placed = cells.withColumn("tr", corner("row")).withColumn("tc", corner("col"))
        step = _in_tile(columns, tile, np.inf if last else margin)
        keys = ("raster_id", "tr", "tc")
        found = materialize(seen.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(step, f"{table}, elevation double, z double"))
        values = found.where("NOT isnan(elevation) AND elevation IS NOT NULL").drop("z")
        done = values if done is None else done.union(values)
        if last:
            return done
        unset = lambda c: F.col(c).isNull() | F.isnan(c)
        points = found.where(~unset("z")).select("raster_id", "row", "col", "z")
        cells = found.where(unset("z") & unset("elevation")).select(*columns)
        tile, margin = 4 * tile, 4 * margin
