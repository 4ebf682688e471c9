"""Polygons cut to square map tiles, so that each task sees only the part of the map it works on.

A polygon is halved along tile borders until every part lies in one tile.  The work
for a polygon therefore grows with its vertices and the tiles it covers, and no tile
holds a whole large polygon.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RINGS = "array<array<struct<x:double,y:double>>>"


def half_of(ring: np.ndarray, axis: int, border: float, low: bool) -> np.ndarray:
    """The part of a closed ring on one side of a line; where the ring crosses it, new vertices lie exactly on it."""
    here, there = ring[:-1], ring[1:]
    stays = here[:, axis] <= border if low else here[:, axis] >= border
    crosses = (here[:, axis] < border) & (there[:, axis] > border) | (here[:, axis] > border) & (there[:, axis] < border)
    out = np.empty((len(here), 2, 2))
    out[:, 0] = here
    out[crosses, 1, axis] = border
    a, b = here[crosses], there[crosses]
    out[crosses, 1, 1 - axis] = a[:, 1 - axis] + (border - a[:, axis]) * (b[:, 1 - axis] - a[:, 1 - axis]) / (b[:, axis] - a[:, axis])
    found = out[np.column_stack([stays, crosses])]
    return np.vstack([found, found[:1]]) if len(found) >= 3 else found[:0]


def in_tiles(rings: list[np.ndarray], size: float) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """(tile column, tile row, rings) of each tile into which a polygon reaches."""
    points = np.vstack(rings)
    low = np.floor(points.min(axis=0) / size).astype(int)
    high = np.maximum(np.ceil(points.max(axis=0) / size).astype(int) - 1, low)

    def halved(rings: list[np.ndarray], low: np.ndarray, high: np.ndarray):
        axis = int(np.argmax(high - low))
        if high[axis] == low[axis]:
            yield int(low[0]), int(low[1]), rings
            return
        middle = (low[axis] + high[axis]) // 2
        for first in (True, False):
            parts = [half_of(r, axis, (middle + 1) * size, first) for r in rings]
            parts = [p for p in parts if len(p)]
            if parts:
                edge = np.array(high if first else low)
                edge[axis] = middle if first else middle + 1
                yield from halved(parts, low if first else edge, edge if first else high)

    yield from halved(rings, low, high)


def polygons_in_tiles(polygons: DataFrame, size: float) -> DataFrame:
    """Rows of `polygons` once for every tile they reach into, with `tx`, `ty` and their `rings` cut to it.

    Null and empty rings, and those of fewer than three corners, are left out.
    """
    others = [c for c in polygons.columns if c != "rings"]
    kinds = dict(polygons.dtypes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, tx, ty, shapes = [], [], [], []
            for row, rings in enumerate(batch.column("rings").to_pylist()):
                rings = [np.array([(p["x"], p["y"]) for p in ring]) for ring in rings or [] if ring and len(ring) > 3]
                for x, y, parts in in_tiles(rings, size) if rings else ():
                    rows.append(row)
                    tx.append(x)
                    ty.append(y)
                    shapes.append([[{"x": x, "y": y} for x, y in part.tolist()] for part in parts])
            kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in others]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(tx, pa.int64()), pa.array(ty, pa.int64()), pa.array(shapes, batch.column("rings").type)], names=[*others, "tx", "ty", "rings"])

    return polygons.select(*others, "rings").mapInArrow(cut, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "tx long", "ty long", f"rings {RINGS}"]))
