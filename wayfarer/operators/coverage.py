"""Who covers what: pieces of overlaid map layers, and their areas by combination.

Layers are cut to map tiles first.  In a tile the edges are cut wherever two of them
meet, which leaves upright strips that edges cross without meeting; between two edges of a
strip lies a trapezoid that is covered evenly.  So the pieces grow with the map, not with its height.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.tiles import polygons_in_tiles

#: A trapezoid between x = s0 and x = s1, with the heights of its lower and upper edge at both.
PIECE = ["s0", "s1", "low_s0", "low_s1", "up_s0", "up_s1", "area_m2"]


def _cuts(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray) -> np.ndarray:
    """All x at which an edge begins, ends or crosses another; edges run from left to right."""
    slope = (by - ay) / (bx - ax)
    found = [ax, bx]
    for k in range(len(ax) - 1):
        with np.errstate(divide="ignore", invalid="ignore"):
            x = ax[k] + (ay[k + 1 :] + slope[k + 1 :] * (ax[k] - ax[k + 1 :]) - ay[k]) / (slope[k] - slope[k + 1 :])
        found.append(x[(x > np.maximum(ax[k], ax[k + 1 :])) & (x < np.minimum(bx[k], bx[k + 1 :]))])
    return np.unique(np.concatenate(found))


def even_pieces(owners: np.ndarray, edges: np.ndarray, n_owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Trapezoids of some polygons that are covered evenly (PIECE), and which of the `n_owners` cover each.

    `edges` has ax, ay, bx, by of every edge, and `owners` the number of its polygon;
    inside is where an odd number of a polygon's edges lies below.
    """
    upright = edges[:, 0] == edges[:, 2]
    edges, owners = edges[~upright], owners[~upright]
    back = edges[:, 0] > edges[:, 2]
    edges[back] = edges[back][:, [2, 3, 0, 1]]
    ax, ay, bx, by = edges.T
    slope = (by - ay) / (bx - ax)
    xs = _cuts(ax, ay, bx, by) if len(ax) else np.zeros(0)
    pieces, covers = [np.zeros((0, len(PIECE)))], [np.zeros((0, n_owners), bool)]
    for left, right in zip(xs[:-1], xs[1:]):
        here = np.flatnonzero((ax <= left) & (bx >= right))
        middle = ay[here] + slope[here] * ((left + right) / 2 - ax[here])
        order = np.argsort(middle, kind="stable")
        here, middle = here[order], middle[order]
        inside = np.zeros((len(here), n_owners), np.int64)
        inside[np.arange(len(here)), owners[here]] = 1
        rise = slope[here] * (right - left) / 2
        found = np.empty((max(len(here) - 1, 0), len(PIECE)))
        found[:, 0], found[:, 1] = left, right
        found[:, 2], found[:, 3] = (middle - rise)[:-1], (middle + rise)[:-1]
        found[:, 4], found[:, 5] = (middle - rise)[1:], (middle + rise)[1:]
        found[:, 6] = np.diff(middle) * (right - left)
        pieces.append(found)
        covers.append((np.cumsum(inside, axis=0)[:-1] % 2).astype(bool))
    return np.concatenate(pieces), np.vstack(covers)


def even_parts(owners: np.ndarray, edges: np.ndarray, n_owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Area of each evenly covered part of some polygons, and which of the `n_owners` cover it."""
    pieces, covers = even_pieces(owners, edges, n_owners)
    return pieces[:, -1], covers


def _layered(layers: dict[str, DataFrame], counted: DataFrame) -> DataFrame:
    """All polygons with the number of their layer; those that are only counted come last."""
    rows = counted.select(F.lit(len(layers)).alias("layer"), "fid", "rings")
    for k, polygons in enumerate(layers.values()):
        rows = rows.unionByName(polygons.select(F.lit(k).alias("layer"), "fid", "rings"))
    return rows


def _held_pieces(tile: pd.DataFrame, size: float, n_layers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Covered pieces of a tile, the row of `tile` that holds each in every layer (-1: none) with the number of counted polygons over it, how many polygons cover it in all, and the fid of each row."""
    tile = tile.sort_values(["layer", "fid"], ignore_index=True)
    corner = np.array([tile["tx"][0] * size, tile["ty"][0] * size])
    edges, owners = [], []
    for k, rings in enumerate(tile["rings"]):
        for ring in rings:
            points = np.array([(p["x"], p["y"]) for p in ring]) - corner  # small numbers keep their digits
            edges.append(np.hstack([points[:-1], points[1:]]))
            owners.append(np.full(len(points) - 1, k))
    pieces, covers = even_pieces(np.concatenate(owners), np.vstack(edges), len(tile))
    some = (pieces[:, -1] > 0) & covers.any(axis=1)
    pieces, covers, layer = pieces[some], covers[some], tile["layer"].to_numpy()
    pieces[:, :2] += corner[0]
    pieces[:, 2:6] += corner[1]
    held = np.full((len(pieces), n_layers + 1), -1)
    for k in range(n_layers):
        mine = np.flatnonzero(layer == k)
        if len(mine):
            held[:, k] = np.where(covers[:, mine].any(axis=1), mine[covers[:, mine].argmax(axis=1)], -1)
    held[:, -1] = covers[:, layer == n_layers].sum(axis=1)
    return pieces, held, covers.sum(axis=1), tile["fid"].to_numpy()


def _holders(names: list[str], held: np.ndarray, fids: np.ndarray) -> dict:
    """A column for each layer with the fid of the holder, null where there is none."""
    fids = np.append(fids, 0)
    return {n: pd.arrays.IntegerArray(fids[held[:, k]].astype("int64"), held[:, k] < 0) for k, n in enumerate(names)}


def pieces_by_holder(layers: dict[str, DataFrame], counted: DataFrame, size: float = 500.0) -> DataFrame:
    """Evenly covered pieces (PIECE) of all layers, with the polygon of each layer that holds them, `n_counted`, the number of `counted` polygons over them, and `n_covering`, that of all polygons.

    Tables, holders and columns are as in `areas_by_holder`.  A piece ends where its map tile does.
    """
    names = list(layers)

    def in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        pieces, held, n_covering, fids = _held_pieces(tile, size, len(names))
        return pd.DataFrame({**dict(zip(PIECE, pieces.T)), **_holders(names, held, fids), "n_counted": held[:, -1], "n_covering": n_covering})

    schema = ", ".join([*(f"{c} double" for c in PIECE), *(f"`{n}` long" for n in names), "n_counted int", "n_covering int"])
    return polygons_in_tiles(_layered(layers, counted), size).groupBy("tx", "ty").applyInPandas(in_tile, schema)


def areas_by_holder(layers: dict[str, DataFrame], counted: DataFrame, size: float = 1000.0) -> DataFrame:
    """Total area per combination of the polygons that hold a place, one of each layer, and `n_covering`, the number of `counted` polygons over it.

    Every table has `fid` and `rings`; where polygons of one layer overlap, the lowest fid
    holds the place.  A layer's column is named as the layer and null where nobody holds it.
    """
    names = list(layers)

    def in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        pieces, held, _, fids = _held_pieces(tile, size, len(names))
        kinds, kind = np.unique(held, axis=0, return_inverse=True)
        return pd.DataFrame({**_holders(names, kinds, fids), "n_covering": kinds[:, -1], "area_m2": np.bincount(kind.ravel(), pieces[:, -1], len(kinds))})

    schema = ", ".join([*(f"`{n}` long" for n in names), "n_covering int", "area_m2 double"])
    parts = polygons_in_tiles(_layered(layers, counted), size).groupBy("tx", "ty").applyInPandas(in_tile, schema)
    return parts.groupBy(*names, "n_covering").agg(F.sum("area_m2").alias("area_m2"))
