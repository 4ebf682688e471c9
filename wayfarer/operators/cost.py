"""Least accumulated cost over a raster, back-links and least-cost paths.

Cost distance is a shortest-path fixpoint on the 8-neighbour cell graph.  One
Spark round per cell step would need thousands of rounds, so the raster is cut
into tiles, each stored as one packed array of costs.  In a round, every tile next
to a border cell that got a lower distance is searched from the border cells around
it.  Only border cells travel between rounds; the distances inside the tiles are
worked out once, when no border cell changes any more.

A step between neighbours costs the mean of both cells' costs times the step
length (s, or s*sqrt(2) diagonally); NULL-cost cells are impassable.

Tiles default to 1024 x 1024 cells (about a million per task): rounds carry a
fixed cost, so fewer, larger tiles finish sooner while one tile still fits
easily in a task's memory.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.raster import BLOCK, Block, in_blocks
from wayfarer.session import materialize, shuffled, stored_table

KEY = ["scenario", "raster_id"]
SQRT2 = math.sqrt(2.0)
# Back-link codes: direction (d_row, d_col) from a cell to the neighbour it came from; north is the lower row.
BACKLINK_CODES = {1: (0, 1), 2: (1, 1), 3: (1, 0), 4: (1, -1), 5: (0, -1), 6: (-1, -1), 7: (-1, 0), 8: (-1, 1)}

TILE = [*KEY, "tr", "tc"]


def _tile_of(col: F.Column, tile: int) -> F.Column:
    return F.floor(col / tile).cast("int")


def _packed(cells: DataFrame, column: str, kind: type, tile: int) -> DataFrame:
    """One row per tile: its key, the cell size `s` and a compressed array of the column, NaN or 0 where there is no value."""

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        grid = np.full((tile, tile), np.nan if kind is np.float64 else 0, kind)
        grid[rows["row"].to_numpy() % tile, rows["col"].to_numpy() % tile] = rows[column].to_numpy()
        return pa.table({**{k: [v.as_py()] for k, v in zip(KEY, key)}, "tr": pa.array([key[2].as_py()], pa.int32()),
                         "tc": pa.array([key[3].as_py()], pa.int32()), "s": [rows["s"][0].as_py()], "grid": [zlib.compress(grid.tobytes(), 1)]})

    placed = cells.where(F.col(column).isNotNull()).select(
        *KEY, _tile_of(F.col("row"), tile).alias("tr"), _tile_of(F.col("col"), tile).alias("tc"), "row", "col", column, "s")
    return placed.groupBy(*TILE).applyInArrow(pack, "scenario string, raster_id string, tr int, tc int, s double, grid binary")


def spread(costs: np.ndarray, dist: np.ndarray, inside: np.ndarray, s: float) -> None:
    """Lowers `dist` to the least cost of reaching each inside cell from the cells that have a distance.

    All arrays have one shape and a margin of cells that are not inside.  Cells are taken in
    order of distance, all those of one narrow stretch at once; a cell that gets lower
    again is taken again, so the width of the stretch does not change the result.
    """
    width = costs.shape[1]
    steps = np.array([(-width - 1), -width, -width + 1, -1, 1, width - 1, width, width + 1])
    length = np.array([SQRT2 * s, s, SQRT2 * s, s, s, SQRT2 * s, s, SQRT2 * s])
    cost, best = costs.ravel(), dist.ravel()
    enter = np.where(inside, costs, np.nan).ravel()
    passable = cost[cost > 0]
    stretch = s * float(passable.mean()) if len(passable) else s
    waiting = np.flatnonzero(np.isfinite(best) & ~np.isnan(cost))
    turn = np.zeros(len(best), np.int64)
    while len(waiting):
        far = best[waiting]
        now = far < far.min() + stretch
        cells, waiting = waiting[now], waiting[~now]
        turn[cells] = np.arange(len(cells))
        cells = cells[turn[cells] == np.arange(len(cells))]  # each cell once
        others = np.clip(cells[:, None] + steps, 0, len(best) - 1)  # beyond the array lie only cells around the margin
        there = best[cells][:, None] + (cost[cells][:, None] + enter[others]) / 2.0 * length
        lower = there < best[others]
        others, there = others[lower], there[lower]
        np.minimum.at(best, others, there)
        waiting = np.concatenate([waiting, others])


_BORDER = "scenario string, raster_id string, row int, col int, cost double, dist double"


def _searched(tiles: DataFrame, borders: DataFrame, tile: int, only_border: bool) -> DataFrame:
    """row, col, cost and dist of the cells reached in each tile from the border cells sent to it."""

    def search(key: tuple, tiles: pa.Table, borders: pa.Table) -> pa.Table:
        rows = cols = np.zeros(0, int)
        costs = dist = np.zeros((1, 1))
        top, left = key[2].as_py() * tile - 1, key[3].as_py() * tile - 1
        if len(tiles) and len(borders):
            costs = np.full((tile + 2, tile + 2), np.nan)
            costs[1:-1, 1:-1] = np.frombuffer(zlib.decompress(tiles["grid"][0].as_py())).reshape(tile, tile)
            dist, inside = np.full(costs.shape, np.inf), np.zeros(costs.shape, bool)
            inside[1:-1, 1:-1] = True
            at = borders["row"].to_numpy() - top, borders["col"].to_numpy() - left
            costs[at], dist[at] = borders["cost"].to_numpy(), borders["dist"].to_numpy()
            spread(costs, dist, inside, tiles["s"][0].as_py())
            if only_border:
                inside[2:-2, 2:-2] = False
            rows, cols = np.nonzero(inside & np.isfinite(dist))
        return pa.table({**{k: pa.repeat(v, len(rows)) for k, v in zip(KEY, key)}, "row": (rows + top).astype(np.int32),
                         "col": (cols + left).astype(np.int32), "cost": costs[rows, cols], "dist": dist[rows, cols]})

    return tiles.groupBy(*TILE).cogroup(borders.groupBy(*TILE)).applyInArrow(search, _BORDER)


def _sent(borders: DataFrame, tile: int) -> DataFrame:
    """Border cells with each other tile that they touch; the source also goes to its own."""
    touched = lambda c: F.sequence(_tile_of(F.col(c) - 1, tile), _tile_of(F.col(c) + 1, tile))
    sent = borders.withColumn("tr", F.explode(touched("row"))).withColumn("tc", F.explode(touched("col")))
    own = (F.col("tr") == _tile_of(F.col("row"), tile)) & (F.col("tc") == _tile_of(F.col("col"), tile))
    return sent.where(~own | ((F.col("row") == 0) & (F.col("col") == 0)))


def cost_distance(costs: DataFrame, tile: int = 1024) -> DataFrame:
    """scenario, raster_id, row, col, dist: least accumulated cost from cell (0, 0) to every reachable cell.

    `costs` has scenario, raster_id, row, col, cost (NULL = impassable) and `s`, the cell size.
    """
    cells = costs.withColumns({k: F.col(k).cast("double") for k in ("cost", "s")})
    tiles = stored_table(_packed(cells, "cost", np.float64, tile), "cost-tiles")
    borders = materialize(cells.where("row = 0 AND col = 0 AND cost IS NOT NULL").select(*KEY, "row", "col", "cost", F.lit(0.0).alias("dist")))
    moved = borders
    while not moved.isEmpty():  # distances only fall, so this ends
        entered = _sent(moved, tile).select(*TILE).distinct()
        around = _sent(borders, tile).join(entered, TILE, "left_semi")
        found = _searched(tiles.join(entered, TILE, "left_semi"), around, tile, only_border=True)
        old = borders.select(*KEY, "row", "col", F.col("dist").alias("old"))
        moved = materialize(found.join(shuffled(old), [*KEY, "row", "col"], "left").where("old IS NULL OR dist < old").drop("old"))
        borders = materialize(borders.join(shuffled(moved), [*KEY, "row", "col"], "left_anti").unionByName(moved))
    return _searched(tiles, _sent(borders, tile), tile, only_border=False).select(*KEY, "row", "col", "dist")


def cost_backlinks(dist: DataFrame, costs: DataFrame, rel_tol: float = 1e-9, block: int = 512) -> DataFrame:
    """scenario, raster_id, row, col, backlink: 0 at the source, else the lowest code of a neighbour on a least-cost path."""

    def links(key: tuple, reached: pa.Table, costs: pa.Table) -> pa.Table:
        here = Block(key[2].as_py(), key[3].as_py(), block)
        far, cost, s = here.grid(reached, "dist"), here.grid(costs, "cost"), here.beside(here.grid(costs, "s"), 0, 0)
        rows, cols = np.nonzero((here.beside(far, 0, 0) >= 0) & (here.beside(cost, 0, 0) > -np.inf))
        own = lambda grid, d_row=0, d_col=0: here.beside(grid, d_row, d_col)[rows, cols]
        code = np.zeros(len(rows), np.int32)
        for k, (d_row, d_col) in sorted(BACKLINK_CODES.items(), reverse=True):  # the lowest code is set last
            step = (own(cost, d_row, d_col) + own(cost)) / 2 * s[rows, cols] * (SQRT2 if d_row and d_col else 1.0)
            nearer = own(far, d_row, d_col)
            code[(nearer >= 0) & (np.abs(nearer + step - own(far)) <= rel_tol * own(far))] = k
        rows, cols = rows + here.row, cols + here.col
        source = (rows == 0) & (cols == 0)
        code[source] = 0
        return pa.table({**{k: pa.repeat(v, len(rows)) for k, v in zip(KEY, key)}, "row": rows.astype(np.int32),
                         "col": cols.astype(np.int32), "backlink": pa.array(code, mask=(code == 0) & ~source)})

    cells = costs.where(F.col("cost").isNotNull()).select(*KEY, "row", "col", *(F.col(k).cast("double").alias(k) for k in ("cost", "s")))
    return in_blocks(dist, block).groupBy(*KEY, *BLOCK).cogroup(in_blocks(cells, block).groupBy(*KEY, *BLOCK)).applyInArrow(
        links, "scenario string, raster_id string, row int, col int, backlink int")


def least_cost_paths(backlinks: DataFrame, dist: DataFrame) -> DataFrame:
    """Path from each surface's far corner (greatest row, then col) back to the source by pointer doubling.

    Returns scenario, raster_id, step, row, col, dist; surfaces whose destination has no path give no rows.
    """
    dr = F.coalesce(*[F.when(F.col("backlink") == k, F.lit(v[0])) for k, v in BACKLINK_CODES.items()], F.lit(0))
    dc = F.coalesce(*[F.when(F.col("backlink") == k, F.lit(v[1])) for k, v in BACKLINK_CODES.items()], F.lit(0))
    jump = materialize(
        backlinks.where(F.col("backlink").isNotNull()).select(
            *KEY, "row", "col", (F.col("row") + dr).alias("nrow"), (F.col("col") + dc).alias("ncol")
        )
    )
    levels = [jump]
    off_source = (F.col("nrow") != 0) | (F.col("ncol") != 0)
    while not levels[-1].where(off_source).isEmpty():
        cur = levels[-1]
        nxt = cur.alias("a").join(
            cur.alias("b"),
            (F.col("a.scenario") == F.col("b.scenario")) & (F.col("a.raster_id") == F.col("b.raster_id"))
            & (F.col("a.nrow") == F.col("b.row")) & (F.col("a.ncol") == F.col("b.col")),
        ).select("a.scenario", "a.raster_id", "a.row", "a.col", F.col("b.nrow").alias("nrow"), F.col("b.ncol").alias("ncol"))
        levels.append(materialize(nxt))
    dest = dist.groupBy(*KEY).agg(F.max(F.struct("row", "col")).alias("d")).select(
        *KEY, F.col("d.row").alias("row"), F.col("d.col").alias("col")
    )
    frontier = dest.join(jump.select(*KEY, "row", "col"), [*KEY, "row", "col"], "left_semi").withColumn(
        "step", F.lit(0).cast("bigint")
    )
    for k in range(len(levels) - 1, -1, -1):
        j = levels[k]
        hop = frontier.join(j, [*KEY, "row", "col"]).select(
            *KEY, F.col("nrow").alias("row"), F.col("ncol").alias("col"), (F.col("step") + (1 << k)).alias("step")
        )
        frontier = materialize(frontier.unionByName(hop))
    at_source = frontier.where((F.col("row") == 0) & (F.col("col") == 0)).groupBy(*KEY).agg(
        F.min("step").alias("last")
    )
    path = frontier.join(at_source, KEY).where(F.col("step") <= F.col("last"))
    return path.join(dist, [*KEY, "row", "col"]).select(*KEY, F.col("step").cast("int").alias("step"), "row", "col",
                                                          "dist")


_PATH_SCHEMA = "scenario string, raster_id string, step long, row int, col int, done boolean, exit boolean"


def follow_paths(backlinks: DataFrame, dist: DataFrame, tile: int = 1024) -> DataFrame:
    """Least-cost path from each surface's far corner back to the source, following back-links tile by tile.

    Each round loads only the tiles that hold the current path ends, so the
    number of rounds is the number of tiles a path crosses.  Returns scenario,
    raster_id, step, row, col, dist; a destination without a path gives no rows.
    """
    # Codes are stored one higher, as 0 stands for a cell without a link.
    links = stored_table(_packed(backlinks.withColumn("link", F.col("backlink") + 1).withColumn("s", F.lit(0.0)), "link", np.int8, tile), "link-tiles")

    def follow(key: tuple, tiles: pa.Table, ends: pa.Table) -> pa.Table:
        """Walks from each end while inside the tile; the last row of a walk that leaves it is where it goes on."""
        rows = []
        if len(tiles):
            grid = np.frombuffer(zlib.decompress(tiles["grid"][0].as_py()), np.int8).reshape(tile, tile)
            top, left = key[2].as_py() * tile, key[3].as_py() * tile
            for end in ends.select(["row", "col", "step"]).to_pylist():
                row, col, step = end["row"], end["col"], end["step"]
                while 0 <= row - top < tile and 0 <= col - left < tile and (link := int(grid[row - top, col - left])):
                    rows.append((step, row, col, link == 1, False))
                    if link == 1:
                        break
                    d_row, d_col = BACKLINK_CODES[link - 1]
                    row, col, step = row + d_row, col + d_col, step + 1
                else:
                    rows.append((step, row, col, False, True))
        found = pd.DataFrame(rows, columns=["step", "row", "col", "done", "exit"]).astype(
            {"step": "int64", "row": "int32", "col": "int32", "done": bool, "exit": bool})
        return pa.table({**{k: pa.repeat(v, len(rows)) for k, v in zip(KEY, key)}, **{c: found[c].to_numpy() for c in found}})

    ends = materialize(dist.groupBy(*KEY).agg(F.max(F.struct("row", "col")).alias("d")).select(
        *KEY, F.col("d.row").alias("row"), F.col("d.col").alias("col"), F.lit(0).cast("bigint").alias("step")))
    path = None
    while not ends.isEmpty():
        placed = ends.select("*", _tile_of(F.col("row"), tile).alias("tr"), _tile_of(F.col("col"), tile).alias("tc"))
        entered = links.join(placed.select(*TILE).distinct(), TILE, "left_semi")
        walked = materialize(entered.groupBy(*TILE).cogroup(placed.groupBy(*TILE)).applyInArrow(follow, _PATH_SCHEMA))
        path = walked if path is None else path.unionByName(walked)
        # A walk that stays where it entered has met a cell without a link.
        ends = materialize(walked.where("exit").select(*KEY, "row", "col", "step").join(ends.select(*KEY, "row", "col", "step"), [*KEY, "row", "col", "step"], "left_anti"))
    if path is None:
        return dist.select(*KEY, F.lit(0).alias("step"), "row", "col", "dist").where(F.lit(False))
    path = path.where("NOT exit").join(path.where("done").select(*KEY).distinct(), KEY, "left_semi")
    # A path has few cells for the size of its surface, which is not dealt out again for it.
    return dist.join(F.broadcast(path), [*KEY, "row", "col"]).select(*KEY, F.col("step").cast("int").alias("step"), "row", "col", "dist")
