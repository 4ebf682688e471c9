"""Rasters as cell tables.

Rasters land as tiles: one row per tile with a row-major `cells` array.  The
cell table has one row per cell with global `row`/`col` (row 0 is north) and
centre coordinates; NODATA is a NULL value.  Neighbourhood operators (slope,
back-links) work on square blocks of cells, each with the cells just around it,
so only cells at the edge of a block are sent to more than one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import shuffled

VALID_SRID = 26915
TILE_KEY = ["raster_id", "tile_row", "tile_col"]

# Inclusive value bounds per band: elevation in feet, land-cover class codes.
BAND_BOUNDS = {"elevation": (590.0, 2301.0), "land_cover": (0.0, 255.0)}

# Upper limits of slope classes 1..11 in degrees; class 1 starts at 0.
SLOPE_CLASS_LIMITS = [1.72, 3.43, 5.71, 8.53, 11.3, 14.04, 16.7, 21.8, 30.96, 45.0, 90.0]

# Land-cover codes for water (class 1) and farmland (class 2).
WATER_CODES = [11, 12, 90, 95]
FARMLAND_CODES = [81, 82]

FEET_TO_METRES = 0.3048


def raster_cell_size(tiles: DataFrame) -> DataFrame:
    """Per raster, the most frequent tile cell size (ties: the smaller)."""
    counts = tiles.groupBy("raster_id", "cell_size").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("raster_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("cell_size").alias("s")))["s"].alias("s")
    )


def tile_validity(tiles: DataFrame) -> DataFrame:
    """Tiles with their raster's cell size `s` and a `reject` reason (NULL for a valid tile)."""
    sized = tiles.join(raster_cell_size(tiles), "raster_id")
    reason = (
        F.when(F.col("srid") != VALID_SRID, F.lit("srid"))
        .when(F.col("cell_size") != F.col("s"), F.lit("cell_size"))
        .when(F.size("cells") != F.col("n_rows") * F.col("n_cols"), F.lit("tile_cells"))
    )
    return sized.withColumn("reject", reason)


def skipped_tiles(tiles: DataFrame) -> DataFrame:
    """Tiles left out of the cell table, with the reason."""
    return tile_validity(tiles).where(F.col("reject").isNotNull()).select(
        *TILE_KEY, "band", "srid", "cell_size", "s", "reject"
    )


def raster_origins(valid: DataFrame) -> DataFrame:
    """Per raster: cell size and the north-west corner (least xmin, greatest ymax) of its valid tiles."""
    return valid.groupBy("raster_id").agg(
        F.first("s").alias("s"), F.min("xmin").alias("x0"), F.max("ymax").alias("y0")
    )


def raster_cells(tiles: DataFrame, keep_frame: bool = False) -> DataFrame:
    """One row per cell of the valid tiles, repeated tiles merged cell by cell (smallest non-NULL wins).

    Columns: raster_id, band, row, col, x, y, value; with `keep_frame`, also the
    raster's cell size `s` and origin `x0`, `y0`.
    """
    valid = tile_validity(tiles).where(F.col("reject").isNull()).drop("reject")
    frame = raster_origins(valid)
    repeated = valid.groupBy(*TILE_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    placed = (
        valid.join(frame.drop("s"), "raster_id")
        .join(repeated, TILE_KEY, "left")
        .withColumn("row0", F.round((F.col("y0") - F.col("ymax")) / F.col("s")).cast("int"))
        .withColumn("col0", F.round((F.col("xmin") - F.col("x0")) / F.col("s")).cast("int"))
    )
    exploded = placed.select(
        "raster_id", "band", "s", "x0", "y0", "xmin", "ymax", "n_cols", "row0", "col0", "copies",
        F.posexplode("cells").alias("pos", "value"),
    )
    r = (F.col("pos") / F.col("n_cols")).cast("int")
    c = F.col("pos") % F.col("n_cols")
    cells = exploded.select(
        "raster_id", "band", "s", "x0", "y0", "copies",
        (F.col("row0") + r).alias("row"),
        (F.col("col0") + c).alias("col"),
        (F.col("xmin") + (c + 0.5) * F.col("s")).alias("x"),
        (F.col("ymax") - (r + 0.5) * F.col("s")).alias("y"),
        "value",
    )
    single = cells.where(F.col("copies").isNull()).drop("copies")
    merged = (
        cells.where(F.col("copies").isNotNull())
        .groupBy("raster_id", "row", "col")
        .agg(
            F.first("band").alias("band"), F.first("s").alias("s"), F.first("x0").alias("x0"),
            F.first("y0").alias("y0"), F.min("x").alias("x"), F.min("y").alias("y"), F.min("value").alias("value"),
        )
    )
    out = single.unionByName(merged)
    cols = ["raster_id", "band", "row", "col", "x", "y", "value"]
    return out.select(*cols, "s", "x0", "y0") if keep_frame else out.select(*cols)


def _check(name: str, expected: Column, actual: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), expected.alias("expected"), actual.alias("actual"))


def raster_metadata_check(tiles: DataFrame) -> DataFrame:
    """Four checks per raster over all stored tiles: srid, cell_size, tile_cells, repeated_tiles."""

    def fmt3(c: Column) -> Column:
        return F.format_string("%.3f", c)

    sizes = raster_cell_size(tiles)
    per = tiles.groupBy("raster_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("srid")), lambda v: v.cast("string")), ",").alias("srids"),
        F.array_join(F.transform(F.array_sort(F.collect_set("cell_size")), fmt3), ",").alias("sizes"),
        F.count(F.when(F.size("cells") != F.col("n_rows") * F.col("n_cols"), 1)).alias("bad_cells"),
    )
    repeats = (
        tiles.groupBy(*TILE_KEY).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("raster_id").agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated"))
    )
    joined = per.join(sizes, "raster_id").join(repeats, "raster_id")
    stacked = joined.select(
        "raster_id",
        F.explode(
            F.array(
                _check("srid", F.lit(str(VALID_SRID)), F.col("srids")),
                _check("cell_size", fmt3(F.col("s")), F.col("sizes")),
                _check("tile_cells", F.lit("0"), F.col("bad_cells").cast("string")),
                _check("repeated_tiles", F.lit("0"), F.col("repeated").cast("string")),
            )
        ).alias("c"),
    )
    return stacked.select(
        "raster_id", F.col("c.check").alias("check"), F.col("c.expected").alias("expected"),
        F.col("c.actual").alias("actual"), (F.col("c.actual") == F.col("c.expected")).alias("passed"),
    )


def _bounds_column(which: int) -> Column:
    expr = None
    for band, bounds in BAND_BOUNDS.items():
        cond = F.col("band") == band
        expr = F.when(cond, F.lit(bounds[which])) if expr is None else expr.when(cond, F.lit(bounds[which]))
    return expr


def raster_value_range_check(cells: DataFrame) -> DataFrame:
    """Per raster: minimum and maximum non-NULL value and whether both lie in the band's bounds."""
    agg = cells.where(F.col("value").isNotNull()).groupBy("raster_id", "band").agg(
        F.min("value").cast("double").alias("min_value"), F.max("value").cast("double").alias("max_value")
    )
    return agg.select(
        "raster_id", "band", "min_value", "max_value",
        _bounds_column(0).cast("double").alias("lo"), _bounds_column(1).cast("double").alias("hi"),
    ).withColumn("passed", (F.col("lo") <= F.col("min_value")) & (F.col("max_value") <= F.col("hi")))


def raster_footprints(tiles: DataFrame) -> DataFrame:
    """Bounding rectangle, area and CRS of each raster from its valid tiles."""
    valid = tile_validity(tiles).where(F.col("reject").isNull())
    box = valid.groupBy("raster_id").agg(
        F.min("xmin").alias("xmin"),
        F.min(F.col("ymax") - F.col("n_rows") * F.col("s")).alias("ymin"),
        F.max(F.col("xmin") + F.col("n_cols") * F.col("s")).alias("xmax"),
        F.max("ymax").alias("ymax"),
    )
    return box.select(
        "raster_id", "xmin", "ymin", "xmax", "ymax",
        ((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))).alias("area_m2"),
        F.lit(VALID_SRID).alias("srid"),
    )


def raster_mosaic(cells: DataFrame) -> DataFrame:
    """Per band, non-NULL cells pooled by centre rounded to 0.01 m; the lowest raster id wins."""
    keyed = cells.where(F.col("value").isNotNull()).select(
        "band", F.round("x", 2).alias("x"), F.round("y", 2).alias("y"), "raster_id", "value"
    )
    win = keyed.groupBy("band", "x", "y").agg(F.min(F.struct("raster_id", "value")).alias("w"))
    return win.select("band", "x", "y", F.col("w.value").alias("value"), F.col("w.raster_id").alias("raster_id"))


def clip_cells(cells: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Cells whose centre lies in the closed rectangle; NULL values kept."""
    return cells.where(F.col("x").between(xmin, xmax) & F.col("y").between(ymin, ymax)).select(
        "raster_id", "row", "col", "value"
    )


def land_cover_classes(cells: DataFrame) -> DataFrame:
    """Land-cover codes to 1 (water) or 2 (farmland); anything else NULL."""
    v = F.col("value")
    cls = F.when(v.isin(*[float(c) for c in WATER_CODES]), 1).when(v.isin(*[float(c) for c in FARMLAND_CODES]), 2)
    return cells.where(F.col("band") == "land_cover").select("raster_id", "row", "col", cls.cast("int").alias("lc_class"))


def raster_points(cells: DataFrame) -> DataFrame:
    """One point per non-NULL cell at its centre, carrying the value as grid_code."""
    return cells.where(F.col("value").isNotNull()).select(
        "raster_id", "x", "y", F.col("value").cast("double").alias("grid_code")
    )


def block_mean(cells: DataFrame, factor: int = 100) -> DataFrame:
    """Mean and count of non-NULL values per `factor` x `factor` block; partial edge blocks kept."""
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy("raster_id", F.floor(F.col("row") / factor).cast("int").alias("block_row"),
                 F.floor(F.col("col") / factor).cast("int").alias("block_col"))
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_cells"))
    )


def block_majority(cells_with_frame: DataFrame, size_m: float = 3000.0) -> DataFrame:
    """Most frequent non-NULL code per `size_m` block measured from the raster origin (ties: lowest code)."""
    keyed = cells_with_frame.where(F.col("value").isNotNull()).select(
        "raster_id",
        F.floor((F.col("y0") - F.col("y")) / size_m).cast("int").alias("block_row"),
        F.floor((F.col("x") - F.col("x0")) / size_m).cast("int").alias("block_col"),
        F.col("value").cast("int").alias("value"),
    )
    counts = keyed.groupBy("raster_id", "block_row", "block_col", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("raster_id", "block_row", "block_col").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("b")
    )
    return best.select("raster_id", "block_row", "block_col", F.col("b.value").alias("value"),
                       (-F.col("b.neg_n")).alias("n_cells"))


def thin_cells(cells: DataFrame, modulus: int = 100) -> DataFrame:
    """Point cloud from non-NULL elevation cells, thinned by an arithmetic hash of (row, col).

    The hash depends only on the cell, never on partitioning, so every run and
    every cluster keeps the same points.
    """
    h = F.col("row").cast("bigint") * 1000003 + F.col("col").cast("bigint") * 7919 + 12345
    return cells.where(
        (F.col("band") == "elevation") & F.col("value").isNotNull() & (F.pmod(h, F.lit(modulus)) == 0)
    ).select("raster_id", "row", "col", "x", "y", F.col("value").cast("double").alias("z"))


BLOCK = ["block_row", "block_col"]


def in_blocks(cells: DataFrame, size: int) -> DataFrame:
    """Every cell with the square block it lies in, and again with each other block that it touches."""
    touched = lambda c: F.sequence(F.floor((F.col(c) - 1) / size), F.floor((F.col(c) + 1) / size))
    return cells.withColumn("block_row", F.explode(touched("row"))).withColumn("block_col", F.explode(touched("col")))


class Block:
    """A block's cells as arrays with a margin of one cell; places without a cell hold -inf."""

    def __init__(self, row: int, col: int, size: int):
        self.row, self.col, self.size = row * size, col * size, size

    def grid(self, cells: pa.Table, column: str) -> np.ndarray:
        """The values of a column by place; the greatest one where a cell comes more than once."""
        out = np.full((self.size + 2, self.size + 2), -np.inf)
        at = (cells["row"].to_numpy() - self.row + 1, cells["col"].to_numpy() - self.col + 1)
        np.maximum.at(out, at, cells[column].to_numpy().astype(float))
        return out

    def beside(self, grid: np.ndarray, d_row: int, d_col: int) -> np.ndarray:
        """For each of the block's own places, the value that many rows below and columns to the right."""
        return grid[1 + d_row : 1 + d_row + self.size, 1 + d_col : 1 + d_col + self.size]


def slope_degrees(cells_with_frame: DataFrame, block: int = 256) -> DataFrame:
    """Horn's 3x3 slope in degrees for non-NULL elevation cells (feet converted to metres).

    A missing or NULL neighbour takes the centre value.  Output keeps x and y.
    """
    elev = cells_with_frame.where((F.col("band") == "elevation") & F.col("value").isNotNull()).select(
        "raster_id", "row", "col", "x", "y", "s", (F.col("value").cast("double") * FEET_TO_METRES).alias("z")
    )

    def gradients(key: tuple, cells: pa.Table) -> pa.Table:
        here = Block(key[1].as_py(), key[2].as_py(), block)
        heights = here.grid(cells, "z")
        e = here.beside(heights, 0, 0)
        rows, cols = np.nonzero(e != -np.inf)
        x, y, s = (here.beside(here.grid(cells, k), 0, 0)[rows, cols] for k in "xys")
        e = e[rows, cols]

        def n(d_row: int, d_col: int) -> np.ndarray:
            z = here.beside(heights, d_row, d_col)[rows, cols]
            return np.where(z == -np.inf, e, z)

        a, b, c = n(-1, -1), n(-1, 0), n(-1, 1)
        d, f = n(0, -1), n(0, 1)
        g, h, i = n(1, -1), n(1, 0), n(1, 1)
        return pa.table({
            "raster_id": pa.repeat(key[0], len(e)), "row": (rows + here.row).astype(np.int32), "col": (cols + here.col).astype(np.int32),
            "x": x, "y": y, "s": s, "dzdx": ((c + 2 * f + i) - (a + 2 * d + g)) / (8 * s), "dzdy": ((g + 2 * h + i) - (a + 2 * b + c)) / (8 * s)})

    found = in_blocks(elev, block).groupBy("raster_id", *BLOCK).applyInArrow(
        gradients, "raster_id string, row int, col int, x double, y double, s double, dzdx double, dzdy double")
    slope = F.degrees(F.atan(F.sqrt(F.col("dzdx") * F.col("dzdx") + F.col("dzdy") * F.col("dzdy"))))
    return found.select("raster_id", "row", "col", "x", "y", "s", slope.alias("slope_deg"))


def slope_class(col: Column) -> Column:
    """First class whose upper limit the slope does not exceed; outside [0, 90] is NULL."""
    expr = F.when(col.isNull() | (col < 0), F.lit(None))
    for k, limit in enumerate(SLOPE_CLASS_LIMITS, start=1):
        expr = expr.when(col <= limit, F.lit(k))
    return expr.cast("int")


def region_key(raster_id: Column) -> Column:
    """The NN of `elev_NN` / `lc_NN`, pairing an elevation raster with its land-cover raster."""
    return F.regexp_extract(raster_id, r"^[A-Za-z]+_(.*)$", 1)


# Cost scenarios: name and the cost of crossing water (farmland costs 6, all else 11).
COST_SCENARIOS = [("water_11", 11), ("water_6", 6)]


def weighted_cost(slope: DataFrame, land_cells: DataFrame, scenarios: list[tuple[str, int]] = COST_SCENARIOS) -> DataFrame:
    """Integer 1..11 cost from slope class and land class, 50/50, halves rounding up.

    `slope` has raster_id, row, col, x, y, slope_deg; `land_cells` has raster_id,
    x, y, lc_class.  Each scenario names the cost of water.  Elevation cells
    with no aligned land cell cost 11 on the land side.
    """
    s = slope.select(
        "raster_id", "row", "col", region_key(F.col("raster_id")).alias("region"),
        F.round("x", 2).alias("kx"), F.round("y", 2).alias("ky"), slope_class(F.col("slope_deg")).alias("slope_class"),
    )
    land = land_cells.select(
        region_key(F.col("raster_id")).alias("region"), F.round("x", 2).alias("kx"), F.round("y", 2).alias("ky"),
        "lc_class",
    )
    options = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(w).alias("water_cost")) for n, w in scenarios])
    joined = s.join(shuffled(land), ["region", "kx", "ky"], "left").select("*", F.explode(options).alias("sc")).select(
        "*", "sc.scenario", "sc.water_cost"
    )
    land_part = (
        F.when(F.col("lc_class") == 1, F.col("water_cost")).when(F.col("lc_class") == 2, F.lit(6)).otherwise(F.lit(11))
    )
    slope_part = F.lit(12) - F.col("slope_class")
    cost = F.floor(0.5 * slope_part + 0.5 * land_part + 0.5).cast("int")
    return joined.select("scenario", "raster_id", "row", "col", cost.alias("cost"))


def step_length(dr: Column, dc: Column, s: Column) -> Column:
    return F.when((dr != 0) & (dc != 0), s * math.sqrt(2.0)).otherwise(s)


def stack_time_slices(cells: DataFrame, start: str, variable_col: str = "band") -> DataFrame:
    """Tags the n-th raster of each variable (rasters ordered by id) with date start + (n - 1) months.

    Returns the cells with `variable`, `slice` (1-based) and `t`.
    """
    rasters = cells.select(F.col(variable_col).alias("variable"), "raster_id").distinct()
    w = Window.partitionBy("variable").orderBy("raster_id")
    dated = rasters.withColumn("slice", F.row_number().over(w)).withColumn(
        "t", F.add_months(F.to_date(F.lit(start)), F.col("slice") - 1)
    )
    return cells.join(F.broadcast(dated), "raster_id").drop(variable_col)  # a row for each raster


def space_time_cube(stacked: DataFrame, fill: float = 0.0) -> DataFrame:
    """Dense (variable, x, y, t) table: every location with data at every time step, gaps filled.

    Locations are cell centres rounded to 0.01 m.  All values of a location meet in one
    group, which then gives a row for every time step.
    """
    v = stacked.select("variable", F.round("x", 2).alias("x"), F.round("y", 2).alias("y"), "slice", "t",
                       F.col("value").cast("double").alias("value"))
    steps = v.groupBy("variable").agg(F.max("slice").alias("n"), F.min("t").alias("t0"))
    place = ["variable", "x", "y"]
    observed = v.where(F.col("value").isNotNull()).select(*place, "slice", "value").repartition(*place)
    values = observed.groupBy(*place, "slice").agg(F.min("value").alias("value")).groupBy(*place).agg(
        F.map_from_entries(F.collect_list(F.struct("slice", "value"))).alias("values"))
    dense = values.join(F.broadcast(steps), "variable").select(
        *place, "t0", "values", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("slice"))
    return dense.select(*place, F.add_months("t0", F.col("slice") - 1).alias("t"),
                        F.coalesce(F.col("values")[F.col("slice")], F.lit(fill)).alias("value"))
