"""Terrain jobs: cell tables from tiles, raster checks, coarsening, slope and cost surfaces.

Every job starts from the landed `raster_tiles` table.  `*_SQL` constants are
the same results in plain SQL (DuckDB dialect) over the same tables, used by
the tests.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.operators import raster as ops
from wayfarer.operators import triangles
from wayfarer.session import materialize, path_exists
from wayfarer.sources.tables import read_table

# Rectangle (EPSG:26915 metres) kept by the clip job.
CLIP_BOX = (301000.0, 4821000.0, 320000.0, 4840000.0)


def _tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raster_tiles")


def _cells(spark: SparkSession, data_dir: str, keep_frame: bool = False) -> DataFrame:
    return ops.raster_cells(_tiles(spark, data_dir), keep_frame=keep_frame)


def raster_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell table for all rasters, bad and repeated tiles handled."""
    return _cells(spark, data_dir)


def raster_metadata_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial reference, cell size, completeness and repeats of every raster's tiles."""
    return ops.raster_metadata_check(_tiles(spark, data_dir))


def raster_value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell value range of every raster against its band's bounds."""
    return ops.raster_value_range_check(_cells(spark, data_dir))


def raster_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding rectangle of each raster."""
    return ops.raster_footprints(_tiles(spark, data_dir))


def raster_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rasters of a band as one dataset; the lowest raster id wins overlaps."""
    return ops.raster_mosaic(_cells(spark, data_dir))


def clip_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose centre lies in the clip rectangle."""
    return ops.clip_cells(_cells(spark, data_dir), *CLIP_BOX)


def land_cover_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land cover reclassified to water (1) and farmland (2)."""
    return ops.land_cover_classes(_cells(spark, data_dir))


def raster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per non-NODATA cell."""
    return ops.raster_points(_cells(spark, data_dir))


def block_mean_elevation(spark: SparkSession, data_dir: str, factor: int = 100) -> DataFrame:
    """Elevation coarsened by block means."""
    cells = _cells(spark, data_dir).where(F.col("band") == "elevation")
    return ops.block_mean(cells, factor)


def majority_land_cover(spark: SparkSession, data_dir: str, size_m: float = 3000.0) -> DataFrame:
    """Land cover coarsened to 3 km blocks by majority."""
    cells = _cells(spark, data_dir, keep_frame=True).where(F.col("band") == "land_cover")
    return ops.block_majority(cells, size_m)


def lidar_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point cloud from elevation cells thinned to one percent, independent of partitioning."""
    return ops.thin_cells(_cells(spark, data_dir))


def _slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.slope_degrees(_cells(spark, data_dir, keep_frame=True))


def slope_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horn slope in degrees of every elevation cell."""
    return _slope(spark, data_dir).select("raster_id", "row", "col", "slope_deg")


def slope_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope reclassified into eleven classes."""
    return _slope(spark, data_dir).select("raster_id", "row", "col", ops.slope_class(F.col("slope_deg")).alias("slope_class"))


def cost_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(slope with centres, land-cover classes with centres) for the cost surfaces."""
    cells = _cells(spark, data_dir, keep_frame=True)
    slope = ops.slope_degrees(cells)
    lc = cells.where(F.col("band") == "land_cover")
    v = F.col("value")
    land = lc.select(
        "raster_id", "x", "y",
        F.when(v.isin(*[float(c) for c in ops.WATER_CODES]), 1)
        .when(v.isin(*[float(c) for c in ops.FARMLAND_CODES]), 2)
        .cast("int").alias("lc_class"),
    )
    return slope, land


def weighted_cost_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer travel-cost surface from slope and land cover under two water scenarios."""
    slope, land = cost_inputs(spark, data_dir)
    return ops.weighted_cost(slope, land)


def slope_by_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and land-cover code: cell count, mean and greatest slope."""
    cells = _cells(spark, data_dir, keep_frame=True)
    slope = ops.slope_degrees(cells).select(
        "raster_id", ops.region_key(F.col("raster_id")).alias("region"),
        F.round("x", 2).alias("kx"), F.round("y", 2).alias("ky"), "slope_deg",
    )
    land = cells.where((F.col("band") == "land_cover") & F.col("value").isNotNull()).select(
        ops.region_key(F.col("raster_id")).alias("region"), F.round("x", 2).alias("kx"), F.round("y", 2).alias("ky"),
        F.col("value").cast("int").alias("lc_code"),
    )
    return (
        slope.join(land, ["region", "kx", "ky"])
        .groupBy("raster_id", "lc_code")
        .agg(F.count(F.lit(1)).alias("n_cells"), F.avg("slope_deg").alias("mean_slope_deg"),
             F.max("slope_deg").alias("max_slope_deg"))
    )


def elevation_points(spark: SparkSession, data_dir: str, factor: int = 100) -> DataFrame:
    """Block-mean elevation published as one point at the centre of each full block."""
    cells = _cells(spark, data_dir, keep_frame=True).where(F.col("band") == "elevation")
    frame = cells.groupBy("raster_id").agg(F.first("s").alias("s"), F.first("x0").alias("x0"), F.first("y0").alias("y0"))
    blocks = ops.block_mean(cells, factor).join(frame, "raster_id")
    return blocks.select(
        "raster_id",
        (F.col("x0") + (factor * F.col("block_col") + factor / 2) * F.col("s")).alias("x"),
        (F.col("y0") - (factor * F.col("block_row") + factor / 2) * F.col("s")).alias("y"),
        F.col("mean_value").alias("grid_code"),
    )


def land_cover_points(spark: SparkSession, data_dir: str, size_m: float = 3000.0) -> DataFrame:
    """Majority land cover published as one point at the centre of each 3 km block."""
    cells = _cells(spark, data_dir, keep_frame=True).where(F.col("band") == "land_cover")
    frame = cells.groupBy("raster_id").agg(F.first("x0").alias("x0"), F.first("y0").alias("y0"))
    blocks = ops.block_majority(cells, size_m).join(frame, "raster_id")
    return blocks.select(
        "raster_id",
        (F.col("x0") + size_m * (F.col("block_col") + 0.5)).alias("x"),
        (F.col("y0") - size_m * (F.col("block_row") + 0.5)).alias("y"),
        F.col("value").cast("double").alias("grid_code"),
    )


def load_raster_cells(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stores the cells of rasters that are new or have new tiles; returns the tiles skipped as bad.

    Each run is a load of its own, and a raster's latest load holds all its tiles.
    The list of loaded tiles is written last, so a load that broke off never counts
    and the next run repeats it.  Read the cells with `loaded_raster_cells`.
    """
    tiles, listed = _tiles(spark, data_dir), f"{out_dir}/loaded_tiles"
    new = tiles.select(*ops.TILE_KEY).distinct()
    if path_exists(spark, listed):
        new = new.join(spark.read.parquet(listed), ops.TILE_KEY, "left_anti")
    tiles = tiles.join(materialize(new.select("raster_id").distinct()), "raster_id", "left_semi")
    load = F.lit(time.time_ns()).alias("load")
    ops.skipped_tiles(tiles).select("*", load).write.mode("append").parquet(f"{out_dir}/skipped_tiles")
    ops.raster_cells(tiles).select("*", load).write.mode("append").partitionBy("load", "raster_id").parquet(f"{out_dir}/cells")
    tiles.select(*ops.TILE_KEY, load).distinct().write.mode("append").parquet(listed)
    return _latest(spark, out_dir, "skipped_tiles")


def _latest(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    loads = spark.read.parquet(f"{out_dir}/loaded_tiles").groupBy("raster_id").agg(F.max("load").alias("load"))
    return spark.read.parquet(f"{out_dir}/{table}").join(loads, ["raster_id", "load"], "left_semi").drop("load")


def loaded_raster_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cells that `load_raster_cells` has stored, each raster as last loaded."""
    return _latest(spark, out_dir, "cells")


def _geojson_points(points: DataFrame, per_file: int = 5000) -> DataFrame:
    """FeatureCollection text per raster and chunk of points (never one row for a whole layer)."""
    feat = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("x", "y").alias("coordinates")).alias("geometry"),
        F.struct("grid_code").alias("properties"),
    ))
    keyed = points.withColumn("k", F.row_number().over(Window.partitionBy("raster_id").orderBy("x", "y")))
    per = keyed.groupBy("raster_id", F.floor(F.col("k") / per_file).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("k", feat.alias("f")))).alias("fs"))
    return per.select("raster_id", "chunk", F.concat(
        F.lit('{"type":"FeatureCollection","features":['), F.array_join(F.transform("fs", lambda e: e["f"]), ","),
        F.lit("]}")).alias("geojson"))


def _publish_points(spark: SparkSession, data_dir: str, out_dir: str, points: DataFrame, name: str) -> DataFrame:
    tiles = _tiles(spark, data_dir)
    ops.raster_metadata_check(tiles).write.mode("overwrite").parquet(f"{out_dir}/{name}_metadata_check")
    ops.raster_value_range_check(ops.raster_cells(tiles)).write.mode("overwrite").parquet(
        f"{out_dir}/{name}_value_range_check")
    points.write.mode("overwrite").parquet(f"{out_dir}/{name}_points")
    stored = spark.read.parquet(f"{out_dir}/{name}_points")
    _geojson_points(stored).write.mode("overwrite").parquet(f"{out_dir}/{name}_geojson")
    return stored


def publish_elevation_points(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Elevation job: writes the checks, the coarse point layer and its GeoJSON; returns the layer."""
    return _publish_points(spark, data_dir, out_dir, elevation_points(spark, data_dir), "elevation")


def publish_land_cover_points(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Land-cover job: writes the checks, the coarse point layer and its GeoJSON; returns the layer."""
    return _publish_points(spark, data_dir, out_dir, land_cover_points(spark, data_dir), "land_cover")


# First month of the stacked time slices.
CUBE_START = "2024-01-01"


def space_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasters of each band stacked as monthly slices into a dense location-by-time table, gaps zero."""
    return ops.space_time_cube(ops.stack_time_slices(_cells(spark, data_dir), CUBE_START))


# ---------------------------------------------------------------------------
# Reference SQL.  CELLS_CTE rebuilds the cell table the plain way.

CELLS_CTE = """
WITH sizes AS (
  SELECT raster_id, cell_size, count(*) AS n FROM raster_tiles GROUP BY 1, 2
), mode AS (
  SELECT raster_id, cell_size AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY raster_id ORDER BY n DESC, cell_size) AS rn FROM sizes
  ) WHERE rn = 1
), valid AS (
  SELECT t.*, m.s FROM raster_tiles t JOIN mode m USING (raster_id)
  WHERE t.srid = 26915 AND t.cell_size = m.s AND len(t.cells) = t.n_rows * t.n_cols
), frame AS (
  SELECT raster_id, min(xmin) AS x0, max(ymax) AS y0, min(s) AS s FROM valid GROUP BY 1
), raw AS (
  SELECT raster_id, band, xmin, ymax, n_cols, unnest(cells) AS value,
         unnest(generate_series(0, len(cells) - 1)) AS pos
  FROM valid
), placed AS (
  SELECT r.raster_id, r.band, f.s, f.x0, f.y0,
         CAST(round((f.y0 - r.ymax) / f.s) AS INTEGER) + CAST(pos // n_cols AS INTEGER) AS row,
         CAST(round((r.xmin - f.x0) / f.s) AS INTEGER) + CAST(pos % n_cols AS INTEGER) AS col,
         r.xmin + (pos % n_cols + 0.5) * f.s AS x,
         r.ymax - (pos // n_cols + 0.5) * f.s AS y,
         r.value
  FROM raw r JOIN frame f USING (raster_id)
), cells AS (
  SELECT raster_id, min(band) AS band, row, col, min(x) AS x, min(y) AS y, min(value) AS value,
         min(s) AS s, min(x0) AS x0, min(y0) AS y0
  FROM placed GROUP BY raster_id, row, col
)
"""

RASTER_CELLS_SQL = CELLS_CTE + "SELECT raster_id, band, row, col, x, y, value FROM cells"

RASTER_VALUE_RANGE_CHECK_SQL = CELLS_CTE + """
SELECT raster_id, band, CAST(min(value) AS DOUBLE) AS min_value, CAST(max(value) AS DOUBLE) AS max_value,
       CASE band WHEN 'elevation' THEN 590.0 WHEN 'land_cover' THEN 0.0 END AS lo,
       CASE band WHEN 'elevation' THEN 2301.0 WHEN 'land_cover' THEN 255.0 END AS hi,
       (lo <= min(value) AND max(value) <= hi) AS passed
FROM cells WHERE value IS NOT NULL GROUP BY raster_id, band
"""

RASTER_FOOTPRINTS_SQL = CELLS_CTE + """
SELECT raster_id, min(xmin) AS xmin, min(ymax - n_rows * s) AS ymin, max(xmin + n_cols * s) AS xmax,
       max(ymax) AS ymax, (max(xmin + n_cols * s) - min(xmin)) * (max(ymax) - min(ymax - n_rows * s)) AS area_m2,
       26915 AS srid
FROM valid GROUP BY raster_id
"""

RASTER_MOSAIC_SQL = CELLS_CTE + """
SELECT band, round(x, 2) AS x, round(y, 2) AS y, arg_min(value, raster_id) AS value, min(raster_id) AS raster_id
FROM cells WHERE value IS NOT NULL GROUP BY band, round(x, 2), round(y, 2)
"""

CLIP_RASTER_SQL = CELLS_CTE + """
SELECT raster_id, row, col, value FROM cells
WHERE x BETWEEN 301000 AND 320000 AND y BETWEEN 4821000 AND 4840000
"""

LAND_COVER_CLASSES_SQL = CELLS_CTE + """
SELECT raster_id, row, col,
       CASE WHEN value IN (11, 12, 90, 95) THEN 1 WHEN value IN (81, 82) THEN 2 END AS lc_class
FROM cells WHERE band = 'land_cover'
"""

RASTER_POINTS_SQL = CELLS_CTE + """
SELECT raster_id, x, y, CAST(value AS DOUBLE) AS grid_code FROM cells WHERE value IS NOT NULL
"""

BLOCK_MEAN_ELEVATION_SQL = CELLS_CTE + """
SELECT raster_id, CAST(row // 100 AS INTEGER) AS block_row, CAST(col // 100 AS INTEGER) AS block_col,
       avg(value) AS mean_value, count(*) AS n_cells
FROM cells WHERE band = 'elevation' AND value IS NOT NULL GROUP BY 1, 2, 3
"""

_MAJORITY_CTE = """
, lcb AS (
  SELECT raster_id, CAST(floor((y0 - y) / 3000) AS INTEGER) AS block_row,
         CAST(floor((x - x0) / 3000) AS INTEGER) AS block_col, CAST(value AS INTEGER) AS value
  FROM cells WHERE band = 'land_cover' AND value IS NOT NULL
), lcn AS (
  SELECT raster_id, block_row, block_col, value, count(*) AS n FROM lcb GROUP BY 1, 2, 3, 4
), maj AS (
  SELECT raster_id, block_row, block_col, value, n AS n_cells FROM (
    SELECT *, row_number() OVER (PARTITION BY raster_id, block_row, block_col ORDER BY n DESC, value) AS rn FROM lcn
  ) WHERE rn = 1
)
"""

MAJORITY_LAND_COVER_SQL = CELLS_CTE + _MAJORITY_CTE + "SELECT * FROM maj"

LAND_COVER_POINTS_SQL = CELLS_CTE + _MAJORITY_CTE + """
SELECT m.raster_id, f.x0 + 3000 * (m.block_col + 0.5) AS x, f.y0 - 3000 * (m.block_row + 0.5) AS y,
       CAST(m.value AS DOUBLE) AS grid_code
FROM maj m JOIN frame f USING (raster_id)
"""

ELEVATION_POINTS_SQL = CELLS_CTE + """
, b AS (
  SELECT raster_id, row // 100 AS block_row, col // 100 AS block_col, avg(value) AS mean_value
  FROM cells WHERE band = 'elevation' AND value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT b.raster_id, f.x0 + (100 * b.block_col + 50) * f.s AS x, f.y0 - (100 * b.block_row + 50) * f.s AS y,
       b.mean_value AS grid_code
FROM b JOIN frame f USING (raster_id)
"""

LIDAR_THINNING_SQL = CELLS_CTE + """
SELECT raster_id, row, col, x, y, CAST(value AS DOUBLE) AS z FROM cells
WHERE band = 'elevation' AND value IS NOT NULL
  AND ((CAST(row AS BIGINT) * 1000003 + CAST(col AS BIGINT) * 7919 + 12345) % 100) = 0
"""

_SLOPE_CTE = """
, e AS (SELECT raster_id, row, col, x, y, s, CAST(value AS DOUBLE) * 0.3048 AS z FROM cells WHERE band = 'elevation' AND value IS NOT NULL)
, nb AS (
  SELECT c.raster_id, c.row, c.col, c.x, c.y, c.s, c.z,
    coalesce(max(n.z) FILTER (WHERE n.row = c.row - 1 AND n.col = c.col - 1), c.z) AS a,
    coalesce(max(n.z) FILTER (WHERE n.row = c.row - 1 AND n.col = c.col), c.z) AS b,
    coalesce(max(n.z) FILTER (WHERE n.row = c.row - 1 AND n.col = c.col + 1), c.z) AS cc,
    coalesce(max(n.z) FILTER (WHERE n.row = c.row AND n.col = c.col - 1), c.z) AS d,
    coalesce(max(n.z) FILTER (WHERE n.row = c.row AND n.col = c.col + 1), c.z) AS f,
    coalesce(max(n.z) FILTER (WHERE n.row = c.row + 1 AND n.col = c.col - 1), c.z) AS g,
    coalesce(max(n.z) FILTER (WHERE n.row = c.row + 1 AND n.col = c.col), c.z) AS h,
    coalesce(max(n.z) FILTER (WHERE n.row = c.row + 1 AND n.col = c.col + 1), c.z) AS i
  FROM e c JOIN e n ON n.raster_id = c.raster_id AND n.row BETWEEN c.row - 1 AND c.row + 1
                    AND n.col BETWEEN c.col - 1 AND c.col + 1
  GROUP BY c.raster_id, c.row, c.col, c.x, c.y, c.s, c.z
), slope AS (
  SELECT raster_id, row, col, x, y,
    degrees(atan(sqrt(power(((cc + 2 * f + i) - (a + 2 * d + g)) / (8 * s), 2)
                    + power(((g + 2 * h + i) - (a + 2 * b + cc)) / (8 * s), 2)))) AS slope_deg
  FROM nb
), classes AS (
  SELECT *, CASE
    WHEN slope_deg < 0 THEN NULL WHEN slope_deg <= 1.72 THEN 1 WHEN slope_deg <= 3.43 THEN 2
    WHEN slope_deg <= 5.71 THEN 3 WHEN slope_deg <= 8.53 THEN 4 WHEN slope_deg <= 11.3 THEN 5
    WHEN slope_deg <= 14.04 THEN 6 WHEN slope_deg <= 16.7 THEN 7 WHEN slope_deg <= 21.8 THEN 8
    WHEN slope_deg <= 30.96 THEN 9 WHEN slope_deg <= 45 THEN 10 WHEN slope_deg <= 90 THEN 11 END AS slope_class
  FROM slope
)
"""

SLOPE_DEGREES_SQL = CELLS_CTE + _SLOPE_CTE + "SELECT raster_id, row, col, slope_deg FROM slope"

SLOPE_CLASSES_SQL = CELLS_CTE + _SLOPE_CTE + "SELECT raster_id, row, col, slope_class FROM classes"

WEIGHTED_COST_SURFACE_SQL = CELLS_CTE + _SLOPE_CTE + """
, land AS (
  SELECT regexp_extract(raster_id, '^[A-Za-z]+_(.*)$', 1) AS region, round(x, 2) AS kx, round(y, 2) AS ky,
         CASE WHEN value IN (11, 12, 90, 95) THEN 1 WHEN value IN (81, 82) THEN 2 END AS lc_class
  FROM cells WHERE band = 'land_cover'
), sc(scenario, water_cost) AS (VALUES ('water_11', 11), ('water_6', 6))
SELECT sc.scenario, k.raster_id, k.row, k.col,
  CAST(floor(0.5 * (12 - k.slope_class) + 0.5 * (CASE WHEN l.lc_class = 1 THEN sc.water_cost
       WHEN l.lc_class = 2 THEN 6 ELSE 11 END) + 0.5) AS INTEGER) AS cost
FROM classes k
LEFT JOIN land l ON l.region = regexp_extract(k.raster_id, '^[A-Za-z]+_(.*)$', 1)
  AND l.kx = round(k.x, 2) AND l.ky = round(k.y, 2)
CROSS JOIN sc
"""

SLOPE_BY_LAND_COVER_SQL = CELLS_CTE + _SLOPE_CTE + """
, land AS (
  SELECT regexp_extract(raster_id, '^[A-Za-z]+_(.*)$', 1) AS region, round(x, 2) AS kx, round(y, 2) AS ky,
         CAST(value AS INTEGER) AS lc_code
  FROM cells WHERE band = 'land_cover' AND value IS NOT NULL
)
SELECT s.raster_id, l.lc_code, count(*) AS n_cells, avg(s.slope_deg) AS mean_slope_deg, max(s.slope_deg) AS max_slope_deg
FROM slope s JOIN land l ON l.region = regexp_extract(s.raster_id, '^[A-Za-z]+_(.*)$', 1)
  AND l.kx = round(s.x, 2) AND l.ky = round(s.y, 2)
GROUP BY 1, 2
"""

RASTER_METADATA_CHECK_SQL = """
WITH sizes AS (
  SELECT raster_id, cell_size, count(*) AS n FROM raster_tiles GROUP BY 1, 2
), mode AS (
  SELECT raster_id, cell_size AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY raster_id ORDER BY n DESC, cell_size) AS rn FROM sizes
  ) WHERE rn = 1
), per AS (
  SELECT raster_id,
    array_to_string(list_transform(list_sort(list_distinct(list(srid))), lambda v: CAST(v AS VARCHAR)), ',') AS srids,
    (SELECT string_agg(printf('%.3f', v), ',' ORDER BY v) FROM (SELECT DISTINCT unnest(list(cell_size)) AS v)) AS sizes,
    count(*) FILTER (WHERE len(cells) <> n_rows * n_cols) AS bad
  FROM raster_tiles GROUP BY raster_id
), rep AS (
  SELECT raster_id, count(*) FILTER (WHERE n > 1) AS repeated FROM (
    SELECT raster_id, tile_row, tile_col, count(*) AS n FROM raster_tiles GROUP BY 1, 2, 3
  ) GROUP BY 1
), u AS (
  SELECT raster_id, 'srid' AS "check", '26915' AS expected, srids AS actual FROM per
  UNION ALL SELECT raster_id, 'cell_size', printf('%.3f', s), sizes FROM per JOIN mode USING (raster_id)
  UNION ALL SELECT raster_id, 'tile_cells', '0', CAST(bad AS VARCHAR) FROM per
  UNION ALL SELECT raster_id, 'repeated_tiles', '0', CAST(repeated AS VARCHAR) FROM rep
)
SELECT raster_id, "check", expected, actual, actual = expected AS passed FROM u
"""

SPACE_TIME_CUBE_SQL = CELLS_CTE + """
, r AS (SELECT band AS variable, raster_id, row_number() OVER (PARTITION BY band ORDER BY raster_id) AS slice
        FROM (SELECT DISTINCT band, raster_id FROM cells))
, v AS (SELECT r.variable, round(c.x, 2) AS x, round(c.y, 2) AS y, r.slice, CAST(c.value AS DOUBLE) AS value
        FROM cells c JOIN r USING (raster_id))
, n AS (SELECT variable, max(slice) AS n FROM v GROUP BY 1)
, locs AS (SELECT DISTINCT variable, x, y FROM v WHERE value IS NOT NULL)
, dense AS (SELECT l.variable, l.x, l.y, unnest(range(1, n.n + 1)) AS slice FROM locs l JOIN n USING (variable))
, obs AS (SELECT variable, x, y, slice, min(value) AS value FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT d.variable, d.x, d.y, CAST(date '2024-01-01' + INTERVAL (d.slice - 1) MONTH AS DATE) AS t,
       coalesce(o.value, 0.0) AS value
FROM dense d LEFT JOIN obs o USING (variable, x, y, slice)
"""


def tin_surface_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elevation of every cell within the hull of the thinned point cloud, on its triangulated surface."""
    cells = _cells(spark, data_dir).where(F.col("band") == "elevation")
    points = ops.thin_cells(cells).select("raster_id", "row", "col", "z")
    return triangles.surface_at_cells(points, cells.select("raster_id", "row", "col", "x", "y"))


def tin_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same surface as a plain raster: one value a cell."""
    return tin_surface_cells(spark, data_dir).select("raster_id", "row", "col", F.col("elevation").alias("value"))
