"""Trail-scoring jobs: POI catchments, density class limits, parcel suitability and the trail scorecard.

`*_SQL` constants state results in plain SQL where SQL can say them simply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import coverage, dissolve, outlines, overlay
from wayfarer.operators.spatial import layer, polygons
from wayfarer.session import stored_table
from wayfarer.sources.tables import read_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_features")


def poi_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-mile catchment polygon around every point of interest."""
    return overlay.poi_buffers(layer(_features(spark, data_dir), "pois"))


def density_quantile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five quantile class limits of census-block density."""
    blocks = layer(_features(spark, data_dir), "census_blocks")
    values = blocks.select(F.col("props")["Density"].try_cast("double").alias("v")).where(F.col("v").isNotNull())
    return overlay.quantile_breaks(values, "v")


def suitability_by_land_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trail suitability score at the centroid of every land-use polygon."""
    return overlay.parcel_suitability(_features(spark, data_dir))


def trail_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the length-weighted suitability and length score of every trail; returns the table re-read."""
    return stored_table(overlay.trail_scorecard(_features(spark, data_dir)), "trail_scorecard", out_dir)


def split_trails_by_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trail parts cut at every overlay border, each inheriting its piece's scores."""
    parts = overlay.split_trails(_features(spark, data_dir))
    return parts.select(
        F.col("trail_id").alias("feature_id"), "seg", "t0", F.col("px").alias("mid_x"), F.col("py").alias("mid_y"),
        "length_m", "in_county", "public_owned", "density_score", "poi_score", "land_use_score", "final_score",
    )


def poi_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catchment overlay pieces, each with the number of catchments covering it."""
    buffers = overlay.poi_buffers(layer(_features(spark, data_dir), "pois")).select(
        F.col("feature_id").alias("fid"), F.array("ring").alias("rings"))
    return coverage.pieces_by_holder({}, buffers).select(*coverage.PIECE[:-1], "n_covering", "area_m2")


def overlay_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer overlay of ownership, land use, census blocks and POI coverage as attributed pieces."""
    return overlay.overlay_union(_features(spark, data_dir))


def dissolve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land-use polygons merged by label, one row per connected part, with summed area; unlabelled ones too."""
    lu = polygons(_features(spark, data_dir), "land_use").select(
        F.col("feature_id").alias("pid"), F.col("props")["DESC2020"].alias("desc2020"), "rings")
    return dissolve.dissolve_polygons(lu, "desc2020")


def land_use_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjoining land-use polygons of one label merged into districts, each with one outline."""
    land = layer(_features(spark, data_dir), "land_use").where("geom_kind = 'Polygon'")
    merged = outlines.merged_districts(land.select(F.col("feature_id").alias("fid"), F.col("props")["DESC2020"].alias("kind"), F.col("coords").alias("rings")))
    return merged.withColumnRenamed("kind", "desc2020")


def overlay_piece_areas(spark: SparkSession, data_dir: str, least_m2: float = 1.0) -> DataFrame:
    """Area per combination of county, land use, census block and number of catchments around points of interest."""
    features = _features(spark, data_dir)
    shapes = {n: layer(features, n).where("geom_kind = 'Polygon'").select(F.col("feature_id").alias("fid"), F.col("coords").alias("rings")) for n in ("county", "land_use", "census_blocks")}
    catchments = overlay.poi_buffers(layer(features, "pois")).select(F.col("feature_id").alias("fid"), F.array("ring").alias("rings"))
    areas = coverage.areas_by_holder(shapes, catchments)
    for name, prop, column in (("county", "CO_NAME", "co_name"), ("land_use", "DESC2020", "desc2020")):
        names = layer(features, name).select(F.col("feature_id").alias(name), F.col("props")[prop].alias(column))
        areas = areas.join(names, name, "left")
    total = areas.groupBy("co_name", "desc2020", F.col("census_blocks").alias("block_id"), F.col("n_covering").alias("n_pois")).agg(F.sum("area_m2").alias("area_m2"))
    return total.where(F.col("area_m2") >= least_m2)


def trail_score_sections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the layer of trail sections with one suitability score each; returns it re-read."""
    return stored_table(overlay.score_sections(_features(spark, data_dir)), "trail_score_sections", out_dir)


POI_BUFFERS_SQL = """
SELECT feature_id,
  list_concat(
    list_transform(range(0, 64), lambda j: {'x': coords[1][1].x + 804.672 * cos(j * (2 * pi() / 64)),
                                            'y': coords[1][1].y + 804.672 * sin(j * (2 * pi() / 64))}),
    [{'x': coords[1][1].x + 804.672, 'y': coords[1][1].y + 0.0}]) AS ring,
  0.5 * 64 * 804.672 * 804.672 * sin(2 * pi() / 64) AS area_m2
FROM map_features WHERE layer = 'pois'
"""

DENSITY_QUANTILE_BREAKS_SQL = """
WITH v AS (SELECT TRY_CAST(props['Density'] AS DOUBLE) AS v FROM map_features WHERE layer = 'census_blocks'),
d AS (SELECT v FROM v WHERE v IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
r AS (SELECT v, (SELECT count(*) FROM d d2 WHERE d2.v <= d.v) AS rk FROM (SELECT DISTINCT v FROM d) d),
k AS (SELECT unnest(range(1, 6)) AS class)
SELECT CAST(k.class AS INTEGER) AS class,
  CASE WHEN k.class = 5 THEN (SELECT max(v) FROM d)
       ELSE (SELECT min(v) FROM r WHERE rk >= k.class * n.n / 5.0) END AS upper,
  n.n AS n_values
FROM k, n
"""
