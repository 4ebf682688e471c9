"""Temperature surfaces from station means: inverse-distance weighting and its leave-one-out accuracy.

`*_SQL` constants state the same results with a brute-force nearest search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.geometry import polygon_centroid
from wayfarer.functions.projection import lonlat_to_utm, utm_sql
from wayfarer.operators import interpolation, weather
from wayfarer.operators.spatial import polygons
from wayfarer.plans.weather import STATION_MEAN_TEMPERATURE_SQL, station_mean_temperature
from wayfarer.session import materialize
from wayfarer.sources.tables import read_table

NEIGHBOURS = 12


def station_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means inside the expected box, projected: sid, sx, sy, value."""
    st = weather.inside_extent(station_mean_temperature(spark, data_dir))
    x, y = lonlat_to_utm(F.col("longitude"), F.col("latitude"))
    return materialize(st.select(F.col("station_id").alias("sid"), x.alias("sx"), y.alias("sy"),
                                 F.col("MEAN_avg_temp").alias("value")))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    z = polygons(read_table(spark, data_dir, "map_features"), "block_groups")
    cx, cy = polygon_centroid(F.col("rings"))
    return z.select(F.col("props")["GEOID10"].alias("tid"), cx.alias("px"), cy.alias("py"))


def idw_zone_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDW mean January temperature at every block-group centroid."""
    targets = zone_centroids(spark, data_dir)
    nn = interpolation.knn(targets, station_samples(spark, data_dir), NEIGHBOURS)
    return targets.join(nn, "tid").select(
        F.col("tid").alias("geoid10"), F.col("px").alias("x"), F.col("py").alias("y"),
        interpolation.idw_value().alias("value"),
    )


def idw_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out IDW prediction and residual at every station."""
    samples = station_samples(spark, data_dir)
    targets = samples.select(F.col("sid").alias("tid"), F.col("sx").alias("px"), F.col("sy").alias("py"),
                             F.col("value").alias("observed"))
    nn = interpolation.knn(targets, samples, NEIGHBOURS, exclude_self=True)
    pred = targets.join(nn, "tid").withColumn("predicted", interpolation.idw_value())
    return pred.select(F.col("tid").alias("station_id"), "observed", "predicted",
                       (F.col("observed") - F.col("predicted")).alias("residual"))


def _variogram(samples: DataFrame) -> tuple[float, float, float]:
    ext = samples.agg(F.min("sx"), F.max("sx"), F.min("sy"), F.max("sy")).first()
    span = max((ext[1] or 0) - (ext[0] or 0), (ext[3] or 0) - (ext[2] or 0), 1.0)
    return interpolation.fit_exponential_variogram(samples, max_lag=span / 2)


def kriging_temperature_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local ordinary kriging of station mean temperature at every block-group centroid, with variance."""
    samples = station_samples(spark, data_dir)
    targets = zone_centroids(spark, data_dir)
    nn = targets.join(interpolation.knn(targets, samples, NEIGHBOURS), "tid")
    pred = interpolation.kriging_predictions(nn, samples, interpolation.exponential(*_variogram(samples)))
    return targets.join(pred, "tid").select(F.col("tid").alias("geoid10"), F.col("px").alias("x"),
                                            F.col("py").alias("y"), "value", "variance")


def kriging_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out kriging residual (observed minus prediction) at every station."""
    samples = station_samples(spark, data_dir)
    targets = samples.select(F.col("sid").alias("tid"), F.col("sx").alias("px"), F.col("sy").alias("py"),
                             F.col("value").alias("observed"))
    nn = targets.join(interpolation.knn(targets, samples, NEIGHBOURS, exclude_self=True), "tid")
    pred = interpolation.kriging_predictions(nn, samples, interpolation.exponential(*_variogram(samples)))
    return targets.join(pred, "tid").select(
        F.col("tid").alias("station_id"), "px", "py", "observed", F.col("value").alias("predicted"),
        (F.col("observed") - F.col("value")).alias("kriging_residual"), "variance",
    )


def kriging_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each station's mean temperature follows from the nearest other stations, with distance as the variogram."""
    found = interpolation.leave_one_out_kriging(station_samples(spark, data_dir), NEIGHBOURS)
    return found.select(F.col("sid").alias("station_id"), "observed", "predicted", (F.col("observed") - F.col("predicted")).alias("residual"))


def spline_temperature_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local thin-plate spline of station mean temperature at every block-group centroid."""
    samples = station_samples(spark, data_dir)
    targets = zone_centroids(spark, data_dir)
    nn = targets.join(interpolation.knn(targets, samples, NEIGHBOURS), "tid")
    pred = interpolation.spline_predictions(nn, samples)
    return targets.join(pred, "tid").select(F.col("tid").alias("geoid10"), F.col("px").alias("x"),
                                            F.col("py").alias("y"), "value")


_SX, _SY = utm_sql("longitude", "latitude")

_SAMPLES_CTE = f"""
WITH st AS ({STATION_MEAN_TEMPERATURE_SQL}),
smp AS (
  SELECT station_id AS sid, {_SX} AS sx, {_SY} AS sy, MEAN_avg_temp AS value FROM st
  WHERE longitude BETWEEN -98 AND -89 AND latitude BETWEEN 43 AND 49
)
"""

_IDW = """
, ranked AS (
  SELECT c.tid, s.sid, s.value, sqrt((c.px - s.sx)^2 + (c.py - s.sy)^2) AS d,
         row_number() OVER (PARTITION BY c.tid ORDER BY sqrt((c.px - s.sx)^2 + (c.py - s.sy)^2), s.sid) AS k
  FROM tg c JOIN smp s ON {cond}
), top AS (SELECT * FROM ranked WHERE k <= 12)
, pred AS (
  SELECT tid, CASE WHEN min(d) = 0 THEN arg_min(value, k) ELSE sum(value / (d * d)) / sum(1 / (d * d)) END AS value
  FROM top GROUP BY tid
)
"""

IDW_ZONE_TEMPERATURE_SQL = _SAMPLES_CTE + """
, z AS (SELECT props['GEOID10'] AS tid, coords[1] AS r FROM map_features WHERE layer = 'block_groups'),
e AS (
  SELECT tid, r[1].x AS x0, r[1].y AS y0, unnest(range(1, len(r))) AS i, r FROM z
), t AS (
  SELECT tid, x0, y0, (r[i].x - x0) AS ax, (r[i].y - y0) AS ay, (r[i + 1].x - x0) AS bx, (r[i + 1].y - y0) AS by_ FROM e
), tg AS (
  SELECT tid, min(x0) + sum((ax + bx) * (ax * by_ - bx * ay)) / (3 * sum(ax * by_ - bx * ay)) AS px,
         min(y0) + sum((ay + by_) * (ax * by_ - bx * ay)) / (3 * sum(ax * by_ - bx * ay)) AS py
  FROM t GROUP BY tid
)
""" + _IDW.format(cond="true") + """
SELECT tg.tid AS geoid10, tg.px AS x, tg.py AS y, pred.value FROM tg JOIN pred USING (tid)
"""

IDW_RESIDUALS_SQL = _SAMPLES_CTE + """
, tg AS (SELECT sid AS tid, sx AS px, sy AS py, value AS observed FROM smp)
""" + _IDW.format(cond="s.sid <> c.tid") + """
SELECT tg.tid AS station_id, tg.observed, pred.value AS predicted, tg.observed - pred.value AS residual
FROM tg JOIN pred USING (tid)
"""
