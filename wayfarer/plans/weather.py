"""Weather jobs: extent check, row validation, the clean layer and station means.

`*_SQL` constants state the same results in plain SQL over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import weather as ops
from wayfarer.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings")


def weather_extent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather layer's extent against the expected box."""
    return ops.extent_check(_readings(spark, data_dir))


def weather_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings failing a rule, with the first failing rule."""
    return ops.validate_readings(_readings(spark, data_dir))


def clean_weather_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that pass every rule, as stored."""
    readings = _readings(spark, data_dir)
    return ops.clean_readings(readings, ops.validate_readings(readings))


def write_clean_weather_layer(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Weather job: writes the extent check, flagged readings and the clean point layer; returns the layer."""
    readings = _readings(spark, data_dir)
    ops.extent_check(readings).write.mode("overwrite").parquet(f"{out_dir}/weather_extent_check")
    flagged = ops.validate_readings(readings)
    flagged.write.mode("overwrite").parquet(f"{out_dir}/weather_flagged")
    flagged = spark.read.parquet(f"{out_dir}/weather_flagged")
    layer = ops.clean_readings(readings, flagged).withColumn("srid", F.lit(4326))
    layer.write.mode("overwrite").parquet(f"{out_dir}/weather_clean")
    return spark.read.parquet(f"{out_dir}/weather_clean")


def station_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per station with its mean daily temperature."""
    return ops.station_means(clean_weather_layer(spark, data_dir))


WEATHER_EXTENT_CHECK_SQL = """
WITH a AS (SELECT min(longitude) AS xmin, min(latitude) AS ymin, max(longitude) AS xmax, max(latitude) AS ymax
           FROM weather_readings)
SELECT 'xmin' AS "check", -98.0 AS expected, xmin AS actual, xmin >= -98 AS passed FROM a
UNION ALL SELECT 'ymin', 43.0, ymin, ymin >= 43 FROM a
UNION ALL SELECT 'xmax', -89.0, xmax, xmax <= -89 FROM a
UNION ALL SELECT 'ymax', 49.0, ymax, ymax <= 49 FROM a
"""

_FLAGS = """
SELECT OBJECTID, CASE
  WHEN NOT coalesce(regexp_matches(obs_date, '^\\d{4}-\\d{2}-\\d{2}$')
                    AND month(try_strptime(obs_date, '%Y-%m-%d')) = 1, false) THEN 'date'
  WHEN NOT coalesce(min_tmpf BETWEEN -30 AND 61, false) THEN 'min_tmpf'
  WHEN NOT coalesce(max_tmpf BETWEEN -30 AND 61, false) THEN 'max_tmpf'
END AS reason
FROM weather_readings
"""

WEATHER_ROW_VALIDATION_SQL = f"SELECT * FROM ({_FLAGS}) WHERE reason IS NOT NULL"

CLEAN_WEATHER_LAYER_SQL = f"""
SELECT OBJECTID, station_id, station_name, obs_date, min_tmpf, max_tmpf, longitude, latitude
FROM weather_readings
WHERE OBJECTID NOT IN (SELECT OBJECTID FROM ({_FLAGS}) WHERE reason IS NOT NULL)
"""

STATION_MEAN_TEMPERATURE_SQL = f"""
WITH c AS ({CLEAN_WEATHER_LAYER_SQL})
SELECT station_id, arg_min(station_name, OBJECTID) AS station_name, arg_min(longitude, OBJECTID) AS longitude,
       arg_min(latitude, OBJECTID) AS latitude, avg((min_tmpf + max_tmpf) / 2) AS MEAN_avg_temp,
       count(*) AS n_readings
FROM c GROUP BY station_id
"""
