"""Weather layer checks, row validation and station dissolve.

Checks return tables (`check`, `expected`, `actual`, `passed`) instead of
asserting, so many layers can be checked in one job and the results written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Expected extent of the weather layer in EPSG:4326 degrees.
EXTENT_BOX = {"xmin": -98.0, "ymin": 43.0, "xmax": -89.0, "ymax": 49.0}
# Inclusive range of plausible daily temperatures in Fahrenheit.
TEMPERATURE_RANGE = (-30.0, 61.0)

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def extent_check(points: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Four rows: the layer's least and greatest coordinates against the expected box."""
    agg = points.agg(
        F.min(lon).alias("xmin"), F.min(lat).alias("ymin"), F.max(lon).alias("xmax"), F.max(lat).alias("ymax")
    )
    rows = []
    for name, op in (("xmin", ">="), ("ymin", ">="), ("xmax", "<="), ("ymax", "<=")):
        exp = EXTENT_BOX[name]
        actual = F.col(name)
        passed = actual >= exp if op == ">=" else actual <= exp
        rows.append(
            F.struct(F.lit(name).alias("check"), F.lit(exp).alias("expected"), actual.cast("double").alias("actual"),
                     passed.alias("passed"))
        )
    return agg.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def january_date_ok() -> F.Column:
    d = F.col("obs_date")
    parsed = F.try_to_date(d, "yyyy-MM-dd")
    return F.coalesce(d.rlike(DATE_PATTERN) & parsed.isNotNull() & (F.month(parsed) == 1), F.lit(False))


def temperature_ok(col: str) -> F.Column:
    lo, hi = TEMPERATURE_RANGE
    return F.coalesce(F.col(col).between(lo, hi), F.lit(False))


def validate_readings(readings: DataFrame) -> DataFrame:
    """(OBJECTID, reason) for each reading failing a rule: the first of date, min_tmpf, max_tmpf."""
    reason = (
        F.when(~january_date_ok(), F.lit("date"))
        .when(~temperature_ok("min_tmpf"), F.lit("min_tmpf"))
        .when(~temperature_ok("max_tmpf"), F.lit("max_tmpf"))
    )
    return readings.select("OBJECTID", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_readings(readings: DataFrame, flagged: DataFrame) -> DataFrame:
    """Readings whose OBJECTID was not flagged."""
    return readings.join(flagged.select("OBJECTID"), "OBJECTID", "left_anti")


def station_means(clean: DataFrame) -> DataFrame:
    """One row per station: name and location of its lowest OBJECTID, mean of daily (min+max)/2, count."""
    first = F.min_by(F.struct("station_name", "longitude", "latitude"), F.col("OBJECTID"))
    agg = clean.groupBy("station_id").agg(
        first.alias("f"),
        F.avg((F.col("min_tmpf") + F.col("max_tmpf")) / 2).alias("MEAN_avg_temp"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return agg.select(
        "station_id", F.col("f.station_name").alias("station_name"), F.col("f.longitude").alias("longitude"),
        F.col("f.latitude").alias("latitude"), "MEAN_avg_temp", "n_readings",
    )


def inside_extent(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows whose coordinates lie in the expected box, bounds included."""
    b = EXTENT_BOX
    return df.where(F.col(lon).between(b["xmin"], b["xmax"]) & F.col(lat).between(b["ymin"], b["ymax"]))
