"""Vehicle-feed jobs: cleaning, time windows and feed quality.

`*_SQL` constants state the same results in plain SQL over the landed tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import feed as ops
from wayfarer.sources.tables import read_table

# UTC window read by positions_time_window (both bounds exclusive).
WINDOW_START = "2024-03-20 12:00:00"
WINDOW_END = "2024-03-20 14:00:00"


def _epoch(text: str) -> int:
    return int(datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_positions")


def clean_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable, de-duplicated vehicle reports with UTC time and an HH:mm label."""
    return ops.clean_positions(_feed(spark, data_dir))


def write_clean_positions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the cleaned positions and the per-reason drop counts; returns the drop counts."""
    feed = _feed(spark, data_dir)
    ops.clean_positions(feed).write.mode("overwrite").parquet(f"{out_dir}/clean_positions")
    counts = ops.drop_counts(feed)
    counts.write.mode("overwrite").parquet(f"{out_dir}/dropped_by_reason")
    return spark.read.parquet(f"{out_dir}/dropped_by_reason")


def positions_time_window(spark: SparkSession, data_dir: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Stored positions strictly inside a UTC window, as lon/lat points."""
    return ops.positions_in_window(_feed(spark, data_dir), _epoch(start), _epoch(end))


def feed_quality_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, missing fixes and times, and vehicles per route."""
    return ops.feed_quality_by_route(_feed(spark, data_dir))


def approx_vehicles_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per route and service date."""
    return ops.approx_vehicles_per_route_day(_feed(spark, data_dir))


_CLEAN = """
SELECT DISTINCT vehicle_id, trip_id, route_id, start_date, latitude, longitude, vehicle_ts
FROM vehicle_positions
WHERE coalesce(latitude, 0) <> 0 AND coalesce(longitude, 0) <> 0 AND coalesce(vehicle_ts, 0) <> 0
"""

CLEAN_VEHICLE_POSITIONS_SQL = f"""
SELECT *, make_timestamp(vehicle_ts * 1000000) AS ts,
       printf('%02d:%02d', (vehicle_ts // 3600) % 24, (vehicle_ts // 60) % 60) AS simple_time
FROM ({_CLEAN})
"""

POSITIONS_TIME_WINDOW_SQL = f"""
SELECT vehicle_id, trip_id, make_timestamp(vehicle_ts * 1000000) AS ts, longitude AS lon, latitude AS lat
FROM vehicle_positions
WHERE vehicle_ts > {_epoch(WINDOW_START)} AND vehicle_ts < {_epoch(WINDOW_END)}
  AND coalesce(latitude, 0) <> 0 AND coalesce(longitude, 0) <> 0 AND coalesce(vehicle_ts, 0) <> 0
"""

FEED_QUALITY_BY_ROUTE_SQL = """
SELECT route_id, count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicle_positions v2
     WHERE v2.route_id IS NOT DISTINCT FROM v.route_id)) AS n_distinct_rows,
  count(*) FILTER (WHERE coalesce(latitude, 0) = 0 OR coalesce(longitude, 0) = 0) AS n_no_fix,
  count(*) FILTER (WHERE coalesce(vehicle_ts, 0) = 0) AS n_no_time,
  count(DISTINCT vehicle_id) AS n_vehicles
FROM vehicle_positions v GROUP BY route_id
"""
