"""Schedule-adherence jobs: scheduled minute positions, ping matching, delay and its publication.

The chain is feed → clean pings → nearest scheduled point → latest ping per
trip and minute → delay per scheduled point → weekday layer → GeoJSON per trip.
`*_SQL` constants state the same results in plain SQL over the landed tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.clock import seconds_to_clock
from wayfarer.functions.projection import utm_sql, utm_to_lonlat
from wayfarer.operators import adherence, gtfs
from wayfarer.operators.feed import clean_positions, project_pings
from wayfarer.plans.transit import STOP_MEASURES_CTE, clock_sql, line_referencing
from wayfarer.session import materialize
from wayfarer.sources.tables import read_table

# First local service day of the feed week (a Monday); the week runs seven days.
FEED_WEEK_START = date(2024, 3, 18)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def interpolated_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled positions at each whole minute between consecutive stops."""
    ref = line_referencing(spark, data_dir)
    return adherence.interpolate_schedule(
        gtfs.typed_stop_times(_t(spark, data_dir, "stop_times")), _t(spark, data_dir, "trips"), ref["lines"],
        ref["segments"], ref["measures"],
    )


def scheduled_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled point of every trip with a line: minute points and stop departures."""
    ref = line_referencing(spark, data_dir)
    trips = _t(spark, data_dir, "trips")
    typed = gtfs.typed_stop_times(_t(spark, data_dir, "stop_times"))
    interp = adherence.interpolate_schedule(typed, trips, ref["lines"], ref["segments"], ref["measures"])
    return adherence.scheduled_positions(interp, typed, trips, ref["lines"], ref["measures"], ref["stops"])


def _clean_pings_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_pings(clean_positions(_t(spark, data_dir, "vehicle_positions")))


def nearest_scheduled_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean ping matched to the nearest scheduled point of its trip within 500 m."""
    return adherence.nearest_scheduled(_clean_pings_xy(spark, data_dir), scheduled_positions(spark, data_dir))


def _delays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(scheduled positions, minute winners, delay rows with minute_s)."""
    sched = materialize(scheduled_positions(spark, data_dir))
    matched = adherence.nearest_scheduled(_clean_pings_xy(spark, data_dir), sched)
    winners = materialize(adherence.minute_winners(matched, FEED_WEEK_START))
    return sched, winners, adherence.delay_by_minute(winners, sched)


def schedule_delay_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay in whole minutes per service date, trip and scheduled minute."""
    _, _, delays = _delays(spark, data_dir)
    return delays.drop("minute_s")


def bus_delay_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled point with delay and status for each weekday of the feed week."""
    sched, _, delays = _delays(spark, data_dir)
    lon, lat = utm_to_lonlat(F.col("x"), F.col("y"))
    points = sched.withColumn("lon", lon).withColumn("lat", lat)
    return adherence.delay_layer(points, delays, FEED_WEEK_START)


def delay_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of the feed week: scheduled points updated and trips located."""
    _, winners, delays = _delays(spark, data_dir)
    lo = (FEED_WEEK_START - date(1970, 1, 1)).days * 86400
    minutes = spark.range(0, 7 * 24 * 60).select((F.col("id") * 60 + lo).alias("minute_s"))
    return adherence.match_counts(minutes, delays, winners)


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and service date: observed points, share delayed and mean delay."""
    _, _, delays = _delays(spark, data_dir)
    return adherence.route_delay_summary(delays, _t(spark, data_dir, "trips"))


def delay_geojson_from_layer(layer: DataFrame, day: str = "Saturday") -> DataFrame:
    """One FeatureCollection text per trip from the delay layer, features ordered by time then source."""
    props = F.struct(
        seconds_to_clock(F.col("time_s")).alias("time"), F.col("trip_id").alias("trip_id"),
        F.col(f"Delay_{day}").alias(f"delay_{day.lower()}"), F.col(f"{day}_Status").alias(f"{day.lower()}_status"),
    )
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry"),
            props.alias("properties"),
        ),
        {"ignoreNullFields": "false"},
    )
    per_trip = layer.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("time_s", "source", feature.alias("f")))).alias("fs")
    )
    text = F.concat(
        F.lit('{"type":"FeatureCollection","features":['), F.array_join(F.transform("fs", lambda v: v["f"]), ","),
        F.lit("]}"),
    )
    return per_trip.select("trip_id", F.size("fs").cast("int").alias("n_features"), text.alias("geojson"))


def delay_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Saturday delay layer as one GeoJSON FeatureCollection per trip."""
    return delay_geojson_from_layer(bus_delay_layer(spark, data_dir))


def publish_delay_layer(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Adherence job: writes clean pings, the delay layer table and GeoJSON per trip; returns the layer."""
    clean = clean_positions(_t(spark, data_dir, "vehicle_positions"))
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean_positions")
    layer = bus_delay_layer(spark, data_dir)
    layer.write.mode("overwrite").parquet(f"{out_dir}/bus_delay_layer")
    stored = spark.read.parquet(f"{out_dir}/bus_delay_layer")
    delay_geojson_from_layer(stored).write.mode("overwrite").parquet(f"{out_dir}/bus_delay_geojson")
    return stored


_PX, _PY = utm_sql("longitude", "latitude")

SCHEDULE_CTE = STOP_MEASURES_CTE + f"""
, trl AS (SELECT trip_id, route_id, trip_headsign, direction_id, shape_id FROM trips
          WHERE shape_id IN (SELECT shape_id FROM pll))
, typed AS (
  SELECT st.*, {clock_sql('st.arrival_time')} AS a, {clock_sql('st.departure_time')} AS d
  FROM stop_times st
), tm AS (
  SELECT t.trip_id, r.shape_id, t.stop_sequence, t.a, t.d, sm.measure_m AS m
  FROM typed t JOIN trl r USING (trip_id) LEFT JOIN sm ON sm.shape_id = r.shape_id AND sm.stop_id = t.stop_id
  WHERE t.a IS NOT NULL AND t.d IS NOT NULL
), pr AS (
  SELECT *, lead(a) OVER w AS aj, lead(m) OVER w AS mj FROM tm
  WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)
), pn AS (SELECT *, CAST(floor((aj - d) / 60) AS INTEGER) AS n FROM pr WHERE aj IS NOT NULL)
, steps AS (SELECT trip_id, shape_id, d, m, mj, n, unnest(generate_series(1, n - 1)) AS t FROM pn WHERE n > 1)
, pts AS (
  SELECT s.trip_id, s.shape_id, CAST(s.d + 60 * s.t AS INTEGER) AS time_s, s.m + (s.mj - s.m) * s.t / s.n AS measure_m
  FROM steps s
), ptc AS (
  SELECT p.*, least(greatest(p.measure_m, 0), l.length_m) AS mc FROM pts p JOIN pll l USING (shape_id)
), placed AS (
  SELECT p.trip_id, p.time_s, p.measure_m,
    arg_min(s.x1 + CASE WHEN s.len > 0 THEN (p.mc - s.m0) / s.len ELSE 0 END * (s.x2 - s.x1), s.i) AS x,
    arg_min(s.y1 + CASE WHEN s.len > 0 THEN (p.mc - s.m0) / s.len ELSE 0 END * (s.y2 - s.y1), s.i) AS y
  FROM ptc p LEFT JOIN segm s ON s.shape_id = p.shape_id AND p.mc >= s.m0 AND p.mc <= s.m0 + s.len
  GROUP BY p.trip_id, p.time_s, p.measure_m
), interp AS (SELECT * FROM placed)
, sched AS (
  SELECT i.trip_id, i.time_s, 'interpolated' AS source, i.measure_m, i.x, i.y, r.route_id, r.trip_headsign,
         r.direction_id, r.shape_id
  FROM interp i JOIN trl r USING (trip_id)
  UNION ALL
  SELECT t.trip_id, t.d AS time_s, 'stop' AS source, sm.measure_m, sp.x, sp.y, r.route_id, r.trip_headsign,
         r.direction_id, r.shape_id
  FROM typed t JOIN trl r USING (trip_id) JOIN sm ON sm.shape_id = r.shape_id AND sm.stop_id = t.stop_id
  JOIN sp ON sp.stop_id = t.stop_id
  WHERE t.departure_time IS NOT NULL
)
"""

INTERPOLATED_SCHEDULE_SQL = SCHEDULE_CTE + "SELECT trip_id, time_s, measure_m, x, y FROM interp"

SCHEDULED_POSITIONS_SQL = SCHEDULE_CTE + "SELECT * FROM sched"

MATCH_CTE = SCHEDULE_CTE + f"""
, pings AS (
  SELECT DISTINCT vehicle_id, trip_id, route_id, start_date, latitude, longitude, vehicle_ts FROM vehicle_positions
  WHERE coalesce(latitude, 0) <> 0 AND coalesce(longitude, 0) <> 0 AND coalesce(vehicle_ts, 0) <> 0
), pxy AS (SELECT *, {_PX} AS px, {_PY} AS py FROM pings WHERE trip_id IS NOT NULL)
, pcand AS (
  SELECT p.vehicle_id, p.trip_id, p.vehicle_ts, p.latitude, p.longitude, s.time_s, s.source,
         sqrt((p.px - s.x)^2 + (p.py - s.y)^2) AS dist
  FROM pxy p JOIN sched s ON s.trip_id = p.trip_id
  WHERE sqrt((p.px - s.x)^2 + (p.py - s.y)^2) <= 500
), nearest AS (
  SELECT vehicle_id, trip_id, vehicle_ts, latitude, longitude, time_s AS sched_time_s, dist AS distance_m FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, trip_id, vehicle_ts, latitude, longitude
                                 ORDER BY dist, time_s, source <> 'interpolated') AS k FROM pcand
  ) WHERE k = 1
), mins AS (
  SELECT *, CAST(floor((vehicle_ts - 18000) / 60) * 60 AS BIGINT) AS minute_s FROM nearest
  WHERE vehicle_ts % 60 <> 0
), inweek AS (SELECT * FROM mins WHERE minute_s >= 1710720000 AND minute_s < 1710720000 + 7 * 86400)
, win AS (
  SELECT trip_id, minute_s, sched_time_s FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, minute_s ORDER BY vehicle_ts DESC, sched_time_s) AS k FROM inweek
  ) WHERE k = 1
), delays AS (
  SELECT CAST(to_timestamp(w.minute_s) AS DATE) AS service_date, s.trip_id, s.time_s,
         CAST(abs(s.time_s % 86400 - w.sched_time_s % 86400) // 60 AS INTEGER) AS delay_min, w.minute_s
  FROM sched s JOIN win w ON w.trip_id = s.trip_id AND s.time_s % 86400 = w.minute_s % 86400
)
"""

NEAREST_SCHEDULED_POINT_SQL = MATCH_CTE + "SELECT * FROM nearest"

SCHEDULE_DELAY_BY_MINUTE_SQL = MATCH_CTE + """
SELECT service_date, trip_id, time_s, delay_min, CASE WHEN delay_min > 0 THEN 1 ELSE 0 END AS status FROM delays
"""

DELAY_MATCH_COUNTS_SQL = MATCH_CTE + """
, mm AS (SELECT 1710720000 + 60 * i AS minute_s FROM range(0, 10080) r(i))
SELECT CAST(to_timestamp(mm.minute_s) AS TIMESTAMP) AS minute_start,
       (SELECT count(*) FROM delays d WHERE d.minute_s = mm.minute_s) AS scheduled_matches,
       (SELECT count(DISTINCT trip_id) FROM win w WHERE w.minute_s = mm.minute_s) AS trips_located
FROM mm
"""

ROUTE_DELAY_SUMMARY_SQL = MATCH_CTE + """
SELECT t.route_id, d.service_date, count(*) AS observed_points, count(*) FILTER (WHERE d.delay_min > 0) AS delayed_points,
       count(*) FILTER (WHERE d.delay_min > 0) / count(*) AS delayed_share, avg(d.delay_min) AS mean_delay_min,
       max(d.delay_min) AS max_delay_min
FROM delays d JOIN trips t USING (trip_id) GROUP BY 1, 2
"""
