"""Timetable jobs: typed feed, projected stops, route lines, stop measures, ride edges and edits.

`*_SQL` constants state the same results in plain SQL over the landed tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.projection import utm_sql
from wayfarer.operators import gtfs, lines
from wayfarer.operators.adherence import stop_measures as _stop_measures
from wayfarer.session import materialize
from wayfarer.sources.tables import read_table

# Service date of the ride network.
NETWORK_DATE = date(2024, 3, 20)
# Timetable scenario: (route_id, time to move earlier); repeated rows add up.
TIMETABLE_CHANGES = [("R900", "00:05:00"), ("R900", "00:05:00"), ("2", "00:03:00")]


def _t(spark: SparkSession, data_dir: str, name: str, with_order: bool = False) -> DataFrame:
    return read_table(spark, data_dir, name, with_order=with_order)


def stops_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """One planar point per stop id, the row stored last winning."""
    return gtfs.stops_projected(_t(spark, data_dir, "stops", with_order=True))


def route_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One projected polyline per shape."""
    return lines.route_polylines(_t(spark, data_dir, "shapes"))


def line_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(route lines, their segment table), each stored once for the steps that share them."""
    pl = materialize(route_polylines(spark, data_dir))
    return pl, materialize(lines.line_segments(pl, "shape_id"))


def line_referencing(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Stored lines, segments, projected stops and stop measures, shared by the schedule jobs."""
    pl, seg = line_tables(spark, data_dir)
    stops_xy = materialize(stops_projected(spark, data_dir))
    measures = materialize(
        _stop_measures(pl, seg, _t(spark, data_dir, "trips"), _t(spark, data_dir, "stop_times"), stops_xy)
    )
    return {"lines": pl, "segments": seg, "stops": stops_xy, "measures": measures}


def stop_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance along each route line to the point nearest each stop its trips serve."""
    pl, seg = line_tables(spark, data_dir)
    return _stop_measures(pl, seg, _t(spark, data_dir, "trips"), _t(spark, data_dir, "stop_times"),
                          stops_projected(spark, data_dir))


def load_gtfs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stop events of known trips (clock text as seconds); bad rows left out."""
    good, _ = gtfs.stop_events(_t(spark, data_dir, "stop_times"), _t(spark, data_dir, "trips"))
    return good


def write_gtfs_feed(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Writes typed timetable tables, the quarantine and the repeated-stop report; returns them re-read."""
    stops = _t(spark, data_dir, "stops")
    trips = _t(spark, data_dir, "trips")
    good, bad = gtfs.stop_events(_t(spark, data_dir, "stop_times"), trips)
    outputs = {
        "stops": stops,
        "trips": trips,
        "shapes": _t(spark, data_dir, "shapes"),
        "calendar": _t(spark, data_dir, "service_calendar"),
        "stop_events": good,
        "quarantine": bad,
        "repeated_stop_ids": gtfs.repeated_stop_ids(stops),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in outputs}


def transit_edges_for_date(spark: SparkSession, data_dir: str, day: date = NETWORK_DATE) -> DataFrame:
    """Timed stop-to-stop ride edges of every trip running on `day`."""
    services = gtfs.services_on(_t(spark, data_dir, "service_calendar"), day)
    return gtfs.transit_edges(_t(spark, data_dir, "stop_times"), _t(spark, data_dir, "trips"), services)


def edited_timetable(spark: SparkSession, data_dir: str, changes=TIMETABLE_CHANGES) -> tuple[DataFrame, DataFrame]:
    shifts = gtfs.route_time_changes(spark, list(changes))
    return gtfs.shift_route_times(_t(spark, data_dir, "stop_times"), _t(spark, data_dir, "trips"), shifts)


def edited_timetable_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """stop_times of the edited timetable scenario, times as zero-padded clock text."""
    exported, _ = edited_timetable(spark, data_dir)
    return exported


def write_edited_timetable(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the edited stop_times as headered CSV and the rejected rows; returns the CSV re-read."""
    exported, rejected = edited_timetable(spark, data_dir)
    (exported.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{out_dir}/stop_times_csv"))
    rejected.write.mode("overwrite").parquet(f"{out_dir}/stop_times_rejected")
    return spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).schema(
        "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"
    ).csv(f"{out_dir}/stop_times_csv")


_SX, _SY = utm_sql("stop_lon", "stop_lat")
_HX, _HY = utm_sql("shape_pt_lon", "shape_pt_lat")

STOPS_PROJECTED_CTE = f"""
WITH s0 AS (SELECT *, row_number() OVER () AS rn FROM stops),
sp AS (
  SELECT stop_id, stop_name, {_SX} AS x, {_SY} AS y FROM (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY rn DESC) AS k FROM s0
  ) WHERE k = 1 AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL
)
"""

STOPS_PROJECTED_SQL = STOPS_PROJECTED_CTE + "SELECT * FROM sp"

LINES_CTE = f"""
, v AS (
  SELECT shape_id, shape_pt_sequence AS q, shape_pt_lat AS la, shape_pt_lon AS lo, {_HX} AS x, {_HY} AS y
  FROM shapes
), vr AS (
  SELECT *, row_number() OVER (PARTITION BY shape_id ORDER BY q, la, lo) AS i FROM v
), seg AS (
  SELECT a.shape_id, a.i, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, sqrt((b.x-a.x)^2 + (b.y-a.y)^2) AS len
  FROM vr a JOIN vr b ON a.shape_id = b.shape_id AND b.i = a.i + 1
), segm AS (
  SELECT *, coalesce(sum(len) OVER (PARTITION BY shape_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS m0 FROM seg
), pl AS (
  SELECT shape_id, CAST(count(*) AS INTEGER) AS n_points,
         list({{'x': x, 'y': y}} ORDER BY i) AS coords FROM vr GROUP BY 1 HAVING count(*) >= 2
), pll AS (
  SELECT pl.shape_id, pl.n_points, coalesce((SELECT sum(len) FROM seg WHERE seg.shape_id = pl.shape_id), 0) AS length_m,
         pl.coords FROM pl
)
"""

ROUTE_POLYLINES_SQL = "WITH dummy AS (SELECT 1)" + LINES_CTE + "SELECT shape_id, n_points, length_m, coords FROM pll"

STOP_MEASURES_CTE = STOPS_PROJECTED_CTE + LINES_CTE + """
, pairs AS (
  SELECT DISTINCT t.shape_id, st.stop_id FROM stop_times st JOIN trips t USING (trip_id)
  WHERE t.shape_id IN (SELECT shape_id FROM pll) AND st.stop_id IN (SELECT stop_id FROM sp)
), cand AS (
  SELECT p.shape_id, p.stop_id, s.m0, s.len, sp.x AS px, sp.y AS py,
    CASE WHEN (s.x2-s.x1)^2 + (s.y2-s.y1)^2 > 0 THEN
      least(greatest(((sp.x-s.x1)*(s.x2-s.x1) + (sp.y-s.y1)*(s.y2-s.y1)) / ((s.x2-s.x1)^2 + (s.y2-s.y1)^2), 0), 1)
    ELSE 0 END AS t, s.x1, s.y1, s.x2, s.y2
  FROM pairs p JOIN segm s USING (shape_id) JOIN sp USING (stop_id)
), scored AS (
  SELECT shape_id, stop_id, m0 + t * len AS measure_m,
         sqrt((px - (x1 + t*(x2-x1)))^2 + (py - (y1 + t*(y2-y1)))^2) AS offset_m FROM cand
), sm AS (
  SELECT shape_id, stop_id, measure_m, offset_m FROM (
    SELECT *, row_number() OVER (PARTITION BY shape_id, stop_id ORDER BY offset_m, measure_m) AS k FROM scored
  ) WHERE k = 1
)
"""

STOP_MEASURES_SQL = STOP_MEASURES_CTE + "SELECT * FROM sm"

_CLOCK = "CASE WHEN regexp_matches({c}, '^\\d{{1,2}}:\\d{{2}}:\\d{{2}}$') THEN " \
         "CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({c}, ':', 2) AS INTEGER) * 60 + " \
         "CAST(split_part({c}, ':', 3) AS INTEGER) END"


def clock_sql(column: str) -> str:
    """SQL text of the clock-to-seconds rule."""
    return _CLOCK.format(c=column)


LOAD_GTFS_FEED_SQL = f"""
SELECT st.trip_id, t.route_id, t.service_id, st.stop_id, st.stop_sequence,
       {clock_sql('st.arrival_time')} AS arrival_s, {clock_sql('st.departure_time')} AS departure_s
FROM stop_times st JOIN trips t USING (trip_id)
WHERE (st.arrival_time IS NULL OR regexp_matches(st.arrival_time, '^\\d{{1,2}}:\\d{{2}}:\\d{{2}}$'))
  AND (st.departure_time IS NULL OR regexp_matches(st.departure_time, '^\\d{{1,2}}:\\d{{2}}:\\d{{2}}$'))
"""

TRANSIT_EDGES_FOR_DATE_SQL = f"""
WITH svc AS (
  SELECT service_id FROM service_calendar WHERE start_date <= '20240320' AND end_date >= '20240320' AND wednesday = 1
), timed AS (
  SELECT st.trip_id, t.route_id, st.stop_sequence, st.stop_id,
         {clock_sql('st.arrival_time')} AS a, {clock_sql('st.departure_time')} AS d
  FROM stop_times st JOIN trips t USING (trip_id) WHERE t.service_id IN (SELECT service_id FROM svc)
), ok AS (SELECT * FROM timed WHERE a IS NOT NULL AND d IS NOT NULL), nx AS (
  SELECT *, lead(stop_id) OVER w AS to_stop_id, lead(a) OVER w AS arrival_s, lead(stop_sequence) OVER w AS to_seq
  FROM ok WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)
)
SELECT trip_id, route_id, stop_sequence AS from_seq, stop_id AS from_stop_id, to_stop_id, d AS departure_s, arrival_s
FROM nx WHERE to_seq IS NOT NULL
"""

EDITED_TIMETABLE_EXPORT_SQL = f"""
WITH ch AS (SELECT * FROM (VALUES ('R900', 600), ('2', 180)) AS c(route_id, shift_s)),
t AS (
  SELECT st.trip_id, st.stop_id, st.stop_sequence, {clock_sql('st.arrival_time')} AS a,
         {clock_sql('st.departure_time')} AS d, coalesce(ch.shift_s, 0) AS sh
  FROM stop_times st LEFT JOIN trips tr USING (trip_id) LEFT JOIN ch ON ch.route_id = tr.route_id
), k AS (SELECT *, a - sh AS a2, d - sh AS d2 FROM t WHERE a IS NOT NULL AND d IS NOT NULL AND a < 86400 AND d < 86400)
SELECT trip_id, printf('%02d:%02d:%02d', a2 // 3600, (a2 // 60) % 60, a2 % 60) AS arrival_time,
       printf('%02d:%02d:%02d', d2 // 3600, (d2 // 60) % 60, d2 % 60) AS departure_time, stop_id, stop_sequence
FROM k WHERE a2 >= 0 AND d2 >= 0
"""
