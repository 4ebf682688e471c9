"""Schedule adherence: scheduled minute positions, ping matching and delay per minute.

The timetable is densified into one scheduled point per whole minute between
stops (constant speed along the route line), plus the stop departures.  Each
live ping is matched to the nearest scheduled point of its own trip within a
radius.  The minute loop of a replay
becomes a grouping key: per trip and local minute the latest matched ping
wins and is compared with the points scheduled in that minute.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.clock import epoch_to_date, epoch_to_ntz
from wayfarer.operators.lines import locate_on_lines, points_at_measures

MATCH_RADIUS_M = 500.0
UTC_OFFSET_S = -5 * 3600
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def stop_measures(lines: DataFrame, segments: DataFrame, trips: DataFrame, stop_times: DataFrame,
                  stops_xy: DataFrame) -> DataFrame:
    """shape_id, stop_id, measure_m, offset_m for each stop served by a trip of the shape."""
    pairs = (
        stop_times.select("trip_id", "stop_id")
        .join(trips.select("trip_id", "shape_id").where(F.col("shape_id").isNotNull()), "trip_id")
        .select("shape_id", "stop_id").distinct()
        .join(lines.select("shape_id"), "shape_id", "left_semi")
    )
    pts = pairs.join(stops_xy.select("stop_id", F.col("x").alias("px"), F.col("y").alias("py")), "stop_id")
    located = locate_on_lines(pts, segments, ["shape_id"], ["shape_id", "stop_id"])
    return located.select("shape_id", "stop_id", "measure_m", "offset_m")


def interpolate_schedule(typed_stop_times: DataFrame, trips: DataFrame, lines: DataFrame, segments: DataFrame,
                         measures: DataFrame) -> DataFrame:
    """trip_id, time_s, measure_m, x, y at each whole minute strictly between consecutive timed stops."""
    with_line = trips.select("trip_id", "shape_id").join(lines.select("shape_id"), "shape_id")
    timed = typed_stop_times.where(F.col("arrival_s").isNotNull() & F.col("departure_s").isNotNull()).join(
        with_line, "trip_id"
    ).join(measures.select("shape_id", "stop_id", F.col("measure_m").alias("m")), ["shape_id", "stop_id"], "left")
    w = Window.partitionBy("trip_id").orderBy("stop_sequence")
    pairs = timed.select(
        "trip_id", "shape_id", F.col("departure_s").alias("dep_i"), F.col("m").alias("m_i"),
        F.lead("arrival_s").over(w).alias("arr_j"), F.lead("m").over(w).alias("m_j"),
    ).where(F.col("arr_j").isNotNull())
    pairs = pairs.withColumn("n", F.floor((F.col("arr_j") - F.col("dep_i")) / 60).cast("int")).where(F.col("n") > 1)
    steps = pairs.select("*", F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("t"))
    pts = steps.select(
        "trip_id", "shape_id", (F.col("dep_i") + 60 * F.col("t")).cast("int").alias("time_s"),
        (F.col("m_i") + (F.col("m_j") - F.col("m_i")) * F.col("t") / F.col("n")).alias("measure_m"),
    )
    placed = points_at_measures(pts.where(F.col("measure_m").isNotNull()), segments, "shape_id", lines)
    unplaced = pts.where(F.col("measure_m").isNull()).withColumn("x", F.lit(None).cast("double")).withColumn(
        "y", F.lit(None).cast("double")
    )
    return placed.unionByName(unplaced).select("trip_id", "time_s", "measure_m", "x", "y")


def scheduled_positions(interpolated: DataFrame, typed_stop_times: DataFrame, trips: DataFrame, lines: DataFrame,
                        measures: DataFrame, stops_xy: DataFrame) -> DataFrame:
    """Interpolated minute points plus stop departures, each with trip attributes."""
    attrs = trips.select("trip_id", "route_id", "trip_headsign", "direction_id", "shape_id").join(
        lines.select("shape_id"), "shape_id", "left_semi"
    )
    a = interpolated.join(attrs, "trip_id").withColumn("source", F.lit("interpolated"))
    b = (
        typed_stop_times.where(F.col("departure_time").isNotNull())
        .select("trip_id", "stop_id", F.col("departure_s").alias("time_s"))
        .join(attrs, "trip_id")
        .join(measures.select("shape_id", "stop_id", "measure_m"), ["shape_id", "stop_id"])
        .join(stops_xy.select("stop_id", "x", "y"), "stop_id")
        .withColumn("source", F.lit("stop"))
    )
    cols = ["trip_id", "time_s", "source", "measure_m", "x", "y", "route_id", "trip_headsign", "direction_id",
            "shape_id"]
    return a.select(*cols).unionByName(b.select(*cols))


def nearest_scheduled(pings_xy: DataFrame, scheduled: DataFrame, radius: float = MATCH_RADIUS_M) -> DataFrame:
    """Per ping with a trip, the nearest scheduled point of that trip within `radius`.

    A trip's pings of one day form one list and its scheduled points another, and the
    lists meet once, so each ping is shuffled once.  Ties: earliest time_s, then 'interpolated' before 'stop'.
    """
    own = ["vehicle_id", "vehicle_ts", "latitude", "longitude"]
    pings = pings_xy.where("trip_id IS NOT NULL").groupBy("trip_id", F.floor(F.col("vehicle_ts") / 86400).alias("day")).agg(F.collect_set(F.struct(*own, "px", "py")).alias("pings"))
    points = scheduled.where("x IS NOT NULL").groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("time_s", (F.col("source") != "interpolated").alias("src_rank"), "x", "y"))).alias("points"))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                yield _nearest_points(batch.slice(first, 1000), radius)

    return pings.join(points, "trip_id").select("trip_id", "pings", "points").mapInArrow(
        matched, "vehicle_id string, trip_id string, vehicle_ts long, latitude double, longitude double, sched_time_s int, distance_m double")


def _nearest_points(lists: pa.RecordBatch, radius: float, at_once: int = 4096) -> pa.RecordBatch:
    """Pings with their nearest point, the first of equally near ones, given a list of pings and one of points for each trip."""
    bounds = [np.concatenate([[0], np.cumsum(lists.column(c).value_lengths().to_numpy())]) for c in ("pings", "points")]
    vehicle, ts, lat, lon, px, py = lists.column("pings").flatten().flatten()
    time_s, _, x, y = lists.column("points").flatten().flatten()
    px, py, x, y = (v.to_numpy(zero_copy_only=False) for v in (px, py, x, y))
    nearest, away = np.zeros(len(px), np.int64), np.full(len(px), np.inf)
    for row in range(lists.num_rows):
        points = slice(*bounds[1][row : row + 2])
        for first in range(bounds[0][row], bounds[0][row + 1], at_once):
            some = slice(first, min(first + at_once, bounds[0][row + 1]))
            d = np.hypot(px[some, None] - x[points], py[some, None] - y[points])
            d[np.isnan(d)] = np.inf
            best = d.argmin(axis=1)
            nearest[some], away[some] = points.start + best, d[np.arange(len(d)), best]
    kept = np.flatnonzero(away <= radius)
    trip = np.repeat(np.arange(lists.num_rows), np.diff(bounds[0]))[kept]
    columns = [vehicle.take(pa.array(kept)), lists.column("trip_id").take(pa.array(trip)), *(v.take(pa.array(kept)) for v in (ts, lat, lon)),
               time_s.take(pa.array(nearest[kept])), pa.array(away[kept])]
    return pa.RecordBatch.from_arrays(columns, names=["vehicle_id", "trip_id", "vehicle_ts", "latitude", "longitude", "sched_time_s", "distance_m"])


def minute_winners(matched: DataFrame, first_day: date, days: int = 7, utc_offset_s: int = UTC_OFFSET_S) -> DataFrame:
    """Per trip and local minute (open window, second :00 excluded): the latest matched ping.

    Returns trip_id, minute_s (local epoch seconds of the minute), vehicle_ts, sched_time_s.
    Ties on vehicle_ts go to the earliest sched_time_s.
    """
    local = F.col("vehicle_ts") + utc_offset_s
    lo = (first_day - date(1970, 1, 1)).days * 86400
    hi = lo + days * 86400
    m = matched.where(F.pmod(F.col("vehicle_ts"), F.lit(60)) != 0).withColumn(
        "minute_s", (F.floor(local / 60) * 60).cast("bigint")
    ).where((F.col("minute_s") >= lo) & (F.col("minute_s") < hi))
    win = m.groupBy("trip_id", "minute_s").agg(
        F.max(F.struct(F.col("vehicle_ts"), (-F.col("sched_time_s")).alias("neg_sched"))).alias("w")
    )
    return win.select("trip_id", "minute_s", F.col("w.vehicle_ts").alias("vehicle_ts"),
                      (-F.col("w.neg_sched")).alias("sched_time_s"))


def delay_by_minute(winners: DataFrame, scheduled: DataFrame) -> DataFrame:
    """service_date, trip_id, time_s, delay_min, status (and minute_s) for points scheduled in a minute with a winner."""
    w = winners.withColumn("sod", F.pmod(F.col("minute_s"), F.lit(86400)).cast("int"))
    s = scheduled.where(F.col("time_s").isNotNull()).select(
        "trip_id", "time_s", F.pmod(F.col("time_s"), F.lit(86400)).alias("sod")
    )
    j = s.join(w, ["trip_id", "sod"])
    delay = F.floor(F.abs(F.col("sod") - F.pmod(F.col("sched_time_s"), F.lit(86400))) / 60).cast("int")
    return j.select(
        epoch_to_date(F.col("minute_s")).alias("service_date"), "trip_id", "time_s", delay.alias("delay_min"),
        F.when(delay > 0, 1).otherwise(0).alias("status"), "minute_s",
    )


def delay_layer(scheduled_lonlat: DataFrame, delays: DataFrame, first_day: date) -> DataFrame:
    """Every scheduled point with Delay_<Day> and <Day>_Status for the seven days from `first_day`."""
    days = [first_day + timedelta(days=i) for i in range(7)]
    names = {d: WEEKDAY_NAMES[d.weekday()] for d in days}
    dated = delays.withColumn("day", F.date_format("service_date", "EEEE"))
    piv = dated.groupBy("trip_id", "time_s").pivot("day", [names[d] for d in days]).agg(
        F.first("delay_min").alias("d"), F.first("status").alias("s")
    )
    cols = []
    for d in days:
        n = names[d]
        cols += [F.col(f"{n}_d").cast("int").alias(f"Delay_{n}"), F.col(f"{n}_s").cast("int").alias(f"{n}_Status")]
    out = scheduled_lonlat.join(piv, ["trip_id", "time_s"], "left")
    return out.select("trip_id", "time_s", "source", "route_id", "lon", "lat", *cols)


def match_counts(minutes: DataFrame, delays: DataFrame, winners: DataFrame) -> DataFrame:
    """Per local minute of the week: schedule rows updated and trips located (zeros kept).

    `minutes` holds `minute_s`, local epoch seconds of every minute of the week.
    """
    upd = delays.groupBy("minute_s").agg(F.count(F.lit(1)).alias("scheduled_matches"))
    loc = winners.groupBy("minute_s").agg(F.countDistinct("trip_id").alias("trips_located"))
    out = minutes.join(upd, "minute_s", "left").join(loc, "minute_s", "left")
    return out.select(
        epoch_to_ntz(F.col("minute_s")).alias("minute_start"),
        F.coalesce("scheduled_matches", F.lit(0)).cast("bigint").alias("scheduled_matches"),
        F.coalesce("trips_located", F.lit(0)).cast("bigint").alias("trips_located"),
    )


def route_delay_summary(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Per route and service date: observed points, delayed points and share, mean and greatest delay."""
    j = delays.join(trips.select("trip_id", "route_id"), "trip_id")
    agg = j.groupBy("route_id", "service_date").agg(
        F.count(F.lit(1)).alias("observed_points"),
        F.count(F.when(F.col("status") == 1, 1)).alias("delayed_points"),
        F.avg("delay_min").alias("mean_delay_min"),
        F.max("delay_min").alias("max_delay_min"),
    )
    return agg.select(
        "route_id", "service_date", "observed_points", "delayed_points",
        (F.col("delayed_points") / F.col("observed_points")).alias("delayed_share"), "mean_delay_min",
        F.col("max_delay_min").cast("int").alias("max_delay_min"),
    )
