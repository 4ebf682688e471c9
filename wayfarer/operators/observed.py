"""The timetable as driven: when trips were seen at their stops, and which connections riders caught.

All reports of one trip on one day form one list, and all calls of a trip another; the two
lists meet once.  So each report is shuffled once, however many stops look for it, and a list is
never longer than a day of one vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.projection import lonlat_to_utm
from wayfarer.operators.gtfs import typed_stop_times

#: Hours by which local time is behind UTC.
BEHIND_UTC_H = 5


def observed_stop_times(positions: DataFrame, stops: DataFrame, stop_times: DataFrame, reach_m: float = 500.0) -> DataFrame:
    """For each call of a trip and each day it was seen, the report nearest to the stop, if within `reach_m`; the earliest of equally near ones.

    `positions` are clean vehicle reports, `stops` projected ones.  Lateness counts from the
    scheduled arrival and is null without one; early arrivals are negative.
    """
    x, y = lonlat_to_utm(F.col("longitude"), F.col("latitude"))
    day = F.when(F.col("start_date").rlike(r"^\d{8}$"), F.try_to_timestamp("start_date", F.lit("yyyyMMdd")).cast("date"))
    seen = positions.where("trip_id IS NOT NULL").select("trip_id", day.alias("service_date"), F.struct("vehicle_ts", x.alias("x"), y.alias("y")).alias("report"))
    seen = seen.where("service_date IS NOT NULL").groupBy("trip_id", "service_date").agg(F.collect_list("report").alias("reports"))
    calls = typed_stop_times(stop_times).join(stops.select("stop_id", "x", "y"), "stop_id")
    calls = calls.groupBy("trip_id").agg(F.collect_list(F.struct("stop_sequence", "stop_id", "arrival_s", "x", "y")).alias("calls"))
    met = seen.join(calls, "trip_id")

    def nearest(call):
        found = F.array_min(F.transform("reports", lambda r: F.struct(F.hypot(r["x"] - call["x"], r["y"] - call["y"]).alias("distance_m"), r["vehicle_ts"].alias("vehicle_ts"))))
        return F.struct(call["stop_sequence"].alias("stop_sequence"), call["stop_id"].alias("stop_id"), call["arrival_s"].alias("arrival_s"), found.alias("found"))

    rows = met.select("service_date", "trip_id", F.explode(F.transform("calls", nearest)).alias("c")).where(F.col("c.found.distance_m") <= reach_m)
    midnight = F.unix_date("service_date").cast("long") * 86400 + 3600 * BEHIND_UTC_H
    return rows.select(
        "service_date", "trip_id", "c.stop_sequence", "c.stop_id", F.timestamp_seconds("c.found.vehicle_ts").alias("observed_ts"), "c.found.distance_m",
        (F.col("c.found.vehicle_ts") - midnight - F.col("c.arrival_s")).alias("deviation_s"))


def connection_reliability(planned: DataFrame, observed: DataFrame) -> DataFrame:
    """Per hub stop and connecting route: planned connections, and of those seen on both sides on one day, how many were made.

    `planned` has hub_stop_id, route_id, walk_s, and trip and stop number of the arrival
    (arr_trip_id, arr_sequence) and of the boarding (trip_id, stop_sequence).
    """
    planned = planned.withColumn("connection", F.struct("arr_trip_id", "arr_sequence", "trip_id", "stop_sequence"))
    event = observed.select("service_date", "trip_id", "stop_sequence", "observed_ts")
    arrived = event.select("service_date", F.col("trip_id").alias("arr_trip_id"), F.col("stop_sequence").alias("arr_sequence"), F.col("observed_ts").alias("arrived"))
    judged = planned.join(arrived, ["arr_trip_id", "arr_sequence"]).join(event, ["service_date", "trip_id", "stop_sequence"])
    made = F.unix_seconds("arrived") + F.col("walk_s") <= F.unix_seconds("observed_ts")
    per = judged.groupBy("connection").agg(F.count("*").alias("n_judged"), F.sum(made.cast("long")).alias("n_made"))
    total = planned.join(per, "connection", "left").groupBy("hub_stop_id", "route_id").agg(
        F.count("*").alias("n_planned"), F.coalesce(F.sum("n_judged"), F.lit(0)).alias("n_judged"), F.coalesce(F.sum("n_made"), F.lit(0)).alias("n_made"))
    return total.withColumn("made_share", F.when(F.col("n_judged") > 0, F.col("n_made") / F.col("n_judged")))
