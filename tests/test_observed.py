"""Observed stop times against a plain search, and connections worked by hand."""

import datetime
import math
import re

from pyspark.sql import functions as F

from wayfarer.operators.observed import connection_reliability, observed_stop_times
from wayfarer.plans import feed, transit


def test_a_trip_that_calls_twice_at_a_stop_has_two_rows(spark):
    report = "vehicle_id string, trip_id string, route_id string, start_date string, latitude double, longitude double, vehicle_ts long"
    day = 1710720000  # 2024-03-18 in UTC
    pings = spark.createDataFrame([
        ("v", "t", "r", "20240318", 45.0, -93.0, day + 18000 + 60), ("v", "t", "r", "20240318", 45.0, -93.0, day + 18000 + 30),
        ("v", "t", "r", "20249999", 45.0, -93.0, day), ("v", None, None, None, 45.0, -93.0, day)], report)
    stops = transit.gtfs.stops_projected(spark.createDataFrame([("s", "S", 45.0, -93.0, 1), ("far", "F", 46.0, -93.0, 2)], "stop_id string, stop_name string, stop_lat double, stop_lon double, _order int"))
    calls = spark.createDataFrame([("t", "00:01:00", None, "s", 1), ("t", None, None, "s", 5), ("t", "00:02:00", None, "far", 6), ("u", "00:02:00", None, "s", 1)],
                                  "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int")
    got = sorted((r.stop_sequence, str(r.service_date), r.deviation_s) for r in observed_stop_times(pings, stops, calls).collect())
    assert got == [(1, "2024-03-18", -30), (5, "2024-03-18", None)]


def test_connections_are_made_missed_or_never_judged(spark):
    planned = spark.createDataFrame([
        ("hub", "A", 120, "rail", 3, "bus", 7), ("hub", "A", 121, "rail", 3, "bus", 7 + 1), ("hub", "B", 60, "rail", 3, "unseen", 1), ("other", "A", 0, "gone", 1, "bus", 7)],
        "hub_stop_id string, route_id string, walk_s int, arr_trip_id string, arr_sequence int, trip_id string, stop_sequence int")
    seen = [("2024-03-18", "rail", 3, "08:03:00"), ("2024-03-18", "bus", 7, "08:05:00"), ("2024-03-18", "bus", 8, "08:05:00"),
            ("2024-03-19", "rail", 3, "08:03:00"), ("2024-03-20", "bus", 7, "08:05:00")]
    observed = spark.createDataFrame([(d, t, n, f"{d} {c}") for d, t, n, c in seen], "service_date string, trip_id string, stop_sequence int, at string").withColumn("observed_ts", F.to_timestamp("at"))
    got = {(r.hub_stop_id, r.route_id): (r.n_planned, r.n_judged, r.n_made, r.made_share) for r in connection_reliability(planned, observed).collect()}
    assert got == {("hub", "A"): (2, 2, 1, 0.5), ("hub", "B"): (1, 0, 0, None), ("other", "A"): (1, 0, 0, None)}
