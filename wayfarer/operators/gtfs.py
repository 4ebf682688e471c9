"""Timetable operators: typed stop events, projected stops, service calendars and edits.

Ids stay text exactly as stored.  Clock text becomes service-day seconds.
A stop issued twice takes its row stored last, found with a partial
`max_by` on the physical row position rather than a window, so a hot stop id
never gathers in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.clock import clock_to_seconds, is_bad_clock, seconds_to_clock
from wayfarer.functions.projection import lonlat_to_utm

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def typed_stop_times(stop_times: DataFrame) -> DataFrame:
    """stop_times with `arrival_s` and `departure_s` seconds (NULL when missing or not clock text)."""
    return stop_times.withColumn("arrival_s", clock_to_seconds("arrival_time")).withColumn(
        "departure_s", clock_to_seconds("departure_time")
    )


def stop_events(stop_times: DataFrame, trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed stop events of known trips, quarantined rows with a reason).

    A row is quarantined when its trip is unknown or its clock text is present but unparseable.
    """
    typed = typed_stop_times(stop_times)
    bad_clock = is_bad_clock(F.col("arrival_time")) | is_bad_clock(F.col("departure_time"))
    known = typed.join(trips.select("trip_id", "route_id", "service_id", F.lit(True).alias("_known")), "trip_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_trip")).when(
        bad_clock, F.lit("bad_clock")
    )
    tagged = known.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        "trip_id", "route_id", "service_id", "stop_id", "stop_sequence", "arrival_s", "departure_s"
    )
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*stop_times.columns, "reason")
    return good, quarantined


def repeated_stop_ids(stops: DataFrame) -> DataFrame:
    """Stop ids issued on more than one row, with the number of rows."""
    return stops.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def latest_stops(stops_with_order: DataFrame) -> DataFrame:
    """One row per stop_id: the row stored last (by `_order`)."""
    cols = [c for c in stops_with_order.columns if c not in ("stop_id", "_order")]
    last = stops_with_order.groupBy("stop_id").agg(F.max_by(F.struct(*cols), F.col("_order")).alias("r"))
    return last.select("stop_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def stops_projected(stops_with_order: DataFrame) -> DataFrame:
    """stop_id, stop_name as stored, planar x, y; stops without coordinates absent."""
    last = latest_stops(stops_with_order).where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    x, y = lonlat_to_utm(F.col("stop_lon"), F.col("stop_lat"))
    return last.select("stop_id", "stop_name", x.alias("x"), y.alias("y"))


def services_on(calendar: DataFrame, day: date) -> DataFrame:
    """service_id values that run on `day` by the weekly pattern and date range."""
    ymd = day.strftime("%Y%m%d")
    weekday = WEEKDAYS[day.weekday()]
    return calendar.where(
        (F.col("start_date") <= ymd) & (F.col("end_date") >= ymd) & (F.col(weekday) == 1)
    ).select("service_id").distinct()


def service_dates(calendar: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(service_id, service_date) of every day on which a service runs.

    It runs on the days of its weekly pattern between its first and last date, except
    those that an exception of type 2 removes, and on all days that one of type 1 adds.
    """
    day = lambda column: F.try_to_timestamp(column, F.lit("yyyyMMdd")).cast("date")
    period = calendar.withColumn("first", day(F.col("start_date"))).withColumn("last", day(F.col("end_date"))).where("first <= last")
    pattern = F.array(*WEEKDAYS)[F.weekday("service_date")]
    weekly = period.select("service_id", *WEEKDAYS, F.explode(F.sequence("first", "last")).alias("service_date")).where(pattern == 1)
    listed = exceptions.select("service_id", day(F.col("date")).alias("service_date"), "exception_type").where("service_date IS NOT NULL")
    kinds = {k: listed.where(F.col("exception_type") == k).drop("exception_type") for k in (1, 2)}
    running = weekly.select("service_id", "service_date").join(kinds[2], ["service_id", "service_date"], "left_anti")
    return running.union(kinds[1]).distinct()


def service_by_date(trips: DataFrame, stop_times: DataFrame, dates: DataFrame) -> DataFrame:
    """Running trips and their summed duration in seconds, per date and route; a trip without times adds none."""
    times = typed_stop_times(stop_times).groupBy("trip_id").agg(
        (F.greatest(F.max("arrival_s"), F.max("departure_s")) - F.least(F.min("arrival_s"), F.min("departure_s"))).alias("duration_s"))
    per_service = trips.select("trip_id", "route_id", "service_id").dropDuplicates(["trip_id"]).join(times, "trip_id", "left").groupBy("service_id", "route_id").agg(
        F.count("*").alias("trips"), F.coalesce(F.sum("duration_s"), F.lit(0)).alias("service_s"))
    return dates.join(per_service, "service_id").groupBy("service_date", "route_id").agg(F.sum("trips").alias("trips"), F.sum("service_s").alias("service_s"))


def transit_edges(stop_times: DataFrame, trips: DataFrame, services: DataFrame) -> DataFrame:
    """Consecutive timed stop pairs of the trips running under `services`.

    Rows with a NULL time are skipped, so an edge may span them.
    """
    running = trips.join(services, "service_id", "left_semi").select("trip_id", "route_id")
    timed = (
        typed_stop_times(stop_times)
        .where(F.col("arrival_s").isNotNull() & F.col("departure_s").isNotNull())
        .join(running, "trip_id")
    )
    w = Window.partitionBy("trip_id").orderBy("stop_sequence")
    nxt = timed.select(
        "trip_id", "route_id", F.col("stop_sequence").alias("from_seq"), F.col("stop_id").alias("from_stop_id"),
        F.col("departure_s"),
        F.lead("stop_id").over(w).alias("to_stop_id"), F.lead("arrival_s").over(w).alias("arrival_s"),
        F.lead("stop_sequence").over(w).alias("to_seq"),
    )
    return nxt.where(F.col("to_seq").isNotNull()).select(
        "trip_id", "route_id", "from_seq", "from_stop_id", "to_stop_id", "departure_s", "arrival_s"
    )


def route_time_changes(spark: SparkSession, changes: list[tuple[str, str]]) -> DataFrame:
    """Per route, the summed shift in seconds of (route, HH:MM:SS) change rows."""
    df = spark.createDataFrame(changes, "route string, time_change string")
    return df.groupBy(F.col("route").alias("route_id")).agg(F.sum(clock_to_seconds("time_change")).alias("shift_s"))


def shift_route_times(stop_times: DataFrame, trips: DataFrame, shifts: DataFrame, last_second: int = 86399
                      ) -> tuple[DataFrame, DataFrame]:
    """(exported rows, rejected rows) of a timetable scenario that moves edited routes earlier.

    Rows need both times and both at most `last_second`.  Edited routes lose
    their summed shift; a negative result is rejected rather than exported.
    """
    typed = typed_stop_times(stop_times).where(
        F.col("arrival_s").isNotNull() & F.col("departure_s").isNotNull()
        & (F.col("arrival_s") <= last_second) & (F.col("departure_s") <= last_second)
    )
    with_shift = typed.join(trips.select("trip_id", "route_id"), "trip_id", "left").join(
        F.broadcast(shifts), "route_id", "left"
    )
    shift = F.coalesce(F.col("shift_s"), F.lit(0))
    moved = with_shift.withColumn("arr", F.col("arrival_s") - shift).withColumn("dep", F.col("departure_s") - shift)
    ok = (F.col("arr") >= 0) & (F.col("dep") >= 0)
    exported = moved.where(ok).select(
        "trip_id", seconds_to_clock("arr").alias("arrival_time"), seconds_to_clock("dep").alias("departure_time"),
        "stop_id", "stop_sequence",
    )
    rejected = moved.where(~ok).select("trip_id", "stop_id", "stop_sequence", "arr", "dep", "route_id")
    return exported, rejected
