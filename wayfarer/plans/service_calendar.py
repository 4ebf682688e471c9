"""Service levels straight from a timetable's text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import gtfs
from wayfarer.sources.gtfs_csv import read_gtfs_tables

FILES = ("trips", "stop_times", "calendar", "calendar_dates")


def service_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that run and hours of service per date and route, holidays included, for the timetable in `folder`."""
    feed = read_gtfs_tables(spark, {"feed": folder}, FILES)
    dates = gtfs.service_dates(feed["service_calendar"], feed["service_exceptions"])
    return gtfs.service_by_date(feed["trips"], feed["stop_times"], dates)
