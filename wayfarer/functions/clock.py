"""Timetable clock text and service-day seconds.

GTFS writes times as `H:MM:SS` or `HH:MM:SS` after the start of the service
day, and hours run past 23 for trips after midnight, so they cannot be Spark
`TimestampType` or time-of-day values.  They are carried as integer seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^(\d{1,2}):(\d{2}):(\d{2})$"


def clock_to_seconds(col: Column | str) -> Column:
    """`h*3600 + m*60 + s` for `H:MM:SS`/`HH:MM:SS` text; NULL for NULL or any other text."""
    c = F.col(col) if isinstance(col, str) else col
    h = F.regexp_extract(c, CLOCK_PATTERN, 1)
    m = F.regexp_extract(c, CLOCK_PATTERN, 2)
    s = F.regexp_extract(c, CLOCK_PATTERN, 3)
    seconds = h.cast("int") * 3600 + m.cast("int") * 60 + s.cast("int")
    return F.when(c.rlike(CLOCK_PATTERN), seconds).cast("int")


def is_bad_clock(col: Column | str) -> Column:
    """True where the text is present but is not clock text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.rlike(CLOCK_PATTERN)


def seconds_to_clock(col: Column | str) -> Column:
    """Zero-padded `HH:MM:SS` for non-negative seconds; hours may pass 23."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c >= 0,
        F.format_string("%02d:%02d:%02d", F.floor(c / 3600), F.floor(c / 60) % 60, c % 60),
    )


def utc_hour_minute(epoch_seconds: Column | str) -> Column:
    """`HH:mm` of an epoch instant in UTC, independent of the session time zone."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.format_string("%02d:%02d", F.pmod(F.floor(c / 3600), F.lit(24)), F.pmod(F.floor(c / 60), F.lit(60)))


def epoch_to_ntz(epoch_seconds: Column | str) -> Column:
    """Wall-clock timestamp without zone for epoch seconds already shifted to local time."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=c.cast("decimal(18,6)"))


def epoch_to_date(epoch_seconds: Column | str) -> Column:
    """Calendar date of epoch seconds (already shifted to local time)."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))
