"""GTFS feeds as headered CSV text files, one folder per feed.

Columns are found by their names in each file's header, in any order, and get
their declared types (ids stay text).  Rows are tagged with the feed they came
from, so many feeds load into one table per file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.tables import SCHEMAS

# GTFS file names and the table each loads into.
GTFS_FILES = {"stops": "stops", "trips": "trips", "stop_times": "stop_times", "shapes": "shapes",
              "calendar": "service_calendar"}
#: Files that some feeds have besides.
EXTRA_FILES = {"calendar_dates": "service_exceptions"}


def read_gtfs_tables(spark: SparkSession, feeds: dict[str, str], files: tuple[str, ...] = tuple(GTFS_FILES)) -> dict[str, DataFrame]:
    """{table: DataFrame} of the named files for feeds {feed_id: folder}; each row keeps its feed_id.

    Values that do not parse as the declared type become NULL, as do columns that a feed leaves out.  Spaces inside values are
    kept as written, since ids and names are compared exactly.
    """
    out: dict[str, DataFrame] = {}
    for file_name in files:
        table, frames = (GTFS_FILES | EXTRA_FILES)[file_name], []
        for feed_id, folder in feeds.items():
            raw = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
                   .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
                   .csv(f"{folder.rstrip('/')}/{file_name}.txt"))
            named = {c.strip("\ufeff \t").lower(): F.col(f"`{c}`") for c in raw.columns}
            typed = raw.select(
                *[named.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields],
                F.lit(feed_id).alias("feed_id"),
            )
            frames.append(typed)
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        out[table] = df
    return out


def write_gtfs_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Writes tables as one headered CSV folder per GTFS file name."""
    for file_name, table in (GTFS_FILES | EXTRA_FILES).items():
        if table in tables:
            (tables[table].write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(f"{folder}/{file_name}.txt"))
