"""Weather-station CSV exports with a preamble.

Each file holds three preamble records, a header (record 3, counting from
0), one record to skip (units), then data.  Files are read whole, one row per
file, split into records and filtered by position, so files parse in
parallel and no file depends on another.  Quoted newlines are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER_RECORD = 3
SKIPPED_RECORDS = (0, 1, 2, 4)
# A comma with an even number of quotes after it stands outside quotes.
COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _values(line: str) -> Column:
    """The values of one record, without the quotes around them."""
    bare = lambda v: F.regexp_replace(F.regexp_replace(v, r'^\s*"([\s\S]*)"\s*$', "$1"), '""', '"')
    return F.transform(F.split(line, COMMA, -1), bare)


def read_station_csv(spark: SparkSession, path: str, header_record: int = HEADER_RECORD,
                     skipped: tuple[int, ...] = SKIPPED_RECORDS) -> DataFrame:
    """One row per data record: source file, record number and a map from header name to text value."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("source"), "value")
    records = files.select("source", F.posexplode(F.split(F.regexp_replace("value", "\r\n", "\n"), "\n")).alias("rec", "line"))
    header = records.where(F.col("rec") == header_record).select(
        "source", F.transform(_values("line"), lambda c: F.trim(c)).alias("names"))
    data = records.where(~F.col("rec").isin(*skipped) & (F.col("rec") != header_record) & (F.trim("line") != ""))
    joined = data.join(header, "source")
    fields = F.map_from_arrays("names", F.transform("names", lambda _, i: F.get("values", i)))  # short records lack the last values
    return joined.withColumn("values", _values("line")).select("source", "rec", fields.alias("fields"))


def station_observations(records: DataFrame) -> DataFrame:
    """Typed station observations from the field maps: Station_Name, Latitude, Longitude, Date, Avg_Temp."""
    f = F.col("fields")
    return records.select(
        "source", "rec", F.trim(f["Station_Name"]).alias("station_name"),
        F.trim(f["Latitude"]).try_cast("double").alias("latitude"),
        F.trim(f["Longitude"]).try_cast("double").alias("longitude"),
        F.try_to_date(F.trim(f["Date"]), "yyyy-MM-dd").alias("obs_date"),
        F.trim(f["Avg_Temp"]).try_cast("double").alias("avg_temp"),
    )
