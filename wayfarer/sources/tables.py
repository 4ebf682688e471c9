"""Declared schemas and readers for the landed Parquet tables.

Every table is read with its schema declared, so a drifting file fails loudly
instead of silently changing types.  `stored_order` exposes the physical row
position (file path, row index) for rules such as "the row stored last wins",
which must not depend on how Spark splits the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


XY = T.StructType([T.StructField("x", D), T.StructField("y", D)])

SCHEMAS: dict[str, T.StructType] = {
    "stops": _schema(
        ("stop_id", S), ("stop_code", S), ("stop_name", S), ("stop_lat", D), ("stop_lon", D), ("wheelchair_boarding", I)
    ),
    "trips": _schema(
        ("route_id", S), ("service_id", S), ("trip_id", S), ("trip_headsign", S), ("direction_id", S),
        ("shape_id", S), ("block_id", S),
    ),
    "stop_times": _schema(
        ("trip_id", S), ("arrival_time", S), ("departure_time", S), ("stop_id", S), ("stop_sequence", I),
        ("timepoint", I), ("shape_dist_traveled", D),
    ),
    "shapes": _schema(
        ("shape_id", S), ("shape_pt_lat", D), ("shape_pt_lon", D), ("shape_pt_sequence", I), ("shape_dist_traveled", D)
    ),
    "service_calendar": _schema(
        ("service_id", S), ("monday", I), ("tuesday", I), ("wednesday", I), ("thursday", I), ("friday", I),
        ("saturday", I), ("sunday", I), ("start_date", S), ("end_date", S),
    ),
    "service_exceptions": _schema(("service_id", S), ("date", S), ("exception_type", I)),
    "vehicle_positions": _schema(
        ("vehicle_id", S), ("trip_id", S), ("route_id", S), ("start_date", S), ("latitude", D), ("longitude", D),
        ("vehicle_ts", L),
    ),
    "survey_households": _schema(("hh_id", L), ("num_people", I), ("income_broad", S), ("home_bg", L)),
    "survey_persons": _schema(("person_id", L), ("hh_id", L), ("race_ethnicity", S)),
    "survey_legs": _schema(
        ("linked_trip_id", L), ("leg_num", I), ("person_id", L), ("hh_id", L), ("o_bg", L), ("d_bg", L),
        ("duration", D), ("distance", D), ("d_purpose", S), ("mode_group", S),
    ),
    "map_features": _schema(
        ("feature_id", L), ("layer", S), ("geom_kind", S), ("srid", I),
        ("coords", T.ArrayType(T.ArrayType(XY))), ("props", T.MapType(S, S)),
    ),
    "weather_readings": _schema(
        ("OBJECTID", L), ("station_id", S), ("station_name", S), ("obs_date", S), ("min_tmpf", D), ("max_tmpf", D),
        ("longitude", D), ("latitude", D),
    ),
    "raster_tiles": _schema(
        ("raster_id", S), ("band", S), ("srid", I), ("tile_row", I), ("tile_col", I), ("xmin", D), ("ymax", D),
        ("cell_size", D), ("n_rows", I), ("n_cols", I), ("cells", T.ArrayType(T.FloatType())),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one landed table with its declared schema.

    With `with_order`, adds `_order struct<file:string, row:bigint>`, the physical
    position of each row, comparable across files and splits.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if with_order:
        df = df.withColumn("_order", stored_order())
    return df


def stored_order() -> Column:
    """Physical row position; must be taken directly on a file scan."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
