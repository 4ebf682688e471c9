"""Tables stored on the way, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet to a fresh shared folder and go on from the stored rows.

    Later steps then neither repeat the work nor depend on executors that are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, or with underscores before it if `docs` has such a column already."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name
