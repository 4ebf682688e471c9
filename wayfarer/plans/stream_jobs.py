"""Streaming jobs over the landed feed, run to the end of the available input.

Each job writes its sinks and checkpoints below a fresh folder in the
session's checkpoint directory, runs the stream with an available-now
trigger, and returns the final sink contents as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.plans.schedule import FEED_WEEK_START, scheduled_positions
from wayfarer.session import materialize, scratch_path
from wayfarer.streaming import positions


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned vehicle reports appended by the stream (rejects go to their own table)."""
    out = scratch_path(spark, "stream-positions")
    for q in positions.start_clean_positions(spark, data_dir, out):
        q.awaitTermination()
    return spark.read.parquet(f"{out}/positions")


def stream_dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable vehicle reports with repeats across polls dropped while streaming."""
    out = scratch_path(spark, "stream-dedupe")
    positions.start_dedupe_positions(spark, data_dir, out).awaitTermination()
    return spark.read.parquet(f"{out}/deduped")


def stream_schedule_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay per trip and minute computed by the stream over one-minute event-time windows."""
    out = scratch_path(spark, "stream-delay")
    sched = materialize(scheduled_positions(spark, data_dir))
    positions.start_schedule_delay(spark, data_dir, sched, out, FEED_WEEK_START).awaitTermination()
    positions.flush_schedule_delay(spark, sched, out)
    return spark.read.parquet(f"{out}/delays").drop("batch").select(
        "service_date", "trip_id", "time_s", "delay_min", F.col("status").cast("int").alias("status")
    )
