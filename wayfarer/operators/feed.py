"""Live vehicle feed: cleaning, time windows and feed-quality statistics.

A report without a fix has latitude or longitude 0 (or NULL); one without a
time has `vehicle_ts` 0 (or NULL).  Polls repeat reports, so exact duplicate
rows are common; dropping them is a whole-row distinct with map-side combine,
which also absorbs a group of copies holding a large share of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.clock import utc_hour_minute
from wayfarer.functions.projection import lonlat_to_utm

FEED_COLUMNS = ["vehicle_id", "trip_id", "route_id", "start_date", "latitude", "longitude", "vehicle_ts"]


def no_fix() -> Column:
    return (F.coalesce(F.col("latitude"), F.lit(0.0)) == 0) | (F.coalesce(F.col("longitude"), F.lit(0.0)) == 0)


def no_time() -> Column:
    return F.coalesce(F.col("vehicle_ts"), F.lit(0)) == 0


def has_fix_and_time() -> Column:
    return ~no_fix() & ~no_time()


def drop_reason() -> Column:
    """'no_fix', else 'no_time', else NULL for a usable report."""
    return F.when(no_fix(), F.lit("no_fix")).when(no_time(), F.lit("no_time"))


def with_utc_time(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", F.timestamp_seconds(F.col("vehicle_ts")))


def clean_positions(feed: DataFrame) -> DataFrame:
    """Usable reports, each distinct row once, with `ts` (UTC instant) and `simple_time` ('HH:mm' UTC)."""
    kept = feed.select(*FEED_COLUMNS).where(has_fix_and_time()).dropDuplicates(FEED_COLUMNS)
    return with_utc_time(kept).withColumn("simple_time", utc_hour_minute(F.col("vehicle_ts")))


def drop_counts(feed: DataFrame) -> DataFrame:
    """Rows removed by cleaning, per reason: no_fix, no_time and duplicate."""
    reasons = feed.select(*FEED_COLUMNS, drop_reason().alias("reason"))
    bad = reasons.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    good = reasons.where(F.col("reason").isNull()).groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    dup = good.agg(F.lit("duplicate").alias("reason"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_rows"))
    return bad.unionByName(dup)


def positions_in_window(feed: DataFrame, lo_epoch: int, hi_epoch: int) -> DataFrame:
    """Usable reports with lo < vehicle_ts < hi (epoch seconds, strict), as lon/lat points; repeats kept.

    The bound is on the stored integer column, so it reaches the Parquet scan.
    """
    return (
        feed.where((F.col("vehicle_ts") > lo_epoch) & (F.col("vehicle_ts") < hi_epoch))
        .where(has_fix_and_time())
        .select(
            "vehicle_id", "trip_id", F.timestamp_seconds("vehicle_ts").alias("ts"),
            F.col("longitude").alias("lon"), F.col("latitude").alias("lat"),
        )
    )


def feed_quality_by_route(feed: DataFrame) -> DataFrame:
    """Per route (NULL its own group): rows, distinct rows, rows without fix or time, vehicles.

    Rows are first collapsed to distinct rows with their multiplicity, a partial
    aggregation that shrinks the poll repeats before the per-route shuffle.
    """
    distinct_rows = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("mult"))
    return distinct_rows.groupBy("route_id").agg(
        F.sum("mult").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.sum(F.when(no_fix(), F.col("mult")).otherwise(0)).alias("n_no_fix"),
        F.sum(F.when(no_time(), F.col("mult")).otherwise(0)).alias("n_no_time"),
        F.countDistinct("vehicle_id").alias("n_vehicles"),
    )


def approx_vehicles_per_route_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct vehicles and exact row count per (route_id, start_date)."""
    return (
        feed.where(F.col("route_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("route_id", "start_date")
        .agg(F.approx_count_distinct("vehicle_id", rsd).alias("n_vehicles"), F.count(F.lit(1)).alias("n_rows"))
    )


def project_pings(df: DataFrame) -> DataFrame:
    """Adds planar `px`, `py` (UTM 15N metres) from longitude/latitude."""
    x, y = lonlat_to_utm(F.col("longitude"), F.col("latitude"))
    return df.withColumn("px", x).withColumn("py", y)
