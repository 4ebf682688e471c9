"""Structured Streaming over the landed vehicle feed.

The feed lands as Parquet files; a file stream picks up new files as they
arrive.  Three continuous jobs:

* cleaned append: usable reports go to a Parquet sink, the rest to a reject
  table with a reason.  Both are file sinks, exactly-once through their
  commit logs, so a stop and restart neither loses nor repeats rows.
* de-duplication: repeats across polls are dropped within one hour of
  event-time lateness (`dropDuplicatesWithinWatermark`).
* schedule delay: per trip and local minute, the latest matched ping against
  the static table of scheduled points.  A report is late when its time is
  more than the allowed lateness below the greatest time stored before it;
  late reports are ignored.  Each micro-batch merges its per-minute winners
  into a versioned state table and emits the minutes whose window has closed.
  State and output of batch N are written under N, so a replayed batch
  overwrites rather than duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wayfarer.operators import adherence
from wayfarer.operators.feed import FEED_COLUMNS, drop_reason, has_fix_and_time, project_pings
from wayfarer.session import materialize
from wayfarer.sources.tables import SCHEMAS

FEED_FILE_GLOB = "vehicle_positions*.parquet"
LATENESS_S = 3600


def feed_stream(spark: SparkSession, source_dir: str, glob: str = FEED_FILE_GLOB, max_files: int | None = None
                ) -> DataFrame:
    """The vehicle feed as a stream, with its declared schema and each row's stored position.

    What `glob` finds in `source_dir` may be files, or tables stored as folders of files.
    """
    reader = spark.readStream.schema(SCHEMAS["vehicle_positions"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(f"{source_dir.rstrip('/')}/{glob}")
    return df.withColumn("_order", F.struct(F.col("_metadata.file_path").alias("file"),
                                            F.col("_metadata.row_index").alias("row")))


def start_clean_positions(spark: SparkSession, source_dir: str, out_dir: str, glob: str = FEED_FILE_GLOB,
                          max_files: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Starts the cleaned-append and reject streams; sinks under out_dir/{positions,rejects}."""
    feed = feed_stream(spark, source_dir, glob, max_files)
    good = feed.where(has_fix_and_time()).select(*FEED_COLUMNS, F.timestamp_seconds("vehicle_ts").alias("ts"))
    bad = feed.select(*FEED_COLUMNS, drop_reason().alias("reason")).where(F.col("reason").isNotNull())
    queries = []
    for name, df in (("positions", good), ("rejects", bad)):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
        queries.append(w.start(f"{out_dir}/{name}"))
    return queries


def start_dedupe_positions(spark: SparkSession, source_dir: str, out_dir: str, glob: str = FEED_FILE_GLOB,
                           max_files: int | None = None, lateness: str = "1 hour",
                           available_now: bool = True) -> StreamingQuery:
    """Starts the de-duplicating stream of usable reports; sink under out_dir/deduped."""
    feed = feed_stream(spark, source_dir, glob, max_files)
    clean = feed.where(has_fix_and_time()).select(*FEED_COLUMNS, F.timestamp_seconds("vehicle_ts").alias("ts"))
    deduped = clean.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(FEED_COLUMNS)
    w = deduped.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoints/deduped")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start(f"{out_dir}/deduped")


def _running_max_before(df: DataFrame, carry: int | None) -> DataFrame:
    """Adds `prior_max`: the greatest vehicle_ts stored before each row (with `carry` from earlier batches).

    Rows are range-partitioned by stored position and stored once, so the
    partition maxima and the scan see the same partitions; each partition
    scans in order, starting from the maximum of all partitions before it.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = materialize(
        df.repartitionByRange(n, "_order").sortWithinPartitions("_order").withColumn("_pid", F.spark_partition_id())
    )
    part_max = {r["_pid"]: r["m"] for r in ranged.groupBy("_pid").agg(F.max("vehicle_ts").alias("m")).collect()}
    prefix, run = {}, carry
    for pid in sorted(part_max):
        prefix[pid] = run
        m = part_max[pid]
        run = m if run is None else (run if m is None else max(run, m))
    schema = T.StructType(list(ranged.schema.fields) + [T.StructField("prior_max", T.LongType(), True)])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None
        started = False
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(prior_max=pd.Series(dtype="Int64"))
                continue
            if not started:
                cur = prefix.get(int(pdf["_pid"].iloc[0]))
                started = True
            ts = pdf["vehicle_ts"].astype("float64")
            shifted = ts.cummax().shift(1)
            base = float("-inf") if cur is None else float(cur)
            prior = shifted.fillna(float("-inf")).clip(lower=base)
            prior = prior.where(prior > float("-inf"))
            out = pdf.assign(prior_max=prior.astype("Int64"))
            m = ts.max()
            cur = m if cur is None else max(cur, m)
            yield out

    return ranged.mapInPandas(scan, schema)


def delay_batch(spark: SparkSession, batch: DataFrame, batch_id: int, scheduled: DataFrame, out_dir: str,
                first_day, lateness_s: int = LATENESS_S) -> None:
    """One micro-batch of the delay stream: drop late rows, merge minute winners, emit closed minutes."""
    state_dir = f"{out_dir}/_state"
    prev = _latest_state(spark, state_dir, batch_id)
    carry = None
    winners_prev = None
    if prev is not None:
        meta = spark.read.parquet(f"{prev}/meta").first()
        carry = meta["max_ts"]
        winners_prev = spark.read.parquet(f"{prev}/winners")
    flagged = _running_max_before(batch, carry)
    kept = flagged.where(F.col("prior_max").isNull() | (F.col("vehicle_ts") >= F.col("prior_max") - lateness_s))
    clean = kept.where(has_fix_and_time()).select(*FEED_COLUMNS).dropDuplicates(FEED_COLUMNS)
    matched = adherence.nearest_scheduled(project_pings(clean), scheduled)
    winners = adherence.minute_winners(matched, first_day)
    if winners_prev is not None:
        both = winners_prev.unionByName(winners)
        winners = both.groupBy("trip_id", "minute_s").agg(
            F.max(F.struct(F.col("vehicle_ts"), (-F.col("sched_time_s")).alias("neg"))).alias("w")
        ).select("trip_id", "minute_s", F.col("w.vehicle_ts").alias("vehicle_ts"), (-F.col("w.neg")).alias("sched_time_s"))
    batch_max = batch.agg(F.max("vehicle_ts")).first()[0]
    max_ts = carry if batch_max is None else (batch_max if carry is None else max(carry, batch_max))
    utc_end = F.col("minute_s") - adherence.UTC_OFFSET_S + 60
    closed = F.lit(False) if max_ts is None else (utc_end + lateness_s <= F.lit(max_ts))
    here = f"{state_dir}/v={batch_id:012d}"
    winners.write.mode("overwrite").parquet(f"{here}/winners_all")
    winners = spark.read.parquet(f"{here}/winners_all")
    emit = winners.where(closed)
    adherence.delay_by_minute(emit, scheduled).drop("minute_s").write.mode("overwrite").parquet(
        f"{out_dir}/delays/batch={batch_id:012d}"
    )
    winners.where(~closed).write.mode("overwrite").parquet(f"{here}/winners")
    spark.createDataFrame([(max_ts,)], "max_ts long").write.mode("overwrite").parquet(f"{here}/meta")


def _latest_state(spark: SparkSession, state_dir: str, before: int) -> str | None:
    """Folder of the newest state version older than `before`, if any."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    versions = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{state_dir}/{name}/meta/_SUCCESS")):
            v = int(name[2:])
            if v < before:
                versions.append(v)
    return f"{state_dir}/v={max(versions):012d}" if versions else None


def start_schedule_delay(spark: SparkSession, source_dir: str, scheduled: DataFrame, out_dir: str, first_day,
                         glob: str = FEED_FILE_GLOB, max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Starts the delay stream; delay rows land under out_dir/delays, one folder per micro-batch."""
    feed = feed_stream(spark, source_dir, glob, max_files)

    def run(batch: DataFrame, batch_id: int) -> None:
        delay_batch(spark, batch, batch_id, scheduled, out_dir, first_day)

    w = feed.writeStream.foreachBatch(run).option("checkpointLocation", f"{out_dir}/_checkpoints/delay")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def flush_schedule_delay(spark: SparkSession, scheduled: DataFrame, out_dir: str) -> None:
    """End of a bounded input: emit every minute still open, as if the final watermark had passed.

    Only for a stream that will not continue; a later batch would emit those minutes again.
    """
    prev = _latest_state(spark, f"{out_dir}/_state", 10**11)
    if prev is None:
        return
    winners = spark.read.parquet(f"{prev}/winners")
    adherence.delay_by_minute(winners, scheduled).drop("minute_s").write.mode("overwrite").parquet(
        f"{out_dir}/delays/batch=final"
    )
