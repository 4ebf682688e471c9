"""Streams equal their batch counterparts, and resume after a stop without loss or duplicates."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from wayfarer.plans import schedule, stream_jobs
from wayfarer.streaming import positions

COLS = ["vehicle_id", "trip_id", "route_id", "start_date", "latitude", "longitude", "vehicle_ts"]


def _feed(d):
    return pq.read_table(os.path.join(d, "vehicle_positions.parquet")).to_pylist()


def _ok(r):
    return bool(r["latitude"]) and bool(r["longitude"]) and bool(r["vehicle_ts"])


def _stored_as_folder(d):
    """A copy of the tables whose feed is a folder of three files, as Spark writes tables."""
    copy = tempfile.mkdtemp(prefix="folder-feed-", dir="/tmp")
    for name in os.listdir(d):
        if name != "vehicle_positions.parquet":
            os.symlink(os.path.join(d, name), os.path.join(copy, name))
    rows = pq.read_table(os.path.join(d, "vehicle_positions.parquet"))
    os.mkdir(os.path.join(copy, "vehicle_positions.parquet"))
    size = rows.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(rows.slice(i * size, size), os.path.join(copy, "vehicle_positions.parquet", f"part-{i:05d}.parquet"))
    return copy


def test_dedupe_stream_reads_a_feed_stored_as_folder(spark, sf01):
    rows = _feed(sf01)
    got = [tuple(r[c] for c in COLS) for r in stream_jobs.stream_dedupe_positions(spark, _stored_as_folder(sf01)).collect()]
    on_time = {tuple(r[c] for c in COLS) for r, late in zip(rows, _late_flags(rows)) if _ok(r) and not late}
    assert len(got) == len(set(got)) and on_time <= set(got)


def test_clean_stream_equals_batch(spark, sf01):
    got = Counter(tuple(r[c] for c in COLS) for r in stream_jobs.stream_vehicle_positions(spark, sf01).collect())
    want = Counter(tuple(r[c] for c in COLS) for r in _feed(sf01) if _ok(r))
    assert got == want


def test_clean_stream_reads_a_feed_stored_as_folder(spark, sf01):
    got = Counter(tuple(r[c] for c in COLS) for r in stream_jobs.stream_vehicle_positions(spark, _stored_as_folder(sf01)).collect())
    assert got == Counter(tuple(r[c] for c in COLS) for r in _feed(sf01) if _ok(r))


def test_clean_stream_resumes_without_loss_or_repeats(spark, sf01):
    rows = pq.read_table(os.path.join(sf01, "vehicle_positions.parquet"))
    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    n = rows.num_rows
    parts = [rows.slice(0, n // 3), rows.slice(n // 3, n // 3), rows.slice(2 * (n // 3))]
    pq.write_table(parts[0], os.path.join(src, "vehicle_positions_000.parquet"))
    for q in positions.start_clean_positions(spark, src, out, max_files=1):
        q.awaitTermination()
    pq.write_table(parts[1], os.path.join(src, "vehicle_positions_001.parquet"))
    pq.write_table(parts[2], os.path.join(src, "vehicle_positions_002.parquet"))
    for q in positions.start_clean_positions(spark, src, out, max_files=1):
        q.awaitTermination()
    got = Counter(tuple(r[c] for c in COLS) for r in spark.read.parquet(f"{out}/positions").collect())
    want = Counter(tuple(r[c] for c in COLS) for r in rows.to_pylist() if _ok(r))
    assert got == want
    rejects = spark.read.parquet(f"{out}/rejects").groupBy("reason").count().collect()
    assert sum(r["count"] for r in rejects) == n - sum(want.values())


def _late_flags(rows, lateness=3600):
    best, flags = None, []
    for r in rows:
        flags.append(best is not None and r["vehicle_ts"] < best - lateness)
        best = r["vehicle_ts"] if best is None else max(best, r["vehicle_ts"])
    return flags


def test_dedupe_stream_keeps_every_non_late_row_once(spark, sf01):
    rows = _feed(sf01)
    flags = _late_flags(rows)
    got = [tuple(r[c] for c in COLS) for r in stream_jobs.stream_dedupe_positions(spark, sf01).collect()]
    clean = {tuple(r[c] for c in COLS) for r in rows if _ok(r)}
    on_time = {tuple(r[c] for c in COLS) for r, late in zip(rows, flags) if _ok(r) and not late}
    assert len(got) == len(set(got))
    assert on_time <= set(got) <= clean


def test_delay_stream_equals_batch_over_on_time_rows(spark, sf01):
    rows = pq.read_table(os.path.join(sf01, "vehicle_positions.parquet"))
    flags = _late_flags(rows.to_pylist())
    keep = [i for i, late in enumerate(flags) if not late]
    d = tempfile.mkdtemp(prefix="ontime-", dir="/tmp")
    for name in os.listdir(sf01):
        if name != "vehicle_positions.parquet":
            os.symlink(os.path.join(sf01, name), os.path.join(d, name))
    pq.write_table(rows.take(keep), os.path.join(d, "vehicle_positions.parquet"))
    want = Counter(tuple(r) for r in schedule.schedule_delay_by_minute(spark, d).collect())
    got = Counter(tuple(r) for r in stream_jobs.stream_schedule_delay(spark, sf01).collect())
    assert got == want and got


def test_delay_stream_reads_a_feed_stored_as_folder(spark, sf01):
    got, want = (Counter(tuple(r) for r in stream_jobs.stream_schedule_delay(spark, d).collect()) for d in (_stored_as_folder(sf01), sf01))
    assert got == want and got
