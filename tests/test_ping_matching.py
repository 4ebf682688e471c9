"""Pings meet the scheduled points of their trip as arrays: ties, missing times and long lists."""

import pyarrow as pa

from wayfarer.operators.adherence import _nearest_points

PING = pa.struct([("vehicle_id", pa.string()), ("vehicle_ts", pa.int64()), ("latitude", pa.float64()), ("longitude", pa.float64()), ("px", pa.float64()), ("py", pa.float64())])
POINT = pa.struct([("time_s", pa.int32()), ("src_rank", pa.bool_()), ("x", pa.float64()), ("y", pa.float64())])


def test_each_ping_gets_the_first_of_its_nearest_points():
    pings = [[("v", k, 1.0, 2.0, 100.0 * k, 0.0) for k in range(5)], [("w", 9, 1.0, 2.0, 0.0, 3.0)], [("x", 7, 1.0, 2.0, None, 3.0)]]
    points = [[(60, False, 0.0, 0.0), (120, False, 200.0, 0.0), (120, True, 200.0, 0.0)], [(None, True, 0.0, 7.0), (60, False, 0.0, 7.0)], [(60, False, 0.0, 0.0)]]
    names = {"pings": (PING, pings), "points": (POINT, points)}
    lists = {c: pa.array([[dict(zip(kind.names, row)) for row in rows] for rows in values], pa.list_(kind)) for c, (kind, values) in names.items()}
    batch = pa.RecordBatch.from_pydict({"trip_id": pa.array(["a", "b", "c"]), **lists})
    for at_once in (2, 100):
        found = [(r["trip_id"], r["vehicle_ts"], r["sched_time_s"], r["distance_m"]) for r in _nearest_points(batch, 150.0, at_once).to_pylist()]
        assert found == [("a", 0, 60, 0.0), ("a", 1, 60, 100.0), ("a", 2, 120, 0.0), ("a", 3, 120, 100.0), ("b", 9, None, 4.0)]
        assert _nearest_points(batch.slice(1, 1), 150.0, at_once).to_pylist()[0]["trip_id"] == "b"
