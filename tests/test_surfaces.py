"""Interpolation properties: exact kNN, IDW worked example, spline reproduces a plane, kriging a constant."""

import math
import random

from pyspark.sql import functions as F

from wayfarer.operators import interpolation


def _samples(spark, f, n=60, seed=7):
    rnd = random.Random(seed)
    rows = [(f"s{i:03d}", rnd.uniform(0, 10000), rnd.uniform(0, 10000)) for i in range(n)]
    return spark.createDataFrame([(s, x, y, f(x, y)) for s, x, y in rows], "sid string, sx double, sy double, value double")


def _targets(spark, seed=11, n=25):
    rnd = random.Random(seed)
    return spark.createDataFrame([(f"t{i}", rnd.uniform(1000, 9000), rnd.uniform(1000, 9000)) for i in range(n)],
                                 "tid string, px double, py double")


def test_knn_is_exact(spark):
    samples = _samples(spark, lambda x, y: 0.0)
    targets = _targets(spark)
    got = {r.tid: [e.sid for e in r.nn] for r in interpolation.knn(targets, samples, 12).collect()}
    s = samples.collect()
    for t in targets.collect():
        want = [r.sid for r in sorted(s, key=lambda r: (math.hypot(r.sx - t.px, r.sy - t.py), r.sid))[:12]]
        assert got[t.tid] == want


def test_idw_worked_example(spark):
    samples = spark.createDataFrame([("a", 1.0, 0.0, 10.0), ("b", -3.0, 0.0, 20.0)], "sid string, sx double, sy double, value double")
    targets = spark.createDataFrame([("t", 0.0, 0.0)], "tid string, px double, py double")
    v = interpolation.knn(targets, samples, 12).select(interpolation.idw_value().alias("v")).first().v
    assert math.isclose(v, 11.0)


def test_spline_reproduces_a_plane(spark):
    def plane(x, y):
        return 3.0 + 0.002 * x - 0.001 * y

    samples = _samples(spark, plane)
    targets = _targets(spark)
    nn = targets.join(interpolation.knn(targets, samples, 12), "tid")
    got = interpolation.spline_predictions(nn, samples).join(targets, "tid").collect()
    assert got and all(math.isclose(r.value, plane(r.px, r.py), abs_tol=1e-6) for r in got)


def test_kriging_reproduces_a_constant_field(spark):
    samples = _samples(spark, lambda x, y: 5.0 + (1e-9 * x))
    targets = _targets(spark)
    nn = targets.join(interpolation.knn(targets, samples, 12), "tid")
    got = interpolation.kriging_predictions(nn, samples, interpolation.exponential(0.0, 1.0, 3000.0)).collect()
    assert got and all(abs(r.value - 5.0) < 1e-3 for r in got)
    assert all(r.variance >= -1e-9 for r in got)


def test_leave_one_out_kriging_matches_a_plain_one(spark):
    import numpy as np

    rnd = random.Random(4)
    spots = [(rnd.randrange(20) * 500.0, rnd.randrange(20) * 500.0) for _ in range(40)]
    rows = [(f"s{i:03d}", *spots[i % 40], rnd.uniform(0, 50)) for i in range(60)]  # some stations stand at one spot
    got = {r.sid: r.predicted for r in interpolation.leave_one_out_kriging(spark.createDataFrame(rows, "sid string, sx double, sy double, value double"), 12).collect()}
    assert len(got) == len(rows)
    for sid, x, y, _ in rows:
        places = {}
        for other, ox, oy, value in rows:
            if other != sid:
                places.setdefault((ox, oy), []).append((other, value))
        near = sorted((math.hypot(px - x, py - y), min(m)[0], px, py, sum(v for _, v in m) / len(m)) for (px, py), m in places.items())[:12]
        at = np.array([p[2:4] for p in near])
        system = np.ones((len(near) + 1,) * 2)
        system[:-1, :-1] = np.hypot(*(at[:, None] - at[None]).transpose(2, 0, 1))
        system[-1, -1] = 0
        weights = np.linalg.solve(system, np.append([p[0] for p in near], 1))[:-1]
        assert math.isclose(got[sid], weights @ [p[4] for p in near], abs_tol=1e-6)


def test_leave_one_out_kriging_of_few_stations(spark):
    frame = lambda rows: spark.createDataFrame(rows, "sid string, sx double, sy double, value double")
    three = frame([("a", 0.0, 0.0, 99.0), ("b", -100.0, 0.0, 10.0), ("c", 300.0, 0.0, 20.0)])
    assert abs({r.sid: r.predicted for r in interpolation.leave_one_out_kriging(three, 12).collect()}["a"] - 12.5) < 1e-9
    assert interpolation.leave_one_out_kriging(frame([("a", 0.0, 0.0, 1.0)]), 12).count() == 0
