"""Exact k-nearest-neighbour joins and inverse-distance weighting.

The kNN join runs level by level on coarser grids.  At a level with cell size
G, each unsettled target looks at the samples in the 3x3 cells around it; if
it found at least k and the k-th is nearer than G, no sample outside the
block can be nearer, so the target is settled.  The last level's cells cover
the whole extent, which settles everyone.  Candidate lists are per target and
bounded by the samples in nine cells, never a whole group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.lines import neighbour_cells
from wayfarer.session import materialize


def _extent(targets: DataFrame, samples: DataFrame) -> tuple[int, float, float]:
    """(number of samples, largest span of the joint bounding box, mean spacing-based start cell)."""
    s = samples.agg(F.count(F.lit(1)).alias("n"), F.min("sx").alias("x0"), F.max("sx").alias("x1"),
                    F.min("sy").alias("y0"), F.max("sy").alias("y1")).first()
    t = targets.agg(F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"),
                    F.max("py").alias("y1")).first()
    if not s["n"]:
        return 0, 0.0, 0.0
    xs = [v for v in (s["x0"], s["x1"], t["x0"], t["x1"]) if v is not None]
    ys = [v for v in (s["y0"], s["y1"], t["y0"], t["y1"]) if v is not None]
    span = max(max(xs) - min(xs), max(ys) - min(ys), 1.0)
    return int(s["n"]), span, span


def knn(targets: DataFrame, samples: DataFrame, k: int, exclude_self: bool = False) -> DataFrame:
    """Per target (tid, px, py): `nn`, the k nearest samples (sid, sx, sy, value) as sorted structs (d, sid, value).

    Ties on distance go to the lower sid.  With `exclude_self`, a sample never
    neighbours the target with the same id.
    """
    n, span, _ = _extent(targets, samples)
    if n == 0:
        return targets.select("tid", F.array().cast("array<struct<d:double,sid:string,value:double>>").alias("nn")).where(F.lit(False))
    area = span * span
    cell = max(math.sqrt(area * k / n), span / 1e6)
    results = []
    todo = targets.select("tid", "px", "py")
    while True:
        last = cell >= span
        p = todo.select("tid", "px", "py", F.explode(neighbour_cells(F.col("px"), F.col("py"), cell)).alias("c")).select(
            "tid", "px", "py", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")
        )
        s = samples.select("sid", "sx", "sy", "value", F.floor(F.col("sx") / cell).alias("cx"),
                           F.floor(F.col("sy") / cell).alias("cy"))
        j = p.join(s, ["cx", "cy"])
        if exclude_self:
            j = j.where(F.col("sid") != F.col("tid"))
        d = F.hypot(F.col("px") - F.col("sx"), F.col("py") - F.col("sy"))
        cand = j.groupBy("tid").agg(F.sort_array(F.collect_list(F.struct(d.alias("d"), "sid", "value"))).alias("all"))
        cand = cand.withColumn("nn", F.slice("all", 1, k))
        settled_cond = (F.size("all") >= k) & (F.col("nn")[k - 1]["d"] < cell)
        if last:
            results.append(cand.select("tid", "nn"))
            break
        results.append(cand.where(settled_cond).select("tid", "nn"))
        done = cand.where(settled_cond).select("tid")
        todo = todo.join(done, "tid", "left_anti")
        cell *= 4
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def idw_value(nn_col: str = "nn", power: float = 2.0) -> F.Column:
    """Coincident sample's value if the nearest is at distance 0, else sum(w*z)/sum(w), w = d^-power."""
    nn = F.col(nn_col)
    num = F.aggregate(nn, F.lit(0.0), lambda acc, e: acc + e["value"] / F.pow(e["d"], power))
    den = F.aggregate(nn, F.lit(0.0), lambda acc, e: acc + 1 / F.pow(e["d"], power))
    return F.when(F.size(nn) == 0, F.lit(None)).when(nn[0]["d"] == 0, nn[0]["value"]).otherwise(num / den)


def fit_exponential_variogram(samples: DataFrame, max_lag: float, n_bins: int = 12) -> tuple[float, float, float]:
    """(nugget, sill, range) of an exponential model fitted to binned semivariances of sample pairs.

    Pairs come from a grid self-join limited to `max_lag`; only the per-bin
    averages (n_bins numbers) reach the driver for the fit.
    """
    a = samples.select("sid", "sx", "sy", "value", F.floor(F.col("sx") / max_lag).alias("cx"),
                       F.floor(F.col("sy") / max_lag).alias("cy"))
    b = samples.select(F.col("sid").alias("sid2"), F.col("sx").alias("sx2"), F.col("sy").alias("sy2"),
                       F.col("value").alias("v2"),
                       F.explode(neighbour_cells(F.col("sx"), F.col("sy"), max_lag)).alias("c")).select(
        "sid2", "sx2", "sy2", "v2", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
    pairs = a.join(b, ["cx", "cy"]).where(F.col("sid") < F.col("sid2"))
    h = F.hypot(F.col("sx") - F.col("sx2"), F.col("sy") - F.col("sy2"))
    binned = pairs.where(h <= max_lag).groupBy(F.floor(h / (max_lag / n_bins)).alias("b")).agg(
        F.avg(h).alias("h"), (F.avg((F.col("value") - F.col("v2")) ** 2) / 2).alias("g"), F.count(F.lit(1)).alias("n")
    ).collect()
    pts = sorted((r["h"], r["g"], r["n"]) for r in binned if r["n"])
    if not pts:
        return 0.0, 1.0, max_lag / 3
    import numpy as np

    hs = np.array([p[0] for p in pts])
    gs = np.array([p[1] for p in pts])
    ws = np.array([p[2] for p in pts], dtype=float)
    best = None
    for rng in np.linspace(max_lag / 20, max_lag, 40):
        basis = 1 - np.exp(-3 * hs / rng)
        design = np.stack([np.ones_like(basis), basis], axis=1) * np.sqrt(ws)[:, None]
        coef, *_ = np.linalg.lstsq(design, gs * np.sqrt(ws), rcond=None)
        nug, part = max(coef[0], 0.0), max(coef[1], 1e-9)
        err = float(np.sum(ws * (nug + part * basis - gs) ** 2))
        if best is None or err < best[0]:
            best = (err, nug, nug + part, float(rng))
    return best[1], best[2], best[3]


def _exp_gamma(h, nugget, sill, rng):
    import numpy as np

    return np.where(h > 0, nugget + (sill - nugget) * (1 - np.exp(-3 * h / rng)), 0.0)


def exponential(nugget: float, sill: float, rng: float):
    """The variogram of `fit_exponential_variogram` as a function of distances."""
    return lambda h: _exp_gamma(h, nugget, sill, rng)


def kriging_predictions(targets_nn: DataFrame, samples: DataFrame, gamma) -> DataFrame:
    """Local ordinary kriging per target from its neighbour list: tid, value, variance; `gamma` is the variogram.

    Each target solves a (k+1)x(k+1) system; targets are solved in Arrow batches.
    """
    import numpy as np
    import pandas as pd

    xy = samples.select("sid", "sx", "sy")
    ex = targets_nn.select("tid", "px", "py", F.posexplode("nn").alias("i", "n")).select(
        "tid", "px", "py", "i", F.col("n.sid").alias("sid"), F.col("n.value").alias("value"))
    full = ex.join(xy, "sid").groupBy("tid", "px", "py").agg(
        F.sort_array(F.collect_list(F.struct("i", "sx", "sy", "value"))).alias("nb"))

    def solve(batches):
        for pdf in batches:
            vals, vars_ = [], []
            for px, py, nb in zip(pdf["px"], pdf["py"], pdf["nb"]):
                x = np.array([e["sx"] for e in nb])
                y = np.array([e["sy"] for e in nb])
                z = np.array([e["value"] for e in nb])
                k = len(z)
                d = np.hypot(x[:, None] - x[None, :], y[:, None] - y[None, :])
                a = np.ones((k + 1, k + 1))
                a[:k, :k] = gamma(d)
                a[k, k] = 0.0
                b = np.ones(k + 1)
                b[:k] = gamma(np.hypot(x - px, y - py))
                w = np.linalg.lstsq(a, b, rcond=None)[0]
                vals.append(float(w[:k] @ z))
                vars_.append(float(w @ b))
            yield pd.DataFrame({"tid": pdf["tid"], "value": vals, "variance": vars_})

    return full.mapInPandas(solve, "tid string, value double, variance double")


def leave_one_out_kriging(samples: DataFrame, k: int) -> DataFrame:
    """Ordinary kriging of each sample (sid, sx, sy, value) from the `k` nearest places of the others: sid, observed, predicted.

    Samples at one spot form a place with their mean.  The variogram is the distance
    itself, so a place at the sample's own spot decides alone.  A single sample has no row.
    """
    places = materialize(samples.groupBy("sx", "sy").agg(F.min("sid").alias("place"), F.avg("value").alias("mean"), F.sum("value").alias("total"), F.count("*").alias("n")))
    own = samples.join(places, ["sx", "sy"])
    targets = own.select(F.col("sid").alias("tid"), F.col("sx").alias("px"), F.col("sy").alias("py"))
    near = knn(targets, places.select(F.col("place").alias("sid"), "sx", "sy", F.col("mean").alias("value")), k + 1)
    rest = (F.col("total") - F.col("value")) / (F.col("n") - 1)
    kept = F.filter("nn", lambda p: (p["sid"] != F.col("place")) | (F.col("n") > 1))
    others = F.slice(F.transform(kept, lambda p: F.struct(p["d"].alias("d"), p["sid"].alias("sid"), F.when(p["sid"] == F.col("place"), rest).otherwise(p["value"]).alias("value"))), 1, k)
    lists = near.join(own.withColumnRenamed("sid", "tid"), "tid").select("tid", F.col("sx").alias("px"), F.col("sy").alias("py"), others.alias("nn"))
    predicted = kriging_predictions(lists.where(F.size("nn") > 0), places.select(F.col("place").alias("sid"), "sx", "sy"), lambda h: h)
    return samples.join(predicted.select(F.col("tid").alias("sid"), F.col("value").alias("predicted")), "sid").select("sid", F.col("value").alias("observed"), "predicted")


def spline_predictions(targets_nn: DataFrame, samples: DataFrame, smoothing: float = 0.0) -> DataFrame:
    """Local thin-plate spline through each target's neighbours: tid, value.

    Kernel r^2 log r with an affine term; each target solves a (k+3)x(k+3) system.
    """
    import numpy as np
    import pandas as pd

    xy = samples.select("sid", "sx", "sy")
    ex = targets_nn.select("tid", "px", "py", F.posexplode("nn").alias("i", "n")).select(
        "tid", "px", "py", "i", F.col("n.sid").alias("sid"), F.col("n.value").alias("value"))
    full = ex.join(xy, "sid").groupBy("tid", "px", "py").agg(
        F.sort_array(F.collect_list(F.struct("i", "sx", "sy", "value"))).alias("nb"))

    def kern(r):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(r > 0, r * r * np.log(r), 0.0)

    def solve(batches):
        for pdf in batches:
            vals = []
            for px, py, nb in zip(pdf["px"], pdf["py"], pdf["nb"]):
                x = np.array([e["sx"] for e in nb]) - px
                y = np.array([e["sy"] for e in nb]) - py
                z = np.array([e["value"] for e in nb])
                k = len(z)
                scale = max(float(np.max(np.hypot(x, y))), 1.0)
                x, y = x / scale, y / scale
                d = np.hypot(x[:, None] - x[None, :], y[:, None] - y[None, :])
                a = np.zeros((k + 3, k + 3))
                a[:k, :k] = kern(d) + smoothing * np.eye(k)
                p = np.stack([np.ones(k), x, y], axis=1)
                a[:k, k:] = p
                a[k:, :k] = p.T
                rhs = np.concatenate([z, np.zeros(3)])
                coef = np.linalg.lstsq(a, rhs, rcond=None)[0]
                r0 = np.hypot(x, y)
                vals.append(float(kern(r0) @ coef[:k] + coef[k]))
            yield pd.DataFrame({"tid": pdf["tid"], "value": vals})

    return full.mapInPandas(solve, "tid string, value double")
