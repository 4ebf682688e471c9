"""Every job that has reference SQL beside it must return the same rows as DuckDB."""

import importlib
import os

import pytest

from tests.oracle import assert_same_rows

MODULES = ["survey", "terrain", "feed", "weather", "transit", "schedule", "spatial_jobs", "overlay_jobs", "surface_jobs",
           "transfer_jobs"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"wayfarer.plans.{m}")
        except ModuleNotFoundError:
            continue
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append((f"{m}.{job.__name__}", job, getattr(mod, name)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("label,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, label, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
