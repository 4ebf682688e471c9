"""Point tiles are decoded one by one, so a task never holds many of them."""

import numpy as np

from wayfarer.sources.point_cloud import encode_las, ingest_point_cloud


def test_every_tile_is_a_group_of_its_own(spark, tmp_path):
    for k in range(5):  # made-up points
        (tmp_path / f"tile_{k}.las").write_bytes(encode_las(*(np.arange(k, dtype=float) + shift for shift in (1, 2, 3))))
    points = ingest_point_cloud(spark, str(tmp_path))
    assert "FlatMapGroupsInArrow" in points._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.tile, r.point_id, r.x, r.y, r.z, r.srid) for r in points.collect()) == [(f"tile_{k}", i, i + 1, i + 2, i + 3, 26915) for k in range(5) for i in range(k)]
