"""Jobs that write their results: the stored tables equal the queries, and reruns skip finished work."""

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from wayfarer.plans import feed, overlay_jobs, schedule, survey, terrain, transit, weather


def _rows(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


def _out():
    return tempfile.mkdtemp(prefix="out-", dir="/tmp")


def test_raster_cells_load_skips_loaded_rasters(spark, sf01):
    out = _out()
    skipped = terrain.load_raster_cells(spark, sf01, out)
    cells = terrain.loaded_raster_cells(spark, out)
    assert _rows(cells) == _rows(terrain.raster_cells(spark, sf01))
    n_skipped = skipped.count()
    terrain.load_raster_cells(spark, sf01, out)
    assert spark.read.parquet(f"{out}/cells").count() == cells.count()
    assert spark.read.parquet(f"{out}/skipped_tiles").count() == n_skipped


def test_late_tile_of_a_loaded_raster_is_loaded(spark, sf01):
    out, early = _out(), _out()
    tiles = spark.read.parquet(f"{sf01}/raster_tiles.parquet")
    late = tiles.select("raster_id", "tile_row", "tile_col").orderBy("raster_id", "tile_row", "tile_col").first()
    is_late = (F.col("raster_id") == late[0]) & (F.col("tile_row") == late[1]) & (F.col("tile_col") == late[2])
    tiles.where(~is_late).write.parquet(f"{early}/raster_tiles.parquet")
    terrain.load_raster_cells(spark, early, out)
    assert _rows(terrain.loaded_raster_cells(spark, out)) == _rows(terrain.raster_cells(spark, early))
    terrain.load_raster_cells(spark, sf01, out)
    assert _rows(terrain.loaded_raster_cells(spark, out)) == _rows(terrain.raster_cells(spark, sf01))


def test_point_layers_publish_checks_and_geojson(spark, sf01):
    out = _out()
    for publish, query, name in ((terrain.publish_elevation_points, terrain.elevation_points, "elevation"),
                                 (terrain.publish_land_cover_points, terrain.land_cover_points, "land_cover")):
        layer = publish(spark, sf01, out)
        assert _rows(layer) == _rows(query(spark, sf01))
        assert spark.read.parquet(f"{out}/{name}_metadata_check").count() > 0
        docs = spark.read.parquet(f"{out}/{name}_geojson").collect()
        n = sum(len(json.loads(d.geojson)["features"]) for d in docs)
        assert n == layer.count()


def test_written_tables_equal_queries(spark, sf01):
    out = _out()
    assert _rows(survey.write_low_income_od_flows(spark, sf01, out)) == _rows(survey.low_income_od_flows(spark, sf01))
    assert _rows(weather.write_clean_weather_layer(spark, sf01, out).drop("srid")) == _rows(
        weather.clean_weather_layer(spark, sf01))
    assert os.path.exists(f"{out}/weather_extent_check") and os.path.exists(f"{out}/weather_flagged")
    counts = {r.reason: r.n_rows for r in feed.write_clean_positions(spark, sf01, out).collect()}
    assert set(counts) == {"no_fix", "no_time", "duplicate"}
    csv = transit.write_edited_timetable(spark, sf01, out)
    assert _rows(csv) == _rows(transit.edited_timetable_export(spark, sf01))
    tables = transit.write_gtfs_feed(spark, sf01, out)
    assert _rows(tables["stop_events"]) == _rows(transit.load_gtfs_feed(spark, sf01))
    assert _rows(overlay_jobs.trail_scorecard(spark, sf01, out)) == _rows(overlay_jobs.trail_scorecard(spark, sf01))


def test_delay_layer_publication(spark, sf01):
    out = _out()
    layer = schedule.publish_delay_layer(spark, sf01, out)
    docs = spark.read.parquet(f"{out}/bus_delay_geojson").collect()
    assert len(docs) == layer.select("trip_id").distinct().count()
    for d in docs[:20]:
        fc = json.loads(d.geojson)
        assert fc["type"] == "FeatureCollection" and len(fc["features"]) == d.n_features
        for f in fc["features"]:
            assert set(f["properties"]) == {"time", "trip_id", "delay_saturday", "saturday_status"}
