"""Readers of landed files: columns in any order, quoted commas, short records, newer point clouds."""

import os
import struct
import tempfile

import numpy as np
from wayfarer.sources import gtfs_csv, point_cloud, station_csv


def _folder(**files):
    out = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    for name, text in files.items():
        with open(os.path.join(out, name.replace("__", ".")), "w") as f:
            f.write(text)
    return out


def test_timetable_columns_are_found_by_name(spark):
    feed = _folder(
        stops__txt='stop_lon,stop_name,stop_id,stop_lat,zone\n-93.1,"Main St, North",S1,44.9,7\n', trips__txt="trip_id,route_id\nT,R\n",
        stop_times__txt="stop_sequence,trip_id\n1,T\n", shapes__txt="shape_id\nX\n", calendar__txt="service_id\nW\n")
    stop = gtfs_csv.read_gtfs_tables(spark, {"f": feed})["stops"].first()
    assert (stop.stop_id, stop.stop_name, stop.stop_lat, stop.stop_lon, stop.stop_code) == ("S1", "Main St, North", 44.9, -93.1, None)


def test_station_names_may_hold_commas_and_records_may_be_short(spark):
    text = "a\nb\nc\nStation_Name,Latitude,Longitude,Date,Avg_Temp\nunits\n\"Ada, MN\",47.3,-96.5,2024-01-02,3.5\n\"Say \"\"hi\"\"\",47.1\n"
    rows = station_csv.station_observations(station_csv.read_station_csv(spark, _folder(s__csv=text))).orderBy("rec").collect()
    assert [(r.station_name, r.latitude, r.avg_temp) for r in rows] == [("Ada, MN", 47.3, 3.5), ('Say "hi"', 47.1, None)]


def test_point_clouds_of_version_1_4_count_in_64_bits():
    old = point_cloud.encode_las(*(np.array([1.0, 2.0, 3.0]),) * 3)
    head = bytearray(375)
    head[:227] = old[:227]
    head[25] = 4
    struct.pack_into("<I", head, 96, 375)
    struct.pack_into("<I", head, 107, 0)
    struct.pack_into("<Q", head, 247, 3)
    x, _, _ = point_cloud.decode_las(bytes(head) + old[227:])
    assert x.tolist() == [1.0, 2.0, 3.0]
