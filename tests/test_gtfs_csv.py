"""GTFS CSV round trip: tables written as headered CSV per feed read back equal, tagged with their feed."""

import os
import tempfile
from collections import Counter

from wayfarer.sources import gtfs_csv
from wayfarer.sources.tables import read_table


def test_two_feeds_round_trip(spark, sf01):
    tables = {t: read_table(spark, sf01, t) for t in gtfs_csv.GTFS_FILES.values()}
    a, b = tempfile.mkdtemp(prefix="feed-a-", dir="/tmp"), tempfile.mkdtemp(prefix="feed-b-", dir="/tmp")
    gtfs_csv.write_gtfs_tables(tables, a)
    gtfs_csv.write_gtfs_tables(tables, b)
    got = gtfs_csv.read_gtfs_tables(spark, {"a": a, "b": b})
    for name, df in tables.items():
        back = got[name]
        assert Counter(r.feed_id for r in back.select("feed_id").collect()) == {"a": df.count(), "b": df.count()}
        assert Counter(tuple(r) for r in back.where("feed_id = 'a'").drop("feed_id").collect()) == Counter(
            tuple(r) for r in df.collect())
    assert os.path.isdir(os.path.join(a, "stop_times.txt"))
