from pyspark.sql import Row
from wayfarer.plans import survey

LEG = "linked_trip_id leg_num person_id hh_id o_bg d_bg duration distance d_purpose mode_group".split()


def legs(spark, rows):
    return spark.createDataFrame([Row(**dict(zip(LEG, r))) for r in rows],
                                 "linked_trip_id bigint, leg_num int, person_id bigint, hh_id bigint, o_bg bigint, "
                                 "d_bg bigint, duration double, distance double, d_purpose string, mode_group string")


def test_endpoints_of_all_trips_match_a_plain_walk_over_the_legs(spark, sf01):
    trips = {}
    for r in spark.read.parquet(f"{sf01}/survey_legs.parquet").collect():
        trips.setdefault(r.linked_trip_id, []).append(r)
    want = set()
    for trip, rows in trips.items():
        numbers = [r.leg_num for r in rows]
        starts = {r.o_bg for r in rows if r.leg_num == min(numbers)}
        want |= {(trip, o, r.d_bg) for r in rows if r.leg_num == max(numbers) for o in starts}
    got = [tuple(r) for r in survey.linked_trip_endpoints(spark, sf01).collect()]
    assert len(got) == len(want) and set(got) == want
