"""Service levels from text files made up for the test: holidays, extra days, odd quoting and column order."""

import datetime
import tempfile
from pathlib import Path

from wayfarer.plans.service_calendar import service_by_date

FILES = {
    "calendar": 'service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\nwk,1,1,1,1,1,0,0,20240520,20240531\nsu,0,0,0,0,0,0,1,20240520,20240531\nnone,0,0,0,0,0,0,0,20240520,20240531\n',
    "calendar_dates": 'exception_type,"service_id",date\n2,wk,20240527\n1,su,"20240527"\n1,none,20240701\n1,su,20240526\n',
    "trips": 'trip_id,route_id,trip_headsign,service_id,direction_id,shape_id,block_id\nt1,R1,"Say ""hi"", all",wk,0,,b\nt2,R1,,wk,0,,b\nt3,R2,,su,0,,b\n"t4",R2,,none,0,,b\n',
    "stop_times": 'stop_sequence,trip_id,arrival_time,departure_time,stop_id\n1,t1,8:00:00,08:01:00,a\n2,t1,25:00:00,,b\n1,t3,,10:00:00,a\n2,t3,,10:05:00,b\n1,t4,oops,,a\n',
}


def test_service_follows_the_calendar_and_its_exceptions(spark):
    folder = Path(tempfile.mkdtemp(prefix="timetable-"))
    for name, text in FILES.items():
        (folder / f"{name}.txt").write_text(text)
    got = {(r.service_date, r.route_id): (r.trips, r.service_s) for r in service_by_date(spark, str(folder)).collect()}
    weekdays = [datetime.date(2024, 5, d) for d in (20, 21, 22, 23, 24, 28, 29, 30, 31)]  # the 27th is a holiday
    want = {(d, "R1"): (2, 17 * 3600) for d in weekdays}
    want |= {(datetime.date(2024, 5, d), "R2"): (1, 300) for d in (26, 27)}
    want[datetime.date(2024, 7, 1), "R2"] = (1, 0)
    assert got == want
