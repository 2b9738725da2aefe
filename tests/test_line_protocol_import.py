"""Line-protocol text read back as points."""

from __future__ import annotations

import datetime as dt

from pointstream.plans import store_jobs
from pointstream.sources.line_protocol import merge_lines, parse_lines

# Made-up export lines: fields on lines of their own, tags in any order, escapes, and lines without a point.
LINES = r"""# DML
iot_data,device_id=a\,b\=c\ d,location=hall temperature=-1.5E-3 1762171200123456000
iot_data,location=hall,host=x,device_id=a\,b\=c\ d motion=1i,other=7 1762171200123456000
iot_data,location=hall,device_id=a\,b\=c\ d note="say \"hi\", co2=5 now",ok=true,light=3.5 1762171200123456000

iot_data,device_id=e,location= co2=400.0,light=2 -1000
iot_data,device_id=e,location=hall co2=,light=2 1000
CREATE DATABASE iot"""


def test_lines_of_a_series_and_time_form_one_point(spark, scratch):
    spark.createDataFrame([(line,) for line in LINES.split("\n")], "line string").write.text(f"{scratch}/export")
    points = store_jobs.import_line_protocol(spark, f"{scratch}/export", f"{scratch}/points").orderBy("time").collect()
    old, new = points
    assert (old.device_id, old.location, old.co2, old.light, old.temperature) == ("e", "", 400.0, 2.0, None)
    assert old.date == dt.date(1969, 12, 31)
    assert (new.measurement, new.device_id, new.location) == ("iot_data", "a,b=c d", "hall")
    assert (new.temperature, new.motion, new.co2, new.light) == (-0.0015, 1, None, 3.5)
    assert new.time.microsecond == 123456 and new.date == dt.date(2025, 11, 3)
    rejected = {r.value for r in spark.read.text(f"{scratch}/points-rejected").collect()}
    assert rejected == {"# DML", "", "CREATE DATABASE iot", "iot_data,device_id=e,location=hall co2=,light=2 1000"}


def test_a_line_is_matched_once_to_keep_it_and_once_to_split_it(spark):
    lines = spark.createDataFrame([(line,) for line in LINES.split("\n")], "line string")
    points = merge_lines(parse_lines(lines).where("is_point"))
    assert points.count() == 2
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count(r"(-?\d+)$") <= 2
