"""Publishing and export laws: read back by the ingest rules, each gives its input again."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from pointstream.operators import ingest as I
from pointstream.operators.publish import publish_keyed_json, publish_unkeyed_json, relay_topic
from pointstream.plans import ingest_jobs, publish_jobs, store_jobs
from pointstream.schema import FIELDS
from pointstream.sources.log import read_messages, read_readings


def _absent(v):
    return v is None or (isinstance(v, float) and not math.isfinite(v))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_keyed_json_round_trip(spark, data_dir, folder):
    readings = read_readings(spark, f"{data_dir}/{folder}/sensor_readings.parquet")
    published = publish_keyed_json(readings).withColumn("_id", F.monotonically_increasing_id())
    source = readings.withColumn("_id", F.monotonically_increasing_id())
    parsed = I.parse_json(published.select("_id", F.col("value").cast("string").alias("value")))
    back = I.flatten_readings(parsed, carry=("_id",)).transform(I.coerce_fields)
    pairs = source.join(back.select([F.col(c).alias("b_" + c) for c in back.columns]), F.col("_id") == F.col("b__id"))
    rows = pairs.collect()
    assert len(rows) == readings.count()
    for r in rows:
        assert r.b_device_id == r.device_id and r.b_location == r.location
        assert r.b_timestamp == r.timestamp
        for f in FIELDS:
            assert r["b_" + f] == (None if _absent(r[f]) else r[f])
    keys = published.select("key", F.col("_id")).join(source.select("_id", "device_id"), "_id").collect()
    for k in keys:
        assert k.key == (None if not k.device_id else k.device_id.encode("utf-8"))


def test_unkeyed_json_has_zoneless_micro_times(spark, data_dir):
    readings = read_readings(spark, f"{data_dir}/odd/sensor_readings.parquet")
    texts = publish_unkeyed_json(readings).select("topic", "payload").collect()
    assert {t.topic for t in texts} == {"iot/sensors"}
    stamp = re.compile(r'"timestamp":"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}"')
    assert all(stamp.search(t.payload) for t in texts)


def test_publish_jobs_write_envelopes(spark, data_dir, scratch):
    out = publish_jobs.publish_readings(spark, f"{data_dir}/odd", out=f"{scratch}/pub")
    assert out.columns == ["key", "value", "topic"]
    assert out.count() == read_readings(spark, f"{data_dir}/odd/sensor_readings.parquet").count()
    points = I.envelope_to_points(read_messages(spark, f"{scratch}/pub"), carry=("arrival_time", "partition"))
    assert points.where("seq IS NULL OR arrival_time IS NULL OR partition IS NULL").count() == 0 < points.count()


def test_relay_forwards_only_the_exact_topic(spark):
    rows = [(1, "iot/sensors", '{"co2":1}', 1, False, None), (2, "IoT/Sensors", '{"co2":2}', 0, False, None),
            (3, "iot/status", '{"online":true}', 0, False, None), (4, "iot/sensors", None, 1, True, None)]
    mqtt = spark.createDataFrame(rows, "msg_id bigint, topic string, payload string, qos int, retained boolean, received_at timestamp")
    out = relay_topic(mqtt).collect()
    assert [(r.offset, r.topic, r.key) for r in out] == [(1, "iot-sensors", None), (4, "iot-sensors", None)]
    assert out[1].value is None


def _parse_line(line):
    head, fields, nanos = re.split(r"(?<!\\) ", line)
    parts = re.split(r"(?<!\\),", head)
    unescape = lambda s: re.sub(r"\\([,= ])", r"\1", s)
    measurement = unescape(parts[0])
    tags = dict(p.split("=", 1) for p in parts[1:])
    values = {}
    for kv in fields.split(","):
        k, v = kv.split("=", 1)
        values[k] = int(v[:-1]) if v.endswith("i") else float(v)
    return measurement, unescape(tags["device_id"]), unescape(tags["location"]), values, int(nanos)


def test_line_protocol_parses_back(spark, data_dir, scratch):
    from pointstream.operators.merge import compact_points
    from pointstream.sources.store import read_points

    points = compact_points(read_points(spark, f"{data_dir}/odd/sensor_points.parquet"))
    lines = store_jobs.export_line_protocol(spark, f"{data_dir}/odd", out=f"{scratch}/lp")
    parsed = sorted(repr(_parse_line(r.line)) for r in lines.collect())
    import datetime as dt

    def nanos(t):
        return ((t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)) * 1000

    want = sorted(
        repr((r.measurement, r.device_id, r.location, {f: r[f] for f in FIELDS if r[f] is not None}, nanos(r.time)))
        for r in points.collect()
        if any(r[f] is not None for f in FIELDS)
    )
    assert parsed == want


def test_escaping_of_tag_values(spark):
    from pointstream.operators.publish import line_protocol
    import datetime as dt

    df = spark.createDataFrame(
        [("iot_data", dt.datetime(1970, 1, 1, 0, 0, 1), "a b", "x,y=z", None, None, None, None, None, None, 1e7, 1, None)],
        "measurement string, time timestamp, device_id string, location string, temperature double, humidity double,"
        " pressure double, air_quality double, light double, sound_level double, co2 double, motion int, battery_level double",
    )
    (row,) = line_protocol(df).collect()
    assert row.line == "iot_data,device_id=a\\ b,location=x\\,y\\=z co2=1.0E7,motion=1i 1000000000"
    assert _parse_line(row.line)[3] == {"co2": 1e7, "motion": 1}


def test_mqtt_points_use_landing_ids(spark, data_dir, scratch):
    stored = ingest_jobs.mqtt_relay_ingest(spark, f"{data_dir}/odd", out=f"{scratch}/mqtt")
    ids = spark.read.parquet(f"{data_dir}/odd/mqtt_messages.parquet").where("topic = 'iot/sensors'").select("msg_id")
    assert stored.join(ids, stored.seq == ids.msg_id, "left_anti").count() == 0


def test_unkeyed_json_round_trip(spark, data_dir):
    readings = read_readings(spark, f"{data_dir}/odd/sensor_readings.parquet").withColumn("_id", F.monotonically_increasing_id())
    published = publish_unkeyed_json(readings).withColumn("_id", F.monotonically_increasing_id())
    parsed = I.parse_json(published.select("_id", F.col("payload").alias("value")))
    back = I.flatten_readings(parsed, carry=("_id",)).transform(I.coerce_fields)
    pairs = readings.join(back.select([F.col(c).alias("b_" + c) for c in back.columns]), F.col("_id") == F.col("b__id"))
    rows = pairs.collect()
    assert len(rows) == readings.count()
    for r in rows:
        assert (r.b_device_id, r.b_location, r.b_timestamp) == (r.device_id, r.location, r.timestamp)
        for f in FIELDS:
            assert r["b_" + f] == (None if _absent(r[f]) else r[f])


def test_one_processing_stamp_per_run(spark, data_dir):
    import datetime as dt

    before = dt.datetime.now()
    stamps = ingest_jobs.stamp_processing_time(spark, f"{data_dir}/odd").select("processed_time").distinct().collect()
    after = dt.datetime.now()
    assert len(stamps) == 1 and before <= stamps[0].processed_time <= after
