"""Ingest: the Spark chain against the plain-Python payload rules, plus hand-made edge cases."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

import payload_rules as R
from pointstream.operators import ingest as I
from pointstream.plans import ingest_jobs
from pointstream.schema import ENVELOPE
from pointstream.sources.log import read_messages

UTC = dt.timezone.utc
ARRIVAL = dt.datetime(2025, 11, 5, 12, 0, 0, tzinfo=UTC)

# Made-up payloads for the test, covering each kind of dirt the log can hold.
EDGE_PAYLOADS = [
    b'{"timestamp":"2024-01-01T00:00:01.123456Z","co2":400}',
    b'{"timestamp":"2024-01-01T00:00:01.123456","co2":400}',
    b'{"timestamp":1704067201,"co2":400}',
    b'{"timestamp":1704067201.25,"co2":400}',
    b'{"test":"probe","timestamp":"2024-01-01T02:00:01+02:00"}',
    b'{"timestamp":"nope","co2":400}',
    b'{"timestamp":"2025-13-45T25:61:00Z","co2":400}',
    b'{"timestamp":"","co2":400}',
    b'{"temperature":"21.5","motion":1}',
    b'{"motion":1.0,"co2":400}',
    b'{"motion":true,"co2":400}',
    b'{"motion":0}',
    b'{"device_id":7,"temperature":NaN}',
    b'{"temperature":Infinity,"humidity":-Infinity}',
    b'{"Temperature":21.5}',
    b'{"device_id":"a","co2":400',
    b'[{"co2":400}]',
    b"not json",
    b"{}",
    b" ",
    b"",
    None,
    b'{"device_id":1113,"location":"caf\\u00e9 \\u00fc ","co2":-40}',
    b'{"device_id":null,"location":null,"light":0}',
    b'{"device_id":" Sensor-7 ","location":"","battery_level":12.5,"extra":"' + b"x" * 4000 + b'"}',
    b'\xff\xfe{"co2":1}',
    b'{"co2":400} trailing',
    b' \n{"co2":401}\t\r\n',
    b'{"temperature":1}{"temperature":2}',
    b'{"co2":1},{"co2":2}',
    b'{"co2":1}}',
    b'{"extra":{"co2":1},"co2":3}',
    b'{"extra":"}{","co2":4}',
    b'{"timestamp":"12:34:56","co2":400}',
    b'{"timestamp":"T12:34","co2":400}',
]


def _envelope(spark, payloads):
    rows = [(None, v, "iot-sensors", 0, i, ARRIVAL) for i, v in enumerate(payloads)]
    rows.append((b"k", b'{"co2":1}', "iot-data", 1, 0, ARRIVAL))
    return spark.createDataFrame(rows, ENVELOPE)


def _key(r):
    return (r.time, r.device_id, r.location, *[r[f] for f in R.FIELDS], r.seq)


def test_edge_payloads_follow_the_rules(spark):
    env = _envelope(spark, EDGE_PAYLOADS)
    got = collections.Counter(_key(r) for r in I.envelope_to_points(env).collect())
    want = collections.Counter(
        p for i, v in enumerate(EDGE_PAYLOADS) if (p := R.point_of(v, ARRIVAL, i)) is not None
    )
    assert got == want


def test_edge_rejects_have_reasons_and_complement_points(spark):
    env = _envelope(spark, EDGE_PAYLOADS)
    rejected = {r.offset: r.reason for r in I.reject_messages(env).collect()}
    points = {r.seq for r in I.envelope_to_points(env).collect()}
    assert rejected.keys().isdisjoint(points)
    assert rejected.keys() | points == set(range(len(EDGE_PAYLOADS)))
    for offset, reason in rejected.items():
        assert reason == R.reject_reason(EDGE_PAYLOADS[offset]), EDGE_PAYLOADS[offset]
    assert rejected[EDGE_PAYLOADS.index(b"{}")] == "no_fields"
    assert rejected[EDGE_PAYLOADS.index(b'{"device_id":7,"temperature":NaN}')] == "no_fields"
    assert rejected[EDGE_PAYLOADS.index(b"[{\"co2\":400}]")] == "unreadable"


def test_quoted_float_and_boolean_fields_are_absent(spark):
    env = _envelope(spark, [b'{"temperature":"21.5","motion":1.0,"co2":true,"humidity":50}'])
    (row,) = I.envelope_to_points(env).collect()
    assert (row.temperature, row.motion, row.co2, row.humidity) == (None, None, None, 50.0)
    assert row.time == ARRIVAL.replace(tzinfo=None)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_log_matches_the_rules(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = pq.read_table(f"{tables}/sensor_messages.parquet").to_pylist()
    want = collections.Counter(
        p
        for r in rows
        if r["topic"] == "iot-sensors" and (p := R.point_of(r["value"], r["timestamp"].astimezone(UTC), r["offset"]))
    )
    got = collections.Counter(_key(r) for r in ingest_jobs.to_points(spark, tables).collect())
    assert got == want


def test_counts_add_up(spark, data_dir):
    tables = f"{data_dir}/odd"
    (counts,) = ingest_jobs.ingest_counts(spark, tables).collect()
    points = ingest_jobs.to_points(spark, tables).count()
    rejected = ingest_jobs.reject_messages(spark, tables).count()
    assert counts.points_out == points
    assert counts.rejected == rejected == counts.rows_in - counts.points_out
    assert counts.outcome == "points written"


def test_outcomes(spark):
    empty = I.ingest_counts(_envelope(spark, [])).collect()[0]
    assert (empty.rows_in, empty.outcome) == (0, "no data")
    bad = I.ingest_counts(_envelope(spark, [b"{}", None])).collect()[0]
    assert (bad.rows_in, bad.points_out, bad.outcome) == (2, 0, "no valid points")


def test_batch_ingest_writes_partitioned_store(spark, data_dir, scratch):
    stored = ingest_jobs.batch_ingest(spark, f"{data_dir}/odd", out=f"{scratch}/store")
    import os

    assert any(d.startswith("measurement=iot_data") for d in os.listdir(f"{scratch}/store"))
    assert stored.count() == ingest_jobs.to_points(spark, f"{data_dir}/odd").count()
    assert stored.select("processed_time").distinct().count() == 1
    assert stored.where("date <> to_date(time)").count() == 0


def test_prune_null_fields_keeps_present_fields(spark):
    env = _envelope(spark, [b'{"co2":400,"motion":0,"temperature":null}'])
    (row,) = I.prune_null_fields(I.envelope_to_points(env)).collect()
    assert row.fields == {"co2": 400.0, "motion": 0.0}


def test_ingest_has_no_shuffle_and_no_python(spark, data_dir):
    from pointstream.sources.log import read_messages

    log = read_messages(spark, f"{data_dir}/odd/sensor_messages.parquet")
    plan = I.ingest(log)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_files_per_date_do_not_depend_on_the_landing(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/sf0.01/sensor_messages.parquet")
    files = {}
    for n in (1, 16):
        log.repartitionByRange(n, "timestamp").write.parquet(f"{scratch}/{n}/sensor_messages.parquet")
        stored = ingest_jobs.batch_ingest(spark, f"{scratch}/{n}")
        files[n] = (len(stored.inputFiles()), stored.select("date").distinct().count(), stored.count())
    assert files[1] == files[16] and files[1][0] == files[1][1]


def test_each_payload_is_parsed_once(spark, data_dir):
    log = read_messages(spark, f"{data_dir}/odd/sensor_messages.parquet")
    plan = I.envelope_to_points(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(device_id") == 1


def test_times_of_today_without_a_date_fall_back_to_arrival(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    today, arrival = now.strftime("%Y-%m-%dT%H:%M:%SZ"), dt.datetime(2025, 11, 3)
    stamps = [f'"{today}"', '"08:15:00"', '" T08:15"', str(int(now.timestamp())), '"08\\u003a15:00"']
    values = ['{"co2": 1, "timestamp" : %s, "location": "T08:00"}' % stamp for stamp in stamps]
    rows = [(None, value.encode(), "iot-sensors", 0, n, arrival) for n, value in enumerate(values)]
    points = I.envelope_to_points(spark.createDataFrame(rows, ENVELOPE)).orderBy("seq").collect()
    there = now.replace(tzinfo=None)
    assert [p.time for p in points] == [there, arrival, arrival, there, arrival]
