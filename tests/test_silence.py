"""Alerts on silent devices against plain Python over the log in order of arrival."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pointstream.streaming import silence


def plain_silences(arrivals, limit):
    clock, last, found = None, {}, set()
    for at, device in sorted(arrivals, key=lambda a: (a[0], a[1] or "")):
        clock = at
        if device is not None:
            if device in last and at - last[device] > limit:
                found.add((device, last[device]))
            last[device] = at
    return found | {(device, at) for device, at in last.items() if clock - at > limit}


@pytest.mark.parametrize("folder, hours", [("odd", 24), ("sf0.001", 24), ("odd", 3)])
def test_one_alert_per_silence_whatever_the_batches(spark, data_dir, scratch, folder, hours):
    log = spark.read.parquet(f"{data_dir}/{folder}/sensor_messages.parquet").cache()
    landing, out = f"{scratch}/landing", f"{scratch}/alerts"
    cuts = [r.timestamp for r in log.select("timestamp").orderBy("timestamp").collect()]
    edges = [cuts[0], *cuts[len(cuts) // 3 :: len(cuts) // 3][:2], cuts[-1] + dt.timedelta(1)]
    early = None
    for low, high in zip(edges, edges[1:]):
        log.where((F.col("timestamp") >= low) & (F.col("timestamp") < high)).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            silence.start_alerts(spark, landing, out, f"{scratch}/ckpt", f"{hours} hours").awaitTermination()
        early = early or silence.read_alerts(spark, out).count()
    got = [tuple(r) for r in silence.read_alerts(spark, out).collect()]
    arrivals = [(r.arrival_time, r.device_id) for r in silence.arrivals(log).collect()]
    assert len(got) == len(set(got)) and early
    assert set(got) == plain_silences(arrivals, dt.timedelta(hours=hours))


def test_exactly_the_limit_is_no_silence(spark):
    at = lambda hour, micros=0: dt.datetime(2025, 11, 3) + dt.timedelta(hours=hour, microseconds=micros)
    rows = [("a", at(0)), ("a", at(24)), ("b", at(0)), ("b", at(24, 1)), (None, at(48)), ("a", at(24))]
    batch = spark.createDataFrame(rows, "device_id string, arrival_time timestamp")
    found = silence.find_silences(batch, spark.createDataFrame([], silence.STATE), 86_400_000_000).collect()
    assert {r.device_id: r.silences for r in found} == {"a": [], "b": [at(0)], None: []}
