"""Real streams over landing folders: stream equals batch, restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pointstream.operators import ingest as I
from pointstream.operators.merge import upsert_merge
from pointstream.schema import ENVELOPE, POINT_COLUMNS
from pointstream.sources.store import read_points
from pointstream.streaming import aggregates as A
from pointstream.sources.versions import PARTS_PER_FOLD, PointVersions
from pointstream.streaming import upsert as U
from pointstream.streaming.ingest import read_counts, run_ingest_available, start_ingest
from pointstream.streaming.tap import tap_stream

NO_STAMP = [c for c in POINT_COLUMNS if c != "processed_time"]


def _land(log, folder, pieces):
    """Writes the log into ``pieces`` files in arrival order, one append per piece."""
    ordered = log.withColumn("_n", F.ntile(pieces).over(Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, pieces + 1):
        ordered.where(F.col("_n") == i).drop("_n").coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return spark.read.schema(ENVELOPE).parquet(f"{data_dir}/odd/sensor_messages.parquet")


def test_stream_equals_batch_across_restarts(spark, log, scratch):
    source, root = f"{scratch}/landing", f"{scratch}/run"
    expected = _rows(I.ingest(log), NO_STAMP)
    log.limit(0).write.parquet(source)
    half = log.where(F.col("timestamp") < F.lit(dt.datetime(2025, 11, 17)))
    rest = log.where(F.col("timestamp") >= F.lit(dt.datetime(2025, 11, 17)))
    _land(half, source, 2)
    first = run_ingest_available(spark, source, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1)
    _land(rest, source, 3)
    second = run_ingest_available(spark, source, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1)
    third = run_ingest_available(spark, source, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1)
    stored = read_points(spark, f"{root}/store")
    assert _rows(stored, NO_STAMP) == expected
    assert len(first.counts) >= 2 and len(second.counts) >= 3 and third.counts == []
    batches = len(first.counts) + len(second.counts)
    assert stored.select("processed_time").distinct().count() <= batches
    counts = first.counts + second.counts
    total = I.ingest_counts(log).collect()[0]
    assert sum(c[1] for c in counts) == total.rows_in
    assert sum(c[2] for c in counts) == total.points_out


def test_quarantine_stream_equals_batch(spark, log, scratch):
    source, root = f"{scratch}/landing", f"{scratch}/run"
    _land(log, source, 3)
    run = run_ingest_available(spark, source, f"{root}/store", f"{root}/ckpt", quarantine=f"{root}/q",
                               max_files_per_trigger=1)
    cols = ["partition", "offset", "timestamp", "key", "value", "reason"]
    assert _rows(spark.read.parquet(run.quarantine), cols) == _rows(I.reject_messages(log), cols)


def _late_messages(spark, minutes, offset0):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, m in enumerate(minutes):
        t = base + dt.timedelta(minutes=m)
        value = ('{"timestamp":"%s","temperature":%d}' % (t.strftime("%Y-%m-%dT%H:%M:%SZ"), m)).encode()
        rows.append((b"d", value, "iot-sensors", 0, offset0 + i, base + dt.timedelta(minutes=61)))
    return spark.createDataFrame(rows, ENVELOPE)


def test_lateness_drops_only_in_live_means(spark, scratch):
    source, root = f"{scratch}/landing", f"{scratch}/run"
    _late_messages(spark, [60], 0).write.mode("append").parquet(source)
    means = A.live_bucket_means(A.stream_points(spark, source), ["temperature"], "1 minute", "15 minutes")
    q = A.write_updates(means, ("bucket",), f"{root}/means", f"{root}/means_ckpt")
    q.awaitTermination()
    run_ingest_available(spark, source, f"{root}/store", f"{root}/ckpt")
    _late_messages(spark, [50, 10], 1).write.mode("append").parquet(source)
    q = A.write_updates(means, ("bucket",), f"{root}/means", f"{root}/means_ckpt")
    q.awaitTermination()
    run_ingest_available(spark, source, f"{root}/store", f"{root}/ckpt")
    got = A.current_rows(spark, f"{root}/means", ("bucket",), means)
    minutes = sorted(int(r.temperature) for r in got.collect())
    assert minutes == [50, 60]
    assert read_points(spark, f"{root}/store").count() == 3


def test_upsert_stream_equals_batch_upsert(spark, data_dir, log, scratch):
    source, root = f"{scratch}/landing", f"{scratch}/run"
    _land(log, source, 3)
    history = read_points(spark, f"{data_dir}/odd/sensor_points.parquet")
    store = PointVersions(spark, f"{root}/store")
    store.start(history)
    U.start_upsert(spark, source, store.root, f"{root}/ckpt", trigger=None).awaitTermination()
    new = I.stamp_processing_time(I.envelope_to_points(log, carry=("arrival_time", "partition")))
    want = upsert_merge(history, new)
    cols = [c for c in POINT_COLUMNS if c != "processed_time"]
    assert _rows(store.points(), cols) == _rows(want, cols)


def test_tap_shows_every_record_untruncated(spark, log, scratch):
    source = f"{scratch}/landing"
    _land(log, source, 1)
    tap_stream(spark, source, sink="memory", seconds=60, trigger=None, name="tap_test")
    shown = spark.table("tap_test")
    assert shown.count() == log.count()
    longest = shown.select(F.max(F.length("value"))).first()[0]
    assert longest == log.select(F.max(F.length(F.col("value").cast("string")))).first()[0]


def test_counts_persist_across_restarts(spark, log, scratch):
    from pointstream.streaming.ingest import read_counts

    source, root = f"{scratch}/landing", f"{scratch}/run"
    _land(log, source, 2)
    run_ingest_available(spark, source, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1, counts=f"{root}/counts")
    _land(log.limit(50), source, 1)
    run_ingest_available(spark, source, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=1, counts=f"{root}/counts")
    counts = read_counts(spark, f"{root}/counts").orderBy("batch_id").collect()
    assert [c.batch_id for c in counts] == list(range(len(counts))) and len(counts) == 3
    total = I.ingest_counts(log.unionByName(log.limit(50))).collect()[0]
    assert sum(c.rows_in for c in counts) == total.rows_in
    assert all(c.outcome == "points written" for c in counts)


def test_relayed_mqtt_stream_feeds_the_ingest(spark, data_dir, scratch):
    from pointstream.operators.publish import relay_topic
    from pointstream.plans.ingest_jobs import mqtt_points
    from pointstream.sources.log import read_mqtt_landing
    from pointstream.streaming.ingest import ingest_stream

    landing = f"{data_dir}/odd/mqtt_messages.parquet"
    relayed = relay_topic(read_mqtt_landing(spark, landing, streaming=True))
    query = ingest_stream(relayed, f"{scratch}/store", f"{scratch}/ckpt", trigger=None)
    query.awaitTermination()
    want = mqtt_points(read_mqtt_landing(spark, landing))
    assert _rows(read_points(spark, f"{scratch}/store"), NO_STAMP) == _rows(want, NO_STAMP)


def test_write_points_streams_through_the_file_sink(spark, data_dir, scratch):
    from pointstream.sources.store import write_points

    source = f"{scratch}/points_in"
    read_points(spark, f"{data_dir}/odd/sensor_points.parquet").write.parquet(source)
    stream = spark.readStream.schema(read_points(spark, source).schema).parquet(source)
    write_points(stream, f"{scratch}/store", checkpoint=f"{scratch}/ckpt").awaitTermination()
    stored = Counter(map(tuple, read_points(spark, f"{scratch}/store").collect()))
    assert stored == Counter(map(tuple, read_points(spark, source).collect()))


def test_upsert_is_idempotent_for_reruns_and_replays(spark, data_dir, log, scratch):
    history = read_points(spark, f"{data_dir}/odd/sensor_points.parquet")
    new = I.stamp_processing_time(I.envelope_to_points(log, carry=("arrival_time", "partition")))
    once = upsert_merge(history, new)
    twice = upsert_merge(once, new)
    cols = [c for c in POINT_COLUMNS if c != "processed_time"]
    assert Counter(map(tuple, twice.select(*cols).collect())) == Counter(map(tuple, once.select(*cols).collect()))

    store = PointVersions(spark, f"{scratch}/up")
    store.start(history)
    batch = new.cache()
    U.upsert_batch(store, batch, 0, "a")
    first = Counter(map(tuple, store.points().select(*cols).collect()))
    U.upsert_batch(store, batch, 0, "a")
    assert len(store.versions()) == 2
    U.upsert_batch(store, batch, PARTS_PER_FOLD - 1, "a")
    again = Counter(map(tuple, store.points().select(*cols).collect()))
    batch.unpersist()
    assert first == again == Counter(map(tuple, once.select(*cols).collect()))


def test_a_running_ingest_records_its_counts(spark, log, scratch):
    source = f"{scratch}/landing"
    _land(log, source, 3)
    query = start_ingest(spark, source, f"{scratch}/store", f"{scratch}/ckpt", "1 second", max_files_per_trigger=1, counts=f"{scratch}/counts")
    try:
        query.processAllAvailable()
        total = I.ingest_counts(log).first()
        for _ in range(100):
            found = read_counts(spark, f"{scratch}/counts").collect() if os.path.exists(f"{scratch}/counts") else []
            if sum(r.rows_in for r in found) == total.rows_in:
                break
            time.sleep(0.2)
        assert query.isActive and len(found) >= 3
        assert sum(r.points_out for r in found) == total.points_out
    finally:
        query.stop()
