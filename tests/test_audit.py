"""Audits of the ingest on small made-up logs and on the tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pointstream.operators.merge import upsert_merge
from pointstream.plans import audit, ingest_jobs, store_jobs
from pointstream.schema import ENVELOPE, POINT
from pointstream.sources.store import read_points

ARRIVAL = dt.datetime(2025, 11, 3, 12)


def land(spark, folder, readings, offsets=None):
    """Writes a made-up log of JSON readings as the tables folder's message log."""
    rows = [
        (None, bytearray(json.dumps(r).encode()), "iot-sensors", 0, o, ARRIVAL)
        for o, r in zip(offsets or range(len(readings)), readings)
    ]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{folder}/sensor_messages.parquet")


def test_gaps_are_found_inside_and_across_blocks(spark, scratch):
    land(spark, scratch, [{}] * 7, [3, 4, 4, 9, 10, 31, 33])
    log = spark.read.parquet(f"{scratch}/sensor_messages.parquet")
    for block in (1, 5, 1000):
        gaps = audit.offset_gaps(log, block)[1]
        assert sorted((g.first_lost, g.last_lost) for g in gaps.collect()) == [(5, 8), (11, 30), (32, 32)]
    row = audit.lost_offsets(spark, scratch).first()
    assert (row.first_offset, row.last_offset, row.landed, row.lost, row.gaps, row.longest_gap) == (3, 33, 6, 25, 3, 20)


def test_spelling_with_most_points_is_kept(spark, scratch):
    devices = ["Dev-1", "dev_1", "dev_1", " DEV_1 ", "dev 1", "b", "B", "é", "e"]
    land(spark, scratch, [{"device_id": d, "location": "x", "temperature": 1.0} for d in devices])
    found = {(r.tag, r.spelling, r.keep, r.points) for r in audit.tag_spellings(spark, scratch).collect()}
    assert found == {
        ("device_id", "Dev-1", "dev_1", 1),
        ("device_id", " DEV_1 ", "dev_1", 1),
        ("device_id", "b", "B", 1),
    }


def test_missing_and_different_points_are_written_for_repair(spark, scratch):
    times = [f"2025-11-03T00:00:0{n}Z" for n in range(4)]
    land(spark, scratch, [{"device_id": "a", "location": "x", "timestamp": t, "temperature": 1.0} for t in times])
    held = ingest_jobs.batch_ingest(spark, scratch).where("second(time) != 0").toDF(*POINT.fieldNames())
    held = held.selectExpr(*[
        "if(second(time) = 1, 2.0, temperature) AS temperature" if c == "temperature" else "5.0D AS humidity" if c == "humidity" else c
        for c in held.columns
    ])
    held.write.parquet(f"{scratch}/sensor_points.parquet")
    day = audit.reconcile_store(spark, scratch, out=f"{scratch}/repairs").first()
    assert (day.expected, day.stored, day.missing, day.different) == (4, 2, 1, 1)

    repairs = spark.read.parquet(f"{scratch}/repairs")
    upsert_merge(read_points(spark, f"{scratch}/sensor_points.parquet"), repairs).write.parquet(f"{scratch}/mended")
    day = audit.reconcile_store(spark, scratch, points_path=f"{scratch}/mended").first()
    assert (day.expected, day.stored) == (4, 4)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_with_the_log_merged_in_lacks_nothing(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    before = audit.reconcile_store(spark, tables).collect()
    assert before and sum(r.missing for r in before) > 0
    store_jobs.upsert_points(spark, tables).write.parquet(f"{scratch}/upserted")
    after = audit.reconcile_store(spark, tables, points_path=f"{scratch}/upserted").collect()
    assert sum(r.missing + r.different for r in after) == 0
    assert sum(r.expected for r in after) == sum(r.expected for r in before) == sum(r.stored for r in after)
