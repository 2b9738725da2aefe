"""Arrival-ordered merges checked against a plain-Python merge of the ingest rules' points."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

import payload_rules as R
from pointstream.plans import ingest_jobs, store_jobs

UTC = dt.timezone.utc
FIELDS = R.FIELDS


def _log_points(tables):
    """(point, arrival, source rank, partition, offset) of every log record that gives a point."""
    out = []
    for r in pq.read_table(f"{tables}/sensor_messages.parquet").to_pylist():
        if r["topic"] != "iot-sensors":
            continue
        arrival = r["timestamp"].astimezone(UTC)
        p = R.point_of(r["value"], arrival, r["offset"])
        if p is not None:
            out.append((p, arrival.replace(tzinfo=None), 1, r["partition"], r["offset"]))
    return out


def _mqtt_points(tables):
    out = []
    for r in pq.read_table(f"{tables}/mqtt_messages.parquet").to_pylist():
        if r["topic"] != "iot/sensors" or r["payload"] is None:
            continue
        arrival = r["received_at"].astimezone(UTC)
        p = R.point_of(r["payload"].encode("utf-8"), arrival, r["msg_id"])
        if p is not None:
            out.append((p, arrival.replace(tzinfo=None), 0, -1, r["msg_id"]))
    return out


def _merge(writes):
    """Per (device, location, time): each field from the newest write holding it."""
    groups = collections.defaultdict(list)
    for p, arrival, source, partition, offset in writes:
        groups[(p[1], p[2], p[0])].append(((arrival, source, partition, offset), p))
    merged = {}
    for key, items in groups.items():
        items.sort(key=lambda x: x[0])
        fields = []
        for i in range(len(FIELDS)):
            present = [p[3 + i] for _, p in items if p[3 + i] is not None]
            fields.append(present[-1] if present else None)
        merged[key] = (fields, items[-1][0])
    return merged


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_merge_points(spark, odd):
    want = _merge(_log_points(odd))
    rows = ingest_jobs.merge_points(spark, odd).collect()
    got = {(r.device_id, r.location, r.time): ([r[f] for f in FIELDS], (r.arrival_time, r.partition, r.seq)) for r in rows}
    assert got.keys() == want.keys()
    for key, (fields, order) in want.items():
        assert got[key][0] == fields
        assert got[key][1] == (order[0], order[2], order[3])


def test_ingest_all_sources(spark, odd):
    want = _merge(_log_points(odd) + _mqtt_points(odd))
    rows = ingest_jobs.ingest_all_sources(spark, odd).collect()
    got = {(r.device_id, r.location, r.time): [r[f] for f in FIELDS] for r in rows}
    assert got == {k: v[0] for k, v in want.items()}


def test_upsert_points(spark, odd, scratch):
    stored = pq.read_table(f"{odd}/sensor_points.parquet").to_pylist()
    writes = collections.defaultdict(list)
    for r in stored:
        key = (r["measurement"], r["device_id"], r["location"], r["time"].astimezone(UTC).replace(tzinfo=None))
        writes[key].append(((0, r["seq"]), [r[f] for f in FIELDS], r["seq"]))
    for p, arrival, _, partition, offset in _log_points(odd):
        writes[("iot_data", p[1], p[2], p[0])].append(((1, arrival, partition, offset), list(p[3:12]), offset))
    want = {}
    for key, items in writes.items():
        fields = []
        for i in range(len(FIELDS)):
            present = [(order, v[i]) for order, v, _ in items if v[i] is not None]
            fields.append(max(present, key=lambda x: (x[0], x[1]))[1] if present else None)
        newest_seq = max(items, key=lambda x: x[0])[2]
        want[key] = (fields, newest_seq)
    rows = store_jobs.upsert_points(spark, odd, out=f"{scratch}/up").collect()
    got = {(r.measurement, r.device_id, r.location, r.time): ([r[f] for f in FIELDS], r.seq) for r in rows}
    assert got == want


def test_messages_to_status(spark, odd):
    start = dt.datetime(2025, 11, 17, 0, 7)
    end = dt.datetime(2025, 11, 19, 0, 7)
    merged = _merge(_log_points(odd))
    sums = collections.defaultdict(lambda: [0.0, 0])
    metrics = ("temperature", "humidity", "air_quality", "co2", "motion")
    for (device, location, t), (fields, _) in merged.items():
        if not start <= t <= end:
            continue
        b = dt.datetime(t.year, t.month, t.day, t.hour, t.minute - t.minute % 15)
        for m in metrics:
            v = fields[FIELDS.index(m)]
            if v is not None:
                sums[(m, b)][0] += v
                sums[(m, b)][1] += 1
    got = {r.metric: (r.bucket, r.value) for r in ingest_jobs.messages_to_status(spark, odd).collect()}
    for m in metrics:
        buckets = sorted(b for (mm, b) in sums if mm == m)
        if not buckets:
            assert got[m] == (None, None)
            continue
        last = buckets[-1]
        s, n = sums[(m, last)]
        assert got[m][0] == last and got[m][1] == pytest.approx(s / n, rel=1e-12)


def test_mqtt_relay_ingest(spark, odd, scratch):
    want = collections.Counter(p for p, *_ in _mqtt_points(odd))
    rows = ingest_jobs.mqtt_relay_ingest(spark, odd, out=f"{scratch}/mqtt").collect()
    got = collections.Counter((r.time, r.device_id, r.location, *[r[f] for f in FIELDS], r.seq) for r in rows)
    assert got == want


def _log_rows(tables):
    rows = []
    for r in pq.read_table(f"{tables}/sensor_messages.parquet").to_pylist():
        if r["topic"] == "iot-sensors":
            rows.append((r["value"], r["timestamp"].astimezone(UTC).replace(tzinfo=None), r["offset"]))
    return rows


def test_every_reading_step_by_step(spark, odd):
    rows = _log_rows(odd)
    want = collections.Counter((*R.reading_of(v), arrival, seq) for v, arrival, seq in rows)
    cols = ["device_id", "timestamp", *FIELDS, "location", "arrival_time", "seq"]
    got = collections.Counter(tuple(r) for r in ingest_jobs.default_tags(spark, odd).select(*cols).collect())
    assert got == want
    resolved = collections.Counter(tuple(r) for r in ingest_jobs.resolve_event_time(spark, odd).collect())
    want_time = collections.Counter(
        (seq, R.reading_of(v)[1], arrival, R.reading_of(v)[1] or arrival) for v, arrival, seq in rows
    )
    assert resolved == want_time


def test_counts_sparse_fields_and_late_points(spark, odd):
    rows = _log_rows(odd)
    points = [(p, arrival) for v, arrival, seq in rows if (p := R.point_of(v, arrival.replace(tzinfo=UTC), seq))]
    (counts,) = ingest_jobs.ingest_counts(spark, odd).collect()
    assert (counts.rows_in, counts.points_out) == (len(rows), len(points))

    sparse = collections.Counter(
        (r.seq, r.time, r.device_id, r.location, tuple(sorted(r.fields.items())))
        for r in ingest_jobs.prune_null_fields(spark, odd).collect()
    )
    want_sparse = collections.Counter(
        (p[-1], p[0], p[1], p[2], tuple(sorted((f, float(v)) for f, v in zip(FIELDS, p[3:12]) if v is not None)))
        for p, _ in points
    )
    assert sparse == want_sparse

    late = collections.Counter(tuple(r) for r in ingest_jobs.late_arrivals(spark, odd).collect())
    want_late = collections.Counter()
    for p, arrival in points:
        lag = (arrival - p[0]) / dt.timedelta(seconds=1)
        if lag > 900 or lag < -900:
            want_late[(p[-1], p[1], p[0], arrival, lag, "late" if lag > 900 else "ahead")] += 1
    assert late == want_late
