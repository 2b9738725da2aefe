"""Long-term sensor jobs against plain Python over the merged points."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pointstream.operators.shape import keep_shape
from pointstream.plans import sensors

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def plain_shape(series, most):
    """Largest triangles, one group after the other; ``series`` is a sorted list of (seconds, value)."""
    n, groups = len(series), most - 4
    if n <= most:
        return set(series)
    group = lambda k: series[k * (n - 2) // groups + 1 : (k + 1) * (n - 2) // groups + 1] if k < groups else series[-1:]
    kept = [series[0]]
    for k in range(groups):
        after = group(k + 1)
        x, y = sum(p[0] for p in after) / len(after), sum(p[1] for p in after) / len(after)
        a, b = kept[-1]
        kept.append(max(group(k), key=lambda p: abs((a - x) * (p[1] - b) - (a - p[0]) * (y - b))))
    return {*kept, series[-1], max(series, key=lambda p: (p[1], -p[0])), min(series, key=lambda p: p[::-1])}


@pytest.mark.parametrize("most", [50, 9])
def test_shape(spark, tables, most):
    points = sensors.merged_points(spark, tables, ["temperature"]).cache()
    series = defaultdict(dict)
    for r in points.where("temperature IS NOT NULL").collect():
        at = r.time.timestamp()
        series[r.device_id][at] = max(r.temperature, series[r.device_id].get(at, r.temperature))
    got = defaultdict(set)
    for r in keep_shape(points, "temperature", most).collect():
        got[r.device_id].add((r.time.timestamp(), r.value))
    assert max(map(len, got.values())) <= most
    assert got == {device: plain_shape(sorted(s.items()), most) for device, s in series.items()}


def test_conditions_at_motion(spark, tables):
    points = sensors.merged_points(spark, tables, ["motion", *sensors.CONDITIONS]).where("location != 'unknown'").collect()
    places = defaultdict(list)
    for p in points:
        places[p.location].append(p)
    want = {}
    for place, rows in places.items():
        known, waiting = {c: (None, None) for c in sensors.CONDITIONS}, []
        for n, p in enumerate(rows := sorted(rows, key=lambda p: p.time)):
            for c in sensors.CONDITIONS:
                if p[c] is not None and (known[c][0] != p.time or p[c] > known[c][1]):
                    known[c] = (p.time, p[c])
            waiting.append(p)
            if n + 1 == len(rows) or rows[n + 1].time != p.time:
                want |= {(place, q.device_id, q.time): (q.motion, *(known[c][1] for c in known)) for q in waiting if q.motion is not None}
                waiting = []
    got = sensors.conditions_at_motion(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_drift(spark, tables):
    values = defaultdict(list)
    for p in sensors.merged_points(spark, tables, sensors.CONDITIONS).where("device_id != 'unknown'").collect():
        for c in sensors.CONDITIONS:
            if p[c] is not None:
                values[c, p.date, p.device_id].append(p[c])
    levels, fleet, offsets = {k: statistics.median(v) for k, v in values.items()}, defaultdict(list), defaultdict(list)
    for (metric, date, _), level in levels.items():
        fleet[metric, date].append(level)
    for (metric, date, device), level in sorted(levels.items()):
        offsets[metric, device].append((date, level - statistics.median(fleet[metric, date])))
    want = {}
    for key, series in offsets.items():
        usual = [o for _, o in series[:14]]
        if len(series) > 14 and len(set(usual)) > 1:
            up = down = 0
            for date, offset in series[14:]:
                z = (offset - statistics.mean(usual)) / statistics.stdev(usual)
                up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
                if up > 5 or down > 5:
                    want[*key, date] = ("up", up) if up > 5 else ("down", down)
                    up = down = 0
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sensors.sensor_drift(spark, tables).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k][0] == d and got[k][1] == pytest.approx(s) for k, (d, s) in want.items())


def test_presence_is_learned_from_earlier_points_only(spark, data_dir, scratch):
    rows = sensors.presence_estimate(spark, f"{data_dir}/sf0.01", model=f"{scratch}/model").collect()
    assert len(rows) == sensors.merged_points(spark, f"{data_dir}/sf0.01", []).where("time >= timestamp'2025-10-27 00:00:00'").count()
    assert all(0 <= r.presence <= 1 for r in rows)
    known = [r for r in rows if r.motion is not None]
    moving = sum(r.motion for r in known)
    wrong = sum((r.presence >= 0.5) != (r.motion == 1) for r in known)
    assert len(known) > 500 and wrong <= min(moving, len(known) - moving) / 3

    # The stored model also serves a table that has no earlier points to learn from.
    table = spark.read.parquet(f"{data_dir}/sf0.01/sensor_points.parquet").where("time >= timestamp'2025-10-27 00:00:00'")
    table.withColumn("motion", F.lit(None).cast("int")).write.parquet(f"{scratch}/sensor_points.parquet")
    again = sensors.presence_estimate(spark, scratch, model=f"{scratch}/model").collect()
    key = lambda r: (r.device_id, r.location, r.time)
    assert {key(r): r.presence for r in again} == {key(r): r.presence for r in rows}
    assert {r.presence for r in sensors.presence_estimate(spark, scratch).collect()} == {0.5}
