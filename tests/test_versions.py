"""The versioned point store: every version stays whole, whatever was written since."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointstream.operators import ingest as I
from pointstream.operators.merge import compact_points, upsert_merge
from pointstream.plans import store_jobs
from pointstream.schema import FIELDS, POINT_COLUMNS, SERIES_KEY
from pointstream.sources.log import read_messages
from pointstream.sources.store import filter_time_range, read_points
from pointstream.sources.versions import PointVersions

COLUMNS = [c for c in POINT_COLUMNS if c != "processed_time"]


def rows(points):
    return Counter(map(tuple, points.select(*COLUMNS).collect()))


def files(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(root) for name in names}


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return read_points(spark, f"{data_dir}/odd/sensor_points.parquet")


@pytest.fixture(scope="module")
def logged(spark, data_dir):
    log = read_messages(spark, f"{data_dir}/odd/sensor_messages.parquet")
    return I.stamp_processing_time(I.envelope_to_points(log, carry=("arrival_time", "partition"))).cache()


def test_any_portions_in_any_order_give_the_same_points(spark, history, logged, scratch):
    store = PointVersions(spark, f"{scratch}/store")
    assert store.points().count() == 0
    store.start(history)
    want = [rows(compact_points(history))]
    merged = []
    for n in (2, 0, 1):
        part = logged.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == n)
        merged.append(part)
        before = files(scratch)
        store.add(part, f"part{n}")
        store.add(part, f"part{n}")
        after = files(scratch)
        assert before.items() <= after.items()
        so_far = merged[0]
        for more in merged[1:]:
            so_far = so_far.unionByName(more)
        want.append(rows(upsert_merge(history, so_far)))
    store.fold(parts_per_fold=2)
    assert want[3] == rows(store.points()) == rows(store.points(4))
    assert len(store.parts()) < len(store.parts(3))
    for version in range(4):
        assert rows(store.points(version)) == want[version]
    store.restore(1)
    assert rows(store.points()) == want[1]


def test_a_range_reads_its_own_dates_only(spark, history, logged, scratch):
    store = PointVersions(spark, f"{scratch}/store")
    store.start(history)
    store.add(logged)
    start, end = "2025-11-02 12:00:00", "2025-11-03 12:00:00"
    got = store.points(start=start, end=end)
    assert rows(got) == rows(filter_time_range(store.points(), start, end))
    assert {name.rsplit("date=", 1)[1][:10] for name in got.inputFiles()} == {"2025-11-02", "2025-11-03"}


def test_an_unfinished_version_is_not_seen(spark, history, scratch):
    store = PointVersions(spark, f"{scratch}/store")
    store.start(history.limit(10))
    os.makedirs(f"{scratch}/store/versions/000000001-0-cut")
    assert list(store.versions()) == [0]
    store.add(history.limit(1).withColumn("device_id", F.lit("new")), "cut")
    assert list(store.versions()) == [0, 1] and store.points().where("device_id = 'new'").count() == 1


def test_comparing_versions_does_not_gather_a_write_in_one_task(spark, history, logged, scratch):
    store = PointVersions(spark, f"{scratch}/store")
    store.start(history)
    store.add(logged)
    plan = store.changes()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert plan.count("hashpartitioning(measurement") == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_changes_of_daily_portions(spark, data_dir, folder, scratch):
    tables, root = f"{data_dir}/{folder}", f"{scratch}/store"
    got = [tuple(r) for r in store_jobs.point_store_versions(spark, tables, out=root).orderBy("version").collect()]
    store = PointVersions(spark, root)
    assert [r[0] for r in got] == list(store.versions()) and len(got) > 20
    key = [SERIES_KEY.index(c) for c in SERIES_KEY]
    read = lambda v: {tuple(r)[: len(key)]: tuple(r)[len(key) :] for r in store.points(v).select(*SERIES_KEY, *FIELDS).collect()}
    for number in (0, 1, 2, len(got) - 1):
        now, before = read(number), read(number - 1) if number else {}
        changed = sum(k in before and before[k] != v for k, v in now.items())
        assert got[number][2:] == (len(now), len(now.keys() - before.keys()), changed)
    assert got[0][1] is None and sorted(r[1] for r in got[1:]) == [r[1] for r in got[1:]]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_repaired_tags_have_one_spelling_each(spark, data_dir, history, folder, scratch):
    tables, path = f"{data_dir}/{folder}", f"{scratch}/repaired"
    writes = [*read_points(spark, f"{tables}/sensor_points.parquet").collect(), *store_jobs.log_points(spark, tables).collect()]
    repaired = store_jobs.repair_tag_spellings(spark, tables, out=path)
    got = {tuple(r)[:4] for r in repaired.select("measurement", "device_id", "location", "time").collect()}
    keep = {}
    for tag in ("device_id", "location"):
        groups = {}
        for spelling, n in Counter(w[tag] for w in writes).items():
            groups.setdefault(spelling.strip().lower().replace("-", "_"), []).append((-n, spelling))
        keep |= {(tag, s): min(group)[1] for group in groups.values() for _, s in group}
    assert got == {(w.measurement, keep["device_id", w.device_id], keep["location", w.location], w.time) for w in writes}
    assert repaired.count() == len(got)
    listed = {(r.tag, r.spelling): r.keep for r in spark.read.parquet(f"{path}-spellings").collect()}
    assert listed == {k: v for k, v in keep.items() if k[1] != v}
