"""Hand-sized cases for bucketing, gap filling, bands, labels and merging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from pointstream.operators import series as S
from pointstream.operators.merge import compact_points, merge_points, upsert_merge
from pointstream.plans.dashboard import status_board_of
from pointstream.schema import FIELDS, POINT

T0 = dt.datetime(2024, 1, 1)


def _point(sec, seq=0, device="d1", location="lab", measurement="iot_data", **fields):
    values = {f: None for f in FIELDS} | fields
    for f in FIELDS:
        if values[f] is not None:
            values[f] = int(values[f]) if f == "motion" else float(values[f])
    t = T0 + dt.timedelta(seconds=sec)
    return Row(measurement=measurement, time=t, device_id=device, location=location, **values,
               seq=seq, processed_time=t, date=t.date())


def _points(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in POINT.fieldNames()) for r in rows], POINT)


def _hand_table(spark):
    rows = [
        _point(0, 1, temperature=19, humidity=40, air_quality=50, co2=400, motion=0),
        _point(9, 2, temperature=21, humidity=60, air_quality=100, co2=600, motion=0),
        _point(10, 3, temperature=30, humidity=70, air_quality=150, motion=1),
        _point(30, 4, temperature=24, motion=0),
        _point(35, 5, temperature=26, air_quality=49.5, motion=1),
        _point(46, 6, temperature=99, humidity=99, air_quality=99, co2=999, motion=1),
    ]
    return _points(spark, rows)


def test_gap_filled_series(spark):
    series = S.fill_null_buckets(_hand_table(spark), "temperature", T0, T0 + dt.timedelta(seconds=45), "10 seconds")
    got = [(r.bucket, r.value) for r in series.orderBy("bucket").collect()]
    want = [(T0 + dt.timedelta(seconds=s), v) for s, v in [(0, 20.0), (10, 30.0), (20, None), (30, 25.0), (40, None)]]
    assert got == want


def test_status_bands_and_labels(spark):
    board = status_board_of(_hand_table(spark), T0, T0 + dt.timedelta(seconds=45), "10 seconds")
    got = {r.metric: (r.bucket, r.value, r.band, r.label) for r in board.collect()}
    b = lambda s: T0 + dt.timedelta(seconds=s)
    assert got == {
        "temperature": (b(30), 25.0, "yellow", None),
        "humidity": (b(10), 70.0, "blue", None),
        "air_quality": (b(30), 49.5, "green", None),
        "co2": (b(0), 500.0, "yellow", None),
        "motion": (b(30), 0.5, "red", None),
    }


def test_empty_range_gives_null_grid_and_null_status(spark):
    late = T0 + dt.timedelta(days=10)
    board = status_board_of(_hand_table(spark), late, late + dt.timedelta(seconds=45), "10 seconds")
    rows = board.collect()
    assert len(rows) == 5 and all(r.value is None and r.band is None and r.bucket is None for r in rows)
    series = S.fill_null_buckets(_hand_table(spark), "co2", late, late + dt.timedelta(seconds=45), "10 seconds")
    assert series.count() == 5 and series.where("value IS NOT NULL").count() == 0


def test_exact_labels_only(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.4,), (None,)], "value double")
    from pointstream.operators.status import map_value_labels

    assert [r.label for r in map_value_labels(df).collect()] == ["No Motion", "Motion Detected", None, None]


def test_compact_newest_field_wins_and_is_idempotent(spark):
    rows = [_point(0, 1, temperature=20, humidity=50), _point(0, 2, temperature=21), _point(0, 2, temperature=21)]
    merged = compact_points(_points(spark, rows))
    (row,) = merged.collect()
    assert (row.temperature, row.humidity, row.seq) == (21.0, 50.0, 2)
    again = compact_points(merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_compact_tie_on_seq_takes_larger_value(spark):
    rows = [_point(0, 5, temperature=20), _point(0, 5, temperature=22), _point(0, 4, temperature=30)]
    (row,) = compact_points(_points(spark, rows)).collect()
    assert row.temperature == 22.0


def test_tags_compare_exactly(spark):
    rows = [_point(0, 1, location="Lab", co2=1), _point(0, 2, location="lab ", co2=2), _point(0, 3, location="lab", co2=3)]
    assert compact_points(_points(spark, rows)).count() == 3


def test_merge_by_arrival_order(spark):
    base = [_point(0, 10, temperature=1, humidity=1), _point(0, 3, temperature=2), _point(0, 7, co2=5)]
    df = _points(spark, base)
    arrivals = {10: (T0, 0), 3: (T0 + dt.timedelta(seconds=5), 0), 7: (T0 + dt.timedelta(seconds=5), 1)}
    from pyspark.sql import types as T

    schema = T.StructType([*POINT.fields, T.StructField("arrival_time", T.TimestampType()),
                           T.StructField("partition", T.IntegerType())])
    with_order = spark.createDataFrame([(*r, *arrivals[r.seq]) for r in df.collect()], schema)
    (row,) = merge_points(with_order).collect()
    assert (row.temperature, row.humidity, row.co2, row.seq, row.partition) == (2.0, 1.0, 5.0, 7, 1)


def test_upsert_new_points_win_and_replay_changes_nothing(spark):
    stored = _points(spark, [_point(0, 100, temperature=1, humidity=1)])
    new = _points(spark, [_point(0, 5, temperature=9)])
    new = new.selectExpr("*", "time AS arrival_time", "0 AS partition")
    once = upsert_merge(stored, new)
    (row,) = once.collect()
    assert (row.temperature, row.humidity, row.seq) == (9.0, 1.0, 5)
    twice = upsert_merge(once, new)
    assert [tuple(r)[:13] for r in twice.collect()] == [tuple(r)[:13] for r in once.collect()]


def test_auto_width():
    assert S.choose_width_seconds("2025-10-06 00:00:00", "2025-11-03 00:00:00", 1000) == 3600
    assert S.choose_width_seconds("2025-10-06 00:00:00", "2025-10-06 00:10:00", 1000) == 1
    assert S.choose_width_seconds("2000-01-01", "2025-01-01", 1000) % 86400 == 0

