"""Approximate fleet views against exact answers, and the plans of stored range reads."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from pointstream.functions.time import bucket_start
from pointstream.operators.merge import compact_points
from pointstream.plans import fleet, ingest_jobs, store_jobs
from pointstream.sources.store import filter_time_range, read_points


def test_active_devices_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    approx = {r.bucket: r.devices for r in fleet.active_devices_approx(spark, tables).collect()}
    points = read_points(spark, f"{tables}/sensor_points.parquet").where("measurement = 'iot_data'")
    exact = {
        r.bucket: r.n
        for r in points.groupBy(bucket_start("time", 3_600_000_000).alias("bucket"))
        .agg(F.countDistinct("device_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_quantile_ranks_within_one_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r.bucket: r for r in fleet.metric_quantiles_approx(spark, tables).collect()}
    points = read_points(spark, f"{tables}/sensor_points.parquet").where("measurement = 'iot_data'")
    merged = compact_points(points).where("temperature IS NOT NULL")
    values = merged.groupBy(bucket_start("time", 3_600_000_000).alias("bucket")).agg(
        F.sort_array(F.collect_list("temperature")).alias("v")
    )
    exact = {r.bucket: r.v for r in values.collect()}
    assert got.keys() == exact.keys()
    for bucket, vals in exact.items():
        row = got[bucket]
        n = len(vals)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert any(abs(r - target) <= slack for r in ranks)


def test_stored_range_read_prunes_dates(spark, data_dir, scratch):
    store_jobs.write_points(spark, f"{data_dir}/sf0.01", out=f"{scratch}/store")
    stored = read_points(spark, f"{scratch}/store")
    ranged = filter_time_range(stored, "2025-10-20 00:07:00", "2025-10-22 00:07:00")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-10-20" in plan
    assert "PushedFilters" in plan and "GreaterThanOrEqual(time" in plan
    direct = filter_time_range(read_points(spark, f"{data_dir}/sf0.01/sensor_points.parquet"),
                               "2025-10-20 00:07:00", "2025-10-22 00:07:00")
    assert Counter(map(tuple, ranged.collect())) == Counter(map(tuple, direct.collect()))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = f"{data_dir}/odd"
    points = read_points(spark, f"{tables}/sensor_points.parquet")
    a = Counter(map(tuple, compact_points(points.repartition(1)).collect()))
    b = Counter(map(tuple, compact_points(points.repartition(13, "seq")).collect()))
    assert a == b


def test_late_arrivals_threshold(spark, data_dir):
    late = ingest_jobs.late_arrivals(spark, f"{data_dir}/odd")
    rows = late.collect()
    assert rows and all((r.kind == "late") == (r.lag_seconds > 900) for r in rows)
    assert all(abs(r.lag_seconds) > 900 for r in rows)


def _executed_plan(df) -> str:
    """The final adaptive plan of an executed query (without the initial plan AQE also prints)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_one_scan_for_multi_series_and_dashboard(spark, data_dir):
    from pointstream.plans import dashboard

    tables = f"{data_dir}/sf0.01"
    for job in (dashboard.trend_all_sensors, dashboard.dashboard_refresh):
        plan = _executed_plan(job(spark, tables))
        assert plan.count("FileScan parquet") == 1, job.__name__


def test_no_python_evaluation_in_batch_jobs(spark, data_dir):
    from pointstream.plans import dashboard

    tables = f"{data_dir}/sf0.01"
    jobs = [dashboard.status_board, dashboard.trend_all_sensors, fleet.device_gaps, fleet.threshold_alerts,
            fleet.device_hourly_rollup, ingest_jobs.messages_to_status, ingest_jobs.ingest_all_sources,
            ingest_jobs.replayed_records, ingest_jobs.late_arrivals]
    for job in jobs:
        plan = _executed_plan(job(spark, tables))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_battery_drain_matches_reference_sql(spark, data_dir):
    from compare import duck
    from pointstream.plans import fleet_sql

    for folder in ("sf0.01", "odd"):
        tables = f"{data_dir}/{folder}"
        got = {r.device_id: r for r in fleet.battery_drain(spark, tables).collect()}
        want = {r[0]: r for r in duck(tables).sql(fleet_sql.BATTERY_DRAIN_SQL).fetchall()}
        assert got.keys() == want.keys()
        for device, row in got.items():
            w = want[device]
            assert row.readings == w[1]
            assert row.first_time == w[2].replace(tzinfo=None) and row.last_time == w[3].replace(tzinfo=None)
            if w[4] is None:
                assert row.percent_per_hour is None
            else:
                assert math.isclose(row.percent_per_hour, w[4], rel_tol=1e-6, abs_tol=1e-9)


def test_shuffle_partitions_sized_from_input_and_restored(spark, data_dir):
    from pointstream.session import input_bytes, shuffle_partitions_for

    path = f"{data_dir}/sf0.1/sensor_messages.parquet"
    assert input_bytes(spark, path) > 0
    before = spark.conf.get("spark.sql.shuffle.partitions")
    import pointstream.session as session

    saved = session.BYTES_PER_SHUFFLE_PARTITION
    session.BYTES_PER_SHUFFLE_PARTITION = 1024
    try:
        with shuffle_partitions_for(spark, path):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) > int(before)
    finally:
        session.BYTES_PER_SHUFFLE_PARTITION = saved
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
