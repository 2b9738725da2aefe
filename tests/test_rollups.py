"""Streamed summaries equal those of the merged batch result, however late messages come."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pointstream.operators import series as S
from pointstream.plans import store_jobs
from pointstream.schema import FIELDS, MEASUREMENT
from pointstream.sources.store import read_points
from pointstream.sources.versions import PointVersions
from pointstream.streaming import rollups as R


def test_late_messages_correct_every_bucket(spark, data_dir, scratch):
    tables, landing = f"{data_dir}/odd", f"{scratch}/landing"
    log = spark.read.parquet(f"{tables}/sensor_messages.parquet")
    store = PointVersions(spark, f"{scratch}/store")
    store.start(read_points(spark, f"{tables}/sensor_points.parquet"))
    run = lambda: R.start_rollups(spark, landing, store.root, f"{scratch}/rollups", f"{scratch}/ckpt").awaitTermination()
    for n in range(3):  # any order, and a restart after each part
        log.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == n).coalesce(1).write.mode("append").parquet(landing)
        run()
    run()
    got = {(r.width_seconds, r.metric, r.bucket): (r.n, r.mean, r.minimum, r.maximum) for r in R.read_rollups(spark, f"{scratch}/rollups").collect()}

    merged = store_jobs.upsert_points(spark, tables).where(F.col("measurement") == MEASUREMENT)
    values = merged.unpivot("time", [F.col(f).cast("double").alias(f) for f in FIELDS], "metric", "value").where("value IS NOT NULL")
    want = {}
    for width in R.WIDTHS:
        start = F.window("time", f"{width} seconds").start
        found = values.groupBy("metric", start.alias("bucket")).agg(F.count("*"), F.avg("value"), F.min("value"), F.max("value"))
        want |= {(width, r[0], r[1]): tuple(r)[2:] for r in found.collect()}
    assert got.keys() == want.keys()
    for key, (n, mean, low, high) in want.items():
        assert (got[key][0], *got[key][2:]) == (n, low, high) and got[key][1] == pytest.approx(mean, rel=1e-9)

    start, end = "2025-10-10 00:00:00", "2025-11-20 23:59:59.999999"
    trend = R.rollup_trend(spark, f"{scratch}/rollups", "co2", start, end, 1100)
    plain = S.fill_null_buckets(store.points(), "co2", start, end, 3600)
    close = lambda rows: {r.bucket: r.value and round(r.value, 6) for r in rows.collect()}
    assert {r.width_seconds for r in trend.collect()} == {3600} and close(trend) == close(plain)
