"""Fleet views over the point store: per-device and per-location reports.

Grouping by device is where skew bites (one device can send a large share of
all points), so every per-device aggregate here is an ordinary ``groupBy``
with map-side partial aggregation: a hot device is reduced inside each task
before the shuffle and never reaches one task whole. Per-device windows run
only over data bounded by the bucket grid, never over raw points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.functions.bands import DOCUMENTED_RANGES, STATUS_METRICS, STATUS_STEPS, band_expr, metric_band_expr
from pointstream.functions.time import bucket_start, duration_micros, epoch_micros, grid_bounds, utc_date
from pointstream.operators import series as S
from pointstream.operators.merge import compact_points
from pointstream.plans import params as P
from pointstream.schema import FIELDS, MEASUREMENT
from pointstream.session import configure_job
from pointstream.sources.store import filter_time_range, read_points


def _points(spark: SparkSession, tables: str, points_path: str | None = None) -> DataFrame:
    configure_job(spark)
    return read_points(spark, points_path or P.table(tables, "sensor_points"))


def _measurement(points: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    return points.where(F.col("measurement") == F.lit(measurement))


def device_last_seen(spark, tables, as_of=P.AS_OF, points_path=None):
    """Per device: first and last point time, merged point count, whole minutes silent at ``as_of``.

    Merged points are the distinct (location, time) of a device, so the
    merge needs no field values: a distinct on the series key (copies
    collapse map-side), then a per-device aggregate.
    """
    series = _measurement(_points(spark, tables, points_path)).select("device_id", "location", "time").distinct()
    per_device = series.groupBy("device_id").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("points"),
    )
    silent = F.floor((F.lit(epoch_micros(as_of)) - F.unix_micros("last_time")) / F.lit(60_000_000)).cast("long")
    return per_device.withColumn("silent_minutes", silent)


def device_gaps(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Per device: grid buckets of the range without any of its points, and the longest such run.

    Every device with an ``iot_data`` point anywhere is listed. Occupied
    buckets are found with a distinct per device and bucket (at most one row
    per grid bucket each), and runs of empty buckets from the gaps between
    consecutive occupied buckets.
    """
    points = _measurement(_points(spark, tables, points_path))
    width = duration_micros(every)
    lo, hi = grid_bounds(start, end, width)
    n = hi - lo + 1
    devices = points.select("device_id").distinct()
    in_range = filter_time_range(points, start, end)
    occupied = in_range.select(
        "device_id", (F.floor(F.unix_micros("time") / F.lit(width)) - F.lit(lo)).cast("long").alias("idx")
    ).distinct()
    by_device = Window.partitionBy("device_id").orderBy("idx")
    gaps = occupied.withColumn("gap", F.col("idx") - F.lag("idx").over(by_device) - 1)
    stats = gaps.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("occupied"),
        F.min("idx").alias("first_idx"),
        F.max("idx").alias("last_idx"),
        F.max("gap").alias("inner_gap"),
    )
    joined = devices.join(stats, "device_id", "left")
    longest = F.when(
        F.col("occupied").isNull(), F.lit(n)
    ).otherwise(
        F.greatest(F.col("first_idx"), F.lit(n - 1) - F.col("last_idx"), F.coalesce(F.col("inner_gap"), F.lit(0)))
    )
    return joined.select(
        "device_id",
        F.lit(n).cast("long").alias("buckets"),
        (F.lit(n) - F.coalesce(F.col("occupied"), F.lit(0))).cast("long").alias("empty_buckets"),
        longest.cast("long").alias("longest_gap"),
    )


def device_battery_latest(spark, tables, points_path=None):
    """Per device: the latest merged point time with a battery level, and that level.

    Ties at that time (several locations) take the largest value.
    """
    points = _measurement(_points(spark, tables, points_path))
    merged = compact_points(points.select("measurement", "time", "device_id", "location", "seq", "battery_level"), ["battery_level"])
    present = merged.where(F.col("battery_level").isNotNull())
    latest = present.groupBy("device_id").agg(F.max(F.struct("time", "battery_level")).alias("_l"))
    return latest.select("device_id", F.col("_l.time").alias("time"), F.col("_l.battery_level").alias("battery_level"))


def active_devices_approx(spark, tables, every=P.HOURLY, points_path=None, relative_error=0.01):
    """Approximate distinct reporting devices per hour (HyperLogLog++), over the whole store."""
    points = _measurement(_points(spark, tables, points_path))
    width = duration_micros(every)
    hourly = points.groupBy(bucket_start("time", width).alias("bucket")).agg(
        F.approx_count_distinct("device_id", relative_error).cast("double").alias("devices")
    )
    return hourly


def metric_quantiles_approx(spark, tables, field="temperature", every=P.HOURLY, points_path=None, accuracy=10_000):
    """Per hour: count, approximate median and 95th percentile of a field beside nothing else.

    Points are merged first; ``percentile_approx`` keeps a bounded sketch per
    bucket, so no bucket's values are gathered in one place.
    """
    points = _measurement(_points(spark, tables, points_path))
    merged = compact_points(points.select("measurement", "time", "device_id", "location", "seq", field), [field])
    values = merged.where(F.col(field).isNotNull())
    width = duration_micros(every)
    q = values.groupBy(bucket_start("time", width).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(field, [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("bucket", F.lit(field).alias("metric"), "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def device_bucket_mean(spark, tables, field="temperature", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Bucket means of a field per device (a device's locations pooled)."""
    return S.bucket_mean(_points(spark, tables, points_path), field, start, end, every, by=("device_id",))


def location_bucket_mean(spark, tables, field="co2", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Bucket means of a field per location, pooled over the devices there."""
    return S.bucket_mean(_points(spark, tables, points_path), field, start, end, every, by=("location",))


def _group_status(points: DataFrame, by: str, field: str, start, end, every) -> DataFrame:
    merged = S.monitored_points(points, start, end, [field])
    wide = S.bucket_means(merged, [field], every, by=(by,))
    present = F.when(F.col(field).isNotNull(), F.col("bucket"))
    latest = wide.groupBy(by).agg(F.max(present).alias("bucket"), F.max_by(F.col(field), present).alias("value"))
    base, steps = STATUS_STEPS[field]
    return latest.select(by, "bucket", "value", band_expr(F.col("value"), base, steps).alias("band"))


def device_status(spark, tables, field="temperature", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Per device with points in the range: latest temperature bucket mean and its band."""
    return _group_status(_points(spark, tables, points_path), "device_id", field, start, end, every)


def location_status(spark, tables, field="co2", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Per location with points in the range: latest CO2 bucket mean and its band."""
    return _group_status(_points(spark, tables, points_path), "location", field, start, end, every)


def threshold_alerts(spark, tables, start=P.HISTORY_START, end=P.HISTORY_END, every=P.HOURLY, points_path=None):
    """Buckets where a status metric moves into a different band than its previous non-null bucket.

    The window runs per metric over the gap-filled series, whose size is
    fixed by the range and width, not by the data.
    """
    metrics = list(STATUS_METRICS)
    filled = S.multi_series(_points(spark, tables, points_path), {m: m for m in metrics}, start, end, every)
    banded = filled.where(F.col("value").isNotNull())
    banded = banded.withColumn("band", metric_band_expr(F.col("metric"), F.col("value")))
    previous = F.lag("band").over(Window.partitionBy("metric").orderBy("bucket"))
    changes = banded.withColumn("previous_band", previous)
    return changes.where(F.col("previous_band").isNotNull() & (F.col("band") != F.col("previous_band"))).select(
        "metric", "bucket", "value", "band", "previous_band"
    )


def _field_stats(fields):
    """Array of per-field stat structs, to be inlined into one row per field."""
    return F.array(
        *[
            F.struct(
                F.lit(f).alias("metric"),
                F.col(f"{f}__n").alias("n"),
                F.col(f"{f}__mean").alias("mean"),
                F.col(f"{f}__min").alias("min"),
                F.col(f"{f}__max").alias("max"),
            )
            for f in fields
        ]
    )


def device_hourly_rollup(spark, tables, every=P.HOURLY, points_path=None):
    """Per device, hour and field: count, mean, minimum and maximum of merged values.

    A downsampled table for long-range views: one aggregate over the merged
    store (map-side partial), then one row per field with values.
    """
    points = _measurement(_points(spark, tables, points_path))
    merged = compact_points(points.drop("processed_time", "date"))
    width = duration_micros(every)
    aggs = []
    for f in FIELDS:
        value = F.col(f).cast("double")
        aggs += [F.count(value).alias(f"{f}__n"), F.avg(value).alias(f"{f}__mean"),
                 F.min(value).alias(f"{f}__min"), F.max(value).alias(f"{f}__max")]
    wide = merged.groupBy("device_id", bucket_start("time", width).alias("bucket")).agg(*aggs)
    long = wide.select("device_id", "bucket", F.inline(_field_stats(FIELDS)))
    return long.where(F.col("n") > 0)


def out_of_range_readings(spark, tables, points_path=None):
    """Per UTC day and field: merged readings, and how many fall below or above the documented range.

    A data-quality report only; out-of-range readings are real and stay in the store.
    """
    points = _measurement(_points(spark, tables, points_path))
    merged = compact_points(points.drop("processed_time", "date"), list(DOCUMENTED_RANGES))
    aggs = []
    for f, (low, high) in DOCUMENTED_RANGES.items():
        aggs += [
            F.count(f).alias(f"{f}__n"),
            F.count_if(F.col(f) < F.lit(float(low))).alias(f"{f}__below"),
            F.count_if(F.col(f) > F.lit(float(high))).alias(f"{f}__above"),
        ]
    daily = merged.groupBy(utc_date("time").alias("date")).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("metric"),
                F.col(f"{f}__n").alias("readings"),
                F.col(f"{f}__below").alias("below"),
                F.col(f"{f}__above").alias("above"),
            )
            for f in DOCUMENTED_RANGES
        ]
    )
    return daily.select("date", F.inline(rows)).where(F.col("readings") > 0)


def battery_drain(spark, tables, points_path=None):
    """Per device: battery readings, their time span, and the least-squares drain rate in percent per hour.

    A negative rate is a draining battery; with the latest level it tells
    which devices need attention first. Pure aggregates over merged points
    (``regr_slope`` is partial per task), so a busy device never lands whole
    in one task.
    """
    points = _measurement(_points(spark, tables, points_path))
    merged = compact_points(points.select("measurement", "time", "device_id", "location", "seq", "battery_level"),
                            ["battery_level"])
    present = merged.where(F.col("battery_level").isNotNull())
    hours = F.unix_micros("time") / F.lit(3_600_000_000)
    return present.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.regr_slope(F.col("battery_level"), hours).alias("percent_per_hour"),
    )


def motion_sessions(spark, tables, pause=P.MOTION_PAUSE, points_path=None):
    """Periods of activity per location: runs of motion readings with no longer pause than ``pause`` between them.

    Readings in one time bucket as wide as the pause always share a session,
    so they are reduced to bucket ends first. The window that finds the
    pauses sees one row per bucket, however busy a location is.
    """
    points = _measurement(_points(spark, tables, points_path))
    merged = compact_points(points.select("measurement", "time", "device_id", "location", "seq", "motion"), ["motion"])
    width = duration_micros(pause)
    by_device = merged.where("motion = 1").groupBy("location", bucket_start("time", width).alias("bucket"), "device_id").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n")
    )
    buckets = by_device.groupBy("location", "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("location").orderBy("bucket")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = buckets.withColumn("begins", F.when(F.coalesce(idle > width, F.lit(True)), F.col("first")))
    sessions = begun.select("location", "bucket", F.last("begins", ignorenulls=True).over(in_order).alias("start_time"))
    return by_device.join(sessions, ["location", "bucket"]).groupBy("location", "start_time").agg(
        F.max("last").alias("end_time"), F.sum("n").alias("readings"), F.count_distinct("device_id").alias("devices")
    )
