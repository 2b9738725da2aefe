"""The monitoring dashboard as Spark jobs over the point store.

Five status panels (latest bucket mean, band, label) and two trend panels
(several gap-filled series on one time axis). Every panel reads measurement
``iot_data`` over an inclusive range, merges writes per series and time,
and pools the means over all devices and locations.

Each job takes ``(spark, tables)`` where ``tables`` is the folder holding
``sensor_points.parquet`` (or any store path via ``points_path``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.bands import (
    ALL_SENSOR_ALIASES,
    STATUS_METRICS,
    STATUS_STEPS,
    TEMPERATURE_HUMIDITY_ALIASES,
)
from pointstream.functions.time import duration_micros, epoch_micros, from_epoch_micros, to_utc
from pointstream.operators import series as S
from pointstream.operators import status as ST
from pointstream.operators.status import status_of
from pointstream.plans import params as P
from pointstream.session import configure_job
from pointstream.sources.store import read_points


def _points(spark: SparkSession, tables: str, points_path: str | None) -> DataFrame:
    configure_job(spark)
    return read_points(spark, points_path or P.table(tables, "sensor_points"))


def status_board_of(points: DataFrame, start, end, every, metrics=STATUS_METRICS) -> DataFrame:
    """Status rows of several metrics from one scan: metric, bucket, value, band, label.

    The latest non-null bucket of a gap-filled series is the latest bucket
    holding a mean, so no grid is needed: scan, merge, per-bucket means, then
    one global aggregate.
    """
    metrics = list(metrics)
    merged = S.monitored_points(points, start, end, metrics)
    return ST.status_of_wide(S.bucket_means(merged, metrics, every), metrics)


def _single_status(spark, tables, metric, start, end, every, points_path, with_label=False) -> DataFrame:
    points = _points(spark, tables, points_path)
    rows = status_board_of(points, start, end, every, [metric])
    cols = ["metric", "bucket", "value", "band"] + (["label"] if with_label else [])
    return rows.select(*cols)


def status_temperature(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Current temperature (latest bucket mean) and its colour band."""
    return _single_status(spark, tables, "temperature", start, end, every, points_path)


def status_humidity(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Current humidity (latest bucket mean) and its colour band."""
    return _single_status(spark, tables, "humidity", start, end, every, points_path)


def status_air_quality(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Current air quality (latest bucket mean) and its colour band."""
    return _single_status(spark, tables, "air_quality", start, end, every, points_path)


def status_co2(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Current CO2 level (latest bucket mean) and its colour band."""
    return _single_status(spark, tables, "co2", start, end, every, points_path)


def status_motion(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Latest share of readings with motion, its band, and a label at exactly 0 or 1."""
    return _single_status(spark, tables, "motion", start, end, every, points_path, with_label=True)


def status_board(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """The five status panels from one scan and one merge."""
    return status_board_of(_points(spark, tables, points_path), start, end, every)


def status_now(spark, tables, now=P.AS_OF, lookback=P.NOW_LOOKBACK, every=P.NOW_EVERY, points_path=None):
    """The default view: the five status values over the last ``lookback`` before ``now``."""
    start = from_epoch_micros(epoch_micros(now) - duration_micros(lookback))
    return status_board_of(_points(spark, tables, points_path), start, to_utc(now), every)


def trend_temperature_humidity(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Temperature and humidity bucket means on one time axis, gaps kept, in series and time order."""
    series = S.multi_series(_points(spark, tables, points_path), TEMPERATURE_HUMIDITY_ALIASES, start, end, every)
    return series.orderBy("metric", "bucket")


def trend_all_sensors(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Bucket means of the eight sensor fields (not motion) on one time axis, gaps kept, in series and time order."""
    series = S.multi_series(_points(spark, tables, points_path), ALL_SENSOR_ALIASES, start, end, every)
    return series.orderBy("metric", "bucket")


def dashboard_refresh(spark, tables, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """All seven panels in one job, from one scan and one merge of the range.

    Every panel is cut from the same long series of all nine fields, so the
    scan, merge and bucket means are planned once and their exchange is
    reused by each panel. Status rows carry the panel name of their status
    query; trend rows carry their series alias as metric and no band or label.
    """
    points = _points(spark, tables, points_path)
    fields = list(dict.fromkeys([*STATUS_METRICS, *ALL_SENSOR_ALIASES]))
    merged = S.monitored_points(points, start, end, fields)
    wide = S.fill_grid(S.bucket_means(merged, fields, every), start, end, every)
    series = S.to_long(wide, {f: f for f in fields})
    status = status_of(series.where(F.col("metric").isin(list(STATUS_METRICS))))
    parts = [
        status.select(
            F.concat(F.lit("status_"), F.col("metric")).alias("panel"), "metric", "bucket", "value", "band", "label"
        )
    ]
    for panel, aliases in (
        ("trend_temperature_humidity", TEMPERATURE_HUMIDITY_ALIASES),
        ("trend_all_sensors", ALL_SENSOR_ALIASES),
    ):
        alias = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])[F.col("metric")]
        trend = series.where(F.col("metric").isin(list(aliases)))
        parts.append(
            trend.select(
                F.lit(panel).alias("panel"),
                alias.alias("metric"),
                "bucket",
                "value",
                F.lit(None).cast("string").alias("band"),
                F.lit(None).cast("string").alias("label"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def bucket_mean(spark, tables, field="temperature", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Mean of one field per bucket, pooled over all devices and locations."""
    return S.bucket_mean(_points(spark, tables, points_path), field, start, end, every)


def fill_null_buckets(spark, tables, field="temperature", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Every bucket of the range with the field's mean, NULL gaps kept."""
    return S.fill_null_buckets(_points(spark, tables, points_path), field, start, end, every)


def last_not_null(spark, tables, field="temperature", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """The field's latest non-null bucket mean over the range."""
    merged = S.monitored_points(_points(spark, tables, points_path), start, end, [field])
    return ST.latest_of_wide(S.bucket_means(merged, [field], every), [field])


def classify_thresholds(spark, tables, field="temperature", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Each bucket mean of the field's series with the band of its status steps."""
    series = S.fill_null_buckets(_points(spark, tables, points_path), field, start, end, every)
    base, steps = STATUS_STEPS[field]
    return ST.classify_thresholds(series, base, steps).select("bucket", "metric", "value", "band")


def map_value_labels(spark, tables, field="motion", start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY, points_path=None):
    """Each bucket mean of the field's series with its text label (motion 0 and 1)."""
    series = S.fill_null_buckets(_points(spark, tables, points_path), field, start, end, every)
    return ST.map_value_labels(series).select("bucket", "metric", "value", "label")
