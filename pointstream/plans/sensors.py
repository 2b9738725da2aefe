"""Jobs on how sensors behave over long times and together: drift, shape of a history, conditions at one place."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.functions.time import ts_lit
from pointstream.operators.merge import compact_points
from pointstream.operators.presence import SIGNS, learn_presence, presence
from pointstream.operators.shape import keep_shape
from pointstream.plans import params as P
from pointstream.schema import FIELDS, MEASUREMENT, SERIES_KEY, UNKNOWN_TAG
from pointstream.session import complete_tables, configure_job, run_dir
from pointstream.sources.store import read_points

# What a place is like; motion and battery level are no such conditions.
CONDITIONS = tuple(f for f in FIELDS if f not in ("motion", "battery_level"))
HOUR_MICROS = 3_600_000_000
# Days from which a sensor's usual offset is learned.
BASELINE_DAYS = 14
# Deviations that count as noise each day, and their sum that counts as a drift.
SLACK, ALARM = 0.5, 5.0
# Presence is learned from points before this time.
PRESENCE_SINCE = "2025-10-27 00:00:00"


def merged_points(spark: SparkSession, tables: str, fields) -> DataFrame:
    configure_job(spark)
    points = read_points(spark, P.table(tables, "sensor_points")).where(F.col("measurement") == MEASUREMENT)
    return compact_points(points.select(*SERIES_KEY, "seq", *fields), fields)


def peak_keeping_trend(spark, tables, field="temperature", most=50):
    """Each device's history of a field in few real readings that keep its shape and extremes."""
    return keep_shape(merged_points(spark, tables, [field]), field, most)


def conditions_at_motion(spark, tables):
    """Every motion reading with the latest conditions measured at its location by any device.

    Values are carried forward within one location and hour at a time. What the hours before
    leave comes from one row per location and hour, so a busy location spreads over many tasks.
    """
    points = merged_points(spark, tables, ["motion", *CONDITIONS]).where(F.col("location") != UNKNOWN_TAG)
    at_place = points.groupBy("location", "time").agg(*[F.max(c).alias(c) for c in CONDITIONS])
    at_place = at_place.withColumn("hour", F.floor(F.unix_micros("time") / HOUR_MICROS))
    last = lambda c, window: F.last(c, ignorenulls=True).over(window)

    hours = at_place.groupBy("location", "hour").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("time"))).alias(c) for c in CONDITIONS])
    before = Window.partitionBy("location").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("location", "hour", *[last(c, before).alias(f"before_{c}") for c in CONDITIONS])

    in_hour = Window.partitionBy("location", "hour").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    latest = at_place.select("location", "hour", "time", *[last(c, in_hour).alias(c) for c in CONDITIONS]).join(hours, ["location", "hour"])
    latest = latest.select("location", "time", *[F.coalesce(c, f"before_{c}").alias(c) for c in CONDITIONS])
    motions = points.where("motion IS NOT NULL").select("location", "device_id", "time", "motion")
    return motions.join(latest, ["location", "time"]).select("location", "device_id", "time", "motion", *CONDITIONS)


def drifts(offsets: pd.DataFrame) -> pd.DataFrame:
    """Drifts of one device and field, from one offset per day."""
    offsets = offsets.sort_values("date")
    usual, later = offsets["offset"][:BASELINE_DAYS], offsets[BASELINE_DAYS:]
    found, up, down = [], 0.0, 0.0
    # Equal offsets can have a tiny deviation from rounding.
    if len(later) and usual.nunique() > 1:
        for date, z in zip(later["date"], (later["offset"] - usual.mean()) / usual.std()):
            up, down = max(0.0, up + z - SLACK), max(0.0, down - z - SLACK)
            if max(up, down) > ALARM:
                found.append((date, "up" if up > down else "down", max(up, down)))
                up = down = 0.0
    rows = pd.DataFrame(found, columns=["date", "direction", "score"])
    return rows.assign(metric=offsets["metric"].iloc[0], device_id=offsets["device_id"].iloc[0])


def sensor_drift(spark, tables):
    """Days on which a sensor has drifted away from the rest of the fleet, by cumulative sums of its daily offset."""
    points = merged_points(spark, tables, CONDITIONS).where(F.col("device_id") != UNKNOWN_TAG)
    values = points.unpivot(["device_id", "date"], list(CONDITIONS), "metric", "value").where("value IS NOT NULL")
    levels = values.groupBy("metric", "device_id", "date").agg(F.median("value").alias("level"))
    fleet = levels.groupBy("metric", "date").agg(F.median("level").alias("fleet"))
    offsets = levels.join(fleet, ["metric", "date"]).select("metric", "device_id", "date", (F.col("level") - F.col("fleet")).alias("offset"))
    return offsets.groupBy("metric", "device_id").applyInPandas(drifts, "metric string, device_id string, date date, direction string, score double")


def presence_estimate(spark, tables, since=PRESENCE_SINCE, model: str | None = None):
    """For every point from ``since`` on, how likely somebody is present, learned from motion readings before it.

    The model is stored in the folder ``model``; one that is there already is applied without learning again.
    """
    points = merged_points(spark, tables, ["motion", *SIGNS])
    model = model or run_dir(spark, "presence-model")
    if not complete_tables(spark, model):
        learn_presence(points.where(F.col("time") < ts_lit(since))).coalesce(1).write.parquet(f"{model}/weights")
    estimate = presence(spark.read.parquet(f"{model}/weights"))
    return points.where(F.col("time") >= ts_lit(since)).select("device_id", "location", "time", "motion", estimate.alias("presence"))
