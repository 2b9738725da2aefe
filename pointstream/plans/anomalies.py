"""Readings that stand far out from what the same device reported in the week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.functions.bands import DOCUMENTED_RANGES
from pointstream.operators.merge import compact_points
from pointstream.plans import params as P
from pointstream.schema import MEASUREMENT, SERIES_KEY
from pointstream.session import configure_job
from pointstream.sources.store import read_points

HOUR_MICROS = 3_600_000_000
BASELINE_HOURS = 7 * 24
MIN_BASELINE = 10
MAX_DEVIATIONS = 4

# How the summaries of two sets of values make up that of both.
SUMMARY = {"n": F.sum, "total": F.sum, "squares": F.sum, "low": F.min, "high": F.max}


def summary(window=None) -> list[Column]:
    """The summary columns merged over a group or a window."""
    merged = {name: merge(name) for name, merge in SUMMARY.items()}
    return [(column.over(window) if window else column).alias(name) for name, column in merged.items()]


def device_values(points: DataFrame) -> DataFrame:
    """Merged readings of known devices, one row per field, each with the summary of itself.

    Sums are taken of distances from the middle of the field's documented
    range, so that squares stay small and little is lost to rounding.
    """
    fields = list(DOCUMENTED_RANGES)
    known = points.where((F.col("measurement") == MEASUREMENT) & (F.col("device_id") != "unknown") & F.col("time").isNotNull())
    merged = compact_points(known.select(*SERIES_KEY, "seq", *fields), fields)
    middle = F.coalesce(*[F.when(F.col("metric") == f, F.lit((low + high) / 2)) for f, (low, high) in DOCUMENTED_RANGES.items()])
    values = merged.unpivot(["device_id", "location", "time"], fields, "metric", "value").where("value IS NOT NULL")
    values = values.withColumns({"middle": middle, "at": F.unix_micros("time")})
    distance = F.col("value") - F.col("middle")
    return values.withColumns({
        "hour": F.floor(F.col("at") / HOUR_MICROS),
        "n": F.lit(1), "total": distance, "squares": distance * distance, "low": F.col("value"), "high": F.col("value"),
    })


def with_baseline(values: DataFrame) -> DataFrame:
    """Adds ``recent``, ``between`` and ``oldest``: summaries of the three parts of each value's week before.

    The week is cut at full hours: earlier values of the same hour, the full
    hours before it, and the rest of the hour a week ago. Windows over values
    thus see one device, field and hour at a time, however much a device sends.
    """
    group = ["metric", "device_id"]
    in_hour = Window.partitionBy(*group, "hour")
    earlier = in_hour.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    full_hours = Window.partitionBy(*group).orderBy("hour").rangeBetween(1 - BASELINE_HOURS, -1)
    hours = values.groupBy(*group, "hour").agg(*summary()).select(*group, "hour", F.struct(*summary(full_hours)).alias("between"))
    found = values.withColumn("recent", F.struct(*summary(earlier))).join(hours, [*group, "hour"])

    # Each value also visits the hour a week ago, where it counts for nothing but sees what is no older than a week.
    visits = F.col("visits")
    carried = F.struct("location", "time", "value", "middle", "recent", "between")
    both = found.withColumn("visits", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        *group,
        F.when(visits, F.col("hour") - BASELINE_HOURS).otherwise(F.col("hour")).alias("hour"),
        F.when(visits, F.col("at") - BASELINE_HOURS * HOUR_MICROS).otherwise(F.col("at")).alias("at"),
        F.when(visits, carried).alias("visitor"),
        *[F.when(~visits, F.col(name)).alias(name) for name in SUMMARY],
    )
    not_older = in_hour.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.select(*group, "visitor", F.struct(*summary(not_older)).alias("oldest"))
    return seen.where("visitor IS NOT NULL").select(*group, "visitor.*", "oldest")


def sensor_anomalies(spark: SparkSession, tables: str, points_path: str | None = None) -> DataFrame:
    """Values more than four standard deviations off their device's mean of the week before.

    They show failing sensors or real incidents. A value is judged from ten
    earlier values on; if those are all equal, any other value is listed.
    Listed values count in later baselines. Points without a device or a time are left out.
    """
    configure_job(spark)
    judged = with_baseline(device_values(read_points(spark, points_path or P.table(tables, "sensor_points"))))
    parts = ("recent", "between", "oldest")
    n, total, squares = (sum(F.coalesce(f"{part}.{name}", F.lit(0)) for part in parts) for name in ("n", "total", "squares"))
    low, high = F.least(*[f"{part}.low" for part in parts]), F.greatest(*[f"{part}.high" for part in parts])
    judged = judged.withColumns({"baseline_n": n, "total": total, "squares": squares, "low": low, "high": high})
    judged = judged.where(F.col("baseline_n") >= MIN_BASELINE).withColumn("mean", F.col("total") / F.col("baseline_n"))
    deviation = F.sqrt((F.col("squares") - F.col("total") * F.col("mean")) / (F.col("baseline_n") - 1))
    far = F.abs(F.col("value") - F.col("middle") - F.col("mean")) > MAX_DEVIATIONS * deviation
    listed = judged.where(F.when(F.col("low") == F.col("high"), F.col("value") != F.col("low")).otherwise(far))
    return listed.select(
        "metric", "device_id", "location", "time", "value", (F.col("mean") + F.col("middle")).alias("baseline_mean"), "baseline_n"
    )
