"""Jobs on the point store itself: write, scan, range filter, series and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.functions.time import utc_date
from pointstream.operators import ingest as I
from pointstream.operators import series as S
from pointstream.operators.merge import compact_points, upsert_merge
from pointstream.operators.publish import line_protocol
from pointstream.plans import params as P
from pointstream.plans.audit import spellings_to_replace
from pointstream.schema import MEASUREMENT, PARTITION_COLUMNS, TAGS
from pointstream.session import configure_job, run_dir, shuffle_partitions_for
from pointstream.sources import store
from pointstream.sources.line_protocol import merge_lines, parse_lines
from pointstream.sources.log import read_messages
from pointstream.sources.versions import PointVersions

# Stored bytes per task that compares versions; sorted in memory, writes take many times the room.
BYTES_PER_COMPARING_TASK = 16 * 1024 * 1024


def _points(spark: SparkSession, tables: str, points_path: str | None = None) -> DataFrame:
    configure_job(spark)
    return store.read_points(spark, points_path or P.table(tables, "sensor_points"))


def write_points(spark, tables, out: str | None = None):
    """Writes every stored point to a new table partitioned by measurement and date; reads it back."""
    path = out or run_dir(spark, "points")
    store.write_points(_points(spark, tables), path)
    return store.read_points(spark, path)


def scan_measurement(spark, tables, measurement=MEASUREMENT, fields=("temperature", "humidity")):
    """Time, tags and the named fields of one measurement, nothing merged."""
    return store.scan_measurement(_points(spark, tables), measurement, list(fields))


def filter_time_range(spark, tables, start=P.REPORT_START, end=P.REPORT_END, points_path=None):
    """Stored points with ``start <= time <= end``; on a partitioned store, dates are pruned."""
    return store.filter_time_range(_points(spark, tables, points_path), start, end)


def multi_series(spark, tables, aliases=None, start=P.REPORT_START, end=P.REPORT_END, every=P.REPORT_EVERY):
    """Several aliased field series on one grid from one pass (default: pressure, light, CO2)."""
    aliases = aliases or {"pressure": "P", "light": "L", "co2": "CO2"}
    return S.multi_series(_points(spark, tables), aliases, start, end, every)


def downsample(spark, tables, field="temperature", start=P.HISTORY_START, end=P.HISTORY_END, max_points=P.MAX_POINTS):
    """A gap-filled series whose bucket width is picked to fit the point budget."""
    return S.downsample(_points(spark, tables), field, start, end, max_points)


def export_line_protocol(spark, tables, out: str | None = None):
    """Bulk export of the compacted store as line-protocol text files; returns the lines."""
    lines = line_protocol(compact_points(_points(spark, tables)))
    path = out or run_dir(spark, "line_protocol")
    lines.write.mode("errorifexists").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def import_line_protocol(spark, lines: str, out: str | None = None):
    """Brings a database's line-protocol export, a folder of text files, into a new point table; returns it.

    Lines that give no point, such as comments and headings, are written as
    text to the folder ``out`` with ``-rejected`` added.
    """
    configure_job(spark)
    path = out or run_dir(spark, "imported")
    parsed = parse_lines(spark.read.text(lines).withColumnRenamed("value", "line"))
    points = merge_lines(parsed.where("is_point"))
    points.hint("rebalance", *PARTITION_COLUMNS).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path)
    parsed.where(~F.col("is_point")).select("line").write.mode("errorifexists").text(f"{path}-rejected")
    return spark.read.schema(points.schema).parquet(path).select(*points.columns)


def log_points(spark: SparkSession, tables: str) -> DataFrame:
    """Points of the message log with their place in it, ready to be merged into a store."""
    log = read_messages(spark, P.table(tables, "sensor_messages"))
    return I.stamp_processing_time(I.envelope_to_points(log, carry=("arrival_time", "partition")))


def upsert_points(spark, tables, out: str | None = None):
    """Merges points ingested from the log into the versioned store ``out``; returns its points.

    A new store starts with the stored history. An existing one gets one more version, and what it holds stays as it is.
    """
    history = _points(spark, tables)
    stored = PointVersions(spark, out or run_dir(spark, "upserted"))
    with shuffle_partitions_for(spark, P.table(tables, "sensor_points"), P.table(tables, "sensor_messages")):
        if not stored.versions():
            stored.start(history)
        stored.add(log_points(spark, tables))
    return stored.points()


def point_store_versions(spark, tables, out: str | None = None):
    """Merges the log into the history day by day of arrival, each day as a version; how each version differs from the one before.

    The versions stay in the versioned store ``out``, where any of them can be read or restored.
    """
    history = _points(spark, tables)
    stored = PointVersions(spark, out or run_dir(spark, "versions"))
    with shuffle_partitions_for(spark, P.table(tables, "sensor_points"), P.table(tables, "sensor_messages")):
        stored.start(history)
        stored.add_portions(log_points(spark, tables), utc_date("arrival_time"))
    with shuffle_partitions_for(spark, f"{stored.root}/layers", bytes_each=BYTES_PER_COMPARING_TASK):
        changes = stored.changes()
        changes = spark.createDataFrame(changes.collect(), changes.schema)  # one row per version
    up_to = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "version", F.col("write").try_cast("date").alias("landed"), F.sum("added").over(up_to).alias("points"), "added", "changed"
    )


def repair_tag_spellings(spark, tables, out: str | None = None):
    """Merges history and log under one spelling per device and location, into a new point table; returns its points.

    The replaced spellings are written beside it, to the folder ``out`` with ``-spellings`` added.
    """
    history, new = _points(spark, tables), log_points(spark, tables)
    path = out or run_dir(spark, "repaired")
    wrong = spellings_to_replace(history.select(*TAGS).unionByName(new.select(*TAGS)))
    wrong.write.mode("errorifexists").parquet(f"{path}-spellings")
    wrong = spark.read.schema(wrong.schema).parquet(f"{path}-spellings")

    def repaired(points: DataFrame) -> DataFrame:
        for tag in TAGS:
            keep = wrong.where(F.col("tag") == tag).select(F.col("spelling").alias(tag), "keep")
            points = points.join(keep, tag, "left").withColumn(tag, F.coalesce("keep", tag)).drop("keep")
        return points

    with shuffle_partitions_for(spark, P.table(tables, "sensor_points"), P.table(tables, "sensor_messages")):
        store.write_points(upsert_merge(repaired(history), repaired(new)), path, mode="errorifexists", rebalance=True)
    return store.read_points(spark, path).drop("seq", "processed_time")
