"""The point store: an append-only Parquet table partitioned by measurement and date.

Range reads add a ``date`` predicate beside the ``time`` predicate, so a
stored table prunes whole date partitions and the Parquet reader skips row
groups by their ``time`` statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.time import ts_lit, utc_date_of
from pointstream.schema import PARTITION_COLUMNS, POINT, POINT_COLUMNS


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """The stored points with the fixed point schema, partition columns restored."""
    return spark.read.schema(POINT).parquet(path).select(*POINT_COLUMNS)


def filter_time_range(points: DataFrame, start, end, column: str = "time") -> DataFrame:
    """Points with ``start <= time <= end``, both ends inclusive.

    The matching ``date`` predicate lets a partitioned store skip dates.
    """
    cond = F.col(column).between(ts_lit(start), ts_lit(end))
    if column == "time" and "date" in points.columns:
        dates = F.col("date").between(F.lit(utc_date_of(start)), F.lit(utc_date_of(end)))
        cond = dates & cond
    return points.where(cond)


def scan_measurement(points: DataFrame, measurement: str, fields=None) -> DataFrame:
    """Time, tags and the named fields of one measurement (name compared exactly)."""
    cols = ["time", "device_id", "location", *(fields or [])]
    return points.where(F.col("measurement") == F.lit(measurement)).select(*cols)


def write_points(points: DataFrame, path: str, mode: str = "append", rebalance: bool = False,
                 checkpoint: str | None = None, trigger: str | None = None):
    """Writes points partitioned by measurement and date. An empty input writes no data file.

    Ingest writes straight from the scan (``rebalance=False``): each task
    writes its own files per date, and a log landed in arrival order gives
    each task few dates. Output of a merge is hash-partitioned on the series
    key, so every task would hold every date; ``rebalance=True`` first
    regroups rows by (measurement, date) with Spark's rebalance hint, which
    adaptive execution splits into evenly sized pieces for large dates, so
    the table gets a few files per date instead of one per task and date.

    A streaming DataFrame is appended through the file sink, whose commit
    log beside the data makes each micro-batch land exactly once; it needs a
    ``checkpoint`` and returns the started query (``trigger`` None: process
    what is available, then stop).
    """
    if points.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint location")
        writer = (
            points.select(*POINT_COLUMNS)
            .writeStream.format("parquet")
            .partitionBy(*PARTITION_COLUMNS)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
        return writer.start(path)
    if rebalance:
        points = points.hint("rebalance", *PARTITION_COLUMNS)
    (
        points.select(*POINT_COLUMNS)
        .write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return None
