"""Audits of the ingest: lost records, lost or wrong points, latency, and tags spelled in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointstream.functions.time import utc_date
from pointstream.operators import ingest as I
from pointstream.operators.merge import compact_points, merge_points
from pointstream.plans import params as P
from pointstream.schema import FIELDS, MEASUREMENT, PARTITION_COLUMNS, POINT_COLUMNS, SERIES_KEY, TAGS
from pointstream.session import configure_job, run_dir
from pointstream.sources.log import read_messages
from pointstream.sources.store import read_points

# Offsets looked at together when searching for gaps; a log partition is split into as many tasks as it has blocks.
OFFSETS_PER_BLOCK = 1_000_000
# Promised time from device to store.
PROMISED_MS = 5000


def offset_gaps(log: DataFrame, block: int = OFFSETS_PER_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Summaries of offset blocks, and the runs of offsets that no record holds between them.

    Gaps inside a block are found from its own offsets. Those across blocks
    are found from each block's ends, so no task sees a whole log partition.
    """
    numbered = log.select("topic", "partition", "offset", F.floor(F.col("offset") / block).alias("block")).distinct()
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    blocks = numbered.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("landed")
    )
    across = Window.partitionBy("topic", "partition").orderBy("block")
    steps = numbered.select("topic", "partition", F.lag("offset").over(inside).alias("before"), F.col("offset").alias("after"))
    steps = steps.union(blocks.select("topic", "partition", F.lag("last").over(across), "first"))
    gaps = steps.where("after > before + 1")
    return blocks, gaps.select("topic", "partition", (F.col("before") + 1).alias("first_lost"), (F.col("after") - 1).alias("last_lost"))


def lost_offsets(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per topic and log partition: landed and lost offsets, and the longest gap.

    The ingest goes on when the broker has dropped records, so losses show
    only here. Every gap is written to ``out`` with its first and last lost offset.
    """
    configure_job(spark)
    blocks, gaps = offset_gaps(read_messages(spark, P.table(tables, "sensor_messages"), topic=None))
    path = out or run_dir(spark, "lost_offsets")
    gaps.write.mode("errorifexists").parquet(path)
    length = F.col("last_lost") - F.col("first_lost") + 1
    lost = spark.read.schema(gaps.schema).parquet(path).groupBy("topic", "partition").agg(
        F.sum(length).alias("lost"), F.count("*").alias("gaps"), F.max(length).alias("longest_gap")
    )
    landed = blocks.groupBy("topic", "partition").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("landed").alias("landed")
    )
    return landed.join(lost, ["topic", "partition"], "left").fillna(0, ["lost", "gaps", "longest_gap"])


def ingest_latency(spark: SparkSession, tables: str, points_path: str | None = None) -> DataFrame:
    """Per UTC day: writes, how many were stored within the promised time, and exact latency percentiles.

    Writes are counted per day and millisecond first, so the window that ranks
    latencies runs over different latencies, not over writes.
    """
    configure_job(spark)
    writes = read_points(spark, points_path or P.table(tables, "sensor_points")).where(F.col("measurement") == MEASUREMENT).distinct()
    latency = F.floor((F.unix_micros("processed_time") - F.unix_micros("time")) / 1000)
    counts = writes.groupBy(utc_date("time").alias("date"), latency.alias("ms")).agg(F.count("*").alias("n"))
    day = Window.partitionBy("date")
    so_far = F.sum("n").over(day.orderBy("ms"))
    ranked = counts.select("date", "ms", "n", so_far.alias("so_far"), F.sum("n").over(day).alias("all"))
    reached = lambda percent: F.min(F.when(F.col("so_far") * 100 >= F.col("all") * percent, F.col("ms")))
    return ranked.groupBy("date").agg(
        F.sum("n").alias("writes"),
        F.sum(F.when(F.col("ms") < PROMISED_MS, F.col("n")).otherwise(0)).alias("within_promise"),
        reached(50).alias("p50_ms"),
        reached(95).alias("p95_ms"),
        F.max("ms").alias("max_ms"),
    )


def spellings_to_replace(points: DataFrame) -> DataFrame:
    """``tag``, ``spelling``, ``keep`` and ``points`` of every spelling that is not the one to keep."""
    pairs = points.groupBy(*TAGS).agg(F.count("*").alias("n"))
    each = F.array(*[F.struct(F.lit(tag).alias("tag"), F.col(tag).alias("spelling")) for tag in TAGS])
    spelled = pairs.select("n", F.inline(each)).groupBy("tag", "spelling").agg(F.sum("n").alias("points"))
    plain = F.translate(F.lower(F.regexp_replace("spelling", r"(?U)^\s+|\s+$", "")), "-", "_")
    best_first = Window.partitionBy("tag", plain).orderBy(F.desc("points"), "spelling")
    kept = spelled.withColumn("keep", F.first("spelling").over(best_first))
    return kept.where("spelling != keep").select("tag", "spelling", "keep", "points")


def tag_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Spellings of devices and locations to replace, each with the one to keep.

    Spellings belong together when only case, outer white space or ``-`` for ``_``
    differ. The one that most points carry is kept, the first in order on a tie.
    """
    configure_job(spark)
    return spellings_to_replace(I.envelope_to_points(read_messages(spark, P.table(tables, "sensor_messages"))))


def reconcile_store(spark: SparkSession, tables: str, points_path: str | None = None, out: str | None = None) -> DataFrame:
    """Per UTC day: points that the log should have given, and how many the store lacks or holds otherwise.

    Missing and different points are written to ``out`` in the store's shape with
    their arrival, ready for :func:`pointstream.operators.merge.upsert_merge`. A field that the log does not give is not compared. Both
    sides are merged on the series key, so the join needs no further shuffle.
    """
    configure_job(spark)
    carry = ("arrival_time", "partition")
    logged = I.envelope_to_points(read_messages(spark, P.table(tables, "sensor_messages")), carry=carry)
    store = compact_points(read_points(spark, points_path or P.table(tables, "sensor_points")))
    store = store.select(*SERIES_KEY, F.struct(*FIELDS).alias("held"))
    wrong = F.lit(False)
    for field in FIELDS:
        wrong |= F.col(field).isNotNull() & ~F.col(field).eqNullSafe(F.col(f"held.{field}"))
    compared = merge_points(logged).join(store, list(SERIES_KEY), "left")
    fault = F.when(F.col("held").isNull(), "missing").when(wrong, "different")
    repairs = compared.withColumns({"fault": fault, "date": utc_date("time"), "processed_time": F.current_timestamp()})
    repairs = repairs.where("fault IS NOT NULL").select(*POINT_COLUMNS, "arrival_time", "partition", "fault")
    path = out or run_dir(spark, "repairs")
    repairs.hint("rebalance", *PARTITION_COLUMNS).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path)

    faults = spark.read.schema(repairs.schema).parquet(path).groupBy("date").agg(
        F.count_if(F.col("fault") == "missing").alias("missing"), F.count_if(F.col("fault") == "different").alias("different")
    )
    # The number of points needs their series keys only, no field.
    expected = logged.select(*SERIES_KEY).distinct().groupBy(utc_date("time").alias("date")).agg(F.count("*").alias("expected"))
    days = expected.join(faults, "date", "left").fillna(0, ["missing", "different"])
    return days.select("date", "expected", (F.col("expected") - F.col("missing") - F.col("different")).alias("stored"), "missing", "different")
