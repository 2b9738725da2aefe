"""Alerts on devices that fall silent, once per silence, while messages stream in.

Time passes by the log's own clock, the latest arrival of any of its records. For each
device one row is kept: when its last point arrived, and whether that silence was
reported. A micro-batch looks for pauses within its own points and since the kept ones,
and for kept devices whose time has run out. A silence never fits between two points of
one stretch of its own length, so points are first reduced to one row per device and
stretch, however busy a device is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointstream.functions.time import duration_micros
from pointstream.operators import ingest as I
from pointstream.schema import INGEST_TOPIC, UNKNOWN_TAG
from pointstream.session import complete_tables, configure_job
from pointstream.sources.log import read_messages
from pointstream.streaming.aggregates import land_update, landed_rows, latest_rows
from pointstream.streaming.ingest import _trigger

# The row without a device holds the clock.
STATE = (
    T.StructType().add("device_id", T.StringType()).add("last", T.TimestampType()).add("reported", T.BooleanType())
)
ALERT = T.StructType().add("device_id", T.StringType()).add("silent_since", T.TimestampType())


def arrivals(stream: DataFrame) -> DataFrame:
    """The arrival time of every record, with the device if it gives a point of a known one."""
    readings = I.typed_readings(stream, INGEST_TOPIC)
    device = F.when(I.has_any_field() & (F.col("device_id") != UNKNOWN_TAG), F.col("device_id"))
    return readings.select(device.alias("device_id"), "arrival_time")


def find_silences(batch: DataFrame, state: DataFrame, silence_micros: int) -> DataFrame:
    """The new state of every device, with its silences of over ``silence_micros`` that weren't reported: ``silences``."""
    stretch = F.floor(F.unix_micros("arrival_time") / silence_micros)
    new = batch.groupBy("device_id", stretch.alias("stretch")).agg(F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last"))
    kept = state.select("device_id", F.col("last").alias("first"), "last", "reported")
    spans = kept.unionByName(new.select("device_id", "first", "last", F.lit(False).alias("reported")))
    clock = spans.agg(F.max(F.unix_micros("last"))).first()[0]

    in_order = Window.partitionBy("device_id").orderBy("first", "last")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.withColumns({
        "next": F.lead("first").over(in_order),
        "since": F.max("last").over(so_far),
        "reported": F.coalesce(F.max(F.when(F.col("reported"), F.col("last"))).over(so_far) == F.max("last").over(so_far), F.lit(False)),
    })
    pause = F.coalesce(F.unix_micros("next"), F.lit(clock)) - F.unix_micros("since")
    silent = (pause > silence_micros) & F.col("device_id").isNotNull()
    return spans.withColumn("silent", silent).groupBy("device_id").agg(
        F.max("last").alias("last"),
        F.max(F.col("next").isNull() & (F.col("silent") | F.col("reported"))).alias("reported"),
        F.collect_set(F.when(F.col("silent") & ~F.col("reported"), F.col("since"))).alias("silences"),
    )


def report_batch(batch: DataFrame, batch_id: int, out: str, silence_micros: int) -> None:
    """Writes the alerts of one micro-batch, then the devices' state; a batch that runs again changes nothing."""
    spark, name = batch.sparkSession, f"{batch_id:012d}"
    state = latest_rows(landed_rows(spark, f"{out}/state", STATE), ("device_id",)).select(*STATE.fieldNames())
    batch = batch.persist()
    found = find_silences(batch, state, silence_micros).persist()
    if name not in complete_tables(spark, f"{out}/alerts"):
        alerts = found.select("device_id", F.explode("silences").alias("silent_since"))
        alerts.hint("rebalance").write.mode("overwrite").parquet(f"{out}/alerts/{name}")
    land_update(found.select(*STATE.fieldNames()).exceptAll(state), batch_id, ("device_id",), f"{out}/state", STATE)
    found.unpersist()
    batch.unpersist()


def start_alerts(spark: SparkSession, source: str | None, out: str, checkpoint: str, silence="24 hours", trigger=None, **reading):
    """Starts the alerts on devices from which no point has arrived for longer than ``silence``.

    ``reading`` goes to :func:`read_messages`, such as ``format="kafka"`` and ``options``.
    """
    configure_job(spark)
    stream = arrivals(read_messages(spark, source, topic=INGEST_TOPIC, streaming=True, **reading))
    micros = duration_micros(silence)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: report_batch(batch, batch_id, out, micros)
    )
    return _trigger(writer, trigger).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far: ``device_id`` and ``silent_since``, when the last point before the silence arrived."""
    folders = [f"{out}/alerts/{name}" for name in complete_tables(spark, f"{out}/alerts")]
    return spark.read.schema(ALERT).parquet(*folders) if folders else spark.createDataFrame([], ALERT)
