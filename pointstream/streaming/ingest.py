"""The streaming ingest: message log in, partitioned point store out.

Points go through Spark's file sink, which commits each micro-batch in its
own metadata log next to the data: a batch is written exactly once, a
failing write fails the query instead of committing progress, and a restart
on the same checkpoint continues from the last committed batch. Messages
that give no point go to a quarantine table through a second file sink from
the same source, checkpointed beside the ingest's.

Per-batch counts (records in, points out) are taken with ``observe`` on the
stream and reported in each batch's progress; :class:`BatchCounts`
collects them from the progress events.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from pointstream.operators import ingest as I
from pointstream.schema import INGEST_TOPIC, MEASUREMENT, PARTITION_COLUMNS, POINT_COLUMNS
from pointstream.session import configure_job
from pointstream.sources.log import read_messages

COUNTS_METRIC = "ingest_counts"


def observed_points(stream: DataFrame, topic: str = INGEST_TOPIC, measurement: str = MEASUREMENT) -> DataFrame:
    """Stamped points of a message stream, with per-batch counts observed before the drop."""
    readings = I.typed_readings(stream, topic)
    observed = readings.observe(
        COUNTS_METRIC,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(I.has_any_field()).alias("points_out"),
    )
    points = observed.transform(I.drop_empty_points).transform(lambda d: I.to_points(d, measurement))
    return I.stamp_processing_time(points).select(*POINT_COLUMNS)


def _trigger(writer, trigger):
    if trigger in (None, "available_now", "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def ingest_stream(
    envelope: DataFrame,
    store: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    topic: str = INGEST_TOPIC,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts the append-only ingest of a streaming envelope DataFrame into ``store``.

    ``trigger`` is a processing-time interval, or ``None`` to process what
    is available and stop. Any envelope stream works: the log itself, or a
    relayed MQTT stream.
    """
    points = observed_points(envelope, topic)
    writer = (
        points.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", f"{checkpoint}/points")
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start(store)


def start_ingest(
    spark: SparkSession,
    source: str | None,
    store: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    topic: str = INGEST_TOPIC,
    source_format: str = "parquet",
    source_options: dict | None = None,
    max_files_per_trigger: int | None = None,
    query_name: str | None = None,
    counts: str | None = None,
) -> StreamingQuery:
    """Reads the log as a stream (landing folder or broker) and starts :func:`ingest_stream` on it.

    With ``counts``, the counts of every micro-batch are written there while the stream runs; see :func:`read_counts`.
    """
    configure_job(spark)
    stream = read_messages(
        spark, source, topic=topic, format=source_format, options=source_options,
        streaming=True, max_files_per_trigger=max_files_per_trigger,
    )
    if counts is None:
        return ingest_stream(stream, store, checkpoint, trigger, topic, query_name)
    listener = BatchCounts(spark, counts, every_query=False)
    spark.streams.addListener(listener)
    query = ingest_stream(stream, store, checkpoint, trigger, topic, query_name)
    listener.persist_run(str(query.runId))
    return query


def start_quarantine(
    spark: SparkSession,
    source: str | None,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    topic: str = INGEST_TOPIC,
    source_format: str = "parquet",
    source_options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the quarantine stream: every record of ``topic`` that gives no point, with its reason."""
    configure_job(spark)
    stream = read_messages(
        spark, source, topic=topic, format=source_format, options=source_options,
        streaming=True, max_files_per_trigger=max_files_per_trigger,
    )
    rejected = I.reject_messages(stream, topic)
    writer = (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    return _trigger(writer, trigger).start(quarantine)


class BatchCounts(StreamingQueryListener):
    """Collects the observed ingest counts of every micro-batch from progress events.

    With ``path``, each batch's counts are also written as one small JSON
    file named by batch id (overwritten if the batch is replayed), so the
    counts table survives driver restarts and covers every run of the
    checkpoint. Without ``every_query``, only the run given to :meth:`persist_run` is written.
    """

    def __init__(self, spark: SparkSession | None = None, path: str | None = None, every_query: bool = True) -> None:
        self.rows: dict[tuple[str, int], tuple[int, int, int]] = {}
        self.ended: set[str] = set()
        self._spark = spark
        self._path = path
        self._every_query = every_query
        self._run: str | None = None

    def persist_run(self, run_id: str) -> None:
        """Writes the counts of one run from now on, and those that are in already."""
        self._run = run_id
        for row in self.batches(run_id):
            self._persist(row)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        run = str(progress.runId)
        metrics = progress.observedMetrics.get(COUNTS_METRIC)
        if metrics is not None:
            row = (progress.batchId, metrics["rows_in"], metrics["points_out"])
            self.rows[(run, progress.batchId)] = row
            if self._path is not None and (self._every_query or run == self._run):
                self._persist(row)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def _persist(self, row: tuple[int, int, int]) -> None:
        batch_id, rows_in, points_out = row
        text = json.dumps({"batch_id": batch_id, "rows_in": rows_in, "points_out": points_out})
        jvm = self._spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(f"{self._path}/batch-{batch_id:020d}.json")
        fs = target.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(target, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def wait_for(self, query: StreamingQuery, timeout: float = 120.0) -> None:
        """Blocks until all counts of a query that has ended are in; raises if that takes too long.

        The end of a query is reported after all of its batches.
        """
        deadline = time.monotonic() + timeout
        while str(query.runId) not in self.ended:
            if time.monotonic() > deadline:
                raise TimeoutError(f"the end of query {query.runId} was not reported within {timeout:g} s")
            time.sleep(0.05)

    def batches(self, run_id: str) -> list[tuple[int, int, int]]:
        return sorted(v for (run, _), v in self.rows.items() if run == run_id)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The persisted per-batch counts: batch_id, rows_in, points_out, outcome."""
    schema = "batch_id bigint, rows_in bigint, points_out bigint"
    df = spark.read.schema(schema).json(path)
    return df.withColumn("outcome", I.outcome_expr(F.col("rows_in"), F.col("points_out")))


@dataclass
class IngestRun:
    """Result of running the ingest to the end of the available messages."""

    store: str
    quarantine: str | None
    counts: list[tuple[int, int, int]] = field(default_factory=list)


def run_ingest_available(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    quarantine: str | None = None,
    topic: str = INGEST_TOPIC,
    max_files_per_trigger: int | None = None,
    counts: str | None = None,
) -> IngestRun:
    """Runs the ingest (and quarantine) over every message available now, then stops.

    A second call on the same checkpoint processes only messages that
    arrived since: nothing is lost and nothing is written twice. With
    ``counts``, per-batch counts are persisted there as well.
    """
    listener = BatchCounts(spark, counts)
    spark.streams.addListener(listener)
    try:
        query = start_ingest(spark, source, store, checkpoint, None, topic, max_files_per_trigger=max_files_per_trigger)
        side = None
        if quarantine is not None:
            side = start_quarantine(spark, source, quarantine, checkpoint, None, topic, max_files_per_trigger=max_files_per_trigger)
        query.awaitTermination()
        if side is not None:
            side.awaitTermination()
        listener.wait_for(query)
        counts = listener.batches(str(query.runId))
    finally:
        spark.streams.removeListener(listener)
    return IngestRun(store, quarantine, counts)

