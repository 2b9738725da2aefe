"""A tap on the raw message stream, for watching what arrives.

Shows key, value and arrival time of every record, never truncated, and
stops by itself after a fixed duration. The console sink prints to the
Spark driver's output, and the memory sink keeps rows in the driver, so both
are for watching a sample of live traffic; the ``files`` sink writes the
shown rows to a folder instead, which scales with the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointstream.session import configure_job
from pointstream.sources.log import read_messages
from pointstream.streaming.ingest import _trigger


def tap_rows(stream: DataFrame) -> DataFrame:
    """Key and value as text, and the arrival time, of every record of every topic."""
    return stream.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_time"),
    )


def tap(
    stream: DataFrame,
    sink: str = "console",
    seconds: float = 120,
    trigger: str | None = "10 seconds",
    path: str | None = None,
    checkpoint: str | None = None,
    name: str = "tap",
) -> StreamingQuery:
    """Shows a streaming envelope DataFrame for at most ``seconds``, then stops; returns the query.

    ``sink`` is ``console``, ``memory`` (table ``name``) or ``files`` (Parquet
    under ``path``). With ``trigger=None`` the tap ends sooner if the
    landed records are all shown.
    """
    writer = tap_rows(stream).writeStream.outputMode("append")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if sink == "console":
        writer = writer.format("console").option("truncate", False).option("numRows", 2**31 - 1)
    elif sink == "memory":
        writer = writer.format("memory").queryName(name)
    elif sink == "files":
        writer = writer.format("parquet").option("path", path)
    else:
        raise ValueError(f"unknown sink {sink!r}")
    query = _trigger(writer, trigger).start()
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()
    return query


def tap_stream(
    spark: SparkSession,
    source: str | None,
    sink: str = "console",
    seconds: float = 120,
    trigger: str | None = "10 seconds",
    path: str | None = None,
    checkpoint: str | None = None,
    name: str = "tap",
    **reading,
) -> StreamingQuery:
    """Taps the message log at ``source`` (every topic); see :func:`tap`.

    ``reading`` goes to :func:`read_messages`, such as ``format="kafka"`` and ``options``.
    """
    configure_job(spark)
    stream = read_messages(spark, source, topic=None, streaming=True, **reading)
    return tap(stream, sink, seconds, trigger, path, checkpoint, name)
