"""Continuous upsert of ingested points into a versioned point store.

Each micro-batch is added to the store as one new version and merged with what is
there when the store is read. So a batch costs as much as its own points, whatever
dates they belong to, and readers never see half a batch. A batch that runs again after
a restart is not added twice, and the result does not depend on where batches end.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from pointstream.operators import ingest as I
from pointstream.schema import INGEST_TOPIC
from pointstream.session import configure_job
from pointstream.sources.log import read_messages
from pointstream.sources.versions import PARTS_PER_FOLD, PointVersions
from pointstream.streaming.ingest import _trigger


def upsert_batch(store: PointVersions, batch: DataFrame, batch_id: int, stream: str) -> None:
    """Adds one micro-batch of points; ``stream`` tells apart streams that write to one store."""
    store.add(batch, f"{stream}.{batch_id}")
    if batch_id % PARTS_PER_FOLD == PARTS_PER_FOLD - 1:
        store.fold()


def start_upsert(spark: SparkSession, source: str | None, root: str, checkpoint: str, trigger=None, topic=INGEST_TOPIC, **reading):
    """Starts the upsert stream of ``topic`` into the versioned store ``root``.

    ``reading`` goes to :func:`read_messages`, such as ``format="kafka"`` and ``options``.
    """
    configure_job(spark)
    stream = read_messages(spark, source, topic=topic, streaming=True, **reading)
    points = I.stamp_processing_time(I.envelope_to_points(stream, topic, carry=("arrival_time", "partition")))
    store, name = PointVersions(spark, root), f"{zlib.crc32(checkpoint.encode()):08x}"
    writer = points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: upsert_batch(store, batch, batch_id, name)
    )
    return _trigger(writer, trigger).start()
