"""Every live job subscribes to the broker as its source needs. No broker runs: a landing folder stands in for it."""

from __future__ import annotations

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming.readwriter import DataStreamReader, DataStreamWriter

from pointstream.plans import publish_jobs
from pointstream.schema import ENVELOPE
from pointstream.streaming import aggregates, ingest, tap, upsert

BROKER = {"kafka.bootstrap.servers": "broker:9092"}


@pytest.fixture()
def subscribed(spark, monkeypatch, scratch):
    spark.createDataFrame([], ENVELOPE).write.parquet(f"{scratch}/log")
    seen, options = [], DataStreamReader.options
    monkeypatch.setattr(DataStreamReader, "options", lambda self, **given: seen.append(given) or options(self, **given))
    monkeypatch.setattr(DataStreamReader, "load", lambda self: spark.readStream.schema(ENVELOPE).parquet(f"{scratch}/log"))
    return seen


def test_topic_jobs_subscribe_to_the_ingest_topic(spark, subscribed, scratch):
    reading = {"source_format": "kafka", "source_options": BROKER}
    ingest.start_ingest(spark, None, f"{scratch}/store", f"{scratch}/c1", None, **reading).awaitTermination()
    ingest.start_quarantine(spark, None, f"{scratch}/bad", f"{scratch}/c2", None, **reading).awaitTermination()
    upsert.start_upsert(spark, None, f"{scratch}/up", f"{scratch}/c3", format="kafka", options=BROKER).awaitTermination()
    aggregates.stream_points(spark, None, format="kafka", options=BROKER)
    assert len(subscribed) == 4
    assert all(o["subscribe"] == "iot-sensors" and o["startingOffsets"] == "earliest" for o in subscribed)


def test_tap_shows_every_topic(spark, subscribed, scratch):
    tap.tap_stream(spark, None, "files", 30, None, f"{scratch}/out", f"{scratch}/c", format="kafka", options=BROKER)
    assert subscribed[0]["subscribePattern"] == ".*" and "subscribe" not in subscribed[0]


def test_publishing_jobs_send_to_the_broker(spark, data_dir, scratch, monkeypatch):
    tables, sent = f"{data_dir}/odd", {}
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: sent.update(batch=self._df.count()))
    monkeypatch.setattr(DataStreamWriter, "format", lambda self, name: sent.update(stream=name) or self.outputMode("append"))
    start, count = DataStreamWriter.start, lambda batch, _: sent.update(relayed=sent.get("relayed", 0) + batch.count())
    monkeypatch.setattr(DataStreamWriter, "start", lambda self: start(self.foreachBatch(count)))
    assert publish_jobs.publish_readings(spark, tables, broker="broker:9092").count() == sent["batch"]
    assert publish_jobs.relay_topic(spark, tables, checkpoint=f"{scratch}/c", broker="broker:9092").count() == sent["relayed"]
    assert sent["stream"] == "kafka"
